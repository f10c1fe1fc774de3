"""Small helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct, xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimiser it is empty, so reading it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def report_rows(spark: SparkSession, col_name: str, values: Sequence) -> DataFrame:
    """Create one row per value, so reports can include groups that have no data."""
    return spark.range(0, 1, 1, 1).select(explode(lit(list(values))).alias(col_name))


def as_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate so it can be safely joined back to skewed data.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. An
    aggregate that is already partitioned by the join key doesn't, so its partitioning is discarded here.
    """
    return aggregated.hint("rebalance")


def restrict(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` appears in ``wanted``, using a semi join that tolerates skew on either side."""
    return rows.join(
        as_skew_join_lookup(wanted.select(key).distinct()), key, "left_semi"
    ).select(rows.columns)


def hash_sample(rows: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the rows by hashing ``key``, so the result is independent of partitioning."""
    return rows.filter(xxhash64(key, lit("sample")) / 2.0**64 + 0.5 <= fraction)


def filter_to_catalogue(
    rows: DataFrame, movies: DataFrame, key: str = "movie_id"
) -> DataFrame:
    """Keep the rows whose ``key`` matches a movie_id in ``movies``."""
    return rows.join(
        movies.select(col("movie_id").alias(key)), key, "left_semi"
    ).select(rows.columns)


def build_report(
    rows: DataFrame,
    label_col: str,
    metrics_by_label: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Build a report with one row per entry of ``metrics_by_label``, computing all aggregates in a single pass."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        for label, metrics in metrics_by_label.items()
    ]
    return rows.agg(array(*structs).alias("lines")).select(inline("lines"))
