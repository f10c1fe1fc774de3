"""Data quality checks for source tables before a run and serving tables before a release."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    nullif,
    row_number,
    when,
)

from reelwise.functions.ratings import in_rating_range, is_valid_rating
from reelwise.operators.frames import filter_to_catalogue, build_report, union_all

_INT32_RANGE = (-(2**31), 2**31 - 1)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, with ``row_no``. Only those rows are shuffled."""
    sort_cols = [asc_nulls_last(name) for name in order_by]
    return (
        df.orderBy(sort_cols)
        .limit(n)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows and the distinct values in its first column: table_name, n_rows, n_subjects."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct(df.columns[0]).alias("n_subjects"),
        )
        for name, df in tables.items()
    )


def key_violations(df: DataFrame, first_key: str, second_key: str) -> DataFrame:
    """Find composite keys that contain a null or are duplicated: first_id, second_id, problem, n_rows, n_versions."""
    versions = df.groupBy(df.columns).count()
    key_counts = versions.groupBy(
        col(first_key).alias("first_id"), col(second_key).alias("second_id")
    ).agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
    has_null = col("first_id").isNull() | col("second_id").isNull()
    problem = when(has_null, "null_key").otherwise("repeated_key").alias("problem")
    return key_counts.filter(has_null | (col("n_rows") > 1)).select(
        "first_id", "second_id", problem, "n_rows", "n_versions"
    )


def _is_blank(col_name: str) -> Column:
    return col(col_name).isNull() | (col(col_name) == "")


def _count_failures_per_key(
    df: DataFrame, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Pre-aggregate row and failure counts, so checks that need a join or grouping process one row per key."""
    failure_counts = (
        count_if(condition).alias(name) for name, condition in checks.items()
    )
    return df.groupBy(key).agg(count("*").alias("n_rows"), *failure_counts)


def _build_check_report(table_name: str, counts: DataFrame) -> DataFrame:
    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0))

    metrics = {
        name: {"n_rows": sum_or_zero("n_rows"), "n_failed": sum_or_zero(name)}
        for name in counts.columns
        if name != "n_rows"
    }
    return build_report(counts, "check_name", metrics).select(
        lit(table_name).alias("table_name"), "*"
    )


def source_report(ratings: DataFrame, movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Count the raw rows that fail each check: table_name, check_name, n_rows, n_failed. Each table is scanned once."""
    user_id = col("user_id")
    movie_id = col("movie_id")

    def count_failures_with_catalogue_check(
        df: DataFrame, checks: Mapping[str, Column]
    ) -> DataFrame:
        catalogue = movies.select("movie_id", lit(True).alias("known"))
        counts = _count_failures_per_key(df, "movie_id", checks).join(
            catalogue, "movie_id", "left"
        )
        is_unknown = movie_id.isNotNull() & col("known").isNull()
        return counts.withColumn("unknown_movie", when(is_unknown, col("n_rows"))).drop(
            "movie_id", "known"
        )

    rating_checks = {
        "null_id": user_id.isNull() | movie_id.isNull(),
        "bad_rating": ~in_rating_range(),
        "null_time": col("rated_at").isNull(),
        "wide_id": ~user_id.between(*_INT32_RANGE) | ~movie_id.between(*_INT32_RANGE),
    }
    title_counts = _count_failures_per_key(
        movies,
        "title",
        {"no_title": _is_blank("title"), "no_genres": _is_blank("genres")},
    )
    duplicate_title_count = when(
        ~_is_blank("title") & (col("n_rows") > 1), col("n_rows")
    )
    counts_by_table = {
        "ratings": count_failures_with_catalogue_check(ratings, rating_checks),
        "movies": title_counts.withColumn("shared_title", duplicate_title_count).drop(
            "title"
        ),
        "movie_tags": count_failures_with_catalogue_check(
            tags, {"null_id": movie_id.isNull(), "no_tag": _is_blank("tag")}
        ),
    }
    return union_all(
        _build_check_report(name, counts) for name, counts in counts_by_table.items()
    )


def check_serving_readiness(
    recommendations: DataFrame,
    neighbours: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Check that every serving lookup returns a result: check_name, n_checked, n_failed, first_failed_id, passed."""

    def check_coverage(
        name: str, key: str, expected: DataFrame, results: DataFrame
    ) -> DataFrame:
        flagged_keys = expected.select(key, lit(False).alias("is_answer")).union(
            results.select(key, lit(True))
        )
        coverage = flagged_keys.groupBy(key).agg(
            F.min("is_answer").alias("unasked"), F.max("is_answer").alias("answered")
        )
        is_missing = ~col("answered")
        return coverage.filter(~col("unasked")).agg(
            lit(name).alias("check_name"),
            count("*").alias("n_checked"),
            count_if(is_missing).alias("n_failed"),
            F.min(when(is_missing, col(key))).alias("first_failed_id"),
            coalesce(bool_and("answered"), lit(False)).alias("passed"),
        )

    histories = filter_to_catalogue(ratings.filter(is_valid_rating()), movies)
    return union_all(
        [
            check_coverage("user_has_history", "user_id", recommendations, histories),
            check_coverage(
                "user_has_recommendations",
                "user_id",
                recommendations,
                filter_to_catalogue(recommendations, movies),
            ),
            check_coverage(
                "movie_has_neighbours",
                "movie_id",
                movies,
                filter_to_catalogue(neighbours, movies, "similar_movie_id"),
            ),
        ]
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile every column: column_name, n_rows, n_empty, n_distinct and, for strings, n_chars."""
    metrics = {}
    for name, data_type in df.dtypes:
        is_string = data_type == "string"
        value = nullif(col(name), lit("")) if is_string else col(name)
        metrics[name] = {
            "n_rows": count("*"),
            "n_empty": count_if(value.isNull()),
            "n_distinct": count_distinct(value),
            "n_chars": (
                coalesce(F.sum(length(value)), lit(0))
                if is_string
                else lit(0).cast("bigint")
            ),
        }
    return build_report(df, "column_name", metrics)
