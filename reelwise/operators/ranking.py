"""Ranking and row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from reelwise.functions.numeric import column
from reelwise.scratch import materialize

Order = Sequence[Column | str]

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Filtering directly on ``row_number`` lets Spark limit each group to ``k`` rows per task before the
    shuffle, so a skewed group is never shuffled in full. This optimization only applies up to the window
    group limit threshold; for larger ``k``, rows are numbered using range partitioning.
    """
    if k > _WINDOW_GROUP_LIMIT_THRESHOLD:
        ranked = number_rows(df, keys, order_by, rank)
        return ranked.filter(col(rank) <= k).withColumn(rank, col(rank).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, rank="_place").drop("_place")


def collect_in_rank_order(value: Column | str, rank: str = "rank") -> Column:
    """Aggregate a group's values into an array in rank order. The group should already be limited to its top rows."""
    return sort_array(collect_list(struct(col(rank), column(value).alias("value"))))[
        "value"
    ]


def running_offset(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    size: Column,
    offset: str = "offset",
    total: str | None = None,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each group, and optionally the group's ``total``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned by the sort order,
    so a large group spans many tasks and the group-wide window only processes one subtotal per partition and
    group. With no ``keys`` the whole table is one group. Range boundaries are sampled, so the partitioned
    rows are materialized to keep them stable.
    """
    partitioned = materialize(
        df.withColumn("_size", size.cast("bigint"))
        .repartitionByRange(*keys, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    # Without keys there is only one subtotal per task; a constant key avoids Spark's unpartitioned window warning.
    group_window = Window.partitionBy(*(keys or [col("_range") * 0]))
    subtotals = partitioned.groupBy("_range", *keys).agg(
        F.sum("_size").alias("_subtotal")
    )
    partition_offsets = subtotals.select(
        "_range",
        *keys,
        (
            F.sum("_subtotal").over(group_window.orderBy("_range")) - col("_subtotal")
        ).alias("_start"),
        *([F.sum("_subtotal").over(group_window).alias(total)] if total else []),
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(
            "_within", F.sum("_size").over(running_window) - col("_size")
        )
        .join(partition_offsets, ["_range", *keys])
        .select(
            *df.columns,
            (col("_start") + col("_within")).alias(offset),
            *([total] if total else []),
        )
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_column: str,
    total: str | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from 1, without shuffling a whole group into one task."""
    return running_offset(df, keys, order_by, lit(1), output_column, total).withColumn(
        output_column, col(output_column) + 1
    )
