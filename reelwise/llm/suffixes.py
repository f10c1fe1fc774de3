"""Generalised suffix array over symbol sequences, built by distributed prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    get,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
    zip_with,
)

from reelwise.operators.frames import union_all
from reelwise.scratch import store_with_metrics


def with_sparse_rank(distinct_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``rank`` increasing with ``order_by``, which must be unique. Allows gaps to avoid a single partition."""
    return distinct_df.orderBy(*order_by).withColumn(
        "rank", monotonically_increasing_id()
    )


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes of multiple sequences, ranked by prefixes of increasing length.

    ``levels[k]`` ranks the suffixes by their first ``spans[k]`` symbols, excluding sequences that were fully ranked
    at an earlier level. A suffix is identified by the ``owner`` key columns and its start position, ``place``.
    """

    owner: Sequence[str]
    spans: list[int]
    levels: list[DataFrame]

    @classmethod
    def build(
        cls, symbols: DataFrame, key_cols: Sequence[str], through: int = 1
    ) -> SuffixArray:
        """Rank all suffixes of ``symbols``, which must have ``key_cols``, ``place`` and the symbol's ``rank``.

        Consecutive positions with the same key form a sequence. Other columns are preserved. The prefix length
        doubles at each level, except that a step that would skip ``through`` is capped at that length.
        """
        position_window = Window.partitionBy(*key_cols).orderBy("place")
        sequence_window = Window.partitionBy(*key_cols, "_sequence")
        rows = symbols.withColumn(
            "_sequence", col("place") - row_number().over(position_window)
        )
        rows = rows.withColumns(
            {
                "length": count("*").over(sequence_window).cast("int"),
                "remaining": F.max("place").over(sequence_window) - col("place") + 1,
                "ranks": array("rank"),
            }
        ).drop("_sequence")
        spans, levels = [1], []
        while True:
            span = spans[-1]
            step = min(span, through - span) if span < through else span
            next_rank = when(
                col("remaining") > step, lead("rank", step).over(position_window)
            ).otherwise(-1)
            level, metrics = store_with_metrics(
                rows.withColumn("following", next_rank),
                "ranks",
                longest=F.max("length"),
            )
            levels.append(level)
            if (metrics["longest"] or 0) <= span:
                return cls(key_cols, spans, levels)
            spans.append(span + step)
            rank_cols = ["leading", "following"]
            pending = level.filter(col("length") > span).withColumnRenamed(
                "rank", "leading"
            )
            rows = pending.join(
                with_sparse_rank(pending.select(rank_cols).distinct(), rank_cols),
                rank_cols,
            )
            rows = rows.withColumn("ranks", array_append("ranks", col("rank"))).drop(
                *rank_cols
            )

    def suffixes(self) -> DataFrame:
        """Return one row per suffix, with its length in ``remaining``. Sort by ``ranks`` for lexicographic order."""
        fully_ranked = (
            level.filter(col("length") <= span)
            for span, level in zip(self.spans, self.levels)
        )
        return union_all(fully_ranked).drop("rank", "following", "length")

    def interval(self, depth: int) -> Column:
        """Return the id of the interval of ``suffixes`` sharing their first ``depth`` symbols; null for shorter ones.

        ``depth`` must be 1 or the ``through`` value passed to ``build``.
        """
        level = self.spans.index(depth) if depth <= self.spans[-1] else len(self.spans)
        return when(col("remaining") >= depth, get("ranks", level))

    def with_common_prefix(self, pairs: DataFrame) -> DataFrame:
        """Add ``lcp``, the length of the longest common prefix of the suffixes in the structs ``low`` and ``high``.

        The two rank arrays bound the LCP to within a factor of two. Each lower level then extends it by that level's
        span if the suffixes still match after the known common prefix.
        """
        n_common = least(size("low.ranks"), size("high.ranks"))
        n_equal = size(
            F.filter(
                zip_with("low.ranks", "high.ranks", lambda a, b: a == b),
                lambda equal: equal,
            )
        )
        bound = least(
            "low.remaining",
            "high.remaining",
            coalesce(get(lit(self.spans), n_equal - 1), lit(0)),
        )
        pairs = pairs.withColumns(
            {
                "lcp": bound,
                "_levels_left": when(n_equal < n_common, n_equal - 1).otherwise(0),
            }
        )
        pairs, metrics = store_with_metrics(
            pairs, "suffix-pairs", levels_left=F.max("_levels_left")
        )
        pending = pairs.filter(col("_levels_left") > 0)
        for span, level in reversed(
            list(zip(self.spans, self.levels))[: max(metrics["levels_left"] or 0, 0)]
        ):
            for side in ("low", "high"):
                lookup = level.select(
                    struct(*self.owner, "place").alias("_at"),
                    col("rank").alias(f"_{side}"),
                )
                next_position = (col(f"{side}.place") + col("lcp")).alias("place")
                join_key = struct(
                    *(f"{side}.{name}" for name in self.owner), next_position
                )
                pending = pending.withColumn("_at", join_key).join(
                    lookup, "_at", "left"
                )
            new_lcp = least(col("lcp") + span, "low.remaining", "high.remaining")
            is_match = col("_low") == col("_high")
            pending = pending.withColumn(
                "lcp", when(is_match, new_lcp).otherwise(col("lcp"))
            ).select(pairs.columns)
        return (
            pairs.filter(col("_levels_left") <= 0)
            .unionByName(pending)
            .drop("_levels_left")
        )
