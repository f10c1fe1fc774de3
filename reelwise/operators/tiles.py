"""Tiled partitioning and scoring shared by all similarity searches.

Target vectors are split into *blocks* of bounded size, and each query vector is routed to the blocks that may
contain a match. A *tile* is one block paired with one shard of its queries (the ``share`` column). A task holds
the block in memory, streams the queries in id order and emits only the retained matches, so candidate pairs are
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    struct,
)

from reelwise.functions.text import fingerprint
from reelwise.kernels.batches import MATCH_SCHEMA, run_tiles
from reelwise.operators.frames import as_skew_join_lookup
from reelwise.operators.ranking import first_per_key, collect_in_rank_order, top_k
from reelwise.scratch import materialize, materialize_with_count
from reelwise.session import compute_task_count, get_task_slots

BLOCK_ROWS = 32_768
MAX_QUERIES_PER_TILE = 65_536
MIN_QUERIES_PER_TILE = 256

# Takes (queries, targets, k) and returns each query's top k targets as rows with id, other_id and rank.
Search = Callable[[DataFrame, DataFrame, int], DataFrame]


def _score_tiles(
    queries: DataFrame,
    targets: DataFrame,
    build_index: Callable,
    n_tasks: int,
    schema: str,
) -> DataFrame:
    """Partition rows into tiles and score them. Both inputs need ``block`` and ``n_shares`` (at most ``n_tasks``)."""
    block = col("block")
    n_shards = col("n_shares")
    replicated_targets = targets.withColumn(
        "share", explode(sequence(lit(0), n_shards - 1))
    ).withColumn("step", block * 2)
    sharded_queries = queries.withColumns(
        {"share": pmod(F.hash("id"), n_shards), "step": block * 2 + 1}
    )
    partition_id = pmod(block * n_shards + col("share"), lit(n_tasks))
    return (
        replicated_targets.unionByName(sharded_queries, allowMissingColumns=True)
        .repartitionById(n_tasks, partition_id.cast("int"))
        .drop("block", "share", "n_shares")
        .sortWithinPartitions("step", "id")
        .mapInArrow(partial(run_tiles, build_index=build_index), schema)
    )


def score_single_block(
    queries: DataFrame,
    targets: DataFrame,
    build_index: Callable,
    n_queries: int,
    schema: str = MATCH_SCHEMA,
) -> DataFrame:
    """Score ``n_queries`` queries against targets that are already known to fit in a single block."""
    n_shards = compute_task_count(
        queries.sparkSession, n_queries, MIN_QUERIES_PER_TILE, MAX_QUERIES_PER_TILE
    )
    tile_cols = {"block": lit(0), "n_shares": lit(n_shards)}
    return _score_tiles(
        queries.withColumns(tile_cols),
        targets.withColumns(tile_cols),
        build_index,
        n_shards,
        schema,
    )


def score_all_blocks(
    queries: DataFrame,
    targets: DataFrame,
    build_index: Callable,
    n_queries: int,
    n_blocks: int,
    schema: str,
) -> DataFrame:
    """Score ``n_queries`` queries against all targets, one task per tile. Targets need a ``block`` below ``n_blocks``.

    Tiles are similar in size, so when there are few, their count is chosen to fill every task slot in the last wave.
    """
    n_slots = get_task_slots(queries.sparkSession)
    shards_to_fill_slots = min(
        n_slots // math.gcd(n_slots, n_blocks), math.ceil(4 * n_slots / n_blocks)
    )
    n_shards = max(
        1,
        min(shards_to_fill_slots, n_queries // MIN_QUERIES_PER_TILE),
        math.ceil(n_queries / MAX_QUERIES_PER_TILE),
    )
    shard_cols = {"n_shares": lit(n_shards)}
    routed_queries = queries.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    return _score_tiles(
        routed_queries.withColumns(shard_cols),
        targets.withColumns(shard_cols),
        build_index,
        n_blocks * n_shards,
        schema,
    )


def score_by_block(
    queries: DataFrame,
    targets: DataFrame,
    build_index: Callable,
    schema: str = MATCH_SCHEMA,
    block_rows: int = 0,
) -> DataFrame:
    """Score queries against the targets with the same ``block``.

    Each block is replicated once per query shard, so it gets tasks in proportion to its query count. A shard
    may hold ``block_rows`` queries, so that the cost of replicating large blocks doesn't dominate.
    """
    queries, n_routed = materialize_with_count(queries)
    n_tasks = compute_task_count(
        queries.sparkSession,
        n_routed,
        MIN_QUERIES_PER_TILE,
        max(MAX_QUERIES_PER_TILE, block_rows),
    )
    n_shards = greatest(
        rint(count("*") / max(n_routed, 1) * n_tasks).cast("int"), lit(1)
    )
    shard_counts = as_skew_join_lookup(
        queries.groupBy("block").agg(n_shards.alias("n_shares"))
    )
    return _score_tiles(
        queries.join(shard_counts, "block"),
        targets.join(shard_counts, "block"),
        build_index,
        n_tasks,
        schema,
    )


def _with_fingerprint(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "group", fingerprint(*(name for name in vectors.columns if name != "id"))
    )


def find_neighbours_with_dedup(
    vectors: DataFrame, k: int, search: Search, among: DataFrame | None = None
) -> DataFrame:
    """Find each vector's top ``k`` matches, excluding itself, searching once per group of identical vectors.

    Matches come from ``among``, which defaults to ``vectors``. Ties go to the lower id, so only a group's
    ``k + 1`` lowest ids can appear in any result, and all members share one match list apart from
    self-matches. The search cost of a group is therefore independent of its size.
    """
    fingerprinted = materialize(_with_fingerprint(vectors))
    targets = materialize(
        top_k(
            fingerprinted if among is None else _with_fingerprint(among),
            ["group"],
            ["id"],
            k + 1,
        )
    )
    if among is None:
        representatives = targets.filter(col("rank") == 1)
    else:
        representatives = materialize(first_per_key(fingerprinted, ["group"], ["id"]))
    matches = search(
        representatives.select(vectors.columns), targets.select(vectors.columns), k + 1
    )
    match_lists = matches.groupBy("id").agg(
        collect_in_rank_order(struct(matches.drop("id", "rank").columns)).alias(
            "matches"
        )
    )
    group_matches = match_lists.join(representatives.select("id", "group"), "id").drop(
        "id"
    )
    without_self = F.slice(
        F.filter("matches", lambda match: match["other_id"] != col("id")), 1, k
    )
    return (
        fingerprinted.select("id", "group")
        .join(group_matches, "group")
        .select("id", posexplode(without_self).alias("place", "match"))
        .select("id", "match.*", (col("place") + 1).alias("rank"))
    )
