"""Similarity search over sparse vectors and sets. Only vectors that share a term are compared.

A *packed* vector is a single row: id, size (number of terms), terms, and weights in (0, 1].
Searches return id, other_id, dot, score and rank.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    arrays_zip,
    arrow_udf,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.functions.numeric import quantize
from reelwise.functions.text import fingerprint
from reelwise.kernels.batches import MATCH_SCHEMA
from reelwise.kernels.overlaps import RUN_SCHEMA, SetBlock
from reelwise.kernels.routing import BlockDirectory
from reelwise.kernels.sparse import (
    COMPARED_DECIMALS,
    HIGHER_IDS,
    OTHER_IDS,
    Measure,
    SidedBlock,
    SparseBlock,
)
from reelwise.operators import tiles
from reelwise.operators.frames import as_skew_join_lookup, hash_sample, restrict
from reelwise.operators.ranking import first_per_key, running_offset, top_k
from reelwise.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Per-task and per-row size limits.
BLOCK_ENTRIES = 2_000_000
PRUNED_BLOCK_ROWS = 262_144
MAX_PACKED_TERMS = 500_000
ROW_MEMBERS = 1024
DIRECTORY_ROWS = 500_000

# All-pairs set search: sets per block (few enough for their ids to fit a Parquet dictionary with two-byte codes)
# and the number of ranges of similar sets assigned to each block.
SET_BLOCK_ROWS = 65_536
RANGES_PER_BLOCK = 64

# Approximate search: targets per champion list shard, initial number of terms probed per query, number of
# queries sampled to measure recall against exact results, and maximum initial list depth.
SHARD_ROWS = 1024
INITIAL_PROBE_TERMS = 128
RECALL_SAMPLE_SIZE = 1000
MAX_INITIAL_DEPTH = 1000
# Champion lists are pooled instead of sharded when their total entry count exceeds this limit.
MAX_SHARDED_ENTRIES = 100_000

# Pruning bounds are relaxed by this margin to allow for floating-point error and score rounding.
_TOLERANCE = 1e-4

log = logging.getLogger(__name__)


def pack_vectors(entries: DataFrame) -> DataFrame:
    """Pack (id, term, weight) rows into vectors. The caller must ensure each id's entries fit in one row."""
    return _pack_by_keys(entries, "id").select(
        "id", F.size("terms").cast("bigint").alias("size"), "terms", "weights"
    )


def _pack_by_keys(entries: DataFrame, *keys: str) -> DataFrame:
    packed = entries.groupBy(*keys).agg(
        sort_array(collect_list(struct("term", "weight"))).alias("entries")
    )
    return packed.select(
        *keys,
        col("entries.term").alias("terms"),
        col("entries.weight").alias("weights"),
    )


def _top_k_matches(matches: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    return top_k(
        matches,
        ["id", *extra_keys],
        [quantize("score", COMPARED_DECIMALS).desc(), "other_id"],
        k,
    )


def _explode_entries(**vector_stats: Column) -> Column:
    """Explode a vector into one row per term and weight, with the given vector-level statistics.

    The statistics are computed inside the generator. Otherwise every exploded row would carry and scan its full vector.
    """
    repeated = (array_repeat(value, F.size("terms")) for value in vector_stats.values())
    return inline(arrays_zip("terms", "weights", *repeated)).alias(
        "term", "weight", *vector_stats
    )


def _l2_norm() -> Column:
    return sqrt(
        aggregate("weights", lit(0.0), lambda acc, weight: acc + weight * weight)
    )


def _sort_terms_by_weight() -> Column:
    return sort_array(arrays_zip("weights", "terms"), asc=False)


def _similarity_score(
    measure: Measure, dot: Column | str, size: Column | str, other_size: Column | str
) -> Column:
    @arrow_udf("double")
    def score(dots: pa.Array, sizes: pa.Array, other_sizes: pa.Array) -> pa.Array:
        return pa.array(
            measure.score(dots.to_numpy(), sizes.to_numpy(), other_sizes.to_numpy())
        )

    return score(dot, size, other_size)


class _BlockIndex:
    """Partitions targets into blocks by L2 norm and top-weighted term, and indexes each block's max weight per term."""

    def __init__(self, targets: DataFrame, block_rows: int):
        order_by = ["band", "main_term", desc("main_weight"), "id"]
        top_entry = _sort_terms_by_weight()[0]
        sort_keys = {
            "band": F.round(log2(_l2_norm()) * 4),
            "main_term": top_entry["terms"],
            "main_weight": top_entry["weights"],
        }
        # Each target costs at least 1 / block_rows of a block's capacity, which bounds both rows and entries per block.
        row_cost = greatest(col("size") * block_rows, lit(BLOCK_ENTRIES))
        with_offsets = running_offset(
            targets.withColumns(sort_keys), [], order_by, row_cost
        )
        block = floor(col("offset") / (BLOCK_ENTRIES * block_rows)).alias("block")
        self.targets = materialize(with_offsets.select(*targets.columns, block))
        entries = self.targets.select(
            "block", "size", _explode_entries(length=_l2_norm())
        )
        self._directory, self._n_listed = materialize_with_count(
            entries.groupBy("term", "block").agg(
                F.max("weight").alias("top"),
                F.max("length").alias("longest"),
                F.min("size").alias("smallest"),
            )
        )

    def homes(self, queries: DataFrame) -> DataFrame:
        """Assign each query to the block with the highest weight for its top term, if any block contains that term."""
        best_blocks = first_per_key(
            self._directory, ["term"], [desc("top"), "block"]
        ).select("term", "block")
        return (
            queries.withColumn("term", _sort_terms_by_weight()[0]["terms"])
            .join(as_skew_join_lookup(best_blocks), "term")
            .drop("term")
        )

    def in_reach(
        self, queries: DataFrame, n_queries: int, measure: Measure
    ) -> DataFrame:
        """Route each query to every block, except its ``home``, that could contain a match scoring at least ``floor``.

        A block is a candidate only if it has a high enough weight for one of the query's terms. The dot product is
        then bounded using the block's maximum weights and the L2 norms, and the score using that bound and the
        block's minimum vector size. A directory that fits in one task is sent to the query tasks; a larger one is
        joined to the queries on term.
        """
        if self._n_listed <= DIRECTORY_ROWS:
            terms_type = dict(queries.dtypes)["terms"]
            schema = f"id bigint, size bigint, floor double, block bigint, terms {terms_type}, weights array<double>"
            directory = self._directory.withColumnRenamed("block", "id")
            build_index = partial(BlockDirectory, measure=measure, slack=_TOLERANCE)
            return tiles.score_single_block(
                queries, directory, build_index, n_queries, schema
            )
        weight_sum = aggregate("weights", lit(0.0), operator.add)
        entries = queries.select(
            "id", "size", "floor", "home", _explode_entries(total=weight_sum)
        )
        can_match = col("top") * col("total") + _TOLERANCE >= greatest(
            "floor", lit(measure.hopeless_dot)
        )
        is_unsearched = ~col("block").eqNullSafe(col("home"))
        candidate_blocks = (
            entries.join(self._directory, "term")
            .filter(can_match & is_unsearched)
            .select("id", "block")
            .distinct()
        )
        weight = col("weight")
        shared_terms = entries.join(candidate_blocks, "id").join(
            self._directory, ["term", "block"]
        )
        routed = shared_terms.groupBy("id", "size", "floor", "block").agg(
            sort_array(collect_list(struct("term", "weight"))).alias("entries"),
            least(
                F.sum(weight * col("top")),
                sqrt(F.sum(weight * weight)) * F.max("longest"),
            ).alias("dot"),
            F.min("smallest").alias("smallest"),
        )
        upper_bound = _similarity_score(
            measure, col("dot") + _TOLERANCE, "size", greatest("smallest", "dot")
        )
        routed = routed.filter((upper_bound > 0) & (upper_bound >= col("floor")))
        keys = ["id", "size", "floor", "block"]
        return routed.select(*keys, "entries.term", "entries.weight").toDF(
            *keys, "terms", "weights"
        )


def _search_blocks(
    queries: DataFrame,
    targets: DataFrame,
    measure: Measure,
    block_factory: Callable,
    block_rows: int,
    k: int | None = None,
    sided: bool = False,
) -> DataFrame:
    """Find all matches, or the top ``k`` per query or per query and side, pruning only blocks that cannot contain one.

    For top-k searches, a first pass over each query's most promising block sets a score threshold. A second pass
    searches the blocks that survive pruning, sending each one only the query terms it contains.
    """
    build_index = partial(block_factory, measure=measure, k=k)
    n_targets, n_entries = targets.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    n_queries = n_targets if queries is targets else queries.count()
    if n_targets <= block_rows and n_entries <= BLOCK_ENTRIES:
        return tiles.score_single_block(queries, targets, build_index, n_queries)
    block_index = _BlockIndex(targets, block_rows)

    def score_queries(routed: DataFrame) -> DataFrame:
        return tiles.score_by_block(
            routed, block_index.targets, build_index, MATCH_SCHEMA, block_rows
        )

    if k is None:
        unbounded_queries = queries.withColumns(
            {"floor": lit(0.0), "home": lit(None).cast("bigint")}
        )
        return score_queries(
            block_index.in_reach(unbounded_queries, n_queries, measure)
        )
    initial_routes = materialize(block_index.homes(queries))
    initial_matches = materialize(score_queries(initial_routes))
    min_score = when(count("*") == 1 + sided, F.min("score")).alias("floor")
    bounded_queries = (
        queries.join(
            initial_matches.filter(col("rank") == k).groupBy("id").agg(min_score),
            "id",
            "left",
        )
        .join(initial_routes.select("id", col("block").alias("home")), "id", "left")
        .fillna({"floor": 0.0})
    )
    matches = initial_matches.unionByName(
        score_queries(block_index.in_reach(bounded_queries, n_queries, measure))
    )
    return _top_k_matches(
        matches.withColumn("side", lit(sided) & (col("other_id") > col("id"))),
        k,
        "side",
    ).drop("side")


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    measure: Measure,
    block_rows: int = PRUNED_BLOCK_ROWS,
) -> DataFrame:
    """Find each query's exact top ``k`` targets. Both inputs are read more than once."""
    return _search_blocks(queries, targets, measure, SparseBlock, block_rows, k)


def _find_set_pairs(vectors: DataFrame, measure: Measure, block_rows: int) -> DataFrame:
    """Find all ordered pairs of packed sets that pass the measure's threshold, including self-pairs.

    The output is most compact when similar sets share a block, but small sets produce by far the most pairs. To
    limit skew, the sets are sorted and short ranges are assigned to blocks round-robin. A few common terms would
    route nearly every set to every block, so no routes are computed or stored.
    """
    sets = vectors.select("id", "size", "terms")
    block_capacity = BLOCK_ENTRIES * block_rows
    row_cost = greatest(col("size") * block_rows, lit(BLOCK_ENTRIES))
    n_sets, total_cost = sets.agg(count("*"), coalesce(F.sum(row_cost), lit(1))).first()
    n_blocks = math.ceil(total_cost / block_capacity)
    targets = sets.withColumn("block", lit(0))
    if n_blocks > 1:
        range_id = floor(col("offset") / (block_capacity / RANGES_PER_BLOCK))
        # Vary the starting block each round; otherwise sets that span several ranges could all map to the same block.
        block = pmod(range_id + F.hash(floor(range_id / n_blocks)), lit(n_blocks))
        targets = running_offset(sets, [], ["size", "terms", "id"], row_cost).select(
            *sets.columns, block.alias("block")
        )
    runs = tiles.score_all_blocks(
        sets, targets, partial(SetBlock, measure=measure), n_sets, n_blocks, RUN_SCHEMA
    )
    return runs.select(
        "id",
        explode("other_ids").alias("other_id"),
        "dot",
        "score",
        lit(0).alias("rank"),
    )


def all_pairs(
    vectors: DataFrame, measure: Measure, both_ways: bool, block_rows: int | None = None
) -> DataFrame:
    """Find all pairs of materialized vectors that pass the measure's threshold, excluding self-pairs.

    Each pair is returned in both directions if ``both_ways`` is set, otherwise once with the lower id first.
    """
    if measure.of_sets:
        id_predicate = operator.ne if both_ways else operator.lt
        pairs = _find_set_pairs(vectors, measure, block_rows or SET_BLOCK_ROWS)
        return pairs.filter(id_predicate(col("id"), col("other_id")))
    block_factory = partial(SparseBlock, among=OTHER_IDS if both_ways else HIGHER_IDS)
    return _search_blocks(
        vectors, vectors, measure, block_factory, block_rows or tiles.BLOCK_ROWS
    )


def find_directional_neighbours(
    vectors: DataFrame,
    k: int,
    measure: Measure,
    block_rows: int = PRUNED_BLOCK_ROWS,
    members_per_row: int = ROW_MEMBERS,
) -> DataFrame:
    """Find each vector's top ``k`` neighbours among higher ids and top ``k`` among lower ids, ranked separately.

    Duplicate vectors cannot be dropped, since any of them may be the first after some query's id. Instead, up to
    about ``members_per_row`` duplicates share one target row and are scored once.
    """
    fingerprinted = materialize(
        vectors.withColumn("group", fingerprint("terms", "weights"))
    )
    rows_per_group = as_skew_join_lookup(
        fingerprinted.groupBy("group").agg(
            ceil(count("*") / members_per_row).alias("n_rows")
        )
    )
    targets = materialize(
        fingerprinted.join(rows_per_group, "group")
        .groupBy(
            "size", "terms", "weights", pmod(F.hash("id"), col("n_rows")).alias("row")
        )
        .agg(F.min("id").alias("id"), sort_array(collect_list("id")).alias("members"))
        .drop("row")
    )
    return _search_blocks(
        fingerprinted.drop("group"),
        targets,
        measure,
        SidedBlock,
        block_rows,
        k,
        sided=True,
    )


def _probe_champion_lists(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    measure: Measure,
    depth: int,
    n_probe_terms: int,
) -> DataFrame:
    """Score each query against the champion lists (top ``depth`` targets) of its ``n_probe_terms`` top-weighted terms.

    A list too long for one block overflows into more blocks of the same shard. Sharding replicates a vector once
    per term, so above ``MAX_SHARDED_ENTRIES`` the lists are pooled instead: their targets are deduplicated and
    each query gets its top matches from the whole pool.
    """
    entries = targets.select("id", _explode_entries(length=_l2_norm()))
    weight_order = [(col("weight") / col("length")).desc(), asc("id")]
    tier = floor((col("rank") - 1) / tiles.BLOCK_ROWS).alias("tier")
    champions, n_champions = materialize_with_count(
        top_k(entries, ["term"], weight_order, depth).select("id", "term", tier)
    )
    if n_champions > MAX_SHARDED_ENTRIES:
        return nearest(
            queries, materialize(restrict(targets, champions, "id")), k, measure
        )
    n_shards = lit(
        max(1, math.ceil(n_champions / max(SHARD_ROWS, min(depth, tiles.BLOCK_ROWS))))
    )
    shard = pmod(xxhash64("term"), n_shards)
    assignments = champions.select(
        "id", shard.alias("shard"), (col("tier") * n_shards + shard).alias("block")
    )
    sharded_targets = assignments.select("id", "block").distinct().join(targets, "id")
    probe_terms = F.slice(_sort_terms_by_weight()["terms"], 1, n_probe_terms)
    shards = array_distinct(
        transform(probe_terms, lambda term: pmod(xxhash64(term), n_shards))
    )
    routed = queries.withColumn("shard", explode(shards))
    if depth > tiles.BLOCK_ROWS:
        routed = routed.join(
            as_skew_join_lookup(assignments.select("shard", "block").distinct()),
            "shard",
        ).drop("shard")
    else:
        routed = routed.withColumnRenamed("shard", "block")
    matches = tiles.score_by_block(
        routed, sharded_targets, partial(SparseBlock, measure=measure, k=k)
    )
    # A query has at most k matches per probed block, so it is safe to shuffle them all to one task.
    pairs = matches.repartition("id").groupBy("id", "other_id")
    deduplicated = pairs.agg(F.max("dot").alias("dot"), F.max("score").alias("score"))
    return _top_k_matches(deduplicated, k)


def compute_recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    """Compute tie-aware recall: a match counts if it scores at least its query's lowest ground-truth score."""
    cutoffs = ground_truth.groupBy("id").agg(
        F.min("score").alias("last_score"), count("*").alias("n_true")
    )
    grouped = cutoffs.join(matches, "id", "left").groupBy("id", "n_true")
    hit_counts = grouped.agg(
        count_if(col("score") >= col("last_score")).alias("n_good")
    )
    return hit_counts.agg(
        coalesce(F.sum("n_good") / F.sum("n_true"), lit(1.0))
    ).first()[0]


def approximate(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    measure: Measure,
    min_recall: float,
    depth: int | None = None,
) -> DataFrame:
    """Find each query's approximate top ``k`` targets, with exact scores. Cost grows far slower than the pair count.

    Each term has a champion list of its ``depth`` highest-weighted targets, and a query probes only the lists of
    its top-weighted terms. List depth and the number of probed terms increase until a sample of queries reaches
    ``min_recall`` against exact results. Raises ValueError if recall is still too low with full lists of all terms.
    """
    n_targets = targets.count()
    n_queries, max_query_terms = queries.agg(
        count("*"), coalesce(F.max("size"), lit(0))
    ).first()
    n_probe_terms = INITIAL_PROBE_TERMS
    depth = depth or min(max(4 * k, 2 * math.isqrt(n_targets)), MAX_INITIAL_DEPTH)
    ground_truth = materialize(
        nearest(
            hash_sample(queries, "id", RECALL_SAMPLE_SIZE / max(n_queries, 1)),
            targets,
            k,
            measure,
        )
    )
    while True:
        matches = materialize(
            _probe_champion_lists(queries, targets, k, measure, depth, n_probe_terms)
        )
        recall = compute_recall(matches, ground_truth)
        log.info(
            "Lists of %d targets for up to %d terms give a recall of %.3f",
            depth,
            n_probe_terms,
            recall,
        )
        if recall >= min_recall:
            return matches
        if depth >= n_targets and n_probe_terms >= max_query_terms:
            raise ValueError(
                f"Whole lists of all terms give a recall of {recall:.3f}, below min_recall={min_recall}"
            )
        depth = min(4 * depth, max(depth, n_targets))
        n_probe_terms = min(4 * n_probe_terms, max_query_terms)


def _match_oversized_sets(
    members: DataFrame, sizes: DataFrame, measure: Measure, max_terms: int
) -> DataFrame:
    """Use a self-join on term to find all matching pairs, in both directions, that involve a set too large to pack."""
    other_sizes = sizes.select(
        col("id").alias("other_id"), col("size").alias("other_size")
    )
    pairs = materialize(
        members.join(sizes.filter(col("size") > max_terms), "id")
        .join(members.withColumnRenamed("id", "other_id"), "term")
        .filter(col("id") != col("other_id"))
        .groupBy("id", "size", "other_id")
        .agg(count("*").cast("double").alias("dot"))
        .join(other_sizes, "other_id")
        .withColumn("score", _similarity_score(measure, "dot", "size", "other_size"))
    ).filter(col("score") > 0)
    reversed_pairs = pairs.filter(col("other_size") <= max_terms).select(
        col("other_id").alias("id"), col("id").alias("other_id"), "dot", "score"
    )
    return (
        pairs.select(reversed_pairs.columns)
        .unionByName(reversed_pairs)
        .withColumn("rank", lit(0))
    )


def find_similar_sets(
    members: DataFrame,
    k: int | None,
    measure: Measure,
    search_packed: Callable[[DataFrame], DataFrame],
    max_terms: int = MAX_PACKED_TERMS,
) -> DataFrame:
    """Run a similarity self-join on sets of any size, given as distinct (id, term) rows.

    Sets of up to ``max_terms`` members are packed and passed to ``search_packed``. The few larger sets are never
    collected into a single row or task; their overlaps are counted separately and merged into the result.
    """
    members, n_members = materialize_with_count(members)
    sizes, max_size = None, n_members
    if n_members > max_terms:
        sizes, metrics = materialize_with_metrics(
            members.groupBy("id").agg(count("*").alias("size")), top=F.max("size")
        )
        max_size = metrics["top"]
    if max_size <= max_terms:
        return search_packed(
            materialize(pack_vectors(members.withColumn("weight", lit(1.0))))
        )
    packable_members = members.join(
        sizes.filter(col("size") > max_terms), "id", "left_anti"
    )
    matches = search_packed(
        materialize(pack_vectors(packable_members.withColumn("weight", lit(1.0))))
    )
    matches = matches.unionByName(
        _match_oversized_sets(members, sizes, measure, max_terms)
    )
    return matches if k is None else _top_k_matches(matches, k)
