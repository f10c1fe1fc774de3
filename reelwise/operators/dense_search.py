"""Top-k search over dense vectors, given as rows of id and vector.

A query's matches are stored as a *match list*: one row of id, other_ids and scores, sorted by descending score.
When the targets exceed one block, the search takes two passes. The first scores each query's most promising
targets to get a lower bound on its k-th score, and the second scans only the blocks a geometric bound can't prune.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelwise.functions.numeric import dot, unit_vector
from reelwise.kernels.dense import (
    BOUND_SLACK,
    LIST_SCHEMA,
    N_PILOTS,
    DenseBlock,
    find_candidate_cells,
    cosine_block,
    may_reach_top_k,
    nearest_pivot,
)
from reelwise.operators import tiles
from reelwise.operators.frames import as_skew_join_lookup, hash_sample, union_all
from reelwise.operators.ranking import number_rows, top_k
from reelwise.scratch import compact, materialize, materialize_with_count

# One summary row per cell is collected to the driver and sent with the tasks, so the number of cells is capped.
MAX_CELLS = 2047
N_PROBES = 2000
# Maximum total number of elements across the unit vectors of one block.
BLOCK_VALUES = 2_097_152

log = logging.getLogger(__name__)


def _norm() -> Column:
    return sqrt(dot("vector", "vector"))


def explode_matches(match_lists: DataFrame) -> DataFrame:
    """Explode match lists into one row per match: id, rank, other_id, score."""
    exploded = match_lists.select(
        "id", "scores", posexplode("other_ids").alias("place", "other_id")
    )
    return exploded.select(
        "id",
        (col("place") + 1).alias("rank"),
        "other_id",
        get("scores", "place").alias("score"),
    )


def _invert_id_bits(ids: Column) -> Column:
    return transform(ids, lambda value: bitwise_not(value))


def _merge(first_pass: DataFrame, second_pass: DataFrame, k: int) -> DataFrame:
    """Merge each query's match lists from both passes (at most one per block) into a single top-k list."""
    match_lists = (
        first_pass.select(second_pass.columns)
        .unionByName(second_pass)
        .filter(size("other_ids") > 0)
        .repartition("id")
    )
    grouped = match_lists.groupBy("id").agg(
        collect_list(struct("other_ids", "scores")).alias("lists")
    )
    # Bitwise NOT reverses the order of the ids, so a single descending sort breaks ties by lowest id.
    inverted_ids = _invert_id_bits(flatten("lists.other_ids")).alias("inverted")
    entries = arrays_zip(flatten("lists.scores").alias("score"), inverted_ids)
    top_matches = grouped.select(
        "id", F.slice(sort_array(entries, asc=False), 1, k).alias("best")
    )
    return top_matches.select(
        "id", _invert_id_bits(col("best.inverted")), "best.score"
    ).toDF(*second_pass.columns)


def _with_excluded_targets(
    queries: DataFrame, targets: DataFrame, barred: DataFrame | None, *block: str
) -> DataFrame:
    """Add each query's excluded target ids as ``barred``, collected per block to bound the array size."""
    if barred is None:
        return queries
    excluded_pairs = barred.join(
        targets.select(col("id").alias("other_id"), *block), "other_id"
    )
    exclusion_lists = excluded_pairs.groupBy("id", *block).agg(
        collect_set("other_id").alias("barred")
    )
    return queries.join(exclusion_lists, ["id", *block], "left")


def _score_cells(
    queries: DataFrame,
    targets: DataFrame,
    build_index: Callable,
    block_rows: int,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Score queries against the targets in their ``cell``, splitting oversized cells into multiple blocks."""
    cell_splits = as_skew_join_lookup(
        targets.groupBy("cell").agg(ceil(count("*") / block_rows).alias("n_parts"))
    )
    block_id = (col("part") * MAX_CELLS + col("cell")).alias("block")
    query_blocks = queries.join(cell_splits, "cell").withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    target_blocks = targets.join(cell_splits, "cell").withColumn(
        "part", pmod(xxhash64("id", "cell"), col("n_parts"))
    )
    query_blocks = query_blocks.select(*queries.drop("cell").columns, block_id)
    target_blocks = target_blocks.select("id", "vector", block_id)
    return tiles.score_by_block(
        _with_excluded_targets(query_blocks, target_blocks, barred, "block"),
        target_blocks,
        build_index,
        LIST_SCHEMA,
    )


def _with_score_lower_bound(
    queries: DataFrame, match_lists: DataFrame, k: int, default: float
) -> DataFrame:
    """Add ``floor``, a lower bound on the score of each query's k-th best match."""
    lower_bounds = match_lists.groupBy("id").agg(
        F.max(get("scores", k - 1)).alias("floor")
    )
    return queries.join(lower_bounds, "id", "left").withColumn(
        "floor", greatest("floor", lit(default))
    )


def _split_by_norm_bound(
    queries: DataFrame, longest: DataFrame, k: int, length: float
) -> tuple[DataFrame, DataFrame]:
    """Split queries into those where the highest-norm targets rule out any of norm ``length``, and the rest."""
    top_norm_vectors = np.array(
        [
            row.vector
            for row in longest.orderBy(_norm().desc(), "id").limit(N_PILOTS).collect()
        ]
    )

    @arrow_udf("boolean")
    def is_unresolved(vectors: pa.Array) -> pa.Array:
        return may_reach_top_k(vectors, top_norm_vectors, k, length)

    flagged = compact(queries.withColumn("is_open", is_unresolved("vector")), "queries")
    return flagged.filter(~col("is_open")).drop("is_open"), flagged.filter(
        "is_open"
    ).drop("is_open")


def top_products(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    barred: DataFrame | None = None,
    block_rows: int = tiles.BLOCK_ROWS,
    max_cosine: float = 1.0,
) -> DataFrame:
    """Return match lists of each query's top ``k`` dot products, excluding the ``barred`` (id, other_id) pairs.

    Among duplicate target vectors only the lowest ids can rank, so the others are dropped. The rest are bucketed
    into bands by norm. A dot product never exceeds the product of the two norms, so after the highest-norm band a
    query scans only the bands that could still beat its k-th score (Teflioudi et al., 2015). A ``max_cosine``
    below 1 stops the scan earlier and may miss a low-norm target closely aligned with the query. Queries known to
    need only the highest-norm band are evaluated last, so their match lists need not be materialized.
    """
    build_index = partial(DenseBlock, k=k, max_cosine=max_cosine)
    max_excluded = (
        0
        if barred is None
        else barred.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    )
    targets, n_targets = materialize_with_count(
        top_k(targets, ["vector"], ["id"], k + max_excluded).drop("rank")
    )
    if n_targets <= block_rows:
        block_queries = _with_excluded_targets(queries, targets, barred)
        return tiles.score_single_block(
            block_queries, targets, build_index, queries.count(), LIST_SCHEMA
        )
    band_rows = max(block_rows, math.ceil(n_targets / (MAX_CELLS - 1)))
    ranked_by_norm = number_rows(
        targets.withColumn("norm", _norm()), [], [desc("norm"), "id"], "place"
    )
    banded_targets = materialize(
        ranked_by_norm.withColumn(
            "cell", floor((col("place") - 1 - block_rows) / band_rows) + 1
        )
    )
    max_norms = [
        row[1]
        for row in sorted(banded_targets.groupBy("cell").agg(F.max("norm")).collect())
    ]
    top_band = banded_targets.filter(col("cell") == 0).select("id", "vector")
    single_pass_results = []
    if k + max_excluded <= min(N_PILOTS, block_rows):
        single_pass_queries, queries = _split_by_norm_bound(
            queries,
            top_band,
            k + max_excluded,
            max_norms[1] * (max_cosine + BOUND_SLACK),
        )
        block_queries = _with_excluded_targets(single_pass_queries, top_band, barred)
        single_pass_results.append(
            tiles.score_single_block(
                block_queries,
                top_band,
                build_index,
                single_pass_queries.count(),
                LIST_SCHEMA,
            )
        )
        if queries.isEmpty():
            return single_pass_results[0]
    block_queries = _with_excluded_targets(queries, top_band, barred)
    build_passthrough_index = partial(build_index, echo=True)
    first_pass = tiles.score_single_block(
        block_queries,
        top_band,
        build_passthrough_index,
        queries.count(),
        f"{LIST_SCHEMA}, vector array<double>",
    )
    scaled_query_norm = col("norm") * (max_cosine + BOUND_SLACK)
    n_bands = size(
        F.filter(
            lit(max_norms),
            lambda max_norm: max_norm * scaled_query_norm >= col("floor"),
        )
    )
    needs_second_pass = col("n_bands") > 1
    first_pass = compact(
        first_pass.withColumns(
            {"norm": _norm(), "floor": coalesce(get("scores", k - 1), lit(-math.inf))}
        )
        .withColumn("n_bands", n_bands)
        .withColumn("vector", when(needs_second_pass, col("vector"))),
        "lists",
    )
    remaining_bands = explode(sequence(lit(1), col("n_bands") - 1)).alias("cell")
    second_pass_queries = first_pass.filter(needs_second_pass).select(
        "id", "vector", "floor", remaining_bands
    )
    merged = _merge(
        first_pass.filter(needs_second_pass),
        _score_cells(
            second_pass_queries, banded_targets, build_index, block_rows, barred
        ),
        k,
    )
    return union_all(
        [
            *single_pass_results,
            first_pass.filter(~needs_second_pass).select(merged.columns),
            merged,
        ]
    )


def approximate_top_products(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    min_recall: float,
    n_probes: int = N_PROBES,
) -> DataFrame:
    """Approximate ``top_products`` by scanning targets in descending norm order and stopping early.

    Returned scores are exact. A query stops once a target would need an unusually high cosine to enter its top k.
    That threshold is the only parameter estimated from an exact search on about ``n_probes`` sampled queries, and
    is chosen to retain ``min_recall`` of their matches. Targets are pruned per query, never globally.
    """
    sampled_queries = materialize(
        hash_sample(queries, "id", n_probes / max(queries.count(), 1))
    )
    match_lists = top_products(sampled_queries, targets, k).join(
        sampled_queries.select("id", _norm().alias("norm")), "id"
    )
    matches = match_lists.select(
        "norm", array_min("scores").alias("floor"), explode("other_ids").alias("id")
    )
    required_cosine = try_divide("floor", col("norm") * _norm())
    estimated_cosine = (
        matches.join(targets, "id")
        .agg(percentile(required_cosine, lit(min_recall)))
        .first()[0]
    )
    max_cosine = estimated_cosine if estimated_cosine and estimated_cosine > 0 else 1.0
    log.info("Queries stop where a target would need a cosine above %.3f", max_cosine)
    return top_products(queries, targets, k, max_cosine=max_cosine)


def top_cosines(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    decimals: int,
    above: float,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest targets whose rounded cosine exceeds ``above``, one row per match.

    Both inputs must hold unit vectors, and both are read more than once. Targets are partitioned into cells
    around sampled pivots. After its own cell, a query scans only the cells that could contain a target closer
    than its current k-th neighbour (Lu et al., 2012).
    """
    build_index = partial(cosine_block, k=k, decimals=decimals)
    n_targets, n_dims = targets.agg(count("*"), F.max(size("vector"))).first()
    block_rows = block_rows or max(tiles.BLOCK_ROWS, BLOCK_VALUES // (n_dims or 1))
    if n_targets <= block_rows:
        match_lists = tiles.score_single_block(
            queries, targets, build_index, queries.count(), LIST_SCHEMA
        )
        return explode_matches(match_lists).filter(col("score") > above)
    n_cells = min(MAX_CELLS, 2 * math.ceil(n_targets / block_rows))
    sampled_targets = (
        hash_sample(targets, "id", 2 * MAX_CELLS / n_targets)
        .orderBy(F.hash("id"), "id")
        .limit(n_cells)
    )
    pivots = np.array([row.vector for row in sampled_targets.collect()])

    @arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return nearest_pivot(vectors, pivots)

    @arrow_udf("array<int>")
    def get_candidate_cells(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
        return find_candidate_cells(vectors, lower_bounds, pivots)

    queries, targets = (
        materialize(df.withColumn("cell", assign_cell("vector")))
        for df in (queries, targets)
    )
    first_pass = materialize(_score_cells(queries, targets, build_index, block_rows))
    second_pass_queries = (
        _with_score_lower_bound(
            queries.withColumnRenamed("cell", "visited"),
            first_pass,
            k,
            max(above, -1.0),
        )
        .withColumn(
            "cell",
            explode(get_candidate_cells("vector", col("floor") - 10.0**-decimals)),
        )
        .filter(col("cell") != col("visited"))
        .drop("visited")
    )
    match_lists = _merge(
        first_pass,
        _score_cells(second_pass_queries, targets, build_index, block_rows),
        k,
    )
    return explode_matches(match_lists).filter(col("score") > above)


def cosine_neighbours(
    vectors: DataFrame,
    k: int,
    decimals: int,
    above: float = -math.inf,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours by cosine, excluding itself. Zero vectors always score 0."""
    unit_vectors = vectors.select("id", unit_vector("vector").alias("vector"))
    search = partial(top_cosines, decimals=decimals, above=above, block_rows=block_rows)
    return tiles.find_neighbours_with_dedup(unit_vectors, k, search)
