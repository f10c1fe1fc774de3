"""Graph algorithms over the neighbour table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelwise.functions.numeric import quantize
from reelwise.kernels.graph import label_links
from reelwise.operators.frames import as_skew_join_lookup, filter_to_catalogue
from reelwise.operators.ranking import top_k
from reelwise.operators.similarity import COSINE_THRESHOLD, N_NEIGHBOURS
from reelwise.scratch import materialize, materialize_with_count

FAMILY_SIMILARITY = 0.8
MAX_LEFTOVER_LINKS = 500_000
STRENGTH_DECIMALS = 12


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Randomly map each node to itself or a neighbour, and return the mapping and the remaining edges."""
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    a_hash = xxhash64("a", lit(seed))
    b_hash = xxhash64("b", lit(seed))
    representative = min_by(
        when(a_hash <= b_hash, col("a")).otherwise(col("b")), least(a_hash, b_hash)
    )
    mapping = materialize(endpoints.groupBy("node").agg(representative.alias("label")))
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    contracted_edges = relabelled.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    )
    return mapping, contracted_edges.filter(col("a") != col("b")).distinct()


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_LEFTOVER_LINKS
) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` of the undirected edges (a, b).

    Randomised contraction (Bögeholz et al., 2020) shrinks any graph, including long chains, by a constant
    factor per iteration. Once at most ``max_single_task_edges`` edges remain, a single task labels the rest.
    """
    edges = materialize(edges)
    n_edges = None
    mappings = []
    while n_edges is None or n_edges > max_single_task_edges:
        mapping, contracted_edges = _contract_graph(edges, seed=len(mappings))
        mappings.append(mapping)
        edges, n_edges = materialize_with_count(contracted_edges)
    labels = edges.repartition(1).mapInArrow(label_links, "node bigint, label bigint")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = materialize(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
    return labels


def find_movie_families(
    neighbours: DataFrame, movies: DataFrame, min_similarity: float = FAMILY_SIMILARITY
) -> DataFrame:
    """Assign every movie to a family, a connected component of highly similar movies.

    Returns movie_id, family_id (the lowest movie_id in the family) and family_size.
    """
    endpoint_cols = col("movie_id").alias("a"), col("similar_movie_id").alias("b")
    similar_pairs = neighbours.filter(col("similarity") >= min_similarity).select(
        *endpoint_cols
    )
    edges = filter_to_catalogue(
        filter_to_catalogue(similar_pairs, movies, "a"), movies, "b"
    )
    labelled = movies.select("movie_id").join(
        connected_components(edges).toDF("movie_id", "label"), "movie_id", "left"
    )
    members = labelled.withColumn("label", coalesce("label", "movie_id"))
    family_stats = members.groupBy("label").agg(
        F.min("movie_id").alias("family_id"), count("*").alias("family_size")
    )
    return members.join(as_skew_join_lookup(family_stats), "label").select(
        "movie_id", "family_id", "family_size"
    )


def multi_hop_neighbours(
    neighbours: DataFrame,
    max_hops: int = 3,
    k: int = N_NEIGHBOURS,
    threshold: float = COSINE_THRESHOLD,
) -> DataFrame:
    """Find each movie's top ``k`` targets, ranked by the highest-scoring path of up to ``max_hops`` hops.

    A path's score is the product of its similarities, each at most 1, so extending a path never raises its score.
    A path is therefore pruned once it falls below its source movie's current k-th best score, and extended only if
    it beats all shorter paths to the same target. Returns movie_id, rank, similar_movie_id, score and n_steps.
    """
    pair_cols = ["movie_id", "similar_movie_id"]
    rounded_score = quantize("score", STRENGTH_DECIMALS)
    sort_order = [rounded_score.desc(), "similar_movie_id"]
    is_valid_path = (col("movie_id") != col("similar_movie_id")) & (
        rounded_score > threshold
    )
    paths = neighbours.select(
        *pair_cols, col("similarity").alias("score"), lit(1).alias("n_steps")
    )
    paths = materialize(paths.filter(is_valid_path))
    edges = paths.select(*pair_cols, "score").toDF(
        "similar_movie_id", "next_movie_id", "similarity"
    )
    for n_hops in range(2, max_hops + 1):
        kth_best_paths = top_k(paths, ["movie_id"], sort_order, k).filter(
            col("rank") == k
        )
        lower_bounds = as_skew_join_lookup(
            kth_best_paths.select("movie_id", rounded_score.alias("floor"))
        )
        meets_lower_bound = col("floor").isNull() | (rounded_score >= col("floor"))
        candidate_paths = paths.join(lower_bounds, "movie_id", "left").filter(
            meets_lower_bound
        )
        extended_paths = (
            candidate_paths.filter(col("n_steps") == n_hops - 1)
            .join(edges, "similar_movie_id")
            .withColumns(
                {
                    "similar_movie_id": col("next_movie_id"),
                    "score": col("score") * col("similarity"),
                }
            )
            .filter(is_valid_path & meets_lower_bound)
            .select(*pair_cols, col("score").alias("new_score"))
        )
        combined = candidate_paths.unionByName(
            extended_paths, allowMissingColumns=True
        ).groupBy(pair_cols)
        combined = combined.agg(
            *(F.max(name).alias(name) for name in ("score", "n_steps", "new_score"))
        )
        improves_score = col("score").isNull() | (
            quantize("new_score", STRENGTH_DECIMALS) > rounded_score
        )
        paths = combined.select(
            *pair_cols,
            greatest("score", "new_score").alias("score"),
            when(improves_score, n_hops).otherwise(col("n_steps")).alias("n_steps"),
        )
        if n_hops < max_hops:
            paths = materialize(paths)
    ranked = top_k(paths, ["movie_id"], sort_order, k)
    return ranked.select("movie_id", "rank", "similar_movie_id", "score", "n_steps")
