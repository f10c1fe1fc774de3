"""Movie similarity based on TF-IDF cosine, token Jaccard, co-likes or dense embeddings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    forall,
    get,
    lit,
    when,
)

from reelwise.functions.numeric import quantize
from reelwise.kernels.sparse import cosine_above, jaccard_above, set_cosine_above
from reelwise.operators import dense_search, sparse_search, tiles
from reelwise.scratch import materialize

# Default number of neighbours, and the threshold and precision of each similarity measure.
N_NEIGHBOURS = 20
COSINE_THRESHOLD = 0.1
COSINE_DECIMALS = 6
JACCARD_THRESHOLD = 0.15
JACCARD_DECIMALS = 4
MIN_RECALL = 0.95


def _pack_vectors(vectors: DataFrame) -> DataFrame:
    """Pack TF-IDF rows into sparse vectors, bounded in size by the number of buckets. Zero vectors are dropped."""
    entries = vectors.select(
        col("movie_id").alias("id"), col("bucket").alias("term"), "weight"
    )
    return sparse_search.pack_vectors(entries.filter(col("weight") > 0))


def neighbour_table(
    matches: DataFrame, *extra_columns: Column, id_column: str = "movie_id"
) -> DataFrame:
    """Map search results to the neighbour table schema: movie_id, rank, similar_movie_id, similarity."""
    return matches.select(
        col("id").alias(id_column),
        "rank",
        col("other_id").alias(f"similar_{id_column}"),
        *extra_columns,
        col("score").alias("similarity"),
    )


def cosine_pairs(vectors: DataFrame, threshold: float = COSINE_THRESHOLD) -> DataFrame:
    """Find all unordered pairs of unit TF-IDF vectors above the cosine threshold: movie_a, movie_b, similarity."""
    measure = cosine_above(threshold, COSINE_DECIMALS)
    matches = sparse_search.all_pairs(
        materialize(_pack_vectors(vectors)), measure, both_ways=False
    )
    return matches.select(
        col("id").alias("movie_a"),
        col("other_id").alias("movie_b"),
        col("score").alias("similarity"),
    )


def cosine_neighbours(
    vectors: DataFrame, k: int = N_NEIGHBOURS, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Find each movie's exact ``k`` nearest neighbours by TF-IDF cosine similarity."""
    search = partial(
        sparse_search.nearest, measure=cosine_above(threshold, COSINE_DECIMALS)
    )
    return neighbour_table(
        tiles.find_neighbours_with_dedup(_pack_vectors(vectors), k, search)
    )


def approximate_cosine_neighbours(
    vectors: DataFrame,
    k: int = N_NEIGHBOURS,
    threshold: float = COSINE_THRESHOLD,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Approximate ``cosine_neighbours`` without scoring every overlapping pair. Returned similarities are exact."""
    search = partial(
        sparse_search.approximate,
        measure=cosine_above(threshold, COSINE_DECIMALS),
        min_recall=min_recall,
    )
    return neighbour_table(
        tiles.find_neighbours_with_dedup(_pack_vectors(vectors), k, search)
    )


def cosine_neighbours_among(
    vectors: DataFrame,
    catalogue: DataFrame,
    k: int = N_NEIGHBOURS,
    threshold: float = COSINE_THRESHOLD,
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours in ``catalogue``, excluding the movie itself."""
    search = partial(
        sparse_search.nearest, measure=cosine_above(threshold, COSINE_DECIMALS)
    )
    return neighbour_table(
        tiles.find_neighbours_with_dedup(
            _pack_vectors(vectors), k, search, among=_pack_vectors(catalogue)
        )
    )


def directional_neighbours(
    vectors: DataFrame, k: int = N_NEIGHBOURS, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Find each movie's top ``k`` neighbours among higher ids and top ``k`` among lower ids, ranked per ``side``."""
    matches = sparse_search.find_directional_neighbours(
        _pack_vectors(vectors), k, cosine_above(threshold, COSINE_DECIMALS)
    )
    side = when(col("other_id") > col("id"), "higher").otherwise("lower")
    return neighbour_table(matches, side.alias("side")).select(
        "movie_id", "side", "rank", "similar_movie_id", "similarity"
    )


def pair_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the ``cosine`` similarity of each row's movie_id and similar_movie_id, or 0 if either has no vector."""
    packed = materialize(_pack_vectors(vectors))
    left = packed.select(col("id").alias("movie_id"), "terms", "weights")
    right = packed.select(
        col("id").alias("similar_movie_id"),
        col("terms").alias("other_terms"),
        col("weights").alias("other_weights"),
    )

    def add_product(acc: Column, term: Column) -> Column:
        weight = get("weights", (array_position("terms", term) - 1).cast("int"))
        return acc + weight * get(
            "other_weights", (array_position("other_terms", term) - 1).cast("int")
        )

    cosine = aggregate(array_intersect("terms", "other_terms"), lit(0.0), add_product)
    joined = pairs.join(left, "movie_id", "left").join(
        right, "similar_movie_id", "left"
    )
    return joined.select(
        *pairs.columns,
        quantize(coalesce(cosine, lit(0.0)), COSINE_DECIMALS).alias("cosine"),
    )


def _to_id_term_pairs(df: DataFrame, term_column: str) -> DataFrame:
    return df.select(col("movie_id").alias("id"), col(term_column).alias("term"))


def jaccard_pairs(
    word_sets: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Find all ordered movie pairs above the Jaccard threshold: movie_id, similar_movie_id, n_shared, similarity."""
    measure = jaccard_above(threshold, JACCARD_DECIMALS)
    search = partial(sparse_search.all_pairs, measure=measure, both_ways=True)
    matches = sparse_search.find_similar_sets(
        _to_id_term_pairs(word_sets, "token"), None, measure, search
    )
    return neighbour_table(matches, col("dot").cast("int").alias("n_shared")).drop(
        "rank"
    )


def approximate_jaccard_neighbours(
    word_sets: DataFrame,
    k: int = N_NEIGHBOURS,
    threshold: float = JACCARD_THRESHOLD,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Approximate each movie's top ``k`` rows of ``jaccard_pairs`` without computing all pairs."""
    measure = jaccard_above(threshold, JACCARD_DECIMALS)
    search = partial(sparse_search.approximate, measure=measure, min_recall=min_recall)
    matches = sparse_search.find_similar_sets(
        _to_id_term_pairs(word_sets, "token"),
        k,
        measure,
        lambda sets: tiles.find_neighbours_with_dedup(sets, k, search),
    )
    return neighbour_table(matches)


def co_liked_neighbours(
    likes: DataFrame,
    k: int = N_NEIGHBOURS,
    threshold: float = COSINE_THRESHOLD,
    min_shared: int = 2,
) -> DataFrame:
    """Find each movie's top ``k`` neighbours by set cosine over the users who liked them, with ``n_shared``."""
    measure = set_cosine_above(threshold, min_shared)
    search = partial(sparse_search.nearest, measure=measure)
    matches = sparse_search.find_similar_sets(
        _to_id_term_pairs(likes, "user_id"),
        k,
        measure,
        lambda sets: tiles.find_neighbours_with_dedup(sets, k, search),
    )
    return neighbour_table(matches, col("dot").cast("bigint").alias("n_shared"))


def embedding_neighbours(
    embeddings: DataFrame,
    dimension: int,
    k: int = N_NEIGHBOURS,
    threshold: float = COSINE_THRESHOLD,
) -> DataFrame:
    """Find each embedding's ``k`` nearest neighbours, using only finite, non-zero vectors of the given dimension."""
    is_valid = (
        (array_size("embedding") == dimension)
        & forall("embedding", lambda value: F.abs(value) < float("inf"))
        & exists("embedding", lambda value: value != 0)
    )
    vectors = embeddings.filter(is_valid).select(
        col("vec_id").alias("id"), col("embedding").alias("vector")
    )
    return neighbour_table(
        dense_search.cosine_neighbours(vectors, k, COSINE_DECIMALS, threshold),
        id_column="vec_id",
    )
