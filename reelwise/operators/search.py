"""Text search over movie titles, genres and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, size, struct

from reelwise.functions.text import fold_case, words
from reelwise.operators.documents import N_GENRE_LABELS
from reelwise.operators.frames import as_skew_join_lookup, restrict, union_all
from reelwise.operators.lookups import similar_movies, with_titles
from reelwise.operators.matching import Corpus
from reelwise.operators.ranking import collect_in_rank_order, top_k
from reelwise.scratch import materialize

# Result limits for each search type.
N_TITLE_HITS = 10
N_TITLE_CHOICES = 5
N_KEYWORD_HITS = 20
N_COLD_START = 7


def search(requests: DataFrame, corpus: Corpus, k: int) -> DataFrame:
    """Find the ``k`` lowest movie ids whose text contains each request's ``search_text``.

    Matching is case-insensitive; ``%`` matches any sequence of characters and ``_`` a single character.
    Duplicate patterns are searched once. Returns request_id, rank and movie_id.
    """
    queries = requests.select("request_id", fold_case("search_text").alias("pattern"))
    hits = top_k(
        corpus.containing(queries, loosely=True, limit=k), ["pattern"], ["movie_id"], k
    )
    return queries.join(as_skew_join_lookup(hits), "pattern").select(
        "request_id", "rank", "movie_id"
    )


def search_with_titles(
    requests: DataFrame, corpus: Corpus, movies: DataFrame, k: int
) -> DataFrame:
    """Run ``search`` and add each hit's title."""
    return with_titles(search(requests, corpus, k), movies).select(
        "request_id", "rank", "movie_id", "title"
    )


def recommend_cold_start(
    requests: DataFrame,
    movies: DataFrame,
    neighbours: DataFrame,
    k: int = N_COLD_START,
    seed_rank: int = 1,
) -> DataFrame:
    """Recommend the ``k`` nearest neighbours of the movie at ``seed_rank`` in each request's title search."""
    seed_movies = (
        search(requests, Corpus.of_field(movies, "title"), seed_rank)
        .filter(col("rank") == seed_rank)
        .drop("rank")
    )
    return seed_movies.join(
        as_skew_join_lookup(similar_movies(neighbours, movies, k)), "movie_id"
    ).select(
        "request_id",
        "rank",
        col("movie_id").alias("picked_movie_id"),
        "similar_movie_id",
        "title",
        "similarity",
    )


def result_pages(
    searches: DataFrame, served_movies: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the hits for each distinct kind and search_text, with their labels and nearest neighbours."""

    def search_by_kind(kind: str, field: str, k: int) -> DataFrame:
        requests = searches.filter(col("kind") == kind).select(
            struct("kind", "search_text").alias("request_id"), "search_text"
        )
        return search(requests.distinct(), Corpus.of_field(served_movies, field), k)

    hits = materialize(
        union_all(
            [
                search_by_kind("title", "title", N_TITLE_CHOICES),
                search_by_kind("keyword", "text_features", N_KEYWORD_HITS),
            ]
        )
    )
    array_columns = {
        "similar_ids": "similar_movie_id",
        "similar_titles": "title",
        "similarities": "similarity",
    }
    nearest = similar_movies(
        restrict(neighbours, hits, "movie_id"), served_movies, N_COLD_START
    )
    nearest = nearest.groupBy("movie_id").agg(
        *(
            collect_in_rank_order(source).alias(name)
            for name, source in array_columns.items()
        )
    )
    labels = words(coalesce("text_features", lit("")))
    pages = hits.join(served_movies, "movie_id").join(
        as_skew_join_lookup(nearest), "movie_id", "left"
    )
    return pages.select(
        "request_id.*",
        "rank",
        "movie_id",
        "title",
        F.slice(labels, 1, N_GENRE_LABELS).alias("genre_labels"),
        F.slice(labels, N_GENRE_LABELS + 1, size(labels)).alias("tag_labels"),
        *(coalesce(name, array()).alias(name) for name in array_columns),
    )
