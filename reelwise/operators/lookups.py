"""Queries for the serving pages, computed in batch for all users or movies.

To query a subset of keys, filter the first argument with ``frames.restrict``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
)

from reelwise.functions.ratings import user_history_order
from reelwise.operators.frames import filter_to_catalogue, restrict, union_all
from reelwise.operators.hybrid import SCORES, top_k_per_user
from reelwise.operators.ranking import collect_in_rank_order, number_rows, top_k

# Page row limits, and the number of a user's highest ratings included in their profile.
N_SHOWN = 10
N_SIMILAR_SHOWN = 5
PROFILE_RATINGS = 100


def with_titles(
    df: DataFrame, movies: DataFrame, join_key: str = "movie_id"
) -> DataFrame:
    """Add the movie ``title`` by joining on ``join_key``, dropping rows whose movie is not in the catalogue."""
    return df.join(movies.select(col("movie_id").alias(join_key), "title"), join_key)


def user_history(ratings: DataFrame, movies: DataFrame, k: int = N_SHOWN) -> DataFrame:
    """Return each user's ``k`` highest-rated catalogue movies: user_id, rank, movie_id, title, rating."""
    ranked = top_k(with_titles(ratings, movies), ["user_id"], user_history_order(), k)
    return ranked.select("user_id", "rank", "movie_id", "title", "rating")


def user_recommendations(
    recommendations: DataFrame, movies: DataFrame, k: int = N_SHOWN
) -> DataFrame:
    """Return each user's top ``k`` stored recommendations in the catalogue, with title and all three scores."""
    enriched = with_titles(recommendations, movies).select(
        "user_id", "movie_id", "title", *SCORES
    )
    return top_k_per_user(enriched, col("hybrid_score"), k)


def similar_movies(
    neighbours: DataFrame, movies: DataFrame, k: int = N_SIMILAR_SHOWN
) -> DataFrame:
    """Return each movie's ``k`` most similar stored neighbours in the catalogue, with their titles."""
    enriched = with_titles(neighbours, movies, "similar_movie_id")
    ranked = top_k(enriched, ["movie_id"], [desc("similarity"), "similar_movie_id"], k)
    return ranked.select("movie_id", "rank", "similar_movie_id", "title", "similarity")


def profile_stats(
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    top_n: int = PROFILE_RATINGS,
) -> DataFrame:
    """Compute the count and mean of each user's ratings of catalogue movies, for the ``top_n`` highest and overall.

    Ratings are pre-aggregated by value, so the window runs over a few rows per user rather than their full history.
    """
    rating_counts = (
        filter_to_catalogue(ratings, movies)
        .groupBy("user_id", "rating")
        .agg(count("*").alias("n"))
    )
    n_higher = F.sum("n").over(
        Window.partitionBy("user_id").orderBy(desc("rating"))
    ) - col("n")
    stats = (
        rating_counts.withColumn(
            "n_top", least("n", greatest(top_n - n_higher, lit(0)))
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_top").alias("n_ratings"),
            (F.sum(col("n_top") * col("rating")) / F.sum("n_top")).alias("avg_rating"),
            F.sum("n").alias("n_all"),
            (F.sum(col("n") * col("rating")) / F.sum("n")).alias("avg_all"),
        )
    )
    return users.join(stats, "user_id", "left").fillna(0, stats.columns[1:])


def known_users(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values across all tables."""
    return union_all(table.select("user_id") for table in tables).dropna().distinct()


def user_directory(recommendations: DataFrame) -> DataFrame:
    """Return the users who have recommendations, numbered in id order: user_id, row_no, n_movies."""
    users = recommendations.groupBy("user_id").agg(
        count_distinct("movie_id").alias("n_movies")
    )
    return number_rows(users, [], ["user_id"], "row_no").select(
        "user_id", "row_no", "n_movies"
    )


def dashboard_profiles(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build one denormalized row of dashboard data for each user who has recommendations."""
    users = known_users(recommendations)
    user_ratings = restrict(ratings, recommendations, "user_id")
    histories = (
        user_history(user_ratings, movies, PROFILE_RATINGS)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("avg_rating"),
            collect_in_rank_order("movie_id").alias("history_ids"),
        )
    )
    recommendation_lists = (
        user_recommendations(recommendations, movies)
        .groupBy("user_id")
        .agg(
            collect_in_rank_order("movie_id").alias("recommended_ids"),
            collect_in_rank_order("title").alias("recommended_titles"),
        )
    )
    profiles = users.join(histories, "user_id", "left").join(
        recommendation_lists, "user_id", "left"
    )
    array_columns = {
        name: coalesce(name, array())
        for name in ("history_ids", "recommended_ids", "recommended_titles")
    }
    return profiles.fillna(0, ["n_ratings", "avg_rating"]).withColumns(array_columns)
