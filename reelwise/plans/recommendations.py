"""Jobs that build or update recommendation lists without training a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.functions.numeric import quantize
from reelwise.operators import (
    hybrid,
    lookups,
    popularity,
    preferences,
    ratings,
    similarity,
)
from reelwise.operators.frames import filter_to_catalogue
from reelwise.operators.hybrid import LIST_LENGTH, SCORE_DECIMALS, SCORES, BlendWeights
from reelwise.operators.ratings import KEY
from reelwise.plans.context import Job
from reelwise.scratch import compact, materialize


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the neighbours of the movies each user liked in the training set.

    ``content_score`` is the maximum similarity to a liked movie; ``weighted_score`` is the rating-weighted mean.
    """
    job = Job(spark, data_dir)
    likes = compact(ratings.likes(job.train()), "likes")
    neighbours = job.stored_neighbours()
    return hybrid.content_scores(
        likes,
        neighbours,
        hybrid.estimate_candidate_partitions(likes, job.read("stored_similarities")),
    )


def content_recommendations(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Build content-based recommendations: the unrated catalogue movies most similar to those a user liked."""
    job = Job(spark, data_dir)
    train = compact(job.train(), "train")
    movies = job.read("movies")
    neighbours = filter_to_catalogue(
        job.stored_neighbours(), movies, "similar_movie_id"
    )
    likes = ratings.likes(train)
    n_partitions = hybrid.estimate_candidate_partitions(
        likes, job.read("stored_similarities"), train
    )
    candidates = hybrid.exclude_seen(
        hybrid.content_scores(likes, neighbours, n_partitions), train, n_partitions
    )
    ranked = hybrid.top_k_per_user(
        candidates, quantize("weighted_score", SCORE_DECIMALS), k
    )
    return lookups.with_titles(ranked, movies).select(
        "user_id", "rank", "movie_id", "title", "weighted_score"
    )


def reblend_recommendations(
    spark: SparkSession,
    data_dir: str,
    weights: BlendWeights = BlendWeights(),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rebuild all lists by blending the stored collaborative scores with content scores from current ratings.

    A candidate from only one model gets a score of 0 for the other. Already-rated movies are not excluded.
    """
    job = Job(spark, data_dir)
    als_candidates = (
        job.read("stored_recommendations")
        .filter(col("als_score") > 0)
        .select(*KEY, "als_score")
    )
    likes = compact(ratings.likes(job.train()), "likes")
    neighbours = job.read("stored_similarities")
    n_partitions = hybrid.estimate_candidate_partitions(
        likes, neighbours, als_candidates
    )
    content_candidates = hybrid.content_proposals(likes, neighbours, n_partitions)
    return hybrid.blend(
        als_candidates,
        content_candidates,
        weights,
        k,
        decimals=SCORE_DECIMALS,
        n_tasks=n_partitions,
    )


def exclude_seen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove movies a user has rated from their stored list, even if the rating is invalid, and re-rank the rest."""
    job = Job(spark, data_dir)
    unseen = hybrid.exclude_seen(job.stored_recommendations(), job.read("ratings"))
    return hybrid.rerank(unseen).select(*KEY, "rank", *SCORES)


def refresh_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: BlendWeights = BlendWeights(),
) -> DataFrame:
    """Incrementally refresh the served lists of users with new ratings, between full runs.

    Their stored recommendations are re-ranked with the neighbours of their new likes, excluding newly rated movies.
    """
    job = Job(spark, data_dir, output_dir)
    table = job.table("stored_recommendations")
    recommendations = table.read_or_create(job.stored_recommendations())
    new_ratings = materialize(ratings.current(job.read("rating_feed")))
    return table.replace(
        hybrid.refresh_recommendations(
            recommendations, job.read("stored_similarities"), new_ratings, weights
        )
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach a "because you liked" reason to every stored recommendation.

    The reason is the most similar liked movie that has the recommendation as a neighbour, or null if there is none.
    """
    job = Job(spark, data_dir)
    likes = ratings.likes(job.current_ratings())
    return hybrid.explain(
        job.stored_recommendations(), likes, job.stored_neighbours(), job.read("movies")
    )


def backfill_short_lists(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Backfill short or missing lists with the most popular movies, up to ``k`` items for every known user."""
    job = Job(spark, data_dir)
    current_ratings = materialize(job.current_ratings())
    return popularity.backfill(
        job.read("stored_recommendations"), current_ratings, job.read("movies"), k
    )


def cold_movie_audience(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Find the top ``k`` users for each cold-start movie (one with no ratings yet).

    A user's score is the sum of similarities over the movie's content neighbours that they liked.
    """
    job = Job(spark, data_dir)
    current_ratings = materialize(job.current_ratings())
    vectors = materialize(job.vectors())
    unrated_vectors = vectors.join(
        current_ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    return hybrid.find_top_audiences(
        similarity.cosine_neighbours_among(unrated_vectors, vectors),
        ratings.likes(current_ratings),
        k,
    )


def _get_user_interests(job: Job) -> DataFrame:
    user_preferences = job.read("user_preferences")
    return preferences.interests(
        lookups.known_users(user_preferences, job.read("ratings")), user_preferences
    )


def preference_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that match each user's preferred keywords.

    A movie matches if its document contains any keyword (case-sensitive). Users without keywords get a default set.
    """
    job = Job(spark, data_dir)
    return preferences.match_counts(
        _get_user_interests(job), job.corpus(), job.read("movies")
    )


def preference_recommendations(
    spark: SparkSession, data_dir: str, k: int = preferences.LIST_LENGTH
) -> DataFrame:
    """Recommend from explicit preferences only: the most popular unseen movies that match a user's keywords."""
    job = Job(spark, data_dir)
    current_ratings = materialize(job.current_ratings())
    return preferences.recommend(
        _get_user_interests(job), job.corpus(), job.read("movies"), current_ratings, k
    )


def diversify_recommendations(
    spark: SparkSession, data_dir: str, k: int = lookups.N_SHOWN, penalty: float = 1.0
) -> DataFrame:
    """Select ``k`` diverse recommendations per user, trading off score against similarity between selected movies."""
    job = Job(spark, data_dir)
    candidates = filter_to_catalogue(job.stored_recommendations(), job.read("movies"))
    return hybrid.diversify(candidates, job.read("stored_similarities"), k, penalty)
