"""Jobs that clean, merge and split the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.ratings import LIKE_THRESHOLD, SEED, TRAIN_PERCENT
from reelwise.operators import ratings, upserts
from reelwise.plans.context import Job
from reelwise.session import run_concurrently


def current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest valid rating per user and movie, and quarantine the invalid rows.

    Null timestamps sort as oldest, and timestamp ties are broken by the highest rating.
    """
    job = Job(spark, data_dir, output_dir)
    raw_df = job.read("ratings")
    current_df, _ = run_concurrently(
        spark,
        lambda: job.table("ratings").replace(ratings.current(raw_df)),
        lambda: job.quarantine("ratings").replace(ratings.invalid(raw_df)),
    )
    return current_df


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating feed into the keyed ratings table, which is initialized from the raw ratings on the first run.

    A late or stale event never replaces a newer rating. Each row is marked inserted, updated or kept.
    """
    job = Job(spark, data_dir, output_dir)
    table = job.table("ratings")
    feed = job.read("rating_feed")
    history = table.read_or_create(job.current_ratings())
    job.quarantine("rating_feed").replace(ratings.invalid(feed))
    return table.replace(upserts.merge_ratings(history, feed))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Assign each current rating to train or test with a hash split that is deterministic across clusters."""
    return ratings.hash_split(
        Job(spark, data_dir).current_ratings(), train_percent, seed
    )


def temporal_split(
    spark: SparkSession, data_dir: str, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Hold out each user's latest ratings to prevent temporal leakage within a user's history.

    The holdout size is rounded down, so users with very few ratings appear only in the training set.
    """
    return ratings.temporal_split(Job(spark, data_dir).current_ratings(), train_percent)


def training_likes(
    spark: SparkSession, data_dir: str, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return the training ratings at or above ``threshold``, which seed all content-based recommendations."""
    return ratings.likes(Job(spark, data_dir).train(), threshold)
