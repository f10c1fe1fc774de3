"""Data quality checks and monitoring reports for the source and serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise.operators import monitoring, quality, ratings
from reelwise.operators.frames import union_all
from reelwise.plans.context import Job
from reelwise.sources.schemas import SERVING_TABLE_BY_EXPORT


def ratings_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw ratings in a deterministic order."""
    return quality.preview(
        Job(spark, data_dir).read("ratings"),
        ["user_id", "movie_id", "rated_at", "rating"],
        n,
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that would break training or silently drop out of joins."""
    job = Job(spark, data_dir)
    return quality.source_report(job.read("ratings"), *job.catalogue())


def serving_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct movies or users in each serving table. A missing table counts as empty."""
    job = Job(spark, data_dir)
    return quality.table_counts(
        {
            name: job.read(name, missing_ok=True)
            for name in SERVING_TABLE_BY_EXPORT.values()
        }
    )


def serving_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in the serving tables that have a two-column composite key."""
    job = Job(spark, data_dir)
    return union_all(
        quality.key_violations(job.read(name), *layout.key).select(
            lit(name).alias("table_name"), "*"
        )
        for layout, name in SERVING_TABLE_BY_EXPORT.items()
        if len(layout.key) == 2
    )


def serving_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a release that the lookups return results for every user and movie."""
    job = Job(spark, data_dir)
    return quality.check_serving_readiness(
        *map(
            job.read,
            ("stored_recommendations", "stored_similarities", "ratings", "movies"),
        )
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the catalogue coverage and exposure concentration of the stored recommendations.

    ``gini`` is 0 if all movies are recommended equally often, and approaches 1 when a few fill every slot.
    """
    job = Job(spark, data_dir)
    return monitoring.exposure(job.stored_recommendations(), job.read("movies"))


def genre_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the genre overlap between each user's stored recommendations and liked movies."""
    job = Job(spark, data_dir)
    likes = ratings.likes(job.current_ratings())
    return monitoring.genre_specialisation(
        job.read("stored_recommendations"), likes, job.read("movies")
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who liked each genre in each year."""
    job = Job(spark, data_dir)
    return monitoring.genre_audiences(job.current_ratings(), job.read("movies"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the served scores to show how their scales differ."""
    job = Job(spark, data_dir)
    return monitoring.score_quantiles(
        job.stored_recommendations(), job.stored_neighbours()
    )
