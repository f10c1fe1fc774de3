"""Streaming jobs that consume the live rating feed. Late events are never dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, struct

from reelwise.functions.ratings import is_valid_rating, latest_rating_order
from reelwise.operators import activity, hybrid, ratings
from reelwise.operators.ranking import first_per_key, collect_in_rank_order
from reelwise.scratch import materialize
from reelwise.sources import schemas
from reelwise.streaming.context import StreamJob
from reelwise.streaming.sinks import UpsertTable


def stream_rating_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed events into a ratings table, handling duplicate, late and stale events."""
    job = StreamJob("rating_upserts", spark, data_dir, output_dir)
    precedence = [*latest_rating_order(), "event_id"]
    table = job.upsert_table(
        "ratings",
        f"{schemas.TABLES['ratings']}, event_id bigint",
        ratings.KEY,
        precedence,
    )
    quarantine = job.append_table(
        "quarantine", f"{schemas.TABLES['rating_feed']}, problem string"
    )

    def process_batch(events: DataFrame, version: int) -> None:
        quarantine.append(ratings.invalid(events), version)
        valid_events = events.filter(is_valid_rating()).select(
            *ratings.COLUMNS, "event_id"
        )
        table.upsert(first_per_key(valid_events, ratings.KEY, precedence), version)

    job.run(job.stream("rating_feed"), process_batch)
    return table.read()


def _maintain_user_table(
    job: StreamJob, table: UpsertTable, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Track the feed's latest ratings and update ``table`` by applying ``transform`` to those of each batch's users."""
    ratings_table = job.upsert_table(
        "ratings", schemas.TABLES["ratings"], ratings.KEY, latest_rating_order()
    )

    def process_batch(events: DataFrame, version: int) -> None:
        ratings_table.upsert(events, version)
        table.upsert(transform(ratings_table.look_up(events, version)), version)

    job.run(
        job.stream("rating_feed").filter(is_valid_rating()).select(ratings.COLUMNS),
        process_batch,
    )
    return table.read()


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-user profile statistics. A user's new rating of a movie replaces their previous one."""
    job = StreamJob("user_profiles", spark, data_dir, output_dir)
    schema = "user_id bigint, n_ratings bigint, avg_rating double, n_likes bigint, top_movie_id bigint"
    return _maintain_user_table(
        job, job.upsert_table("profiles", schema, ["user_id"]), activity.user_profiles
    )


def stream_like_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = hybrid.LIST_LENGTH,
) -> DataFrame:
    """Generate content-based recommendations from live likes, to cover new users before the next training run.

    Each user's list is stored as one row, so a single upsert can shorten or empty it when a like is retracted.
    """
    job = StreamJob("like_recommendations", spark, data_dir, output_dir)
    schema = (
        "user_id bigint, list array<struct<movie_id: bigint, content_score: double>>"
    )
    table = job.upsert_table("lists", schema, ["user_id"])
    neighbours = job.read("stored_similarities")

    def build_lists(user_ratings: DataFrame) -> DataFrame:
        user_ratings = materialize(user_ratings)
        ranked = hybrid.recommend_by_content(user_ratings, neighbours, k)
        lists = ranked.groupBy("user_id").agg(
            collect_in_rank_order(struct("movie_id", "content_score")).alias("list")
        )
        return user_ratings.select("user_id").distinct().join(lists, "user_id", "left")

    exploded = _maintain_user_table(job, table, build_lists).select(
        "user_id", posexplode("list").alias("place", "entry")
    )
    return exploded.select("user_id", (col("place") + 1).alias("rank"), "entry.*")


def stream_daily_movie_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count ratings and likes per movie and event-time day, updating past days as late events arrive.

    Events can arrive years late, so there is no watermark and seen IDs stay in the state store indefinitely.
    """
    job = StreamJob("daily_movie_activity", spark, data_dir, output_dir)
    daily_activity = activity.daily_movie_activity(job.stream("rating_feed"))
    table = job.upsert_table(
        "days", daily_activity.schema.toDDL(), ["rated_day", "movie_id"]
    )
    job.run(daily_activity, table.upsert, mode="update")
    return table.read()
