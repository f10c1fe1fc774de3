"""Upserts of incoming records into keyed tables. Nothing is deleted, and ``outcome`` holds each row's change type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct, when

from reelwise.functions.ratings import is_valid_rating
from reelwise.operators.ranking import first_per_key
from reelwise.operators.ratings import KEY


def _classify_change() -> Column:
    """Label rows inserted, updated or kept by comparing the ``before`` and ``after`` structs. Null fields compare equal."""
    before, after = col("before"), col("after")
    return (
        when(before.isNull(), "inserted")
        .when(after != before, "updated")
        .otherwise("kept")
        .alias("outcome")
    )


def merge_ratings(history: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert raw rating events into the keyed history. A late or stale event never replaces a newer rating."""
    version = struct("rated_at", "rating")
    all_versions = history.select(
        *KEY, version.alias("after"), version.alias("before")
    ).unionByName(
        events.filter(is_valid_rating()).select(*KEY, version.alias("after")),
        allowMissingColumns=True,
    )
    merged = all_versions.groupBy(KEY).agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    return merged.select(*KEY, "after.rating", "after.rated_at", _classify_change())


def get_latest_records(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate records by key, keeping the one with the highest ``line_id``."""
    return first_per_key(records, key_cols, [desc("line_id")])


def merge_movies(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert movie records into the catalogue. An update overwrites both title and genres."""
    version = struct("title", "genres")
    changes = get_latest_records(updates, ["movie_id"]).select(
        "movie_id", version.alias("after")
    )
    merged = catalogue.select("movie_id", version.alias("before")).join(
        changes, "movie_id", "full"
    )
    return merged.withColumn("after", coalesce("after", "before")).select(
        "movie_id", "after.*", _classify_change()
    )
