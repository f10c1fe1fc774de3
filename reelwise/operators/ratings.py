"""Validation, deduplication and train/test splitting of ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col, count, when

from reelwise.functions.ratings import (
    LIKE_THRESHOLD,
    SEED,
    TRAIN_PERCENT,
    is_held_out,
    is_like,
    is_valid_rating,
    latest_rating_order,
)
from reelwise.operators.ranking import first_per_key, number_rows

KEY = ["user_id", "movie_id"]
COLUMNS = [*KEY, "rating", "rated_at"]


def current(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie. Invalid rows are dropped before deduplication."""
    return first_per_key(
        ratings.filter(is_valid_rating()).select(COLUMNS), KEY, latest_rating_order()
    )


def invalid(ratings: DataFrame) -> DataFrame:
    """Return the rows that ``current`` rejects as invalid, with the reason in ``problem``."""
    has_null_id = col("user_id").isNull() | col("movie_id").isNull()
    return ratings.filter(~is_valid_rating()).withColumn(
        "problem", when(has_null_id, "null_id").otherwise("bad_rating")
    )


def likes(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Return ratings at or above ``threshold``: user_id, movie_id, rating."""
    return ratings.filter(is_like(threshold)).select(*KEY, "rating")


def like_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``n_likes`` for every movie in the catalogue, with 0 for movies that have no likes."""
    counts = likes(ratings).groupBy("movie_id").agg(count("*").alias("n_likes"))
    return (
        movies.select("movie_id")
        .join(counts, "movie_id", "left")
        .fillna({"n_likes": 0})
    )


def _label_split(
    ratings: DataFrame, columns: Sequence[str], is_test: Column
) -> DataFrame:
    return ratings.select(
        *columns, when(is_test, "test").otherwise("train").alias("split")
    )


def hash_split(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Label each rating ``train`` or ``test`` by a hash of its user and movie."""
    return _label_split(
        ratings,
        [*KEY, "rating"],
        is_held_out(*KEY, train_percent=train_percent, seed=seed),
    )


def temporal_split(ratings: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Number each user's ratings by time (``seq_no``) and label the most recent fraction ``test``, rounding down."""
    numbered = number_rows(
        ratings,
        ["user_id"],
        [asc_nulls_first("rated_at"), "movie_id"],
        "seq_no",
        total="n",
    )
    is_test = (col("n") - col("seq_no") + 1) * 100 <= col("n") * (100 - train_percent)
    return _label_split(numbered, [*KEY, "seq_no", "rating"], is_test)


def get_train_test(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate labelled ratings into training and test sets by their ``split`` column."""
    is_test = col("split") == "test"
    return labelled.filter(~is_test).drop("split"), labelled.filter(is_test).drop(
        "split"
    )
