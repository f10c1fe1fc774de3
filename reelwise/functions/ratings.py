"""Column expressions for rating validation, like detection, sort orders and the train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    conv,
    desc,
    desc_nulls_last,
    lit,
    md5,
    substring,
)

# Valid rating range, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 3.5

# Seed for all random operations, and the percentage of ratings used for training.
SEED = 42
TRAIN_PERCENT = 80


def in_rating_range() -> Column:
    """Check whether ``rating`` is within the valid range. Never null: a null or NaN rating gives false."""
    return col("rating").isNotNull() & col("rating").between(MIN_RATING, MAX_RATING)


def is_valid_rating() -> Column:
    """Check whether the row has non-null user and movie ids and an in-range rating. Never null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull() & in_rating_range()


def is_like(threshold: float = LIKE_THRESHOLD) -> Column:
    """Check whether ``rating`` meets the threshold for a like."""
    return col("rating") >= threshold


def latest_rating_order() -> list[Column]:
    """Return the sort order for deduplicating ratings per user and movie: latest (nulls last), then highest."""
    return [desc_nulls_last("rated_at"), desc("rating")]


def user_history_order() -> list[Column]:
    """Return the sort order for a user's history: highest rating, then latest, then lowest movie id."""
    return [desc("rating"), desc_nulls_last("rated_at"), asc("movie_id")]


def is_held_out(
    *id_cols: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Check whether the row identified by ``id_cols`` belongs to the test set.

    The split depends only on an MD5 hash of ``<seed>:<id>:...``, so it is unaffected by partitioning,
    cluster size or newly added rows, and can be reproduced in other tools.
    """
    digest = md5(
        concat_ws(":", lit(str(seed)), *(col(name).cast("string") for name in id_cols))
    )
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100 >= train_percent
