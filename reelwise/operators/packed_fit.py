"""Block-partitioned alternating least squares (ALS) for large rating datasets.

Ratings are shuffled once into user blocks and once into movie blocks, then cached as arrays. Each iteration
shuffles only factors, as one array per pair of blocks, and each task solves thousands of ids at a time.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from functools import partial

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.kernels import rating_blocks
from reelwise.operators.factor_model import (
    FACTORS_SCHEMA,
    SPREAD,
    AlsParams,
    FactorModel,
)
from reelwise.scratch import get_checkpoint_dir
from reelwise.session import concurrently, freeing_disk, run_concurrently

# Soft limit on the number of ratings per block.
MAX_BLOCK_RATINGS = 10_000_000

log = logging.getLogger(__name__)


def _blocks(
    ratings: DataFrame, n_user_blocks: int, n_movie_blocks: int
) -> tuple[RDD, RDD]:
    """Build and cache the user and movie blocks in a single pass over the ratings."""
    id_columns = (col(name).cast("bigint") for name in ("user_id", "movie_id"))
    pack = partial(
        rating_blocks.pack_tiles,
        n_user_blocks=n_user_blocks,
        n_movie_blocks=n_movie_blocks,
    )
    tiles = (
        ratings.select(*id_columns, col("rating").cast("float"))
        .mapInArrow(pack, rating_blocks.TILE_SCHEMA)
        .rdd
    )
    tiles.persist(StorageLevel.DISK_ONLY).count()

    def build_blocks(entity: str, other_entity: str, n_blocks: int) -> RDD:
        fields = (
            f"{other_entity}_block",
            f"{entity}_ids",
            f"{other_entity}_ids",
            "ratings",
        )
        keyed = tiles.map(
            lambda tile: (tile[f"{entity}_block"], tuple(tile[name] for name in fields))
        )
        return (
            keyed.groupByKey(n_blocks)
            .mapValues(rating_blocks.build_block)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def get_max_ratings_per_id(blocks: RDD) -> int:
        return blocks.values().map(lambda block: int(block[0].sizes[-1])).max()

    user_blocks = build_blocks("user", "movie", n_user_blocks)
    movie_blocks = build_blocks("movie", "user", n_movie_blocks)
    if (
        max_ratings := max(
            concurrently(
                ratings.sparkSession,
                get_max_ratings_per_id,
                (movie_blocks, user_blocks),
            )
        )
    ) > MAX_BLOCK_RATINGS:
        log.warning(
            "One task holds the %d ratings of one id; the solver %s would split them",
            max_ratings,
            SPREAD,
        )
    tiles.unpersist()
    return user_blocks, movie_blocks


def _partition_initial_factors(start: DataFrame, n_blocks: int) -> RDD:
    """Pack the initial user factors and eagerly partition them by block."""
    packed = start.mapInArrow(
        partial(rating_blocks.pack_start, n_blocks=n_blocks), rating_blocks.START_SCHEMA
    )
    partitioned = packed.rdd.map(
        lambda row: (row.block, (row.ids, row.factors))
    ).partitionBy(n_blocks)
    partitioned.count()
    return partitioned


def _map_blocks_with_factors(blocks: RDD, shuffled_factors: RDD, step: Callable) -> RDD:
    """Apply ``step`` to each block and its incoming factors, without shuffling the blocks."""
    return blocks.cogroup(shuffled_factors, blocks.getNumPartitions()).mapValues(
        lambda groups: step(*groups[0], groups[1])
    )


def _shuffle_factors(fitted: RDD, target_blocks: RDD) -> RDD:
    return fitted.flatMap(rating_blocks.send_factors).partitionBy(
        target_blocks.getNumPartitions()
    )


def _checkpoint_factors(fitted: RDD, shuffled_factors: RDD) -> RDD:
    """Eagerly checkpoint ``fitted``, then clean up the shuffle files of ``shuffled_factors`` that it no longer needs."""
    fitted.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    fitted.count()
    shuffled_factors.cleanShuffleDependencies()
    return fitted.unpersist()


def _factors_to_dataframe(spark: SparkSession, fitted: RDD) -> DataFrame:
    packed = spark.createDataFrame(
        fitted.values().flatMap(rating_blocks.pack_factors), rating_blocks.PACKED_SCHEMA
    )
    return packed.mapInArrow(rating_blocks.unpack_factors, FACTORS_SCHEMA)


def fit(
    ratings: DataFrame,
    n_ratings: int,
    init_factors: Callable[[], DataFrame],
    params: AlsParams,
) -> FactorModel:
    """Fit an ALS model. ``init_factors`` must return the initial (id, factors) for exactly the users in ``ratings``.

    The block count grows with the number of ratings. This affects partitioning and floating-point rounding, but not
    the initial factors.
    """
    spark = ratings.sparkSession
    min_blocks = math.ceil(n_ratings / MAX_BLOCK_RATINGS)
    # Users far outnumber movies, so user blocks have more equations to solve and fewer factors to receive.
    n_user_blocks = max(2 * params.n_blocks, min_blocks)
    n_movie_blocks = max(params.n_blocks, min_blocks)
    refit = partial(rating_blocks.refit_block, reg_param=params.reg_param)
    get_checkpoint_dir(spark)
    with freeing_disk(spark):
        initial_factors, (user_blocks, movie_blocks) = run_concurrently(
            spark,
            lambda: _partition_initial_factors(init_factors(), n_user_blocks),
            lambda: _blocks(ratings, n_user_blocks, n_movie_blocks),
        )
    user_factors = _map_blocks_with_factors(
        user_blocks, initial_factors, rating_blocks.start_block
    )
    for _ in range(params.n_sweeps):
        shuffled_user_factors = _shuffle_factors(user_factors, movie_blocks)
        movie_factors = _checkpoint_factors(
            _map_blocks_with_factors(movie_blocks, shuffled_user_factors, refit),
            shuffled_user_factors,
        )
        shuffled_movie_factors = _shuffle_factors(movie_factors, user_blocks)
        user_factors = _map_blocks_with_factors(
            user_blocks, shuffled_movie_factors, refit
        )
    user_factors = _checkpoint_factors(user_factors, shuffled_movie_factors)
    user_blocks.unpersist()
    movie_blocks.unpersist()
    return FactorModel(
        params,
        _factors_to_dataframe(spark, user_factors),
        _factors_to_dataframe(spark, movie_factors),
    )
