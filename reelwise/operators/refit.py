"""Refitting one side of a factor model while the other is held fixed.

Spark ML can only train from scratch. This ALS half-step is the building block for folding in new users,
applying streaming updates and tracking convergence.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from reelwise.kernels.least_squares import fit_block, fit_partial_equations
from reelwise.operators.factor_model import FACTORS_SCHEMA, AlsParams, FactorModel
from reelwise.scratch import materialize, materialize_with_count
from reelwise.session import compute_task_count

MIN_BLOCK_RATINGS = 20_000
MAX_BLOCK_RATINGS = 500_000


class SideFitter:
    """Fits the factors for ``id_column`` in materialized ``ratings``, given fixed factors for ``other_id_column``.

    The ratings are partitioned into blocks once, and each fit sends a block only the factors it needs. A hot key
    (an id with more ratings than an average block, such as a very popular movie) is split across all blocks and
    solved from the sum of their partial normal equations. There are fewer hot keys than blocks.
    """

    def __init__(
        self,
        ratings: DataFrame,
        id_column: str,
        other_id_column: str,
        max_block_ratings: int = MAX_BLOCK_RATINGS,
    ):
        df = ratings.select(
            col(id_column).alias("id"), col(other_id_column).alias("other_id"), "rating"
        )
        n_ratings = df.count()
        self._n_blocks = compute_task_count(
            df.sparkSession, n_ratings, MIN_BLOCK_RATINGS, max_block_ratings
        )
        flagged = df.withColumn("spread_id", lit(None).cast("bigint"))
        self._n_spread = 0
        if self._n_blocks > 1:
            hot_keys = (
                df.groupBy("id")
                .count()
                .filter(col("count") > n_ratings / self._n_blocks)
            )
            hot_keys, self._n_spread = materialize_with_count(
                hot_keys.select("id", col("id").alias("spread_id"))
            )
            flagged = (
                df.join(broadcast(hot_keys), "id", "left")
                if self._n_spread
                else flagged
            )
        partition_key = when(isnotnull("spread_id"), col("other_id")).otherwise(
            col("id")
        )
        grouped = self._by_block(
            flagged.withColumn(
                "block", pmod(F.hash(partition_key), lit(self._n_blocks))
            )
        )
        sorted_ratings = sort_array(collect_list(struct(*df.columns)))
        self._blocks = materialize(
            grouped.agg(
                sorted_ratings.alias("ratings"),
                collect_set("spread_id").alias("spread"),
            )
        )
        required_ids = self._blocks.select("block", array_distinct("ratings.other_id"))
        self._needs = materialize(required_ids.toDF("block", "ids"))

    def _by_block(self, df: DataFrame):
        return df.repartitionById(self._n_blocks, "block").groupBy("block")

    def fit(self, fixed_factors: DataFrame, reg_param: float) -> DataFrame:
        """Fit and materialize non-negative factors. Ratings whose other id is not in ``fixed_factors`` are ignored."""
        return self.fit_with_errors(fixed_factors, reg_param).drop("squared_error")

    def fit_with_errors(self, fixed_factors: DataFrame, reg_param: float) -> DataFrame:
        """Fit factors as in ``fit`` and include each id's ``squared_error``, summed over its ratings."""
        required_factors = self._needs.select("block", explode("ids").alias("id")).join(
            fixed_factors.select("id", "factors"), "id"
        )
        fitted = materialize(
            self._by_block(self._blocks)
            .cogroup(self._by_block(required_factors))
            .applyInArrow(
                lambda block, factors: fit_block(block, factors, reg_param),
                f"{FACTORS_SCHEMA}, squared_error double, equations array<double>",
            )
        )
        solved = fitted.filter(col("equations").isNull()).drop("equations")
        if not self._n_spread:
            return solved
        partial_equations = fitted.filter(col("equations").isNotNull()).groupBy("id")
        hot_key_factors = partial_equations.applyInArrow(
            lambda group: fit_partial_equations(group, reg_param), solved.schema
        )
        return solved.unionByName(materialize(hot_key_factors))


def fit_users(ratings: DataFrame, movies: DataFrame, reg_param: float) -> DataFrame:
    """Fit user factors from fixed movie factors. Ratings of movies without factors are ignored."""
    return SideFitter(ratings, "user_id", "movie_id").fit(movies, reg_param)


def init_factors(ratings: DataFrame, key: str, params: AlsParams) -> DataFrame:
    """Initialize a random vector of roughly unit norm per ``key``, determined only by the seed and the id."""
    scale = (3 / params.n_factors) ** 0.5 / 2**32
    random_values = (
        F.hash("id", lit(params.seed), lit(dim)).cast("double") + 2**31
        for dim in range(params.n_factors)
    )
    ids = ratings.select(col(key).alias("id")).distinct()
    return ids.withColumn("factors", array(*(value * scale for value in random_values)))


def iterate_als(
    ratings: DataFrame, params: AlsParams, max_block_ratings: int = MAX_BLOCK_RATINGS
) -> Iterator[FactorModel]:
    """Yield the model after each alternating least squares iteration, which refits all movies and then all users.

    The user factors also include each user's ``squared_error`` on the ratings.
    """
    movie_fitter = SideFitter(ratings, "movie_id", "user_id", max_block_ratings)
    user_fitter = SideFitter(ratings, "user_id", "movie_id", max_block_ratings)
    user_factors = init_factors(ratings, "user_id", params)
    for _ in range(params.n_sweeps):
        movie_factors = movie_fitter.fit(user_factors, params.reg_param)
        user_factors = user_fitter.fit_with_errors(movie_factors, params.reg_param)
        yield FactorModel(params, user_factors, movie_factors)
