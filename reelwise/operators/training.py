"""Training and hyperparameter tuning for the collaborative filtering model."""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product
from statistics import fmean

import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from reelwise.functions.numeric import dot, rmse
from reelwise.functions.ratings import SEED
from reelwise.operators import packed_fit, refit
from reelwise.operators.factor_model import (
    FACTORS_SCHEMA,
    SPREAD,
    AlsParams,
    FactorModel,
)
from reelwise.operators.frames import empty_dataframe, report_rows, union_all
from reelwise.operators.ranking import collect_in_rank_order, number_rows
from reelwise.scratch import (
    compact,
    materialize,
    materialize_with_metrics,
    materialize_shuffles,
)
from reelwise.session import concurrently, freeing_disk, run_concurrently

# Default grid of factor counts and regularization parameters, and the number of cross-validation folds.
FACTOR_COUNTS = (8, 12, 16)
REG_PARAMS = (0.05, 0.1, 0.15)
N_FOLDS = 3

# Maximum total ratings across concurrent fits, which bounds their caches and shuffle files.
RATINGS_AT_ONCE = 110_000_000
# Above this many ratings, checkpoint every other iteration to truncate lineage so old shuffle files can be cleaned up.
LARGE_FIT_RATINGS = 1_000_000
# Above this many ratings, packing them into arrays costs less than it saves across iterations.
PACKED_FIT_RATINGS = 2_000_000
_MAX_INDEX = 2**31 - 1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """Per-fold validation RMSE for one parameter set. The RMSE is None for a fold with nothing to score."""

    params: AlsParams
    fold_rmse: list[float | None]

    @property
    def cv_rmse(self) -> float | None:
        non_null_errors = [error for error in self.fold_rmse if error is not None]
        return fmean(non_null_errors) if non_null_errors else None


@dataclass(frozen=True)
class TuningConfig:
    """Grid search settings. Up to ``fits_at_once`` fits run concurrently; fewer for large datasets."""

    factor_counts: Sequence[int] = FACTOR_COUNTS
    reg_params: Sequence[float] = REG_PARAMS
    n_folds: int = N_FOLDS
    solver: str = AlsParams.solver
    n_blocks: int = AlsParams.n_blocks
    fits_at_once: int = 8

    def candidates(self) -> list[AlsParams]:
        """Return every combination of factor count and regularization parameter."""
        grid = product(self.factor_counts, self.reg_params)
        return [
            AlsParams(
                n_factors, float(reg_param), solver=self.solver, n_blocks=self.n_blocks
            )
            for n_factors, reg_param in grid
        ]


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest mean RMSE, breaking ties by fewer factors, then lower regularization."""

    def sort_key(trial: Trial) -> tuple:
        return (
            math.inf if trial.cv_rmse is None else trial.cv_rmse,
            trial.params.n_factors,
            trial.params.reg_param,
        )

    return min(trials, key=sort_key)


def fits_at_once(n_ratings: int, max_parallelism: int) -> int:
    """Return how many fits of ``n_ratings`` ratings each may run concurrently."""
    return max(1, min(max_parallelism, RATINGS_AT_ONCE // max(n_ratings, 1)))


def _should_use_packed_solver(n_ratings: int, params: AlsParams) -> bool:
    return params.solver != SPREAD and n_ratings > PACKED_FIT_RATINGS


class _IdIndex:
    """Maps the user and movie ids of materialized ratings to contiguous 1-based indexes, in id order."""

    def __init__(self, ratings: DataFrame):
        ids = ratings.unpivot([], ["user_id", "movie_id"], "side", "id")
        counts = ids.groupBy("side", "id").agg(count("*").alias("n_ratings"))
        indexed = number_rows(counts, ["side"], ["id"], "index")
        self._ids, metrics = materialize_with_metrics(
            indexed, last_index=F.max("index")
        )
        self.last = metrics["last_index"] or 0
        self.ratings = ratings.withColumn("draw", xxhash64("user_id", "movie_id"))
        for side in ("user_id", "movie_id"):
            index = self.side(side).select(col("id").alias(side), "index")
            self.ratings = (
                self.ratings.join(index, side)
                .withColumn(side, col("index"))
                .drop("index")
            )

    def side(self, side: str) -> DataFrame:
        """Return the user or movie index mapping, with id, n_ratings and index."""
        return self._ids.filter(col("side") == side)


def _fit_spark_ml(
    ratings: DataFrame,
    n_ratings: int,
    last_index: int,
    params: AlsParams,
    n_sweeps: int,
) -> FactorModel:
    if last_index > _MAX_INDEX:
        raise ValueError(
            f"Spark ML takes at most {_MAX_INDEX} users or movies; use the solver {SPREAD}"
        )
    als = ALS(
        rank=params.n_factors,
        regParam=params.reg_param,
        maxIter=n_sweeps,
        seed=params.seed,
        nonnegative=True,
        numUserBlocks=params.n_blocks,
        numItemBlocks=params.n_blocks,
        userCol="user_id",
        itemCol="movie_id",
    )
    if n_ratings > LARGE_FIT_RATINGS:
        als.setCheckpointInterval(2)
    with freeing_disk(ratings.sparkSession):
        # Spark ML would otherwise run the upstream shuffles twice: once to log the partition count and once to train.
        model = als.fit(
            materialize_shuffles(ratings.select("user_id", "movie_id", "rating"))
        )
    users, movies = (
        factors.select(col("id").cast("bigint"), col("features").alias("factors"))
        for factors in (model.userFactors, model.itemFactors)
    )
    return FactorModel(params, users, movies)


def _init_factors_by_index(
    indexes: DataFrame, last_index: int, params: AlsParams
) -> DataFrame:
    """Return Spark ML's initial factors for the user indexes in ``id``. Columns: id, factors.

    Initialization doesn't depend on the ratings, so one placeholder rating per user is enough.
    """
    placeholders = indexes.select(
        "id", pmod(F.hash("id"), lit(params.n_blocks)), lit(0.0)
    )
    return _fit_spark_ml(
        placeholders.toDF("user_id", "movie_id", "rating"),
        0,
        last_index,
        params,
        n_sweeps=0,
    ).users


def _init_user_factors(ratings: DataFrame, params: AlsParams) -> DataFrame:
    """Run ``_init_factors_by_index`` for all users in ``ratings`` and map the result to their original ids."""
    users = compact(ratings.select("user_id").distinct(), "users")
    spark = ratings.sparkSession
    n_users = users.count()
    indexed_users, initial_factors = run_concurrently(
        spark,
        lambda: number_rows(users, [], ["user_id"], "id"),
        lambda: _init_factors_by_index(spark.range(1, n_users + 1), n_users, params),
    )
    return indexed_users.join(initial_factors, "id").select(
        col("user_id").cast("bigint").alias("id"), "factors"
    )


class Trainer:
    """Fits models to one set of materialized ratings, which is counted and indexed only once across all fits.

    Spark ML's ALS is given contiguous 32-bit indexes, since the original ids may be wider. For a large fit it only
    generates the seeded initial factors, and ``packed_fit`` runs the equivalent iterations. The resulting factors
    match to within the precision of Spark ML's solver.
    """

    def __init__(self, ratings: DataFrame):
        self._spark = ratings.sparkSession
        self._ratings = ratings
        self.n_ratings = ratings.count()
        if self.n_ratings <= PACKED_FIT_RATINGS:
            self._index = _IdIndex(ratings)

    @cached_property
    def _index(self) -> _IdIndex:
        """Build the index lazily for large datasets, since the packed solver can use the original ids."""
        return _IdIndex(self._ratings)

    def _fit_indexed(
        self, ratings: DataFrame, n_ratings: int, params: AlsParams
    ) -> FactorModel:
        if n_ratings == 0:
            return FactorModel(
                params,
                empty_dataframe(self._spark, FACTORS_SCHEMA),
                empty_dataframe(self._spark, FACTORS_SCHEMA),
            )
        if params.solver == SPREAD:
            return deque(
                refit.iterate_als(materialize(ratings), params), maxlen=1
            ).pop()
        if _should_use_packed_solver(n_ratings, params):
            users = ratings.select(col("user_id").alias("id")).distinct()
            init_factors = partial(
                _init_factors_by_index, users, self._index.last, params
            )
            return packed_fit.fit(ratings, n_ratings, init_factors, params)
        return _fit_spark_ml(
            ratings, n_ratings, self._index.last, params, params.n_sweeps
        )

    def fit(self, params: AlsParams = AlsParams()) -> FactorModel:
        """Fit one model to all the ratings, with factors keyed by the original ids."""
        if _should_use_packed_solver(self.n_ratings, params):
            init_factors = partial(_init_user_factors, self._ratings, params)
            return packed_fit.fit(self._ratings, self.n_ratings, init_factors, params)
        model = self._fit_indexed(self._index.ratings, self.n_ratings, params)
        users, movies = (
            self._index.side(side).join(
                factors.select(col("id").alias("index"), "factors"), "index"
            )
            for side, factors in (("user_id", model.users), ("movie_id", model.movies))
        )
        return FactorModel(
            params, *(df.select("id", "n_ratings", "factors") for df in (users, movies))
        )

    def cross_validate(
        self, tuning: TuningConfig = TuningConfig(), seed: int = SEED
    ) -> list[Trial]:
        """Evaluate every candidate on the same random folds, skipping users and movies unseen in training."""
        candidates = tuning.candidates()
        n_folds = tuning.n_folds
        with_folds = self._index.ratings.withColumn(
            "fold", pmod(xxhash64("draw", lit(seed)), lit(n_folds))
        )
        ratings = compact(with_folds.drop("draw"), "folds")
        fold = col("fold")
        train_sizes = ratings.agg(
            *(count_if(fold != held_out) for held_out in range(n_folds))
        ).first()

        def evaluate_fold(run: tuple[AlsParams, int]) -> float | None:
            params, held_out = run
            model = self._fit_indexed(
                ratings.filter(fold != held_out), train_sizes[held_out], params
            )
            fold_rmse = (
                model.predict(ratings.filter(fold == held_out))
                .agg(rmse("prediction"))
                .first()[0]
            )
            log.info("%s, fold %d: RMSE %s", params, held_out, fold_rmse)
            return fold_rmse

        runs = list(
            product(
                sorted(candidates, key=lambda params: -params.n_factors), range(n_folds)
            )
        )
        parallelism = fits_at_once(max(train_sizes), tuning.fits_at_once)
        rmse_by_run = dict(
            zip(runs, concurrently(self._spark, evaluate_fold, runs, parallelism))
        )
        return [
            Trial(
                params, [rmse_by_run[params, held_out] for held_out in range(n_folds)]
            )
            for params in candidates
        ]


def compute_convergence_metrics(
    models: Sequence[FactorModel], split: DataFrame
) -> DataFrame:
    """Compute the objective and train/test RMSE for each ALS iteration.

    ``models`` is the output of ``refit.iterate_als`` on the training rows of the labelled ``split``. Training errors
    are stored with the user factors, so only the test ratings are joined to the models, in one pass.
    """
    params = models[0].params

    def collect_factor_history(side: str, join_key: str) -> DataFrame:
        history = union_all(
            getattr(model, side).withColumn("rank", lit(step))
            for step, model in enumerate(models)
        )
        return compact(
            history.groupBy(col("id").alias(join_key)).agg(
                collect_in_rank_order("factors").alias(side)
            ),
            "trails",
        )

    test_metrics = (
        split.filter(col("split") == "test")
        .join(collect_factor_history("movies", "movie_id"), "movie_id")
        .join(collect_factor_history("users", "user_id"), "user_id")
        .select(
            "rating", posexplode(arrays_zip("users", "movies")).alias("step", "pair")
        )
        .select("rating", (col("step") + 1).alias("sweep"), "pair.*")
        .groupBy("sweep")
        .agg(
            count("*").alias("n_scored"),
            rmse(dot("users", "movies", params.n_factors)).alias("test_rmse"),
        )
    )
    all_factors = union_all(
        factors.withColumn("sweep", lit(iteration))
        for iteration, model in enumerate(models, 1)
        for factors in (
            model.users,
            model.movies.withColumn("squared_error", lit(None).cast("double")),
        )
    )
    sse = F.sum("squared_error")
    n_train = F.sum(when(isnotnull("squared_error"), col("n_ratings")))
    l2_penalty = params.reg_param * F.sum(
        col("n_ratings") * dot("factors", "factors", params.n_factors)
    )
    train_metrics = all_factors.groupBy("sweep").agg(
        n_train.alias("n_train"),
        (sse + l2_penalty).alias("objective"),
        sqrt(sse / n_train).alias("train_rmse"),
    )
    iterations = report_rows(split.sparkSession, "sweep", range(1, len(models) + 1))
    return (
        iterations.join(train_metrics, "sweep", "left")
        .join(test_metrics, "sweep", "left")
        .select("sweep", "n_train", "n_scored", "objective", "train_rmse", "test_rmse")
        .fillna(0, ["n_train", "n_scored", "objective"])
    )


def tuning_report(
    spark: SparkSession, trials: Sequence[Trial], n_train: int
) -> DataFrame:
    """Return one row per trial. Columns: n_factors, reg_param, n_train, fold_rmse, cv_rmse, is_best."""
    best = best_trial(trials)
    columns = {
        "n_factors": pa.array([trial.params.n_factors for trial in trials], pa.int32()),
        "reg_param": [trial.params.reg_param for trial in trials],
        "n_train": [n_train] * len(trials),
        "fold_rmse": pa.array(
            [trial.fold_rmse for trial in trials], pa.list_(pa.float64())
        ),
        "cv_rmse": pa.array([trial.cv_rmse for trial in trials], pa.float64()),
        "is_best": [trial is best for trial in trials],
    }
    return spark.createDataFrame(pa.table(columns))
