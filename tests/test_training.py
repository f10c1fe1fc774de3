"""Tests for the least-squares solver, both ALS training paths, reproducibility and data leakage."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from reelwise.functions.numeric import rmse
from reelwise.functions.ratings import is_held_out, is_valid_rating
from reelwise.kernels import rating_blocks
from reelwise.kernels.least_squares import solve_non_negative
from reelwise.operators import packed_fit, ratings, refit, training
from reelwise.operators.factor_model import SPARK_ML, SPREAD, AlsParams
from reelwise.operators.training import Trainer, Trial, TuningConfig, best_trial
from reelwise.plans.collaborative import als_factors, cold_movie_predictions
from reelwise.scratch import materialize
from tests.support import assert_same_rows, make_df, to_sorted_rows


@given(st.integers(0, 2**32), st.integers(1, 12))
def test_solver_matches_exhaustive_active_set_search(seed, n_ratings):
    rows = np.random.default_rng(seed).normal(size=(n_ratings, 6))
    design = rows[:, :5]
    target = rows[:, 5]
    penalty = 0.01 * n_ratings

    def loss(factors):
        return np.sum((design @ factors - target) ** 2) + penalty * factors @ factors

    masked_designs = (design * mask for mask in product([0, 1], repeat=5))
    candidates = (
        np.linalg.solve(x.T @ x + penalty * np.eye(5), x.T @ target).clip(0)
        for x in masked_designs
    )
    (solution,) = solve_non_negative((rows.T @ rows)[None], np.array([penalty]))
    assert (solution >= 0).all() and loss(solution) == pytest.approx(
        min(map(loss, candidates))
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return a train/test split of synthetic ratings from two user groups with opposite preferences.

    Includes user IDs that exceed 32 bits and one movie rated by every user.
    """
    rng = np.random.default_rng(6)
    rows = [
        (user << 33, int(movie) - 5, 4.5 if user % 2 == movie % 2 else 1.5)
        for user in range(120)
        for movie in {0, *rng.choice(40, 15)}
    ]
    ratings_df = make_df(spark, rows, "user_id bigint, movie_id bigint, rating double")
    return ratings.get_train_test(materialize(ratings.hash_split(ratings_df)))


@pytest.mark.parametrize("solver", [SPARK_ML, SPREAD])
def test_solvers_learn_synthetic_preferences_regardless_of_parallelism(
    spark, planted, monkeypatch, solver
):
    train_df, test_df = planted
    monkeypatch.setattr(refit, "MIN_BLOCK_RATINGS", 100)
    factors = []
    for parallelism in (1, 3):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = Trainer(materialize(train_df.repartition(parallelism))).fit(
            AlsParams(4, 0.05, n_sweeps=5, solver=solver)
        )
        factors.append([row[-1] for row in to_sorted_rows(model.factor_table())])
    assert np.allclose(*factors, atol=1e-4)
    assert model.predict(test_df).agg(rmse("prediction")).first()[0] < 0.5


def test_splitting_hot_key_across_blocks_preserves_factors(planted):
    train_df, _ = planted
    users_df = train_df.select(col("user_id").alias("id")).distinct()
    users_df = users_df.withColumn(
        "factors", array(col("id") % 3, col("id") % 7, lit(1)).cast("array<float>")
    )
    single_block, multi_block = (
        to_sorted_rows(
            refit.SideFitter(train_df, "movie_id", "user_id", block_size).fit(
                users_df, 0.1
            )
        )
        for block_size in (10_000, 60)
    )
    assert [row[:2] for row in single_block] == [row[:2] for row in multi_block]
    assert np.allclose(
        [row[2] for row in single_block], [row[2] for row in multi_block], atol=1e-6
    )


def test_best_trial_prefers_smaller_model_on_tie():
    trials = [
        Trial(AlsParams(n, reg), [error])
        for n, reg, error in [(8, 0.05, None), (12, 0.05, 1), (8, 0.1, 1)]
    ]
    assert best_trial(trials).params == AlsParams(8, 0.1)


@pytest.mark.parametrize(
    "job, held_out_by",
    [(als_factors, ["user_id", "movie_id"]), (cold_movie_predictions, ["movie_id"])],
)
def test_held_out_ratings_do_not_leak_into_training(
    spark, background, awkward_dir, tmp_path, job, held_out_by
):
    perturbed_rating = when(
        is_valid_rating() & is_held_out(*held_out_by), 0.5
    ).otherwise(col("rating"))
    ratings_df = spark.read.parquet(f"{awkward_dir}/ratings.parquet").withColumn(
        "rating", perturbed_rating
    )
    ratings_df.write.parquet(str(tmp_path / "ratings.parquet"))
    for name in ("movies.parquet", "movie_tags.parquet"):
        (tmp_path / name).symlink_to(f"{awkward_dir}/{name}")
    before_df, after_df = background.map(
        lambda folder: job(spark, folder).drop("rating"), [awkward_dir, str(tmp_path)]
    )
    assert_same_rows(before_df, after_df, tolerance=1e-6)


def test_als_iteration_reports_training_error_matching_predictions(planted):
    train_df, _ = planted
    (model,) = refit.iterate_als(train_df, AlsParams(3, n_sweeps=1))
    expected_sse = (
        model.predict(train_df)
        .agg(F.sum(F.pow(col("prediction") - col("rating"), 2)))
        .first()[0]
    )
    assert model.users.agg(F.sum("squared_error")).first()[0] == pytest.approx(
        expected_sse, rel=1e-9
    )


def test_fit_reads_and_indexes_ratings_once(spark, planted, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    (train_df, _), rows_read = planted, spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    trainer = Trainer(train_df.mapInArrow(count_rows, train_df.schema))
    rows_read_before_fit = rows_read.value
    trainer.fit(AlsParams(2, n_sweeps=1))
    assert rows_read.value - rows_read_before_fit == trainer.n_ratings


def test_packed_fit_adds_partitions_and_matches_seeded_model(planted, monkeypatch):
    (train_df, _), params = planted, AlsParams(4, n_sweeps=3, n_blocks=2)
    expected = to_sorted_rows(Trainer(train_df).fit(params).factor_table())
    monkeypatch.setattr(training, "PACKED_FIT_RATINGS", 0)
    monkeypatch.setattr(packed_fit, "MAX_BLOCK_RATINGS", train_df.count() // 3 + 1)
    monkeypatch.setattr(rating_blocks, "IDS_AT_ONCE", 7)
    monkeypatch.setattr(rating_blocks, "RATINGS_AT_ONCE", 25)
    model = Trainer(train_df).fit(params)
    actual = to_sorted_rows(model.factor_table())
    assert [df.rdd.getNumPartitions() for df in (model.users, model.movies)] == [4, 3]
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert np.allclose(
        [row[-1] for row in actual], [row[-1] for row in expected], rtol=0, atol=1e-4
    )


def test_packed_fit_preserves_fold_rmse_with_missing_users_and_empty_blocks(
    spark, monkeypatch
):
    rows = [
        (user, movie, 1.0 + (user * movie) % 5)
        for user in range(-3, 20)
        for movie in range(1 + user % 3)
    ]
    ratings_df = materialize(
        make_df(spark, rows, "user_id bigint, movie_id bigint, rating double")
    )
    monkeypatch.setattr(
        TuningConfig, "candidates", lambda _: [AlsParams(3, n_sweeps=2)]
    )
    (expected,) = Trainer(ratings_df).cross_validate(TuningConfig(n_folds=2))
    monkeypatch.setattr(training, "PACKED_FIT_RATINGS", 0)
    (actual,) = Trainer(ratings_df).cross_validate(TuningConfig(n_folds=2))
    assert actual.fold_rmse == pytest.approx(expected.fold_rmse, abs=1e-4)
