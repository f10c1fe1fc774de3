"""Tests for model training jobs, using brute-force checks against the saved factors and held-out error."""

import inspect
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelwise.jobs import all_jobs
from reelwise.operators.factor_model import AlsParams, FactorModel
from reelwise.plans.context_sql import (
    CURRENT_RATINGS_CTE,
    FEED_CTE,
    SPLIT_CTE,
    VALID_RATING,
    rank,
)
from reelwise.plans.neighbours_sql import CONTENT_SIMILARITY_JOB
from reelwise.sources.releases import Releases
from reelwise.sources.schemas import RATINGS_EXPORT, RECOMMENDATIONS_EXPORT
from tests.support import assert_same_rows, to_sorted_rows, run_sql, get_reference_sql

JOBS = {name: job for name, job in all_jobs().items() if not get_reference_sql(job)}

SCORES_CTE = """
scores AS (
    SELECT u.id AS user_id, m.id AS movie_id, list_dot_product(u.factors::DOUBLE[], m.factors::DOUBLE[]) AS als_score
    FROM user_factors u, movie_factors m)"""
CANDIDATES_CTE = f"""{SCORES_CTE},
candidates AS (
    SELECT user_id, {rank("user_id", "als_score DESC, movie_id")}, movie_id, als_score
    FROM scores QUALIFY rank <= 50)"""


def blend_sql(source: str) -> str:
    return f"""{SPLIT_CTE}, {CANDIDATES_CTE},
content AS (
    SELECT user_id, similar_movie_id AS movie_id, max(similarity) AS content_score
    FROM train JOIN ({CONTENT_SIMILARITY_JOB}) USING (movie_id) WHERE rating >= 3.5 GROUP BY 1, 2),
merged AS (
    SELECT user_id, movie_id, coalesce(als_score, 0) AS a, coalesce(content_score, 0) AS c, 0.6 * a + 0.4 * c AS h
    FROM candidates FULL JOIN content USING (user_id, movie_id)),
blended AS (
    SELECT user_id, {rank("user_id", "h DESC, movie_id")}, movie_id, a, c, h FROM {source} QUALIFY rank <= 20)"""


@dataclass
class JobRun:
    """A completed job's result, with helpers to query its inputs and saved outputs."""

    spark: object
    data_dir: str
    output_dir: str
    result: pa.Table

    @property
    def rows(self) -> pd.DataFrame:
        return self.result.to_pandas()

    def saved(self, name: str, subdir: str = "") -> pa.Table:
        return pq.read_table(
            f"{Releases(self.spark, f'{self.output_dir}/{name}').current()}/{subdir}"
        )

    def sql(self, query: str, **tables: pa.Table) -> pa.Table:
        if "_factors" in query:
            tables = {
                f"{side}_factors": self.saved("model", f"{side}s")
                for side in ("user", "movie")
            } | tables
        return run_sql(self.data_dir, query, result=self.result, **tables)

    def one(self, query: str) -> tuple:
        return to_sorted_rows(self.sql(query))[0]


def start(spark, background, name, data_dir, output_dir):
    job = JOBS[name]
    path_args = [data_dir, str(output_dir)][
        : 1 + ("output_dir" in inspect.signature(job).parameters)
    ]
    return background.submit(
        lambda: JobRun(
            spark, data_dir, str(output_dir), job(spark, *path_args).toArrow()
        )
    )


@pytest.fixture(scope="module")
def started(request, spark, background, tmp_path_factory):
    """Submit the selected tests' jobs in the background and return futures keyed by job name and dataset."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (name, dataset): start(
            spark,
            background,
            name,
            request.getfixturevalue(dataset),
            tmp_path_factory.mktemp(name),
        )
        for name, dataset in dict.fromkeys(case["run"] for case in cases)
    }


@pytest.fixture
def run(request, started):
    return started[request.param].result()


def parametrize_jobs(*names, tables=("sample_dir",)):
    cases = [
        pytest.param((name, dataset), id=f"{name}-{dataset}")
        for name in names
        for dataset in tables
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


DATASET_FIXTURES = ("sample_dir", "awkward_dir")


@parametrize_jobs("collaborative_model_job")
def test_tuned_model_is_saved_and_beats_mean_baseline(spark, run):
    (report,) = run.rows.itertuples()
    best = run.saved("tuning_report").to_pandas().query("is_best").iloc[0]
    assert (report.n_factors, report.reg_param, report.cv_rmse) == (
        best.n_factors,
        best.reg_param,
        best.cv_rmse,
    )
    assert FactorModel.load(spark, f"{run.output_dir}/model").params == AlsParams(
        report.n_factors, report.reg_param
    )
    expected = run.one(f"""
        WITH {SPLIT_CTE}, {SCORES_CTE}
        SELECT (SELECT count(*) FROM train), (SELECT count(*) FROM test), count(*),
               sqrt(avg((als_score - rating) ** 2)), sqrt(avg(((SELECT avg(rating) FROM train) - rating) ** 2))
        FROM test JOIN scores USING (user_id, movie_id)""")
    assert report[4:] == pytest.approx(expected)
    assert report.test_rmse <= 0.9 * report.mean_rmse


@parametrize_jobs("als_tuning_report")
def test_tuning_covers_param_grid_and_flags_lowest_rmse(run):
    report = run.rows
    assert sorted(zip(report.n_factors, report.reg_param)) == [
        (n, r) for n in (8, 12, 16) for r in (0.05, 0.1, 0.15)
    ]
    assert all(len(set(errors)) == 3 for errors in report.fold_rmse)
    assert list(report.cv_rmse) == pytest.approx(
        [errors.mean() for errors in report.fold_rmse]
    )
    assert list(report.index[report.is_best]) == [report.cv_rmse.idxmin()]
    n_train, rating_stddev = run.one(
        f"WITH {SPLIT_CTE} SELECT count(*), stddev_pop(rating) FROM train"
    )
    assert set(report.n_train) == {n_train} and report.cv_rmse.min() < rating_stddev


@parametrize_jobs("als_factors", tables=DATASET_FIXTURES)
def test_factors_are_non_negative_and_cover_training_ids(run):
    counts_sql = f"""
        WITH {SPLIT_CTE} SELECT 'user', user_id, count(*) FROM train GROUP BY ALL
        UNION ALL SELECT 'movie', movie_id, count(*) FROM train GROUP BY ALL"""
    assert_same_rows(run.result.drop_columns("factors"), run.sql(counts_sql))
    factors = np.stack(run.rows.factors)
    assert (
        factors.shape[1] == 12 and np.isfinite(factors).all() and (factors >= 0).all()
    )


@parametrize_jobs("als_test_predictions")
def test_predictions_are_dot_products_and_beat_mean_baseline(run):
    assert_same_rows(
        run.result,
        run.sql(
            f"WITH {SPLIT_CTE}, {SCORES_CTE} FROM test JOIN scores USING (user_id, movie_id)"
        ),
    )
    assert np.sqrt(
        np.mean((run.rows.prediction - run.rows.rating) ** 2)
    ) <= 0.9 * run.rows.rating.std(ddof=0)


@parametrize_jobs("als_top_candidates")
def test_candidates_match_top_k_from_saved_factors(run):
    assert_same_rows(run.result, run.sql(f"WITH {CANDIDATES_CTE} FROM candidates"))


@parametrize_jobs("approx_als_candidates")
def test_approx_candidates_have_exact_scores_and_high_recall(run):
    n_rows, n_exact, max_error, recall = run.one(
        f"""
        WITH {CANDIDATES_CTE}, floors AS (SELECT user_id, min(als_score) AS floor FROM candidates GROUP BY 1)
        SELECT count(DISTINCT (user_id, movie_id)), (SELECT count(*) FROM candidates),
               max(abs(r.als_score - s.als_score)), avg((s.als_score >= floor)::INT)
        FROM result r JOIN scores s USING (user_id, movie_id) JOIN floors USING (user_id)"""
    )
    assert n_rows == n_exact == len(run.result) and max_error < 1e-9 and recall >= 0.9


@parametrize_jobs("als_similar_movies")
def test_similar_movies_match_nearest_neighbours_from_saved_factors(run):
    neighbours_sql = f"""
        WITH pairs AS (
            SELECT a.id, b.id AS other, round(list_cosine_similarity(a.factors::DOUBLE[], b.factors::DOUBLE[]), 6) AS s
            FROM movie_factors a JOIN movie_factors b ON a.id <> b.id)
        SELECT id, {rank("id", "s DESC, other")}, other, s FROM pairs QUALIFY rank <= 20"""
    assert_same_rows(run.result, run.sql(neighbours_sql))


@parametrize_jobs("als_fold_in_users", tables=DATASET_FIXTURES)
def test_fold_in_gives_new_users_optimal_factors_and_top_unrated_movies(run):
    new_user_factors = run.saved("newcomer_factors")
    new_user_ratings = run.sql(f"""
        WITH {FEED_CTE} SELECT user_id, rating, factors FROM feed JOIN movie_factors ON id = movie_id
        WHERE user_id NOT IN (SELECT id FROM user_factors)""").to_pandas()
    assert len(new_user_factors) == new_user_ratings.user_id.nunique() > 0
    for user in new_user_factors.to_pandas().itertuples():
        ratings = new_user_ratings[new_user_ratings.user_id == user.id]
        movie_factors = np.stack(ratings.factors).astype(float)
        gradient = (
            movie_factors.T
            @ (movie_factors @ user.factors - ratings.rating)
            / len(ratings)
            + 0.1 * user.factors
        )
        assert user.n_ratings == len(ratings) and (user.factors >= 0).all()
        assert (gradient > -1e-5).all() and np.abs(gradient * user.factors).max() < 1e-5
    recommendations_sql = f"""
        WITH {FEED_CTE}, {SCORES_CTE}
        SELECT user_id, {rank("user_id", "als_score DESC, movie_id")}, n_ratings, movie_id, als_score
        FROM scores ANTI JOIN feed USING (user_id, movie_id) JOIN user_factors ON id = user_id QUALIFY rank <= 20"""
    assert_same_rows(
        run.result, run.sql(recommendations_sql, user_factors=new_user_factors)
    )


@parametrize_jobs("als_feed_drift", tables=DATASET_FIXTURES)
def test_drift_matches_daily_rmse_of_saved_model(run):
    daily_rmse_sql = f"""
        WITH {SPLIT_CTE}, {SCORES_CTE}
        SELECT make_timestamp(epoch_us(received_at))::DATE, count(*), count(als_score),
               sqrt(avg((als_score - rating) ** 2)), sqrt(avg((mean - rating) ** 2) FILTER (als_score IS NOT NULL))
        FROM (SELECT DISTINCT *, (SELECT avg(rating) FROM train) AS mean FROM rating_feed WHERE {VALID_RATING})
        LEFT JOIN scores USING (user_id, movie_id) GROUP BY 1"""
    assert_same_rows(run.result, run.sql(daily_rmse_sql))


@parametrize_jobs("als_convergence")
def test_objective_decreases_each_iteration_and_matches_saved_model(run):
    history = run.rows.sort_values("sweep")
    assert (
        list(history.sweep) == list(range(1, 11))
        and (np.diff(history.objective) < 0).all()
    )
    assert (history.objective >= history.n_train * history.train_rmse**2).all()
    objective, rating_stddev = run.one(f"""
        WITH {SPLIT_CTE}, {SCORES_CTE}, both_sides AS (FROM user_factors UNION ALL FROM movie_factors)
        SELECT sum((als_score - rating) ** 2)
                   + (SELECT 0.1 * sum(n_ratings * list_dot_product(factors, factors)) FROM both_sides),
               (SELECT stddev_pop(rating) FROM test)
        FROM train JOIN scores USING (user_id, movie_id)""")
    assert (
        history.objective.iloc[-1] == pytest.approx(objective)
        and history.test_rmse.iloc[-1] <= 0.9 * rating_stddev
    )


@parametrize_jobs("cold_movie_predictions")
def test_cold_start_predictions_beat_user_mean_baseline(run):
    n_expected, n_predicted, mse, baseline_mse = run.one(
        f"""
        WITH {CURRENT_RATINGS_CTE},
        marked AS (
            SELECT *, ('0x' || md5('42:' || movie_id)[1:8])::BIGINT % 100 > 79 AS is_cold
            FROM rated SEMI JOIN movies USING (movie_id)),
        means AS (SELECT user_id, avg(rating) AS mean FROM marked WHERE NOT is_cold GROUP BY 1)
        SELECT count(*), count(prediction), avg((prediction - rating) ** 2), avg((mean - rating) ** 2)
        FROM marked JOIN means USING (user_id) LEFT JOIN result USING (user_id, movie_id, rating) WHERE is_cold"""
    )
    assert (
        n_expected == n_predicted == len(run.result)
        and run.rows.prediction.between(0.5, 5).all()
    )
    assert (
        run.result.column_names == ["user_id", "movie_id", "rating", "prediction"]
        and mse < baseline_mse
    )


@parametrize_jobs("stream_model_updates")
def test_streaming_model_adds_new_users_and_fits_feed(run):
    assert (
        set(run.rows.fitted_version) == {0, 1, 2, 3}
        and (np.stack(run.rows.factors) >= 0).all()
    )
    assert not run.rows.duplicated(["side", "id"]).any()
    coverage, rmse, rating_stddev = run.one(
        f"""
        WITH {FEED_CTE}, guesses AS (
            SELECT rating, list_dot_product(u.factors, m.factors) AS guess FROM feed
            LEFT JOIN result u ON u.side = 'user' AND u.id = user_id
            LEFT JOIN result m ON m.side = 'movie' AND m.id = movie_id)
        SELECT count(guess) / count(*), sqrt(avg((guess - rating) ** 2)), stddev_pop(rating) FROM guesses"""
    )
    assert coverage == 1 and rmse < 0.8 * rating_stddev


@parametrize_jobs("saved_model_scoring_job", tables=["awkward_dir"])
def test_saved_model_rescores_recommendations_without_training_data(
    spark, run, tmp_path
):
    rescored_sql = f"""
        WITH {SCORES_CTE}, merged AS (
            SELECT user_id, movie_id, s.als_score IS NOT NULL AS scored, coalesce(s.als_score, 0) AS a,
                   content_score AS c, 0.6 * a + 0.4 * c AS h
            FROM (SELECT DISTINCT * FROM stored_recommendations) LEFT JOIN scores s USING (user_id, movie_id))
        SELECT user_id, movie_id, {rank("user_id", "h DESC, movie_id")}, scored, a, c, h FROM merged"""
    assert_same_rows(run.result, run.sql(rescored_sql))
    (tmp_path / "stored_recommendations.parquet").symlink_to(
        f"{run.data_dir}/stored_recommendations.parquet"
    )
    job_kwargs = {"model_path": f"{run.output_dir}/model"}
    assert_same_rows(
        JOBS["saved_model_scoring_job"](spark, str(tmp_path), **job_kwargs), run.result
    )
    assert_same_rows(
        JOBS["als_top_candidates"](spark, str(tmp_path), **job_kwargs),
        run.sql(f"WITH {CANDIDATES_CTE} FROM candidates"),
    )


@parametrize_jobs("diversify_recommendations", tables=["awkward_dir"])
def test_diversification_matches_per_user_greedy_selection(run):
    symmetric_pairs_sql = """
        FROM stored_similarities UNION ALL SELECT similar_movie_id, movie_id, similarity FROM stored_similarities"""
    similarities = {
        (a, b): similarity
        for a, b, similarity in to_sorted_rows(run.sql(symmetric_pairs_sql))
    }
    recommendations = run.sql(
        "SELECT DISTINCT * FROM stored_recommendations SEMI JOIN movies USING (movie_id)"
    ).to_pandas()
    expected = []
    for user_id, candidates in recommendations.groupby("user_id"):
        scores = dict(zip(candidates.movie_id, candidates.hybrid_score))
        penalties = dict.fromkeys(scores, 0.0)
        for position in range(1, min(10, len(scores)) + 1):
            best = min(
                penalties,
                key=lambda movie: (-round(scores[movie] - penalties[movie], 9), movie),
            )
            expected.append(
                (
                    user_id,
                    position,
                    best,
                    scores[best],
                    penalties[best],
                    scores[best] - penalties[best],
                )
            )
            penalties = {
                movie: max(penalty, similarities.get((best, movie), 0.0))
                for movie, penalty in penalties.items()
                if movie != best
            }
    assert any(row[4] for row in expected)
    assert_same_rows(run.result, expected)


@parametrize_jobs(*JOBS, tables=["empty_dir"])
def test_jobs_handle_empty_tables(run):
    report_row_counts = {"sweep": 10, "is_best": 9, "metric": 4, "n_test": 1}
    assert len(run.result) == sum(
        n_rows
        for column, n_rows in report_row_counts.items()
        if column in run.result.column_names
    )
