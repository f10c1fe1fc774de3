"""Tests for the optimisations that bound disk and memory usage, checked against brute force on small inputs."""

import random
import re
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_contains

from reelwise import session
from reelwise.functions import text
from reelwise.kernels import dense
from reelwise.kernels.batches import to_lists
from reelwise.operators import hybrid, sparse_search, training
from reelwise.operators.factor_model import AlsParams
from reelwise.operators.matching import Corpus
from reelwise.plans import collaborative
from reelwise.scratch import materialize
from tests.support import assert_same_rows, make_df, to_sorted_rows


def run_block_search(block, queries):
    return to_sorted_rows(pa.Table.from_batches(list(block.search(queries))))


def make_sparse_batch(binary_weights, n_rows=5000):
    """Generate sparse vectors with a few common terms and many rare ones, including some duplicate vectors."""
    rng = np.random.default_rng(1)
    terms = [np.unique(rng.zipf(1.3, rng.integers(1, 12)) % 200) for _ in range(n_rows)]
    raw_weights = [
        np.log(row_terms + 2.0) * rng.integers(1, 3, len(row_terms))
        for row_terms in terms
    ]
    weights = [
        np.ones(len(vector)) if binary_weights else vector / np.linalg.norm(vector)
        for vector in raw_weights
    ]
    ids = np.arange(n_rows) - 5
    return pa.record_batch(
        {
            "id": ids,
            "size": list(map(len, terms)),
            "terms": terms,
            "weights": weights,
            "members": list(ids[:, None]),
        }
    )


def test_detects_empty_terms_without_splitting(spark):
    # Synthetic data: every short combination of a letter and several whitespace characters.
    tags = [
        ("".join(chars),)
        for size in range(5)
        for chars in product("A \n\v\u00a0\u2028", repeat=size)
    ]
    flags = make_df(spark, tags, "tag string").select(
        text.has_empty_term("tag"), array_contains(text.terms("tag"), "")
    )
    assert set(to_sorted_rows(flags)) == {(False, False), (True, True)}


def test_explode_does_not_copy_full_vector_to_each_entry(spark):
    vector = materialize(
        sparse_search.pack_vectors(
            spark.range(9).selectExpr("1L AS id", "id AS term", "1D AS weight")
        )
    )
    entries = vector.select(
        "id", sparse_search._explode_entries(length=sparse_search._l2_norm())
    )
    assert re.search(
        r"Generate .*, \[id#\d+L\], false",
        entries._jdf.queryExecution().executedPlan().toString(),
    )
    assert_same_rows(entries, [(1, term, 1.0, 3.0) for term in range(9)])


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_clustered_search_matches_brute_force(monkeypatch, k):
    monkeypatch.setattr(dense, "CLUSTER_ROWS", 16)
    vectors = np.random.default_rng(2).normal(size=(700, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::9], vectors[[1, 32]] = vectors[0], 0
    batch = pa.record_batch({"id": np.arange(700), "vector": to_lists(vectors)})
    assert run_block_search(
        dense.ClusteredBlock(batch, k, 6), batch
    ) == run_block_search(dense.DenseBlock(batch, k, 6), batch)


def test_dense_block_excludes_scores_below_threshold():
    targets = pa.record_batch({"id": [1, 2, 3], "vector": [[1.0], [2.0], [3.0]]})
    queries = pa.record_batch(
        {"id": [7, 8, 9], "vector": [[1.0]] * 3, "floor": [2.0, 4.0, -np.inf]}
    )
    assert [
        row[1] for row in run_block_search(dense.DenseBlock(targets, 3), queries)
    ] == [[3, 2], [], [3, 2, 1]]


def test_refresh_scales_partitions_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(hybrid, "MAX_TASK_CANDIDATES", 1)
    monkeypatch.setattr(hybrid, "ROW_NEIGHBOURS", 2)
    score_schema = "als_score double, content_score double, hybrid_score double"
    recommendations = make_df(
        spark,
        [(1, 5, 1.0, 0.0, 0.6)],
        f"user_id bigint, movie_id bigint, {score_schema}",
    )
    similarities = make_df(
        spark,
        [(4, n, 0.5) for n in (4, 5, 6)],
        "movie_id bigint, similar_movie_id bigint, similarity double",
    )
    refreshed = hybrid.refresh_recommendations(
        recommendations,
        similarities,
        make_df(spark, [(1, 4, 5.0)], "user_id bigint, movie_id bigint, rating double"),
    )
    assert re.search(
        r"hashpartitioning\(user_id#\d+L, 5\)",
        refreshed._jdf.queryExecution().executedPlan().toString(),
    )
    assert_same_rows(
        refreshed, [(1, 5, 1.0, 0.5, 0.8, True), (1, 6, 0.0, 0.5, 0.2, True)]
    )


class StepReached(Exception):
    """Raised to abort a job at the step under test."""


def stop(*arguments):
    raise StepReached(*arguments)


@pytest.mark.parametrize("module, job", [(training, collaborative.als_tuning_report)])
def test_large_fits_run_sequentially(spark, awkward_dir, monkeypatch, module, job):
    monkeypatch.setattr(training, "RATINGS_AT_ONCE", 10)
    monkeypatch.setattr(module, "concurrently", stop)
    with pytest.raises(StepReached) as exc_info:
        job(spark, awkward_dir)
    assert exc_info.value.args[-1] == 1


def test_large_fit_produces_same_model_and_cleans_up_shuffle_files(spark, monkeypatch):
    ratings = materialize(
        spark.range(200).selectExpr(
            "id % 23 AS user_id", "id % 11 AS movie_id", "id / 40 AS rating"
        )
    )
    trainer = training.Trainer(ratings)
    params = AlsParams(2, n_sweeps=4)
    expected = to_sorted_rows(trainer.fit(params).factor_table())
    monkeypatch.setattr(training, "LARGE_FIT_RATINGS", 0)
    monkeypatch.setattr(session, "SWEEP_SECONDS", 0)
    sc = spark.sparkContext._jsc.sc()
    first_shuffle_id = sc.newShuffleId()
    assert to_sorted_rows(trainer.fit(params).factor_table()) == expected
    shuffle_ids = range(first_shuffle_id, sc.newShuffleId())
    tracker = sc.env().mapOutputTracker()
    deadline = time.time() + 30
    with session.freeing_disk(spark):
        while sum(map(tracker.containsShuffle, shuffle_ids)) > len(shuffle_ids) / 2:
            assert time.time() < deadline
            time.sleep(0.2)


@pytest.mark.parametrize(
    "module, step, job",
    [
        (collaborative, "tune_model", collaborative.collaborative_model_job),
    ],
)
def test_model_jobs_materialize_largest_table_as_zstd_parquet(
    spark, awkward_dir, monkeypatch, module, step, job
):
    monkeypatch.setattr(module, step, stop)
    with pytest.raises(StepReached) as exc_info:
        job(spark, awkward_dir)
    input_files = exc_info.value.args[1].inputFiles()
    assert input_files and all(name.endswith(".zstd.parquet") for name in input_files)
