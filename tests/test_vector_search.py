"""Tests comparing similarity search with brute force, using small blocks to exercise routing and merging."""

import math
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from reelwise.operators import dense_search, sparse_search
from reelwise.scratch import materialize
from tests.support import assert_same_rows, make_df, to_sorted_rows

RANKED_COLUMNS = ["id", "rank", "other_id", "score"]


def best(scores, k, group_key=lambda a, b: 0):
    """Return the top-k (id, rank, other_id, score) rows per ID and group from a dict of pairwise scores."""
    groups = {}
    for (a, b), score in scores.items():
        groups.setdefault((a, group_key(a, b)), []).append((-score, b))
    return [
        (a, rank, b, -score)
        for (a, _), matches in groups.items()
        for rank, (score, b) in enumerate(sorted(matches)[:k], 1)
    ]


@pytest.fixture(scope="module")
def sparse_vectors():
    """Return sparse unit vectors where a third are identical and most share a common term."""
    rng = random.Random(1)
    raw = {
        n: {term: rng.random() for term in {n % 5 // 4, *rng.sample(range(60), 3)}}
        for n in range(90)
    }
    raw |= {n: {0: 1.0, 7: 2.0} for n in range(0, 90, 3)} | {
        -1: {500: 1.0},
        2**40: raw[1],
    }
    return {
        n: {term: w / math.hypot(*vector.values()) for term, w in vector.items()}
        for n, vector in raw.items()
    }


@pytest.fixture(scope="module")
def packed(spark, sparse_vectors):
    rows = [
        (n, term, weight)
        for n, vector in sparse_vectors.items()
        for term, weight in vector.items()
    ]
    return materialize(
        sparse_search.pack_vectors(
            make_df(spark, rows, "id bigint, term int, weight double")
        )
    )


@pytest.fixture(scope="module")
def cosines(sparse_vectors):
    scores = {
        (a, b): round(
            sum(weight * right.get(term, 0) for term, weight in left.items()), 6
        )
        for a, left in sparse_vectors.items()
        for b, right in sparse_vectors.items()
    }
    return {(a, b): score for (a, b), score in scores.items() if a != b and score > 0.1}


def make_packed_sets(spark, terms_by_id):
    rows = [(n, term, 1.0) for n, terms in terms_by_id.items() for term in terms]
    return materialize(
        sparse_search.pack_vectors(
            make_df(spark, rows, "id bigint, term int, weight double")
        )
    )


def make_dense_vectors(spark, matrix):
    return materialize(
        spark.createDataFrame(
            pa.table({"id": range(len(matrix)), "vector": list(matrix)})
        )
    )


@pytest.mark.parametrize("block_rows", [4, 200, 10_000])
def test_top_products_match_brute_force_with_norm_pruning(spark, block_rows):
    rng = np.random.default_rng(3)
    n_targets = 60 if block_rows == 4 else 1500
    targets = (
        rng.integers(-2, 6, (n_targets, 4)) * rng.integers(0, 9, (n_targets, 1))
    ).astype(float)
    queries = np.vstack([rng.integers(-2, 6, (30, 4)), np.zeros(4), -np.ones(4)])
    scores = {
        (a, b): float(score) for (a, b), score in np.ndenumerate(queries @ targets.T)
    }
    excluded_pairs = [(a, b) for a, _, b, _ in best(scores, 3)] + [
        (0, b) for b in range(2, n_targets)
    ]
    search = partial(
        dense_search.top_products,
        make_dense_vectors(spark, queries),
        make_dense_vectors(spark, targets),
        6,
        block_rows=block_rows,
    )
    assert_same_rows(dense_search.explode_matches(search()), best(scores, 6))
    allowed_scores = {pair: scores[pair] for pair in scores.keys() - excluded_pairs}
    assert_same_rows(
        dense_search.explode_matches(
            search(make_df(spark, excluded_pairs, "id bigint, other_id bigint"))
        ),
        best(allowed_scores, 6),
    )


def test_queries_resolved_in_highest_norm_band_are_not_materialized(spark, monkeypatch):
    targets = np.array(
        [[9.0 - i / 8, 0.0] for i in range(10)] + [[0.0, 1.0 - i / 8] for i in range(5)]
    )
    queries = np.array([[1.0 + i, 0.5] for i in range(20)] + [[0.0, 1.0]])
    materialized, compact = {}, dense_search.compact
    monkeypatch.setattr(
        dense_search,
        "compact",
        lambda df, name: materialized.setdefault(name, compact(df, name)),
    )
    matches_df = dense_search.top_products(
        make_dense_vectors(spark, queries),
        make_dense_vectors(spark, targets),
        3,
        block_rows=10,
    )
    scores = {pair: float(score) for pair, score in np.ndenumerate(queries @ targets.T)}
    assert_same_rows(dense_search.explode_matches(matches_df), best(scores, 3))
    assert [row.id for row in materialized["lists"].collect()] == [20]


@pytest.mark.parametrize(
    "block_rows, above", [(15, -math.inf), (15, 0.9), (1000, -math.inf)]
)
def test_cosine_neighbours_match_brute_force_with_cell_pruning(
    spark, block_rows, above
):
    vectors = np.random.default_rng(4).normal(size=(150, 3))
    vectors[::3], vectors[[1, 100]] = vectors[0], 0
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    scores = {
        (a, b): round(float(score), 6)
        for (a, b), score in np.ndenumerate(unit_vectors @ unit_vectors.T)
        if a != b
    }
    neighbours_df = dense_search.cosine_neighbours(
        make_dense_vectors(spark, vectors), 5, 6, above, block_rows
    )
    assert_same_rows(
        neighbours_df.select(RANKED_COLUMNS),
        best({pair: s for pair, s in scores.items() if s > above}, 5),
    )


def test_approximate_top_products_meet_minimum_recall(spark):
    rng = np.random.default_rng(5)
    queries = rng.exponential(size=(1500, 6))
    targets = rng.exponential(size=(3000, 6))
    exact_scores = queries @ targets.T
    matches_df = dense_search.approximate_top_products(
        make_dense_vectors(spark, queries),
        make_dense_vectors(spark, targets),
        10,
        0.97,
        n_probes=50,
    )
    rows = to_sorted_rows(dense_search.explode_matches(matches_df))
    top_k_thresholds = np.sort(exact_scores)[:, -10]
    assert len(rows) == 15_000
    assert all(math.isclose(score, exact_scores[a, b]) for a, _, b, score in rows)
    assert (
        np.mean([score >= top_k_thresholds[a] - 1e-9 for a, _, _, score in rows]) >= 0.9
    )
