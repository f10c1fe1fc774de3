"""Tests for all-pairs set similarity: completeness against brute force, partition balance and size on disk."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from reelwise.operators import similarity
from reelwise.scratch import materialize


def make_word_sets(n_sets, max_tags=12):
    """Generate synthetic token sets, each with up to three common genres and ``max_tags`` rarer tags."""
    rng = np.random.default_rng(3)
    return [
        {f"genre{genre}" for genre in rng.integers(0, 8, rng.integers(1, 4))}
        | {f"tag{tag % 5000}" for tag in rng.zipf(1.1, rng.integers(0, max_tags + 1))}
        for _ in range(n_sets)
    ]


def spans(*bounds):
    return [set(map(str, range(start, end))) for start, end in bounds]


def make_packed_batch(sets):
    sizes = list(map(len, sets))
    terms = list(map(sorted, sets))
    weights = list(map(np.ones, sizes))
    return pa.record_batch(
        {"id": range(len(sets)), "size": sizes, "terms": terms, "weights": weights}
    )


def stored(spark, sets):
    return materialize(spark.createDataFrame(pa.table(make_packed_batch(sets))))


def brute_force(sets, measure):
    pairs = [
        (a, b, float(len(sets[a] & sets[b])))
        for a, b in permutations(range(len(sets)), 2)
    ]
    scored = [
        (a, b, overlap, float(measure.score(overlap, len(sets[a]), len(sets[b]))))
        for a, b, overlap in pairs
    ]
    return [pair for pair in scored if pair[3] > 0]


def test_jaccard_parquet_output_is_under_one_byte_per_pair(spark, tmp_path):
    rows = [
        {"movie_id": 7919 * i, "token": token}
        for i, tokens in enumerate(make_word_sets(5000, 2))
        for token in tokens
    ]
    output_dir = tmp_path / "pairs"
    similarity.jaccard_pairs(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    ).write.parquet(str(output_dir))
    n_pairs = spark.read.parquet(str(output_dir)).count()
    assert n_pairs > 1_000_000
    assert sum(file.stat().st_size for file in output_dir.glob("*.parquet")) < n_pairs
