"""Tests that scaled sketches merge exactly and estimate containment between texts of very different sizes."""

import pytest
from pyspark.sql.functions import array, explode, lit

from reelwise.llm import sketches
from reelwise.llm.corpus import shingle_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    make_unique_text,
    collect_dicts,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows


def test_sketch_contains_all_hashes_below_threshold(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_unique_text(0, 100_000)]),
        (None, "a b c d e f " * 9),
        (None, "a b c d e f " * 9),
    ]
    sketches_df = sketches.with_sketches(
        with_conflicting_columns(corpus(spark, rows), "sketch")
    )
    assert preserves_conflicting_columns(sketches_df) and not uses_python_workers(
        sketches_df
    )
    checks_df = sketches_df.select(
        "sketch",
        shingle_hashes("text", 5).alias("hashes"),
        sketches.sketch_from_hex(sketches.sketch_to_hex("sketch")).alias("read_back"),
        (
            sketches.downsample_sketch("sketch", 32)
            == sketches.compute_sketch("text", scale=32)
        ).alias("coarsens"),
    )
    actual = collect_dicts(checks_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["sketch"]
            == row["read_back"]
            == sorted({value for value in row["hashes"] if value < 2**60})
        )
        assert row["coarsens"]
    assert max(len(row["sketch"]) for row in actual) == pytest.approx(
        100_000 / 8, rel=0.05
    )


def test_containment_between_texts_of_different_sizes(spark):
    contained_text = make_unique_text(1, 600)
    unrelated_text = make_unique_text(2, 600)
    long_text = f"{make_unique_text(3, 40_000)} {contained_text}"
    pairs = make_df(
        spark,
        [
            (1, contained_text, long_text),
            (2, f"{contained_text} {unrelated_text}", long_text),
            (3, unrelated_text, long_text),
            (4, None, ""),
        ],
        "n int, a string, b string",
    )
    pairs = pairs.withColumns(
        {"of_a": sketches.compute_sketch("a"), "of_b": sketches.compute_sketch("b")}
    )
    full_overlap, half_overlap, no_overlap, empty = to_sorted_rows(
        pairs.select(
            "n",
            sketches.containment("of_a", "of_b"),
            sketches.estimate_text_jaccard("a", "b", "of_a", "of_b"),
        )
    )
    assert full_overlap[1] == 1 and full_overlap[2] < 0.03
    assert half_overlap[1] == pytest.approx(0.5, abs=0.12)
    assert no_overlap[1:] == (0, 0) and empty[1:] == (None, 1)


def test_empty_sketches_fall_back_to_exact_comparison(spark):
    texts = [
        ("a b c d e f", "a b c d e g"),
        ("one", "two"),
        ("One!", "one"),
        ("!!", "??"),
        ("!!", "!!"),
        ("one", None),
    ]
    pairs = make_df(
        spark, [(n, *pair) for n, pair in enumerate(texts)], "n int, a string, b string"
    )
    empty_sketches = [sketches.compute_sketch(column, scale=2**40) for column in "ab"]
    result = pairs.select(
        "n",
        sketches.estimate_jaccard(*empty_sketches),
        sketches.estimate_text_jaccard("a", "b", *empty_sketches),
    )
    assert not uses_python_workers(result)
    assert to_sorted_rows(result) == [
        (n, None, exact) for n, exact in enumerate([1 / 3, 0, 1, 0, 1, 0])
    ]


def test_merged_sketches_match_full_text_sketch(spark):
    words = make_unique_text(4, 900).split()
    parts = make_df(
        spark,
        [(" ".join(words[:504]), " ".join(words[500:]), " ".join(words))],
        "a string, b string, whole string",
    )
    merged = sketches.merge(sketches.compute_sketch("a"), sketches.compute_sketch("b"))
    [(pairwise_merged, expected)] = to_sorted_rows(
        parts.select(merged, sketches.compute_sketch("whole"))
    )
    halves = sketches.with_sketches(
        parts.select(
            lit(None).cast("int").alias("source"),
            explode(array("a", "b")).alias("text"),
        )
    )
    assert (
        pairwise_merged
        == expected
        == [
            value
            for _, value in to_sorted_rows(
                sketches.merge_sketches_by_group(halves, "source")
            )
        ]
    )
    documents = sketches.with_sketches(
        corpus(spark, [(1, " ".join(words)), (2, make_unique_text(5, 300)), (3, None)])
    )
    assert to_sorted_rows(
        sketches.containment_in_corpus(documents, halves).drop("n_hashes")
    ) == [(1, 1.0), (2, 0.0)]


def test_empty_table(spark):
    assert collect_dicts(sketches.with_sketches(corpus(spark, []))) == []
