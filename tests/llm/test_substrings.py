"""Tests that repeated passage removal matches a brute-force count of word n-grams."""

import random
from collections import Counter

import pytest

from reelwise.llm import substrings
from reelwise.llm.substrings import ShardingConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    make_unique_text,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def brute_force(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(words[start : start + window])
        for _, words in tokenized_docs
        for start in range(len(words) - window + 1)
    )
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start in range(len(words) - window + 1)
            if ngram_counts[tuple(words[start : start + window])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


def assert_equals_brute_force(result, rows, window):
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            (row["text"] or "").encode().split(),
        )
        for row in collect_dicts(result)
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(list(brute_force(rows, window)))


@pytest.mark.parametrize(
    "window, sharding",
    [(9, ShardingConfig()), (9, ShardingConfig(400, 3, 2)), (1, ShardingConfig())],
)
def test_matches_brute_force_on_small_vocabulary(spark, window, sharding):
    rng = random.Random(window)
    rows = [
        (
            n,
            " ".join(
                rng.choices(
                    ["a", "aa", "é", f"own{n}"], [9, 9, 9, 1], k=rng.randint(0, 90)
                )
            ),
        )
        for n in range(120)
    ]
    assert_equals_brute_force(
        substrings.remove_repeated_passages(corpus(spark, rows), window, sharding),
        rows,
        window,
    )


def test_injected_duplicate_passages_and_edge_case_rows(spark):
    passage = make_unique_text(1, 60)
    short_passage = make_unique_text(2, 34)
    intra_doc_passage = make_unique_text(3, 35)
    rows = [
        (
            n,
            f"{make_unique_text(100 + n, n % 40)} {passage}\n{make_unique_text(900 + n, 7)} {short_passage} end{n}",
        )
        for n in range(300)
    ]
    rows += [
        (400, f"{intra_doc_passage} between {intra_doc_passage}"),
        (401, "la " * 500),
        (402, f"{make_unique_text(4, 80_000)}\t\t{passage}"),
    ]
    rows += [
        (403, make_unique_text(5, 50)),
        (403, make_unique_text(5, 50)),
        (403, make_unique_text(6, 50)),
        (None, passage),
        (None, make_unique_text(7, 70)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 500)
    documents = with_conflicting_columns(corpus(spark, rows), "n_words", "cleaned")
    result = substrings.remove_repeated_passages(
        documents, sharding=ShardingConfig(lane_rows=50, max_wordings=40)
    )
    assert preserves_conflicting_columns(result)
    assert_equals_brute_force(result, rows, 35)


def test_whitespace_handling_and_removed_spans(spark):
    rows = [
        (1, " keep\nthis  x y z\tand\n\nthat "),
        (2, "x  y\nz"),
        (3, " untouched  text\n"),
        (4, None),
    ]
    result = substrings.remove_repeated_passages(corpus(spark, rows), window=3)
    assert {
        row["doc_id"]: (row["text"], row["removed_spans"])
        for row in collect_dicts(result)
    } == {
        1: ("keep\nthis  and\n\nthat", [{"start": 2, "stop": 5}]),
        2: ("", [{"start": 0, "stop": 3}]),
        3: (" untouched  text\n", []),
        4: (None, []),
    }


def test_empty_table(spark):
    assert collect_dicts(substrings.remove_repeated_passages(corpus(spark, []))) == []
