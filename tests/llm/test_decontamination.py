"""Tests that the containment search matches a brute-force comparison of documents and benchmark items."""

import random
import re
from itertools import product

import pytest

from reelwise.llm import decontamination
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


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 0]
)
def test_finds_all_leaks_near_threshold(spark, max_broadcast_bytes):
    rng = random.Random(0)
    items = [(n, make_unique_text(n, n)) for n in range(1, 90)]
    documents = []
    for doc_id in range(700):
        words = rng.choice(items)[1].split()
        leaked_text = " ".join(words[rng.randint(0, len(words) // 3) :])
        documents.append(
            (
                doc_id,
                f"{make_unique_text(1000 + doc_id, rng.choice([0, 9, 300]))}\n{leaked_text.upper()}!",
            )
        )
    pairs = product(
        *([(n, shingle_set(text)) for n, text in rows] for rows in (documents, items))
    )
    overlaps = (
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for (doc_id, doc_shingles), (item_id, item_shingles) in pairs
    )
    expected = [pair for pair in overlaps if 5 * pair[2] >= 4 * pair[3]]
    leaks = decontamination.find_leaks(
        corpus(spark, documents),
        benchmark(spark, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert not uses_python_workers(leaks)
    assert 300 < len(expected) < 600
    assert to_sorted_rows(leaks.drop("containment")) == expected


def test_edge_case_rows(spark):
    item = make_unique_text(1, 14)
    repeated_prefix = " ".join([" ".join(item.split()[:8])] * 20)
    rows = [
        (1, f"{make_unique_text(2, 90_000)} {item}"),
        (2, item),
        (2, item),
        (2, "clean"),
        (None, item),
        (None, "clean too"),
        (3, repeated_prefix),
    ]
    documents = with_conflicting_columns(
        corpus(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 10)]), "item_id", "shingle"
    )
    items = with_conflicting_columns(
        benchmark(spark, [(7, item), (7, item), (None, "one"), (8, None), (9, "")]),
        "doc_id",
    )
    leaks = decontamination.find_leaks(documents, items).select(
        "doc_id", "item_id", "containment"
    )
    assert to_sorted_rows(leaks) == [
        (None, 7, 1.0),
        (1, 7, 1.0),
        (2, 7, 1.0),
        (13, None, 1.0),
    ]
    clean_df = decontamination.drop_contaminated(documents, items)
    assert clean_df.columns == documents.columns and preserves_conflicting_columns(
        clean_df
    )
    assert to_sorted_rows(clean_df.select("doc_id")) == [
        (None,),
        (2,),
        (3,),
        (10,),
        (11,),
        (12,),
        (14,),
        (15,),
    ]


def test_empty_tables(spark):
    assert (
        collect_dicts(
            decontamination.find_leaks(
                corpus(spark, []), benchmark(spark, [(1, "a b c d e")])
            )
        )
        == []
    )
    assert to_sorted_rows(
        decontamination.drop_contaminated(
            corpus(spark, [(1, "a")]), benchmark(spark, [])
        )
    ) == [(1, "a")]
