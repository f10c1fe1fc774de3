"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelwise.llm import queries, simhash
from reelwise.llm.kernels import simhash as kernel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    make_unique_text,
    collect_dicts,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, links):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def clustered_fingerprints(seed, max_distance):
    """Generate chains and dense clusters of fingerprints, with steps on both sides of the Hamming distance threshold."""
    rng = random.Random(seed)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(40):
        value, bits = rng.getrandbits(64), rng.choice(
            [range(64), range(12), range(50, 64)]
        )
        for _ in range(rng.choice([2, 30])):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    bits, rng.choice([1, max_distance, max_distance + 1])
                )
            )
            fingerprints.add(value)
    return sorted(value - (value >> 63 << 64) for value in fingerprints)


def close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d e", "a a a a a a", make_unique_text(0, 70_000)],
    ids=lambda text: repr(text)[:20],
)
def test_fingerprint_matches_reference(text):
    assert kernel.fingerprint((text or "").encode(), 4) == reference_simhash(text)


def test_trie_traversal_finds_each_close_pair_once():
    values = sorted(value % 2**64 for value in clustered_fingerprints(1, 4))
    forest = kernel.TrieForest(
        np.zeros(len(values), np.int64), np.array(values, np.uint64)
    )
    actual = [
        (values[a], values[b])
        for pairs in kernel.find_close_leaf_pairs(forest, forest, [4] * 65)
        for a, b in zip(*pairs)
    ]
    assert sorted(actual) == close_pairs(values, 4)


def test_preserves_connectivity_when_cell_spans_batches():
    values = clustered_fingerprints(2, 4)
    table = pa.table(
        {
            "cell": [7] * len(values),
            "rotation": [0] * len(values),
            "key": values,
            "fingerprint": values,
        }
    )
    batches = table.append_column(
        "is_resident", pa.array([True] * len(values))
    ).to_batches(50)
    links = [
        link
        for batch in kernel.spanning_links(batches, [[4] * 65])
        for link in zip(*batch.to_pydict().values())
    ]
    assert reference_connected_components(
        values, links
    ) == reference_connected_components(values, close_pairs(values, 4))
    assert len(links) < len(values)


@pytest.mark.parametrize(
    "max_distance, cell_size", [(4, simhash.CELL_SIZE), (4, 12), (0, 100), (7, 100)]
)
def test_spanning_link_components_match_brute_force(spark, max_distance, cell_size):
    values = clustered_fingerprints(3, max_distance)
    links = simhash.find_spanning_links(
        make_df(spark, [(value,) for value in values], "fingerprint bigint"),
        max_distance,
        cell_size,
    )
    assert reference_connected_components(
        values, to_sorted_rows(links)
    ) == reference_connected_components(values, close_pairs(values, max_distance))


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    groups = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ],
    )
    assert to_sorted_rows(queries.simhash_groups(spark, sample_dir)) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )


def test_edge_case_rows(spark):
    long_text = make_unique_text(1, 50_000)
    rows = [
        (5, None),
        (3, ""),
        (8, long_text),
        (9, f"{long_text} end"),
        (9, "other words"),
        (2, "x y"),
        (2, "x y"),
        (None, "X Y"),
        (None, "z"),
    ]
    documents = with_conflicting_columns(
        corpus(spark, rows), "fingerprint", "component_id"
    )
    groups = simhash.near_duplicate_groups(documents).select("doc_id", "component_id")
    assert to_sorted_rows(groups) == [
        (None, None),
        (None, 2),
        (2, 2),
        (2, 2),
        (3, 3),
        (5, 3),
        (8, 8),
        (9, 8),
        (9, 9),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert (
        deduplicated_df.columns == documents.columns
        and preserves_conflicting_columns(deduplicated_df)
    )
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "z"),
        (2, "x y"),
        (3, ""),
        (8, long_text),
        (9, "other words"),
    ]


def test_large_duplicate_group_uses_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    groups = simhash.near_duplicate_groups(
        corpus(
            spark, [(n, make_unique_text(n if n < 50 else 0, 8)) for n in range(9000)]
        )
    )
    assert sum(row.component_id == 0 for row in groups.collect()) == 8951
    assert "skew=true" in groups._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert collect_dicts(simhash.near_duplicate_groups(corpus(spark, []))) == []
    assert collect_dicts(simhash.drop_near_duplicates(corpus(spark, []))) == []
