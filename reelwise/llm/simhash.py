"""Near-duplicate document detection with SimHash, using a self-join on a binary trie of the fingerprints.

Split two fingerprints within Hamming distance ``k`` into ``k + 1`` blocks. For some rotation of the blocks, the
first ``j`` blocks differ in fewer than ``j`` bits, for every ``j`` (the cycle lemma). We therefore build one trie
per rotation, where the error budget of a node pair grows by one bit per block instead of starting at ``k`` at the
root. This prunes nearly all pairs near the root without false negatives.

Spark traverses the upper levels down to *cells*: nodes small enough for one task. Tasks traverse the rest locally.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelwise.llm.corpus import KEY, configure, wrap_with_key, unwrap_keyed_rows
from reelwise.llm.kernels import simhash as kernel
from reelwise.llm.kernels.arrays import to_byte_strings
from reelwise.operators.frames import as_skew_join_lookup, union_all
from reelwise.operators.graph import connected_components
from reelwise.operators.ranking import first_per_key
from reelwise.scratch import store, store_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 32_768
_BITS_PER_SPLIT = 4


def fingerprint(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    The text is ASCII-lowercased, tokenised on ASCII whitespace and hashed with XXH64 in shingles of ``width`` words
    (a single shingle if it is shorter). Tied bits are set to 0. Null texts and texts without words return 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [kernel.fingerprint(doc, width) for doc in to_byte_strings(texts)],
            pa.uint64(),
        ).view(pa.int64())

    return simhash(text)


def _block_starts(max_distance: int) -> list[int]:
    return [64 * block // (max_distance + 1) for block in range(max_distance + 1)]


def error_budgets(max_distance: int) -> list[list[int]]:
    """Return the maximum Hamming distance between prefixes for each rotation and each depth from 0 to 64."""
    starts = _block_starts(max_distance)
    return [
        [
            sum(0 < (start - offset) % 64 < depth for start in starts)
            for depth in range(65)
        ]
        for offset in starts
    ]


def _key_prefix(key: Column | str, depth: Column | str) -> Column:
    return call_function(
        "shiftrightunsigned",
        key,
        64 - (col(depth) if isinstance(depth, str) else depth),
    )


def _assign_root_nodes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to the deepest node with a zero error budget in each trie."""
    budgets = error_budgets(max_distance)
    value = col("fingerprint")
    rotations = [
        struct(
            lit(rotation).alias("rotation"),
            shiftleft(value, start)
            .bitwiseOR(shiftrightunsigned(value, (64 - start) % 64))
            .alias("key"),
            lit(budgets[rotation].count(0) - 1).alias("depth"),
        )
        for rotation, start in enumerate(_block_starts(max_distance))
    ]
    rows = fingerprints.select(value, inline(array(*rotations)))
    return rows.withColumns(
        {"node": _key_prefix("key", "depth"), "is_resident": lit(True)}
    )


def _split_oversized_cells(
    rows: DataFrame, budgets: list[list[int]], cell_size: int
) -> DataFrame:
    """Split trie nodes until none has more than ``cell_size`` resident fingerprints.

    A fingerprint is resident in the child matching its prefix, and is replicated to later children within its budget.
    """
    node_keys = ["rotation", "depth", "node"]
    leaf_dfs = []
    while True:
        child_depth = least(col("depth") + _BITS_PER_SPLIT, lit(64))
        sizes = rows.filter("is_resident").groupBy(node_keys)
        sizes = sizes.agg(
            count("*").alias("size"),
            collect_set(_key_prefix("key", child_depth)).alias("children"),
        )
        oversized, metrics = store_with_metrics(
            sizes.filter(col("size") > cell_size), "crowded-nodes", n=count("*")
        )
        if not metrics["n"]:
            return union_all([*leaf_dfs, rows])
        leaf_dfs.append(rows.join(oversized, node_keys, "left_anti"))
        children = rows.join(oversized, node_keys)
        children = children.select(
            "fingerprint",
            "rotation",
            "key",
            child_depth.alias("depth"),
            explode("children").alias("node"),
        )
        prefix = _key_prefix("key", "depth")
        budget = lit(budgets)[col("rotation")][col("depth")]
        children = children.filter(
            (bit_count(prefix.bitwiseXOR(col("node"))) <= budget)
            & (prefix <= col("node"))
        )
        rows = store(
            children.withColumn("is_resident", prefix == col("node")), "trie-level"
        )


def find_spanning_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (a, b) giving the same components as all distinct fingerprint pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    budgets = error_budgets(max_distance)
    rows = _split_oversized_cells(
        _assign_root_nodes(fingerprints, max_distance), budgets, cell_size
    )
    # Cells whose hashes collide are searched together, which is slower but adds no false positives.
    cell = xxhash64("rotation", "depth", "node").alias("cell")
    rows = rows.select(
        cell, "rotation", "key", "fingerprint", "is_resident"
    ).repartition("cell")
    rows = rows.sortWithinPartitions("cell", desc("is_resident"))
    return rows.mapInArrow(
        partial(kernel.spanning_links, budgets=budgets), "a bigint, b bigint"
    ).distinct()


def _label_fingerprints(
    fingerprints: DataFrame, doc_key: Column, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its component ``label`` and its minimum ``doc_key`` as ``first``."""
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min(doc_key).alias("first")),
        "distinct-fingerprints",
    )
    labels = connected_components(
        find_spanning_links(distinct, max_distance, cell_size)
    ).toDF("fingerprint", "label")
    return distinct.join(labels, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )


def near_duplicate_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Cluster near-duplicate documents, returning doc_id, fingerprint and component_id for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and component_id is the
    smallest doc_id in the connected component. Null and empty texts have fingerprint 0 and are linked normally.
    Duplicate rows are preserved. Rows with a null doc_id are linked but never supply the component_id, which is null
    if a component has only such rows. Other columns are ignored, and empty input returns no rows.
    """
    configure(documents.sparkSession)
    fingerprints = store(
        documents.select("doc_id", fingerprint("text", width).alias("fingerprint")),
        "fingerprints",
    )
    labelled = _label_fingerprints(fingerprints, col("doc_id"), max_distance, cell_size)
    component_ids = as_skew_join_lookup(
        labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    )
    assignments = labelled.join(component_ids, "label").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    Keeps the row with the smallest doc_id, nulls last. Ties are broken by content hash.
    """
    rows = wrap_with_key(documents)
    fingerprints = store(
        rows.select(*KEY, fingerprint("text", width).alias("fingerprint")),
        "fingerprints",
    )
    labelled = _label_fingerprints(fingerprints, struct(*KEY), max_distance, cell_size)
    canonical = (
        labelled.groupBy("label").agg(F.min("first").alias("first")).select("first.*")
    )
    dup_flags = fingerprints.groupBy(KEY).agg((count("*") > 1).alias("is_repeated"))
    canonical, metrics = store_with_metrics(
        canonical.join(dup_flags, KEY),
        "kept-documents",
        n_repeated=count_if("is_repeated"),
    )
    result = rows.join(canonical.filter(~col("is_repeated")), KEY, "left_semi")
    if metrics["n_repeated"]:
        duplicates = rows.join(canonical.filter("is_repeated"), KEY, "left_semi")
        result = result.unionByName(
            first_per_key(duplicates, KEY, [xxhash64(col("row").cast("string"))])
        )
    return unwrap_keyed_rows(result)
