"""Detect benchmark contamination with size-partitioned MinHash containment search, using only DataFrame operations.

The Jaccard similarity between a short benchmark item and a long document is near zero even if the item is copied
verbatim, so fixed-length signatures can't detect it. As in LSH Ensemble (Zhu et al., 2016), the index is partitioned
by set size and tuned per partition:

- An item's signature is its ``k`` smallest shingle hashes. ``k`` is derived from the partition's upper size bound so
  that any document meeting the containment threshold must contain several of them. There are no false negatives.
- A document's signature is all of its hashes up to the largest signature hash of any partition whose items it is
  large enough to contain, so the signature grows with the document.
- Candidate pairs whose signatures share enough hashes are verified against the actual shingles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    lit,
    log2,
    octet_length,
    sort_array,
    when,
    xxhash64,
)

from reelwise.llm.corpus import (
    KEY,
    bind,
    wrap_with_key,
    shingle_hashes,
    shingles,
    unwrap_keyed_rows,
)
from reelwise.scratch import store, store_with_metrics

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MAX_BROADCAST_BYTES = 32 << 20
_GUARANTEED_HITS = 2
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Benchmark index with item_id, shingles, size, min_shared, partition, signature and min_hits per ``item``."""

    items: DataFrame
    width: int
    is_small: bool

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        width: int,
        min_containment: float,
        max_broadcast_bytes: int,
    ) -> _BenchmarkIndex:
        def compute_min_shared(size: Column) -> Column:
            return ceil(size * lit(min_containment).cast("decimal(10, 9)")).cast("int")

        items = benchmark.select("item_id", "text").distinct()
        items = items.select(
            xxhash64("item_id", "text").alias("item"),
            "item_id",
            array_distinct(shingles("text", width)).alias("shingles"),
            sort_array(array_distinct(shingle_hashes("text", width))).alias("hashes"),
        )
        size = F.size("shingles")
        items = items.filter(size > 0).withColumns(
            {"size": size, "partition": ceil(log2(size)).cast("int")}
        )
        max_size = call_function("shiftleft", lit(1), col("partition"))
        signature = F.slice(
            "hashes", 1, max_size - compute_min_shared(max_size) + _GUARANTEED_HITS
        )
        items = items.withColumns(
            {"min_shared": compute_min_shared(size), "signature": signature}
        ).drop("hashes")
        items = items.withColumn(
            "min_hits", F.size("signature") - (size - col("min_shared"))
        )
        n_bytes = F.sum(
            octet_length(array_join("shingles", ""))
            + size.cast("bigint") * _ROW_OVERHEAD
        )
        items, metrics = store_with_metrics(items, "benchmark-index", n_bytes=n_bytes)
        return cls(items, width, (metrics["n_bytes"] or 0) <= max_broadcast_bytes)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived from ``items`` if the index is within the broadcast limit."""
        return broadcast(df) if self.is_small else df

    def signature_of(self, hashes: Column) -> Column:
        """Return a document's hashes up to the largest signature hash of any partition whose items it could contain."""
        max_signature_hash = F.max(array_max("signature"))
        partitions = (
            self.items.groupBy("partition")
            .agg(F.min("min_shared"), max_signature_hash)
            .collect()
        )
        thresholds = [
            when(F.size(hashes) >= min_shared, lit(max_hash))
            for _, min_shared, max_hash in partitions
        ]
        threshold = array_max(array(lit(-1), *thresholds))
        return bind(
            threshold,
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )


def _find_candidates(keyed_df: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Return the (document, item) pairs whose signatures share at least the item's ``min_hits`` hashes."""
    signature = bind(shingle_hashes("text", index.width), index.signature_of)
    postings = index.items.select(
        "item", "min_hits", explode("signature").alias("hash")
    )
    hits = keyed_df.select(*KEY, explode(signature).alias("hash")).join(
        index.lookup(postings), "hash"
    )
    hit_counts = hits.groupBy(*KEY, "item", "min_hits").count()
    return hit_counts.filter(col("count") >= col("min_hits")).select(*KEY, "item")


def _find_verified_leaks(
    keyed_df: DataFrame,
    benchmark: DataFrame,
    width: int,
    min_containment: float,
    max_bytes: int,
) -> DataFrame:
    """Return the candidate pairs whose exact shingle overlap meets the containment threshold."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    index = _BenchmarkIndex.build(benchmark, width, min_containment, max_bytes)
    candidates = store(_find_candidates(keyed_df, index), "leak-candidates")
    item_shingles = index.items.select(
        "item", "item_id", "size", "min_shared", explode("shingles").alias("shingle")
    )
    candidate_docs = keyed_df.select(*KEY, "row.doc_id", "text").join(
        candidates.select(KEY), KEY, "left_semi"
    )
    doc_shingles = candidate_docs.select(
        *KEY, "doc_id", explode(shingles("text", width)).alias("shingle")
    )
    doc_shingles = doc_shingles.join(
        index.lookup(item_shingles.select("shingle")), "shingle", "left_semi"
    ).distinct()
    shared_shingles = candidates.join(index.lookup(item_shingles), "item").join(
        doc_shingles, [*KEY, "shingle"]
    )
    overlap_counts = shared_shingles.groupBy(
        *KEY, "doc_id", "item", "item_id", "size", "min_shared"
    ).count()
    return overlap_counts.filter(col("count") >= col("min_shared"))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find (document, item) pairs where the document has at least ``min_containment`` of the item's distinct shingles.

    Returns doc_id, item_id, n_shared, n_item_shingles and containment. Shingles are ``width`` words long and ignore
    case and punctuation. A shorter item matches only documents consisting of exactly those words. Null texts and texts
    with no words never match. Duplicate rows in either table count once, null ids are reported as null, and other
    columns are ignored. The result is empty if either table is empty. Benchmarks larger than ``max_broadcast_bytes``
    use a shuffle join.
    """
    leaks = _find_verified_leaks(
        wrap_with_key(documents), benchmark, width, min_containment, max_broadcast_bytes
    )
    n_shared = col("count")
    n_item_shingles = col("size").cast("bigint")
    return leaks.select(
        "doc_id",
        "item_id",
        n_shared.alias("n_shared"),
        n_item_shingles.alias("n_item_shingles"),
        (n_shared / n_item_shingles).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` matches to a benchmark item and return the rest unchanged."""
    keyed_df = wrap_with_key(documents)
    leaks = _find_verified_leaks(
        keyed_df, benchmark, width, min_containment, max_broadcast_bytes
    )
    return unwrap_keyed_rows(
        keyed_df.join(store(leaks.select(KEY), "contaminated"), KEY, "left_anti")
    )
