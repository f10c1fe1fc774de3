"""Corpus-wide exact substring deduplication with sharded Aho-Corasick automata.

The set of repeated phrases grows with the corpus and does not fit in one automaton, while scanning every document
against every shard would be quadratic. Instead, each window of words gets an *anchor* derived only from its content
(a minimizer; Roberts et al., 2004), and both phrases and text are partitioned by anchor:

1. Split documents into spans of consecutive windows that share an anchor (``stretches``). A span whose anchor is
   unique cannot contain a duplicate. The remaining candidate spans are extracted as *excerpts*.
2. Compare the distinct excerpts of each anchor word by word to verify the repeated *phrases*.
3. Build an automaton from each shard's phrases and scan the excerpts with it to find every occurrence.

Hashes are only used for routing; removal requires an exact byte match. To handle skew, an anchor with many spans is
salted (the ``lane`` column), and one with many distinct spans is replaced by the hashes of their individual windows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from reelwise.kernels.batches import run_tiles
from reelwise.llm.corpus import KEY, wrap_with_key, unwrap_keyed_rows
from reelwise.llm.kernels import phrases as kernel
from reelwise.scratch import store, store_with_metrics
from reelwise.session import get_shuffle_partitions

WINDOW_WORDS = 35
_POSITION_SCHEMA = "_doc bigint, _variant bigint, start int"
_CLEANED_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint, spans: array<struct<start: int, stop: int>>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These do not affect the result.

    ``shard_bytes`` is the mean total phrase size per automaton, ``lane_rows`` the number of spans per salt bucket of
    an anchor, and ``max_wordings`` the approximate limit on an anchor's distinct spans that are compared at once.
    """

    shard_bytes: int = 1 << 16
    lane_rows: int = 1024
    max_wordings: int = 256


def _find_candidate_spans(
    rows: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Collect each document's spans with a non-unique anchor as ``stretches``, omitting documents that have none."""
    compute_spans = partial(
        kernel.anchored_stretches, window=window, gram=max(1, window // 4)
    )
    spans = rows.mapInArrow(
        compute_spans, f"{_POSITION_SCHEMA}, length int, anchor bigint, wording int"
    )
    spans = store(spans, "stretches")
    counts = spans.groupBy("anchor").count().filter(col("count") > 1)
    candidates = store(
        spans.join(store(counts, "anchors"), "anchor"), "recurring-stretches"
    )
    distinct_spans = (
        candidates.filter(col("count") > sharding.max_wordings)
        .select("anchor", "wording")
        .distinct()
    )
    high_cardinality = (
        distinct_spans.groupBy("anchor")
        .count()
        .filter(col("count") > sharding.max_wordings)
    )
    high_cardinality = store(
        high_cardinality.select("anchor", lit(True).alias("is_varied")),
        "varied-anchors",
    )
    n_salts = least(
        ceil(col("count") / sharding.lane_rows),
        lit(get_shuffle_partitions(rows.sparkSession)),
    )
    salt = pmod(xxhash64(*KEY, "start"), n_salts).cast("int")
    span = struct(
        "start",
        "length",
        "anchor",
        salt.alias("lane"),
        isnotnull("is_varied").alias("is_varied"),
    )
    return (
        candidates.join(high_cardinality, "anchor", "left")
        .groupBy(KEY)
        .agg(collect_set(span).alias("stretches"))
    )


def _extract_excerpts(
    rows: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    candidates = rows.join(_find_candidate_spans(rows, window, sharding), KEY)
    extract = partial(kernel.cut_excerpts, window=window)
    return store(
        candidates.mapInArrow(
            extract, f"{_POSITION_SCHEMA}, key bigint, lane int, text binary"
        ),
        "excerpts",
    )


def _find_repeated_phrases(excerpts: DataFrame, window: int) -> DataFrame:
    """Find passages in which every window is duplicated, with their key and the salt buckets (``lanes``) to search."""
    distinct = excerpts.groupBy("key", "lane", "text").count().repartition("key")
    distinct = distinct.groupBy("key", "text").agg(
        F.sum("count").alias("count"), collect_list("lane").alias("lanes")
    )
    verify = partial(kernel.confirm_phrases, window=window)
    return distinct.sortWithinPartitions("key").mapInArrow(
        verify, "key bigint, lanes array<int>, text binary"
    )


def _find_occurrences(
    excerpts: DataFrame, phrases: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Scan the excerpts with their shard's automaton and return the matching word spans (start, stop) per document."""
    phrases, metrics = store_with_metrics(
        phrases, "phrases", n_bytes=F.sum(size("lanes") * length("text"))
    )
    shard = pmod(
        xxhash64("key", "lane"),
        lit(math.ceil((metrics["n_bytes"] or 1) / sharding.shard_bytes)),
    )
    patterns = phrases.select("key", explode("lanes").alias("lane"), "text").select(
        (2 * shard).alias("step"), "text"
    )
    probes = excerpts.select((2 * shard + 1).alias("step"), *KEY, "start", "text")
    combined = patterns.unionByName(probes, allowMissingColumns=True)
    combined = combined.repartition(shiftright("step", 1)).sortWithinPartitions("step")
    return combined.mapInArrow(
        partial(run_tiles, build_index=kernel.PhraseAutomaton),
        f"{_POSITION_SCHEMA}, stop int",
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and all
    occurrences are removed, including the first. Returns every row with ``text`` rewritten, adding or replacing n_words
    (before removal), n_removed and removed_spans (zero-based, half-open word ranges). Other columns are preserved.

    Retained words keep their trailing whitespace, and modified texts are trimmed. Null text stays null and has zero
    words. Texts shorter than ``window`` words are never modified. Duplicate rows count as repeated occurrences, and
    null or non-unique doc_ids do not affect the result. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = wrap_with_key(documents)
    excerpts = _extract_excerpts(rows.select(*KEY, "text"), window, sharding)
    matches = _find_occurrences(
        excerpts, _find_repeated_phrases(excerpts, window), sharding
    )
    spans = store(
        matches.groupBy(KEY).agg(collect_set(struct("start", "stop")).alias("spans")),
        "repeated-spans",
    )
    remove_spans = arrow_udf(kernel.without_spans, _CLEANED_SCHEMA)
    # Avoid a broadcast join: the on-disk size of these arrays is a poor estimate of their in-memory size.
    joined = rows.join(spans.hint("merge"), KEY, "left")
    cleaned = joined.select(
        "row", remove_spans("text", "spans.start", "spans.stop").alias("cleaned")
    )
    result = col("cleaned")
    return unwrap_keyed_rows(
        cleaned,
        text=result.text,
        n_words=result.n_words,
        n_removed=result.n_removed,
        removed_spans=result.spans,
    )
