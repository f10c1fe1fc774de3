"""Deduplicate runs of lines using a suffix array over line IDs. Uses DataFrame operations only.

Unique lines cannot be part of a duplicate run, so they only delimit the sequences of repeated lines. In the suffix
array of those sequences, suffixes that start with the same run form an interval, and the longest common prefix (LCP)
of its first and last suffix is the longest run they all share. The first occurrence in each interval is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.llm.corpus import KEY, MAX_DOC_ID, bind, wrap_with_key, unwrap_keyed_rows
from reelwise.llm.suffixes import SuffixArray, with_sparse_rank
from reelwise.scratch import store

MIN_LINES = 2
LONG_LINE_LENGTH = 50
MIN_COPIES = 3
_BLANKS = " \t\x0b\x0c\r"
_LINE_HASH_COLUMNS = ["hash", "second_hash"]


def _find_repeated_lines(
    keyed_docs: DataFrame, long_line_length: int | None, min_copies: int | None
) -> DataFrame:
    """Return repeated lines with line_no, place (index among non-blank lines), counts_alone and rank (line ID)."""

    def build_line_struct(line: Column, line_no: Column) -> Column:
        is_long = (
            lit(False) if long_line_length is None else length(line) >= long_line_length
        )
        flags = is_long.alias("is_long"), (
            ~is_long & ~line.rlike(r"[\p{L}\p{N}]")
        ).alias("is_trivial")
        hashes = xxhash64(line).alias("hash"), xxhash64(lit(1), line).alias(
            "second_hash"
        )
        return when(line != "", struct(line_no.alias("line_no"), *flags, *hashes))

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_BLANKS)))
    doc_lines = keyed_docs.select(
        *KEY, array_compact(transform(trimmed, build_line_struct)).alias("lines")
    )
    lines = doc_lines.dropDuplicates(KEY).select(
        *KEY, posexplode("lines").alias("place", "line")
    )
    lines = store(lines.select(*KEY, "place", "line.*"), "lines")
    is_common = lit(False) if min_copies is None else col("count") >= min_copies
    repeated = lines.groupBy(_LINE_HASH_COLUMNS).count().filter(col("count") > 1)
    repeated = with_sparse_rank(
        repeated.select(*_LINE_HASH_COLUMNS, is_common.alias("is_common")),
        _LINE_HASH_COLUMNS,
    )
    is_removable = col("is_long") | (col("is_common") & ~col("is_trivial"))
    return lines.join(repeated, _LINE_HASH_COLUMNS).select(
        *KEY, "place", "line_no", is_removable.alias("counts_alone"), "rank"
    )


def _find_duplicate_runs(
    keyed_docs: DataFrame,
    min_lines: int,
    long_line_length: int | None,
    min_copies: int | None,
) -> DataFrame:
    """Return all repeated lines, plus a row with ``n_lines`` and ``source`` at the start of each duplicate run."""
    suffix_array = SuffixArray.build(
        _find_repeated_lines(keyed_docs, long_line_length, min_copies),
        KEY,
        through=min_lines,
    )
    suffixes = suffix_array.suffixes()
    interval_key = ["is_single", "interval"]
    run_interval = struct(
        lit(False).alias("is_single"),
        suffix_array.interval(min_lines).alias("interval"),
    )
    line_interval_id = when(col("counts_alone"), suffix_array.interval(1))
    line_interval = struct(
        lit(True).alias("is_single"), line_interval_id.alias("interval")
    )
    members = suffixes.select("*", inline(array(run_interval, line_interval))).filter(
        isnotnull("interval")
    )
    suffix = struct("ranks", "remaining", *KEY, "place")
    position = struct(*KEY, "line_no")
    bounds = F.min(suffix).alias("low"), F.max(suffix).alias("high")
    intervals = members.groupBy(interval_key).agg(
        *bounds, F.min(position).alias("source"), count("*").alias("n_copies")
    )
    intervals = store(intervals.filter(col("n_copies") > 1), "intervals")
    single_lines = intervals.filter("is_single").withColumn("lcp", lit(1))
    runs = suffix_array.with_common_prefix(
        intervals.filter(~col("is_single"))
    ).unionByName(single_lines)
    duplicates = members.join(
        runs.select(*interval_key, "source", "lcp"), interval_key
    ).filter(position != col("source"))
    duplicates = duplicates.select(
        *KEY, "place", "line_no", "source", col("lcp").alias("n_lines")
    )
    return duplicates.unionByName(
        suffixes.select(*KEY, "place", "line_no"), allowMissingColumns=True
    )


def _collect_deletions(duplicate_runs: DataFrame) -> DataFrame:
    """Collect each affected document's deleted line numbers and maximal runs (those not contained in another)."""
    preceding = (
        Window.partitionBy(KEY)
        .orderBy("place", desc("n_lines"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_end = col("place") + col("n_lines")
    with_max_end = duplicate_runs.withColumn(
        "reached", coalesce(F.max(run_end).over(preceding), lit(0))
    )
    deleted = with_max_end.filter(
        isnotnull("n_lines") | (col("reached") > col("place"))
    )
    source_id = nullif("source._doc", lit(MAX_DOC_ID)).alias("source_doc_id")
    run = struct(
        "line_no", "n_lines", source_id, col("source.line_no").alias("source_line_no")
    )
    maximal_runs = sort_array(collect_list(when(run_end > col("reached"), run)))
    return deleted.groupBy(KEY).agg(
        collect_set("line_no").alias("deleted"), maximal_runs.alias("runs")
    )


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    long_line_length: int | None = LONG_LINE_LENGTH,
    min_copies: int | None = MIN_COPIES,
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence by doc_id and then line number.

    A run qualifies if it has at least ``min_lines`` lines. A single line qualifies if it has at least
    ``long_line_length`` characters, or contains a letter or digit and occurs at least ``min_copies`` times in the
    corpus (None disables either check). Boilerplate is thus removed regardless of length, while a closing brace or a
    rare short line is removed only as part of a run. Lines are split on line feeds and identified by a 128-bit hash
    of their trimmed text. Blank lines are ignored when matching and preserved in the output.

    Returns every row with ``text`` rewritten, plus n_lines_removed and removed_runs: the line_no (zero-based),
    n_lines (excluding blanks), source_doc_id and source_line_no of each run, extended as far as all its occurrences
    match. Existing columns with those names are overwritten; others are preserved. Null and empty texts are
    unchanged. A null doc_id sorts last, and different texts sharing a doc_id are ordered by hash. Rows with the same
    doc_id and text are treated as one document and get the same result. Empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    keyed_docs = wrap_with_key(documents)
    deletions = store(
        _collect_deletions(
            _find_duplicate_runs(keyed_docs, min_lines, long_line_length, min_copies)
        ),
        "deleted-lines",
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "deleted")
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Hint a sort-merge join: the arrays take 20x their on-disk size in memory, so a size-based broadcast is unsafe.
    return unwrap_keyed_rows(
        keyed_docs.join(deletions.hint("merge"), KEY, "left"),
        text=when(isnull("deleted"), col("text")).otherwise(
            bind(split("text", "\n"), rebuild_text)
        ),
        n_lines_removed=coalesce(array_size("deleted"), lit(0)).cast("bigint"),
        removed_runs=coalesce("runs", array()),
    )
