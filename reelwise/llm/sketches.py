"""FracMinHash document sketches (Irber et al., 2022), implemented with DataFrame operations only.

A sketch is an ascending array of the distinct shingle hashes below a fixed fraction of the hash range. It grows with
the text, and shingles are sampled consistently across texts. Sketch overlap therefore estimates the containment of a
short text in a long one, and the sketch of a set of documents is the union of their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    conv,
    count,
    explode,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
)

from reelwise.llm.corpus import bind, configure, shingle_hashes
from reelwise.operators.frames import as_skew_join_lookup

SHINGLE_WORDS = 5
SCALE = 8


def downsample_sketch(sketch: Column | str, scale: int) -> Column:
    """Downsample a finer sketch to ``scale`` by keeping the hashes in the lowest ``1 / scale`` of the hash range."""
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return F.filter(sketch, lambda value: value <= (2**63 - 1) // scale)


def compute_sketch(
    text: Column | str, width: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Compute a sketch of the full text, sampling about one in ``scale`` of its ``width``-word shingles.

    Case and punctuation are ignored. The sketch is empty if the text is null or has no words, and may be if very short.
    """
    return sort_array(
        array_distinct(downsample_sketch(shingle_hashes(text, width), scale))
    )


def with_sketches(
    documents: DataFrame, width: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add or replace the ``sketch`` column, computed from each row's text.

    Rows are processed independently, so duplicate rows, null ids, other columns and empty inputs pass through.
    """
    configure(documents.sparkSession)
    return documents.withColumn("sketch", compute_sketch("text", width, scale))


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles found in a ``reference`` of any size; null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; null if both are empty."""

    def divide_by_union_size(intersection_size: Column) -> Column:
        return try_divide(
            intersection_size, size(left) + size(right) - intersection_size
        )

    return bind(size(array_intersect(left, right)), divide_by_union_size)


def estimate_text_jaccard(
    left: Column | str,
    right: Column | str,
    left_sketch: Column | str,
    right_sketch: Column | str,
    width: int = SHINGLE_WORDS,
) -> Column:
    """Apply ``estimate_jaccard`` to the sketches, falling back to exact Jaccard over all shingles if both are empty.

    If neither text has any words, returns 1 if they are equal and 0 otherwise. Null is treated as an empty string.
    """
    exact = estimate_jaccard(
        *(array_distinct(shingle_hashes(text, width)) for text in (left, right))
    )
    is_equal = coalesce(left, lit("")) == coalesce(right, lit(""))
    return coalesce(
        estimate_jaccard(left_sketch, right_sketch), exact, is_equal.cast("double")
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialise a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(hex_string: Column | str) -> Column:
    """Deserialise a sketch produced by ``sketch_to_hex``."""
    hex_hashes = regexp_extract_all(hex_string, lit("[0-9a-f]{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("bigint"))


def merge_sketches_by_group(sketches: DataFrame, by: str) -> DataFrame:
    """Merge sketches per value of ``by``, including null. Returns one row per ``hash``, so groups can be any size."""
    return sketches.select(by, explode("sketch").alias("hash")).distinct()


def containment_in_corpus(
    sketches: DataFrame, corpus: DataFrame, by: str = "doc_id"
) -> DataFrame:
    """Estimate the containment of each document, or each ``by`` group, in the union of the ``corpus`` sketches.

    Returns ``by``, n_hashes and containment for each group with a non-empty merged sketch.
    """
    lookup = as_skew_join_lookup(
        corpus.select(
            explode("sketch").alias("hash"), lit(1).alias("_known")
        ).distinct()
    )
    joined = merge_sketches_by_group(sketches, by).join(lookup, "hash", "left")
    match_rate = count("_known") / count("*")
    return joined.groupBy(by).agg(
        count("*").alias("n_hashes"), match_rate.alias("containment")
    )
