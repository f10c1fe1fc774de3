"""Shared utilities for corpus operators: table schemas, session defaults, row keys, word splitting and shingling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.session import JOB_DEFAULTS, apply_session_defaults

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

CORPUS_DEFAULTS = {
    **JOB_DEFAULTS,
    # Python workers use tens of bytes of memory per byte of text in a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

KEY = ["_doc", "_variant"]
MAX_DOC_ID = 2**63 - 1


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session defaults that corpus operators rely on, without overriding user settings."""
    return apply_session_defaults(spark, CORPUS_DEFAULTS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLES[name])
        .parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    )


def wrap_with_key(documents: DataFrame) -> DataFrame:
    """Return ``KEY``, ``text`` and a ``row`` struct that nests the original columns to avoid name collisions.

    The key is never null. It sorts by doc_id, nulls last, and distinguishes different texts with the same doc_id.
    Rows share a key only if both their doc_id and text match.
    """
    configure(documents.sparkSession)
    return documents.select(
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("_doc"),
        xxhash64("text", isnull("text"), isnull("doc_id")).alias("_variant"),
        "text",
        struct("*").alias("row"),
    )


def unwrap_keyed_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``wrap_with_key``. Each of ``columns`` replaces the column of the same name or is appended."""
    new_cols = dict(columns)
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def normalised_words(text: Column | str) -> Column:
    """Extract lowercase words (runs of letters, marks and digits). Null text returns an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _map_shingles(
    text: Column | str, width: int, combine: Callable[..., Column]
) -> Column:
    def map_windows(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
        starts = when(size(words) > 0, starts).otherwise(array().cast("array<int>"))
        return transform(
            starts,
            lambda start: combine(
                *(get(words, start + offset) for offset in range(width))
            ),
        )

    return bind(normalised_words(text), map_windows)


def shingles(text: Column | str, width: int) -> Column:
    """Return space-joined shingles of ``width`` normalised words.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    return _map_shingles(text, width, lambda *words: concat_ws(" ", *words))


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return a hash in [0, 2^63 - 1] for each shingle, without materializing the shingle strings."""
    return _map_shingles(
        text, width, lambda *words: shiftrightunsigned(xxhash64(*words), 1)
    )
