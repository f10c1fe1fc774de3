"""Queries that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from reelwise.llm import bpe, decontamination, language, lines, simhash, substrings
from reelwise.llm.corpus import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Codec:
    """Load the byte-level tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, repeated-passage spans and a digest of the remaining words."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised, 256).alias("kept_sha256"),
        "removed_spans",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the third flagged as ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = language.fit(documents.filter(~held_out))
    return language.identify_language(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report where each run first occurs in the corpus."""
    return lines.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, default_tokenizer(tokenizer_dir)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
