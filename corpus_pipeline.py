"""Corpus preprocessing pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output documents, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from reelwise.llm import bpe, decontamination, language, lines, simhash
from reelwise.llm.corpus import read_table
from reelwise.llm.queries import default_tokenizer
from reelwise.scratch import store


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with no letters or no clear language."""
    return language.drop_unidentified(docs, language.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and update ``n_chars``. Drop documents that this leaves blank."""
    deduped_df = lines.remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    is_changed = col("n_lines_removed") > 0
    filtered_df = deduped_df.filter(~is_changed | col("text").rlike(r"\S"))
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return filtered_df.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, n_tokens and round_trips (whether the ids decode back to the original text)."""
    return bpe.encode_checked(docs, default_tokenizer())


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
