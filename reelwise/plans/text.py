"""Jobs that turn genres and tags into documents, tokens and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import documents, tfidf
from reelwise.plans.context import Job


def merged_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each tagged movie's tags into one string, whether or not the movie is in the catalogue."""
    return documents.merge_tags(Job(spark, data_dir).read("movie_tags"))


def movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's document from its genres and all its tags."""
    return Job(spark, data_dir).documents()


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lowercased tokens in each document before hashing."""
    return documents.term_counts(*Job(spark, data_dir).catalogue())


def label_tokens(
    spark: SparkSession, data_dir: str, n_genre_labels: int = documents.N_GENRE_LABELS
) -> DataFrame:
    """Split each movie's document into genre and tag display labels.

    The first ``n_genre_labels`` tokens are labelled as genres and the rest as tags, regardless of the actual genre count.
    """
    job = Job(spark, data_dir)
    if (served_docs := job.served_documents()) is not None:
        return documents.served_labels(served_docs, n_genre_labels)
    return documents.labels(*job.catalogue(), n_genre_labels)


def tfidf_vectors(
    spark: SparkSession, data_dir: str, n_buckets: int = tfidf.N_BUCKETS
) -> DataFrame:
    """Convert each document to an L2-normalized TF-IDF vector over hash buckets."""
    return tfidf.catalogue_vectors(*Job(spark, data_dir).catalogue(), n_buckets)


def vocabulary_buckets(
    spark: SparkSession, data_dir: str, n_buckets: int = tfidf.N_BUCKETS
) -> DataFrame:
    """List every token with its bucket and IDF weight to show hash collisions."""
    return tfidf.vocabulary(*Job(spark, data_dir).catalogue(), n_buckets)
