"""TF-IDF over hashed term buckets, stored as one row per movie and bucket."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    log,
    sqrt,
    try_divide,
    unwrap_udt,
)

from reelwise.operators import documents
from reelwise.operators.frames import as_skew_join_lookup
from reelwise.scratch import materialize

# Number of hashed term buckets, i.e. the vector dimension.
N_BUCKETS = 2000


def with_bucket(tokens: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Add each ``token``'s ``bucket`` using Spark ML's ``HashingTF``. SQL's ``hash`` yields different buckets."""
    hasher = HashingTF(inputCol="_tokens", outputCol="_vector", numFeatures=n_buckets)
    hashed = hasher.transform(tokens.withColumn("_tokens", array("token")))
    return hashed.select(
        *tokens.columns, unwrap_udt("_vector")["indices"][0].alias("bucket")
    )


def term_frequencies(term_counts: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Sum token counts by movie and bucket. Columns: movie_id, bucket, tf."""
    return (
        with_bucket(term_counts, n_buckets)
        .groupBy("movie_id", "bucket")
        .agg(F.sum("n_occurrences").alias("tf"))
    )


def fit_idf(
    frequencies: DataFrame, n_movies: int, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Compute the IDF ``ln((N + 1) / (df + 1))`` of every bucket, including empty ones. Columns: bucket, df, idf."""
    buckets = frequencies.sparkSession.range(n_buckets, numPartitions=1).select(
        col("id").cast("int").alias("bucket")
    )
    bucket_usage = frequencies.select("bucket", lit(1).alias("used")).unionByName(
        buckets.withColumn("used", lit(0))
    )
    doc_frequencies = bucket_usage.groupBy("bucket").agg(F.sum("used").alias("df"))
    return doc_frequencies.withColumn("idf", log(lit(n_movies + 1) / (col("df") + 1)))


def l2_normalize(entries: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Scale each ``key_col`` group's values to unit L2 norm; a zero vector stays zero.

    A vector has at most one entry per bucket, which bounds the window size. Summing in a fixed order gives
    identical documents bitwise-identical weights.
    """
    window = (
        Window.partitionBy(key_col)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    norm = sqrt(F.sum(col(value_col) * col(value_col)).over(window))
    return entries.withColumn(
        value_col, coalesce(try_divide(value_col, norm), lit(0.0))
    )


def unit_vectors(frequencies: DataFrame, idf: DataFrame) -> DataFrame:
    """Weight term frequencies by the fitted ``idf`` and L2-normalize. Columns: movie_id, bucket, tf, idf, weight."""
    weighted = frequencies.join(as_skew_join_lookup(idf), "bucket").select(
        "movie_id", "bucket", "tf", "idf", (col("tf") * col("idf")).alias("weight")
    )
    return l2_normalize(weighted, "movie_id", "weight")


def catalogue_frequencies(
    movies: DataFrame, tags: DataFrame, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Compute and materialize the term frequencies of the given movies' documents."""
    return materialize(
        term_frequencies(documents.term_occurrences(movies, tags), n_buckets)
    )


def catalogue_vectors(
    movies: DataFrame, tags: DataFrame, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Build normalized TF-IDF vectors for all movies, fitting the IDF on those same movies."""
    frequencies = catalogue_frequencies(movies, tags, n_buckets)
    return unit_vectors(frequencies, fit_idf(frequencies, movies.count(), n_buckets))


def vocabulary(
    movies: DataFrame, tags: DataFrame, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Return every token with its counts, its bucket, the bucket's IDF and the number of tokens in that bucket."""
    counts = materialize(documents.term_counts(movies, tags))
    idf = fit_idf(term_frequencies(counts, n_buckets), movies.count(), n_buckets)
    tokens = with_bucket(
        counts.groupBy("token").agg(
            F.sum("n_occurrences").alias("n_occurrences"), count("*").alias("n_movies")
        ),
        n_buckets,
    )
    bucket_stats = (
        tokens.groupBy("bucket")
        .agg(count("*").alias("n_bucket_tokens"))
        .join(idf, "bucket")
    )
    return tokens.join(as_skew_join_lookup(bucket_stats), "bucket").select(
        "token", "bucket", "n_occurrences", "n_movies", "n_bucket_tokens", "idf"
    )
