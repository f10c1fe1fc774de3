"""Streaming jobs that process user lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from reelwise.operators import activity, lookups, search
from reelwise.operators.frames import union_all
from reelwise.operators.matching import Corpus
from reelwise.operators.ranking import collect_in_rank_order
from reelwise.scratch import materialize
from reelwise.session import run_concurrently
from reelwise.streaming.context import StreamJob


def stream_lookup_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Respond to each profile, similar-movie, title and keyword request exactly once, using the serving tables."""
    job = StreamJob("lookup_responses", spark, data_dir, output_dir)
    responses = job.append_table(
        "responses", "request_id bigint, kind string, movie_ids array<bigint>"
    )
    movies = job.read("movies")
    recs = lookups.user_recommendations(job.stored_recommendations(), movies)
    similar = lookups.similar_movies(
        job.stored_neighbours(),
        movies,
        max(search.N_COLD_START, lookups.N_SIMILAR_SHOWN),
    )
    recs_by_user, neighbours_by_movie, documents = run_concurrently(
        spark,
        lambda: materialize(
            recs.groupBy("user_id").agg(
                collect_in_rank_order("movie_id").alias("movie_ids")
            )
        ),
        lambda: materialize(
            similar.groupBy("movie_id").agg(
                collect_in_rank_order("similar_movie_id").alias("movie_ids")
            )
        ),
        lambda: job.corpus().materialized(),
    )

    def join_top_neighbours(requests: DataFrame, k: int) -> DataFrame:
        return requests.join(neighbours_by_movie, "movie_id").withColumn(
            "movie_ids", F.slice("movie_ids", 1, k)
        )

    def process_batch(requests: DataFrame, version: int) -> None:
        def filter_by_kind(kind: str) -> DataFrame:
            return requests.filter(col("kind") == kind)

        title_matches, keyword_matches = run_concurrently(
            spark,
            lambda: search.search(
                filter_by_kind("title"), Corpus.of_field(movies, "title"), 1
            ),
            lambda: search.search(
                filter_by_kind("keyword"), documents, search.N_KEYWORD_HITS
            ),
        )
        result_dfs = [
            filter_by_kind("profile").join(recs_by_user, "user_id"),
            join_top_neighbours(filter_by_kind("similar"), lookups.N_SIMILAR_SHOWN),
            join_top_neighbours(title_matches, search.N_COLD_START),
            keyword_matches.groupBy("request_id").agg(
                collect_in_rank_order("movie_id").alias("movie_ids")
            ),
        ]
        results = union_all(df.select("request_id", "movie_ids") for df in result_dfs)
        batch_responses = requests.select("request_id", "kind").join(
            results, "request_id", "left"
        )
        responses.append(
            batch_responses.withColumn("movie_ids", coalesce("movie_ids", array())),
            version,
        )

    job.run(job.stream("lookup_requests"), process_batch)
    return responses.read()


def stream_recommendation_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Join the request and rating streams to find recommendations rated within an hour of being shown.

    By default there is no watermark, so rows can arrive in any order and join state is kept indefinitely. If the
    sources have bounded lateness, pass it as ``max_delay`` (e.g. ``"2 days"``) so that older state is evicted.
    """
    job = StreamJob("recommendation_hits", spark, data_dir, output_dir)
    recs, requests, events = run_concurrently(
        spark,
        lambda: materialize(
            lookups.user_recommendations(
                job.stored_recommendations(), job.read("movies")
            )
        ),
        lambda: job.stream("lookup_requests"),
        lambda: job.stream("rating_feed"),
    )
    if max_delay:
        requests = requests.withWatermark("requested_at", max_delay)
        events = events.withWatermark("received_at", max_delay)
    hits = activity.recommendation_hits(requests, events, recs)
    table = job.append_table("hits", hits.schema.toDDL())
    job.run(hits, table.append)
    return table.read()
