"""Monitoring reports on served recommendations and their audiences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    size,
    try_divide,
    when,
    year,
)

from reelwise.functions.dates import day_of_seconds
from reelwise.functions.ratings import is_like
from reelwise.functions.text import genre_names
from reelwise.operators.frames import filter_to_catalogue, report_rows
from reelwise.operators.hybrid import SCORES, top_k_per_user
from reelwise.operators.ranking import collect_in_rank_order, top_k
from reelwise.operators.similarity import N_NEIGHBOURS

CUTOFFS = (1, 5, 10, 20)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# These give a rank error of 1 in 10,000 for quantiles and a standard error of 0.8% for HyperLogLog user counts.
QUANTILE_ACCURACY = 10_000
SKETCH_BITS = 14


def exposure(
    recommendations: DataFrame, movies: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute catalogue coverage and the Gini coefficient of movie exposure at each rank cutoff.

    The Gini coefficient is computed from a histogram of recommendation slots per movie. The histogram has fewer
    than sqrt(2 * n_slots) rows, and the catalogue itself is never sorted.
    """
    n_catalogue = lit(float(movies.count()))
    ranked = top_k_per_user(
        filter_to_catalogue(recommendations, movies), col("hybrid_score"), max(cutoffs)
    )
    histogram = (
        ranked.withColumn("cutoff", explode(lit(list(cutoffs))))
        .filter(col("rank") <= col("cutoff"))
        .groupBy("cutoff", "movie_id")
        .agg(
            count("*").alias("slots"),
            count_if(col("als_score") == 0).alias("content_only"),
        )
        .groupBy("cutoff", "slots")
        .agg(count("*").alias("n"), F.sum("content_only").alias("content_only"))
    )
    n_above = F.sum("n").over(
        Window.partitionBy("cutoff").orderBy(desc("slots"))
    ) - col("n")
    n_below = n_catalogue - n_above - col("n")
    totals = (
        histogram.withColumn("lead", (n_below - n_above) * col("n") * col("slots"))
        .groupBy("cutoff")
        .agg(
            F.sum(col("n") * col("slots")).alias("n_slots"),
            F.sum("content_only").alias("n_content_only"),
            F.sum("n").alias("n_movies"),
            F.sum("lead").alias("lead"),
        )
    )
    report = (
        report_rows(movies.sparkSession, "cutoff", cutoffs)
        .join(totals, "cutoff", "left")
        .fillna(0)
    )
    return report.withColumns(
        {
            "coverage": try_divide("n_movies", n_catalogue),
            "gini": try_divide("lead", n_catalogue * col("n_slots")),
        }
    ).drop("lead")


def genre_specialisation(
    recommendations: DataFrame, likes: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compare each user's recommended and liked genres: n_movies, n_genres, n_new_genres, familiar_share."""
    genres = movies.select("movie_id", explode_outer(genre_names()).alias("genre"))
    liked_genres = (
        likes.join(genres, "movie_id")
        .select("user_id", "genre", lit(True).alias("is_liked"))
        .distinct()
    )
    recommended_genres = recommendations.join(genres, "movie_id").join(
        liked_genres, ["user_id", "genre"], "left"
    )
    n_movies = count_distinct("movie_id")
    return recommended_genres.groupBy("user_id").agg(
        n_movies.alias("n_movies"),
        count_distinct("genre").alias("n_genres"),
        count_distinct(when(col("is_liked").isNull(), col("genre"))).alias(
            "n_new_genres"
        ),
        (count_distinct(when(col("is_liked"), col("movie_id"))) / n_movies).alias(
            "familiar_share"
        ),
    )


def neighbour_drift(
    fresh: DataFrame, stored: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Measure the Jaccard overlap between each movie's newly ranked neighbours and its top ``k`` stored ones."""
    pair_columns = ["movie_id", "similar_movie_id"]
    served = top_k(stored, ["movie_id"], [desc("similarity"), "similar_movie_id"], k)
    fresh_lists, stored_lists = (
        ranked.select(*pair_columns, "rank")
        .groupBy("movie_id")
        .agg(collect_in_rank_order("similar_movie_id").alias(name))
        for name, ranked in (("fresh", fresh), ("stored", served))
    )
    fresh_ids = coalesce("fresh", array())
    stored_ids = coalesce("stored", array())
    n_common = size(array_intersect(fresh_ids, stored_ids))
    return fresh_lists.join(stored_lists, "movie_id", "full").select(
        "movie_id",
        size(fresh_ids).cast("bigint").alias("n_fresh"),
        size(stored_ids).cast("bigint").alias("n_stored"),
        n_common.cast("bigint").alias("n_common"),
        (n_common / size(array_union(fresh_ids, stored_ids))).alias("overlap"),
        coalesce(get("fresh", 0) == get("stored", 0), lit(False)).alias("same_top"),
    )


def genre_audiences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count likes and their approximate distinct users per genre and UTC year."""
    likes = ratings.filter(is_like() & col("rated_at").isNotNull())
    return (
        likes.join(
            movies.select("movie_id", explode(genre_names()).alias("genre")), "movie_id"
        )
        .groupBy("genre", year(day_of_seconds("rated_at")).alias("rated_year"))
        .agg(
            count("*").alias("n_likes"),
            hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_BITS)).alias(
                "approx_users"
            ),
        )
    )


def score_quantiles(
    recommendations: DataFrame,
    neighbours: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of each served score column: score_name, pct, n_values, score."""
    values = recommendations.unpivot([], SCORES, "score_name", "value").unionByName(
        neighbours.unpivot([], ["similarity"], "score_name", "value")
    )
    quantiles = values.groupBy("score_name").agg(
        count("*").alias("n_values"),
        percentile_approx(
            "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
        ).alias("score"),
        lit(list(percentiles)).alias("pct"),
    )
    return quantiles.select(
        "score_name", "n_values", inline(arrays_zip("pct", "score"))
    ).select("score_name", "pct", "n_values", "score")
