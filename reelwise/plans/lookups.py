"""Jobs that precompute lookup and search results for serving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.operators import lookups, search
from reelwise.operators.frames import empty_dataframe
from reelwise.operators.matching import Corpus
from reelwise.plans.context import Job
from reelwise.plans.exchange import load_folders
from reelwise.sources.schemas import MOVIES_EXPORT, SIMILARITIES_EXPORT

Ids = Sequence[int] | None
Texts = Sequence[str] | None


def _filter_by_ids(df: DataFrame, key: str, ids: Ids) -> DataFrame:
    return df if ids is None else df.filter(col(key).isin(list(ids)))


def user_history(
    spark: SparkSession, data_dir: str, k: int = lookups.N_SHOWN, user_ids: Ids = None
) -> DataFrame:
    """List each user's top-rated movies with their titles.

    Movies no longer in the catalogue are excluded before ranking.
    """
    job = Job(spark, data_dir)
    return lookups.user_history(
        _filter_by_ids(job.current_ratings(), "user_id", user_ids),
        job.read("movies"),
        k,
    )


def user_recommendations(
    spark: SparkSession, data_dir: str, k: int = lookups.N_SHOWN, user_ids: Ids = None
) -> DataFrame:
    """List each user's top ``k`` stored recommendations with titles and scores."""
    job = Job(spark, data_dir)
    return lookups.user_recommendations(
        _filter_by_ids(job.stored_recommendations(), "user_id", user_ids),
        job.read("movies"),
        k,
    )


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    k: int = lookups.N_SIMILAR_SHOWN,
    movie_ids: Ids = None,
) -> DataFrame:
    """List each movie's most similar stored neighbours with their titles."""
    job = Job(spark, data_dir)
    return lookups.similar_movies(
        _filter_by_ids(job.stored_neighbours(), "movie_id", movie_ids),
        job.read("movies"),
        k,
    )


def user_profile_stats(
    spark: SparkSession, data_dir: str, top: int = lookups.PROFILE_RATINGS
) -> DataFrame:
    """Compute each user's rating count and mean, both over their ``top`` highest ratings and overall."""
    job = Job(spark, data_dir)
    users = lookups.known_users(job.read("ratings"), job.read("stored_recommendations"))
    return lookups.profile_stats(users, job.current_ratings(), job.read("movies"), top)


def recommended_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who have recommendations, with row numbers; empty if none are served yet."""
    return lookups.user_directory(
        Job(spark, data_dir).read("stored_recommendations", missing_ok=True)
    )


def user_dashboard_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a dashboard profile for each user with recommendations: rating stats, history and top recommendations."""
    job = Job(spark, data_dir, output_dir)
    profiles = lookups.dashboard_profiles(
        job.stored_recommendations(), job.current_ratings(), job.read("movies")
    )
    return job.table("user_pages").replace(profiles)


def search_titles(
    spark: SparkSession,
    data_dir: str,
    k: int = search.N_TITLE_HITS,
    texts: Texts = None,
) -> DataFrame:
    """Run all title search requests in one batch, or just the queries in ``texts``.

    Matching is case-insensitive and supports the SQL LIKE wildcards ``%`` and ``_``. Hits are ranked by ascending id.
    """
    job = Job(spark, data_dir)
    movies = job.read("movies")
    return search.search_with_titles(
        job.requests("title", texts), Corpus.of_field(movies, "title"), movies, k
    )


def movies_by_keyword(
    spark: SparkSession,
    data_dir: str,
    k: int = search.N_KEYWORD_HITS,
    texts: Texts = None,
) -> DataFrame:
    """Run all keyword search requests over genres and tags in one batch, or just the queries in ``texts``.

    Matching is as in ``search_titles``, but against each movie's whole document.
    """
    job = Job(spark, data_dir)
    return search.search_with_titles(
        job.requests("keyword", texts), job.corpus(), job.read("movies"), k
    )


def cold_start_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = search.N_COLD_START,
    pick: int = 1,
    texts: Texts = None,
) -> DataFrame:
    """Recommend without any rating history: resolve each title search to a movie and list its neighbours.

    ``pick`` is the 1-based rank of the search hit to use. Searches with fewer hits return no rows.
    """
    job = Job(spark, data_dir)
    return search.recommend_cold_start(
        job.requests("title", texts),
        job.read("movies"),
        job.stored_neighbours(),
        k,
        pick,
    )


def served_search_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    served_dir: str | None = None,
    titles: Texts = None,
    keywords: Texts = None,
) -> DataFrame:
    """Run searches against the serving tables only, returning hits with their labels and nearest neighbours.

    The tables are loaded from the export first, unless ``served_dir`` points to the output of an earlier load. If
    ``titles`` or ``keywords`` are provided, they are searched instead of the queries in ``lookup_requests``.
    """
    job = Job(spark, data_dir, output_dir)
    if served_dir is None:
        load_folders(job, [MOVIES_EXPORT, SIMILARITIES_EXPORT])
    serving_job = Job(spark, served_dir or job.output_dir)
    if (movies := serving_job.served_documents()) is None:
        if served_dir:
            raise FileNotFoundError(f"No catalogue has been loaded into {served_dir}")
        movies = empty_dataframe(spark, MOVIES_EXPORT.schema)
    if titles is None and keywords is None:
        requests = job.read("lookup_requests")
    else:
        requests = job.requests("title", titles or []).unionByName(
            job.requests("keyword", keywords or [])
        )
    return search.result_pages(
        requests, movies, serving_job.read("stored_similarities", missing_ok=True)
    )
