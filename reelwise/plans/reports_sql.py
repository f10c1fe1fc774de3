"""DuckDB SQL reference queries for the report jobs."""

from reelwise.plans.context_sql import (
    CURRENT_RATINGS_CTE,
    IN_CATALOGUE,
    RECOMMENDATIONS_CTE,
    rank,
)

_GENRES_CTE = """
genres_of AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '')"""

_IN_INT32_RANGE = "BETWEEN -2147483648 AND 2147483647"
_UNKNOWN_MOVIE = f"movie_id IS NOT NULL AND movie_id NOT {IN_CATALOGUE}"
_SOURCE_CHECKS = (
    ("ratings", "null_id", "user_id IS NULL OR movie_id IS NULL"),
    ("ratings", "bad_rating", "rating IS NULL OR rating NOT BETWEEN 0.5 AND 5"),
    ("ratings", "null_time", "rated_at IS NULL"),
    (
        "ratings",
        "wide_id",
        f"user_id NOT {_IN_INT32_RANGE} OR movie_id NOT {_IN_INT32_RANGE}",
    ),
    ("ratings", "unknown_movie", _UNKNOWN_MOVIE),
    ("movies", "no_title", "coalesce(title, '') = ''"),
    ("movies", "no_genres", "coalesce(genres, '') = ''"),
    (
        "movies",
        "shared_title",
        "title IN (SELECT title FROM movies WHERE title <> '' GROUP BY 1 HAVING count(*) > 1)",
    ),
    ("movie_tags", "null_id", "movie_id IS NULL"),
    ("movie_tags", "no_tag", "coalesce(tag, '') = ''"),
    ("movie_tags", "unknown_movie", _UNKNOWN_MOVIE),
)
_PAIR_KEYS = (
    ("ratings", "user_id", "movie_id"),
    ("stored_similarities", "movie_id", "similar_movie_id"),
    ("stored_recommendations", "user_id", "movie_id"),
)
_READINESS_CHECKS = (
    ("user_has_history", "user_id", "served", f"rated WHERE movie_id {IN_CATALOGUE}"),
    (
        "user_has_recommendations",
        "user_id",
        "served",
        f"served WHERE movie_id {IN_CATALOGUE}",
    ),
    (
        "movie_has_neighbours",
        "movie_id",
        "movies",
        f"stored_similarities WHERE similar_movie_id {IN_CATALOGUE}",
    ),
)

RATINGS_PREVIEW = """
SELECT (row_number() OVER (ORDER BY user_id, movie_id, rated_at, rating))::INT AS row_no, *
FROM ratings QUALIFY row_no <= 5"""

SOURCE_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS n_rows,
           (SELECT count(*) FROM {table} WHERE {failure_condition}) AS n_failed
    FROM {table}""" for table, check_name, failure_condition in _SOURCE_CHECKS)

SERVING_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {first_key}) AS n_subjects FROM {table}"
    for table, first_key, *_ in (("movies", "movie_id"), *_PAIR_KEYS)
)

SERVING_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {first_key} AS first_id, {second_key} AS second_id,
           if({first_key} IS NULL OR {second_key} IS NULL, 'null_key', 'repeated_key') AS problem,
           count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM {table} t GROUP BY {first_key}, {second_key} HAVING problem = 'null_key' OR n_rows > 1"""
    for table, first_key, second_key in _PAIR_KEYS
)

SERVING_READINESS_CHECK = f"WITH {CURRENT_RATINGS_CTE}, {RECOMMENDATIONS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, count(*) AS n_checked, count(*) FILTER (NOT answered) AS n_failed,
           min({key}) FILTER (NOT answered) AS first_failed_id, n_checked > 0 AND n_failed = 0 AS passed
    FROM (SELECT DISTINCT {key}, {key} IN (SELECT {key} FROM {lookup_source}) AS answered FROM {key_source})"""
    for check_name, key, key_source, lookup_source in _READINESS_CHECKS
)

RECOMMENDATION_EXPOSURE = f"""
WITH {RECOMMENDATIONS_CTE},
ranked AS (SELECT *, {rank("user_id", "hybrid_score DESC, movie_id")} FROM served WHERE movie_id {IN_CATALOGUE}),
cutoffs AS (SELECT unnest([1, 5, 10, 20]) AS cutoff),
slots AS (
    SELECT cutoff, count(*) FILTER (rank <= cutoff) AS x, count(*) FILTER (rank <= cutoff AND als_score = 0) AS zeros,
           row_number() OVER (PARTITION BY cutoff ORDER BY x) AS i, count(*) OVER (PARTITION BY cutoff) AS n
    FROM cutoffs, (movies LEFT JOIN ranked USING (movie_id)) GROUP BY cutoff, movie_id)
SELECT cutoff, coalesce(sum(x), 0)::BIGINT AS n_slots, coalesce(sum(zeros), 0)::BIGINT AS n_content_only,
       count(*) FILTER (x > 0) AS n_movies, n_movies / max(n) AS coverage,
       sum((2 * i - n - 1) * x) / nullif(max(n) * n_slots, 0) AS gini
FROM cutoffs LEFT JOIN slots USING (cutoff) GROUP BY cutoff"""

GENRE_SPECIALISATION = f"""
WITH {RECOMMENDATIONS_CTE}, {CURRENT_RATINGS_CTE}, {_GENRES_CTE},
liked AS (
    SELECT DISTINCT user_id, genre, true AS is_liked FROM rated JOIN genres_of USING (movie_id) WHERE rating >= 3.5)
SELECT user_id, count(DISTINCT movie_id) AS n_movies, count(DISTINCT genre) AS n_genres,
       count(DISTINCT genre) FILTER (is_liked IS NULL) AS n_new_genres,
       count(DISTINCT movie_id) FILTER (is_liked) / n_movies AS familiar_share
FROM served JOIN movies USING (movie_id) LEFT JOIN genres_of USING (movie_id) LEFT JOIN liked USING (user_id, genre)
GROUP BY user_id"""

EXACT_GENRE_AUDIENCE = f"""
WITH {CURRENT_RATINGS_CTE}, {_GENRES_CTE}
SELECT genre, year(make_timestamp(rated_at * 1000000))::INT AS rated_year, count(*) AS n_likes,
       count(DISTINCT user_id) AS n_users
FROM rated JOIN genres_of USING (movie_id) WHERE rating >= 3.5 AND rated_at IS NOT NULL GROUP BY ALL"""
