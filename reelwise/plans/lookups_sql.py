"""DuckDB reference queries for the lookup jobs."""

from reelwise.plans.context_sql import (
    CURRENT_RATINGS_CTE,
    DOCUMENTS_CTE,
    SIMILARITIES_CTE,
    RECOMMENDATIONS_CTE,
    rank,
)
from reelwise.plans.deliveries_sql import parse_csv_sql
from reelwise.sources.schemas import MOVIES_EXPORT, SIMILARITIES_EXPORT, CsvLayout

_HISTORY_CTE = f"""{CURRENT_RATINGS_CTE},
history AS (
    SELECT user_id, {rank("user_id", "rating DESC, rated_at DESC NULLS LAST, movie_id")}, movie_id, title, rating
    FROM rated JOIN movies USING (movie_id))"""

_NEIGHBOURS_CTE = f"""{SIMILARITIES_CTE},
near AS (
    SELECT l.movie_id, {rank("l.movie_id", "similarity DESC, similar_movie_id")}, similar_movie_id, title, similarity
    FROM links l JOIN movies m ON m.movie_id = l.similar_movie_id)"""


def _search_hits_sql(kind: str, table: str, column: str, k: int) -> str:
    return f"""
    SELECT request_id, {rank("request_id", "m.movie_id")}, m.movie_id, title
    FROM lookup_requests JOIN {table} m ON lower({column}) LIKE '%' || lower(search_text) || '%'
    WHERE kind = '{kind}' QUALIFY rank <= {k}"""


def _load_export_sql(layout: CsvLayout) -> str:
    lines_sql = (
        f"FROM export_lines WHERE folder = '{layout.name}' AND file_name LIKE '%.csv'"
    )
    return f"""
    FROM ({parse_csv_sql(lines_sql, layout, " AND ".join(f"{name} IS NOT NULL" for name in layout.key))}) WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {", ".join(layout.key)})"""


USER_HISTORY = f"WITH {_HISTORY_CTE} SELECT * FROM history WHERE rank <= 10"

USER_RECOMMENDATIONS = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT user_id, {rank("user_id", "hybrid_score DESC, movie_id")}, movie_id, title,
       als_score, content_score, hybrid_score
FROM served JOIN movies USING (movie_id) QUALIFY rank <= 10"""

SIMILAR_MOVIES = f"WITH {_NEIGHBOURS_CTE} SELECT * FROM near WHERE rank <= 5"

USER_PROFILE_STATS = f"""
WITH {_HISTORY_CTE},
users AS (SELECT user_id FROM ratings WHERE user_id IS NOT NULL UNION SELECT user_id FROM stored_recommendations)
SELECT user_id, count(rating) FILTER (rank <= 100) AS n_ratings,
       coalesce(avg(rating) FILTER (rank <= 100), 0) AS avg_rating,
       count(rating) AS n_all, coalesce(avg(rating), 0) AS avg_all
FROM users LEFT JOIN history USING (user_id) GROUP BY user_id"""

RECOMMENDED_USERS = """
SELECT user_id, row_number() OVER (ORDER BY user_id) AS row_no, count(DISTINCT movie_id) AS n_movies
FROM stored_recommendations GROUP BY user_id"""

USER_DASHBOARD_PROFILES = f"""
WITH {_HISTORY_CTE},
figures AS (
    SELECT user_id, count(*) AS n, avg(rating) AS mean, list(movie_id ORDER BY rank) AS rated_ids
    FROM history WHERE rank <= 100 GROUP BY user_id),
shelves AS (
    SELECT user_id, list(movie_id ORDER BY rank) AS ids, list(title ORDER BY rank) AS titles
    FROM ({USER_RECOMMENDATIONS}) GROUP BY user_id)
SELECT user_id, coalesce(n, 0) AS n_ratings, coalesce(mean, 0) AS avg_rating, coalesce(rated_ids, []) AS history_ids,
       coalesce(ids, []) AS recommended_ids, coalesce(titles, []) AS recommended_titles
FROM (SELECT DISTINCT user_id FROM stored_recommendations)
LEFT JOIN figures USING (user_id) LEFT JOIN shelves USING (user_id)"""

SEARCH_TITLES = _search_hits_sql("title", "movies", "title", 10)

MOVIES_BY_KEYWORD = (
    f"WITH {DOCUMENTS_CTE} {_search_hits_sql('keyword', 'docs', 'text_features', 20)}"
)

COLD_START_RECOMMENDATIONS = f"""
WITH {_NEIGHBOURS_CTE}, picks AS ({_search_hits_sql("title", "movies", "title", 1)})
SELECT request_id, near.rank, movie_id AS picked_movie_id, similar_movie_id, near.title, similarity
FROM picks JOIN near USING (movie_id) WHERE near.rank <= 7"""

SERVED_SEARCH_JOB = rf"""
WITH catalogue AS ({_load_export_sql(MOVIES_EXPORT)}), links AS ({_load_export_sql(SIMILARITIES_EXPORT)}),
hits AS (
    SELECT kind, search_text, {rank("kind, search_text", "movie_id")}, movie_id, title,
           regexp_extract_all(coalesce(text_features, ''), '[^\t-\r\x85\pZ]+') AS labels
    FROM (SELECT DISTINCT kind, search_text FROM lookup_requests WHERE kind IN ('title', 'keyword'))
    JOIN catalogue ON lower(if(kind = 'title', title, text_features)) LIKE '%' || lower(search_text) || '%'
    QUALIFY rank <= if(kind = 'title', 5, 20)),
near AS (
    SELECT l.movie_id, {rank("l.movie_id", "similarity DESC NULLS LAST, similar_movie_id")},
           similar_movie_id, title, similarity
    FROM links l JOIN catalogue m ON m.movie_id = l.similar_movie_id QUALIFY rank <= 7),
lists AS (
    SELECT movie_id, list(similar_movie_id ORDER BY rank) AS ids, list(title ORDER BY rank) AS titles,
           list(similarity ORDER BY rank) AS scores
    FROM near GROUP BY movie_id)
SELECT kind, search_text, rank, movie_id, title, labels[:3] AS genre_labels, labels[4:] AS tag_labels,
       coalesce(ids, []) AS similar_ids, coalesce(titles, []) AS similar_titles, coalesce(scores, []) AS similarities
FROM hits LEFT JOIN lists USING (movie_id)"""
