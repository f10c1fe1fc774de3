"""Standard views of the input tables as DuckDB CTEs, shared by the jobs' reference SQL."""

VALID_RATING = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"
)


def latest_valid_ratings_sql(table: str) -> str:
    """Return SQL that selects the latest valid rating per user and movie from ``table``."""
    return f"""
    SELECT user_id, movie_id, rating, rated_at FROM {table} WHERE {VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


def rank(partition_by: str, order_by: str) -> str:
    """Return SQL for a 1-based, 32-bit ``rank`` column."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank"


CURRENT_RATINGS_CTE = f"rated AS ({latest_valid_ratings_sql('ratings')})"
FEED_CTE = f"feed AS ({latest_valid_ratings_sql('rating_feed')})"
SPLIT_CTE = f"""{CURRENT_RATINGS_CTE},
split AS (
    SELECT user_id, movie_id, rating,
           if(('0x' || md5('42:' || user_id || ':' || movie_id)[1:8])::BIGINT % 100 >= 80, 'test', 'train') AS split
    FROM rated),
train AS (SELECT user_id, movie_id, rating FROM split WHERE split = 'train'),
test AS (SELECT user_id, movie_id, rating FROM split WHERE split = 'test')"""

RECOMMENDATIONS_CTE = "served AS (SELECT DISTINCT * FROM stored_recommendations)"
SIMILARITIES_CTE = "links AS (SELECT DISTINCT * FROM stored_similarities)"
IN_CATALOGUE = "IN (SELECT movie_id FROM movies)"


def documents_cte(table: str) -> str:
    """Return the ``docs`` CTE, which builds a document for each movie in ``table``."""
    return f"""docs AS (
    SELECT movie_id, title, concat_ws(' ', replace(genres, '|', ' '), coalesce(tag_text, '')) AS text_features
    FROM {table} LEFT JOIN (
        SELECT movie_id, string_agg(tag, ' ' ORDER BY encode(tag)) AS tag_text FROM movie_tags GROUP BY movie_id
    ) USING (movie_id))"""


DOCUMENTS_CTE = documents_cte("movies")
