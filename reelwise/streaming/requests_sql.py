"""DuckDB reference queries for the final output of the request streaming jobs."""

from reelwise.plans.lookups_sql import (
    COLD_START_RECOMMENDATIONS,
    MOVIES_BY_KEYWORD,
    SIMILAR_MOVIES,
    USER_RECOMMENDATIONS,
)

STREAM_LOOKUP_RESPONSES = f"""
WITH answers AS (
    SELECT request_id, rank, a.movie_id AS answer
    FROM lookup_requests JOIN ({USER_RECOMMENDATIONS}) a USING (user_id) WHERE kind = 'profile'
    UNION ALL
    SELECT request_id, rank, similar_movie_id
    FROM lookup_requests JOIN ({SIMILAR_MOVIES}) USING (movie_id) WHERE kind = 'similar'
    UNION ALL SELECT request_id, rank, similar_movie_id FROM ({COLD_START_RECOMMENDATIONS})
    UNION ALL SELECT request_id, rank, movie_id FROM ({MOVIES_BY_KEYWORD}))
SELECT request_id, kind, coalesce(list(answer ORDER BY rank) FILTER (answer IS NOT NULL), []) AS movie_ids
FROM lookup_requests LEFT JOIN answers USING (request_id) GROUP BY request_id, kind"""

STREAM_RECOMMENDATION_HITS = f"""
SELECT DISTINCT request_id, event_id, e.user_id, e.movie_id, rank, rating >= 3.5 AS liked
FROM lookup_requests r
JOIN rating_feed e
  ON e.user_id = r.user_id AND epoch_us(received_at) - epoch_us(requested_at) BETWEEN 0 AND 3599999999
JOIN ({USER_RECOMMENDATIONS}) s ON s.user_id = e.user_id AND s.movie_id = e.movie_id
WHERE kind = 'profile' AND rating BETWEEN 0.5 AND 5"""
