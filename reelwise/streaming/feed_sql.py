"""DuckDB reference queries for the final output of the rating feed streaming jobs."""

from reelwise.plans.context_sql import FEED_CTE, VALID_RATING, rank

STREAM_RATING_UPSERTS = f"""
SELECT user_id, movie_id, rating, rated_at, event_id FROM rating_feed WHERE {VALID_RATING}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC, event_id) = 1
"""

STREAM_USER_PROFILES = f"""
WITH {FEED_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) FILTER (rating >= 3.5) AS n_likes,
       first(movie_id ORDER BY rating DESC, rated_at DESC NULLS LAST, movie_id) AS top_movie_id
FROM feed GROUP BY user_id"""

STREAM_LIKE_RECOMMENDATIONS = f"""
WITH {FEED_CTE},
candidates AS (
    SELECT user_id, similar_movie_id AS movie_id, max(similarity) AS content_score
    FROM feed JOIN stored_similarities USING (movie_id) WHERE rating >= 3.5 GROUP BY 1, 2)
SELECT user_id, {rank("user_id", "content_score DESC, movie_id")}, movie_id, content_score
FROM candidates ANTI JOIN feed USING (user_id, movie_id) QUALIFY rank <= 20"""

STREAM_DAILY_MOVIE_ACTIVITY = f"""
SELECT make_timestamp(rated_at * 1000000)::DATE AS rated_day, movie_id, count(*) AS n_events,
       count(*) FILTER (rating >= 3.5) AS n_likes, avg(rating) AS avg_rating,
       count(*) FILTER (epoch_us(received_at) > (rated_at + 3600) * 1000000) AS n_late
FROM (SELECT DISTINCT * FROM rating_feed WHERE {VALID_RATING} AND rated_at IS NOT NULL) GROUP BY ALL"""
