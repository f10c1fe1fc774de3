"""DuckDB reference queries for the rating jobs."""

from reelwise.plans.context_sql import (
    CURRENT_RATINGS_CTE,
    FEED_CTE,
    SPLIT_CTE,
    latest_valid_ratings_sql,
)

CURRENT_RATINGS = latest_valid_ratings_sql("ratings")

TRAIN_TEST_SPLIT = f"WITH {SPLIT_CTE} SELECT * FROM split"

TRAINING_LIKES = f"WITH {SPLIT_CTE} SELECT * FROM train WHERE rating >= 3.5"

TEMPORAL_SPLIT = f"""
WITH {CURRENT_RATINGS_CTE},
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, movie_id) AS seq_no
    FROM rated)
SELECT user_id, movie_id, seq_no, rating, if(seq_no > n - n // 5, 'test', 'train') AS split FROM numbered"""

MERGE_RATING_FEED = f"""
WITH {CURRENT_RATINGS_CTE}, {FEED_CTE},
pooled AS (SELECT * FROM rated UNION ALL SELECT * FROM feed),
merged AS ({latest_valid_ratings_sql("pooled")})
SELECT m.*,
       CASE WHEN r.user_id IS NULL THEN 'inserted'
            WHEN r.rating <> m.rating OR r.rated_at IS DISTINCT FROM m.rated_at THEN 'updated'
            ELSE 'kept' END AS outcome
FROM merged m LEFT JOIN rated r ON r.user_id = m.user_id AND r.movie_id = m.movie_id"""
