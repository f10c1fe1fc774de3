"""DuckDB SQL reference queries for the recommendation jobs."""

from reelwise.plans.context_sql import (
    CURRENT_RATINGS_CTE,
    DOCUMENTS_CTE,
    FEED_CTE,
    SIMILARITIES_CTE,
    RECOMMENDATIONS_CTE,
    SPLIT_CTE,
    rank,
)
from reelwise.plans.neighbours_sql import CONTENT_SIMILARITY_JOB

_HYBRID_SCORE_EXPR = "0.6::DOUBLE * als_score + 0.4::DOUBLE * content_score"

_CONTENT_SCORES_CTE = f"""{SPLIT_CTE}, {SIMILARITIES_CTE},
content AS (
    SELECT user_id, similar_movie_id AS movie_id, count(*) AS n_sources, max(similarity) AS content_score,
           sum(rating * similarity) / sum(rating) AS weighted_score
    FROM train JOIN links USING (movie_id) WHERE rating >= 3.5 GROUP BY 1, 2)"""

_LIKE_COUNTS_CTE = f"""{CURRENT_RATINGS_CTE},
like_counts AS (
    SELECT movie_id, count(*) FILTER (rating >= 3.5) AS n_likes
    FROM movies LEFT JOIN rated USING (movie_id) GROUP BY movie_id)"""

_PREFERENCE_MATCHES_CTE = f"""{DOCUMENTS_CTE},
interests AS (
    SELECT user_id, keywords IS NULL AS used_default,
           coalesce(keywords, ['Action', 'Comedy', 'Drama', 'Sci-Fi']) AS wanted
    FROM (SELECT user_id FROM user_preferences UNION SELECT user_id FROM ratings WHERE user_id IS NOT NULL)
    LEFT JOIN user_preferences USING (user_id)),
asked AS (SELECT user_id, unnest(wanted) AS keyword FROM interests),
found AS (
    SELECT keyword, movie_id FROM (SELECT DISTINCT keyword FROM asked) JOIN docs ON contains(text_features, keyword)),
suited AS (SELECT DISTINCT user_id, movie_id FROM asked JOIN found USING (keyword))"""

CONTENT_SCORES = f"WITH {_CONTENT_SCORES_CTE} SELECT * FROM content"

CONTENT_RECOMMENDATIONS = f"""
WITH {_CONTENT_SCORES_CTE}
SELECT user_id, {rank("user_id", "round(weighted_score, 9) DESC, movie_id")}, movie_id, title, weighted_score
FROM content JOIN movies USING (movie_id) ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 20"""

REBLEND_RECOMMENDATIONS = f"""
WITH {_CONTENT_SCORES_CTE}, {RECOMMENDATIONS_CTE},
candidates AS (
    SELECT user_id, movie_id, coalesce(als_score, 0) AS als_score, coalesce(content_score, 0) AS content_score
    FROM (SELECT user_id, movie_id, als_score FROM served WHERE als_score > 0)
    FULL JOIN content USING (user_id, movie_id))
SELECT user_id, {rank("user_id", f"round({_HYBRID_SCORE_EXPR}, 9) DESC, movie_id")}, * EXCLUDE (user_id), {_HYBRID_SCORE_EXPR} AS hybrid_score
FROM candidates QUALIFY rank <= 20"""

EXCLUDE_SEEN_RECOMMENDATIONS = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT user_id, movie_id, {rank("user_id", "hybrid_score DESC, movie_id")}, als_score, content_score, hybrid_score
FROM served ANTI JOIN ratings USING (user_id, movie_id)"""

REFRESH_ACTIVE_USERS = f"""
WITH {RECOMMENDATIONS_CTE}, {SIMILARITIES_CTE}, {FEED_CTE},
nearby AS (
    SELECT user_id, similar_movie_id AS movie_id, max(similarity) AS similarity
    FROM feed JOIN links USING (movie_id) WHERE rating >= 3.5 GROUP BY 1, 2),
candidates AS (
    SELECT user_id, movie_id, coalesce(als_score, 0) AS als_score, greatest(content_score, similarity) AS content_score
    FROM (FROM served SEMI JOIN feed USING (user_id)) FULL JOIN nearby USING (user_id, movie_id))
SELECT *, {_HYBRID_SCORE_EXPR} AS hybrid_score, true AS refreshed FROM candidates ANTI JOIN feed USING (user_id, movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round({_HYBRID_SCORE_EXPR}, 9) DESC, movie_id) <= 20
UNION ALL
SELECT *, false FROM served ANTI JOIN feed USING (user_id)"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {RECOMMENDATIONS_CTE}, {SIMILARITIES_CTE}, {CURRENT_RATINGS_CTE},
reasons AS (
    SELECT user_id, similar_movie_id AS movie_id, movie_id AS liked_movie_id, title AS liked_title, similarity, rating
    FROM rated JOIN movies USING (movie_id) JOIN links USING (movie_id) WHERE rating >= 3.5)
SELECT user_id, movie_id, count(liked_movie_id) OVER (PARTITION BY user_id, movie_id) AS n_reasons,
       liked_movie_id, liked_title, similarity
FROM served LEFT JOIN reasons USING (user_id, movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY similarity DESC, rating DESC, liked_movie_id) = 1"""

BACKFILL_SHORT_LISTS = f"""
WITH {RECOMMENDATIONS_CTE}, {_LIKE_COUNTS_CTE},
users AS (SELECT user_id FROM rated UNION SELECT user_id FROM served),
eligible AS (FROM (FROM users, like_counts) ANTI JOIN rated USING (user_id, movie_id))
SELECT user_id, {rank("user_id", "hybrid_score IS NULL, coalesce(hybrid_score, n_likes) DESC, movie_id")}, movie_id,
       if(hybrid_score IS NULL, 'popular', 'stored') AS origin
FROM eligible LEFT JOIN served USING (user_id, movie_id) QUALIFY rank <= 20"""

COLD_MOVIE_AUDIENCE = f"""
WITH {CURRENT_RATINGS_CTE},
cold AS (FROM ({CONTENT_SIMILARITY_JOB}) ANTI JOIN rated USING (movie_id)),
scored AS (
    SELECT c.movie_id, user_id, count(*) AS n_liked, sum(similarity) AS score
    FROM cold c JOIN rated r ON r.movie_id = c.similar_movie_id WHERE rating >= 3.5 GROUP BY ALL)
SELECT movie_id, {rank("movie_id", "round(score, 6) DESC, user_id")}, user_id, n_liked, score
FROM scored QUALIFY rank <= 20"""

PREFERENCE_MATCHES = f"""
WITH {_PREFERENCE_MATCHES_CTE}
SELECT user_id, used_default, count(movie_id) AS n_matches, min(movie_id) AS first_movie_id
FROM interests LEFT JOIN suited USING (user_id) GROUP BY ALL"""

PREFERENCE_RECOMMENDATIONS = f"""
WITH {_PREFERENCE_MATCHES_CTE}, {_LIKE_COUNTS_CTE}
SELECT user_id, {rank("user_id", "n_likes DESC, movie_id")}, movie_id, n_likes
FROM suited JOIN like_counts USING (movie_id) ANTI JOIN rated USING (user_id, movie_id) QUALIFY rank <= 15"""
