"""DuckDB reference queries for the evaluation jobs."""

from reelwise.plans.context_sql import RECOMMENDATIONS_CTE, SPLIT_CTE, rank

_STORED_RANKS_CTE = f"""{RECOMMENDATIONS_CTE}, {SPLIT_CTE},
ranked AS (
    SELECT 'hybrid' AS model, user_id, movie_id, {rank("user_id", "hybrid_score DESC, movie_id")} FROM served
    UNION ALL
    SELECT 'als', user_id, movie_id, {rank("user_id", "als_score DESC, movie_id")} FROM served WHERE als_score > 0)"""

_METRICS_CTE = """
paired AS (
    SELECT model, user_id, predicted, actual
    FROM (SELECT model, user_id, list(movie_id ORDER BY rank) AS predicted FROM ranked WHERE rank <= 20 GROUP BY ALL)
    JOIN (SELECT user_id, list(movie_id ORDER BY movie_id) AS actual FROM test WHERE rating >= 3.5 GROUP BY ALL)
    USING (user_id)),
hit_places AS (
    SELECT model, user_id, len(actual) AS n_relevant,
           list_filter(generate_series(1, len(predicted)), lambda i: list_contains(actual, predicted[i])) AS hits
    FROM paired),
metrics AS (
    SELECT model, user_id, n_relevant, len(hits) AS n_hits,
           coalesce(list_sum(list_transform(hits, lambda place, n: n / place)), 0) / n_relevant AS average_precision,
           coalesce(list_sum(list_transform(hits, lambda i: 1 / log2(i + 1))), 0)
               / list_sum(list_transform(generate_series(1, least(n_relevant, 20)), lambda i: 1 / log2(i + 1))) AS ndcg
    FROM hit_places)"""

_METRIC_AGGREGATES = "count(user_id) AS n_users, avg(average_precision) AS mean_ap, avg(ndcg) AS mean_ndcg"

EVALUATION_LISTS = f"WITH {_STORED_RANKS_CTE}, {_METRICS_CTE} SELECT * FROM paired"

USER_RANKING_METRICS = f"WITH {_STORED_RANKS_CTE}, {_METRICS_CTE} SELECT * FROM metrics"


def model_comparison_sql(ranks_cte: str) -> str:
    """Build SQL that compares the ALS and hybrid models, given CTEs that define ``ranked`` and ``test``."""
    return f"""
WITH {ranks_cte}, {_METRICS_CTE},
means AS (SELECT model, {_METRIC_AGGREGATES} FROM (VALUES ('als'), ('hybrid')) m(model) LEFT JOIN metrics USING (model) GROUP BY 1),
figures AS (
    SELECT model, unnest(['map', 'ndcg_at_20']) AS metric, n_users, unnest([mean_ap, mean_ndcg]) AS score FROM means)
SELECT s.*, s.score / nullif(base.score, 0) - 1 AS lift
FROM figures s JOIN figures base ON base.metric = s.metric AND base.model = 'als'"""


STORED_MODEL_COMPARISON = model_comparison_sql(_STORED_RANKS_CTE)

METRICS_BY_USER_ACTIVITY = f"""
WITH {_STORED_RANKS_CTE}, {_METRICS_CTE}
SELECT model, CASE WHEN n >= 100 THEN '100+' WHEN n >= 20 THEN '20-99' WHEN n >= 5 THEN '5-19' ELSE '0-4' END AS band,
       {_METRIC_AGGREGATES}, avg((n_hits > 0)::INT) AS hit_rate
FROM metrics LEFT JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY 1) USING (user_id) GROUP BY ALL"""

BLEND_WEIGHT_SWEEP = f"""
WITH {RECOMMENDATIONS_CTE}, {SPLIT_CTE},
weights AS (SELECT p::INT AS model, p / 100 AS w FROM range(0, 101, 10) r(p)),
ranked AS (
    SELECT model, user_id, movie_id,
           {rank("model, user_id", "round(w * als_score + (1 - w) * content_score, 9) DESC, movie_id")}
    FROM served, weights), {_METRICS_CTE},
means AS (SELECT model AS als_percent, {_METRIC_AGGREGATES} FROM weights LEFT JOIN metrics USING (model) GROUP BY model)
SELECT *, row_number() OVER (ORDER BY round(mean_ndcg, 9) DESC NULLS LAST, als_percent) = 1 AS is_best FROM means"""

LEARN_BLEND_WEIGHTS = f"""
WITH {RECOMMENDATIONS_CTE}, {SPLIT_CTE},
examples AS (
    SELECT als_score AS a, content_score AS c, hybrid_score, rating AS r, split
    FROM served JOIN split USING (user_id, movie_id)),
slopes AS (
    SELECT avg(a) AS mean_a, avg(c) AS mean_c, avg(r) AS mean_r,
           if(min(a) < max(a) AND min(c) < max(c) AND corr(a, c) ** 2 < 1 - 1e-12, 1 - corr(a, c) ** 2, NULL) AS apart,
           (regr_slope(r, a) - regr_slope(r, c) * regr_slope(c, a)) / apart AS als_weight,
           (regr_slope(r, c) - regr_slope(r, a) * regr_slope(a, c)) / apart AS content_weight
    FROM examples WHERE split = 'train'),
fit AS (SELECT mean_r - als_weight * mean_a - content_weight * mean_c AS intercept, * FROM slopes)
SELECT count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       intercept, als_weight, content_weight,
       sqrt(avg((intercept + als_weight * a + content_weight * c - r) ** 2) FILTER (split = 'test')) AS learned_rmse,
       sqrt(avg((hybrid_score - r) ** 2) FILTER (split = 'test')) AS fixed_rmse
FROM fit LEFT JOIN examples ON true GROUP BY intercept, als_weight, content_weight"""

RATING_ERROR_REPORT = f"""
WITH {RECOMMENDATIONS_CTE}, {SPLIT_CTE},
known AS (
    SELECT rating, (SELECT avg(rating) FROM train) AS overall, of_user, of_movie, als_score
    FROM test
    LEFT JOIN (SELECT user_id, avg(rating) AS of_user FROM train GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS of_movie FROM train GROUP BY 1) USING (movie_id)
    LEFT JOIN (FROM served WHERE als_score > 0) USING (user_id, movie_id)),
misses AS (
    SELECT predictor, rating - CASE predictor
        WHEN 'global_mean' THEN overall WHEN 'user_mean' THEN of_user WHEN 'movie_mean' THEN of_movie
        WHEN 'baseline' THEN of_user + of_movie - overall ELSE als_score END AS miss
    FROM unnest(['global_mean', 'user_mean', 'movie_mean', 'baseline', 'stored_als']) p(predictor)
    LEFT JOIN known ON true)
SELECT predictor, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM misses GROUP BY predictor"""
