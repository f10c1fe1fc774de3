"""DuckDB reference SQL for the bias model. Factor model training can't be expressed in SQL."""

from reelwise.plans.context_sql import SPLIT_CTE


def _refit(cte_name: str, group_key: str, join_key: str, bias_table: str) -> str:
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT {group_key} AS id, count(*) AS n_ratings, sum(rating - mean - b.bias) / (count(*) + 5) AS bias
    FROM centred JOIN {bias_table} b ON b.id = {join_key} GROUP BY 1)"""


_SWEEPS = ",".join(
    _refit(f"movies_{n}", "movie_id", "user_id", f"users_{n - 1}")
    + ","
    + _refit(f"users_{n}", "user_id", "movie_id", f"movies_{n}")
    for n in range(1, 11)
)

BIAS_MODEL_FIT = f"""
WITH {SPLIT_CTE},
centred AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM train),
users_0 AS (SELECT DISTINCT user_id AS id, 0 AS bias FROM centred), {_SWEEPS}
SELECT *, bias + (SELECT avg(rating) FROM centred) AS expected_rating
FROM (SELECT 'user' AS side, * FROM users_10 UNION ALL SELECT 'movie', * FROM movies_10)"""
