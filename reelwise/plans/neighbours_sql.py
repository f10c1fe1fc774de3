"""DuckDB reference queries for the similarity jobs, using brute-force pairwise scoring."""

from reelwise.plans.context_sql import (
    CURRENT_RATINGS_CTE,
    DOCUMENTS_CTE,
    IN_CATALOGUE,
    SIMILARITIES_CTE,
    documents_cte,
    rank,
)
from reelwise.plans.deliveries_sql import MERGE_MOVIE_DELIVERY
from reelwise.plans.text_sql import VECTORS_CTE, WORDS_CTE

_SIMILARITY_ORDER = "similarity DESC, similar_movie_id"

_COSINES_CTE = f"""{VECTORS_CTE},
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, round(sum(a.weight * b.weight), 6) AS similarity
    FROM vectors a JOIN vectors b USING (bucket) GROUP BY ALL),
close AS (SELECT * FROM cosines WHERE similarity > 0.1 AND movie_id <> similar_movie_id)"""

CONTENT_SIMILARITY_JOB = f"""
WITH {DOCUMENTS_CTE}, {_COSINES_CTE}
SELECT movie_id, {rank("movie_id", _SIMILARITY_ORDER)}, similar_movie_id, similarity FROM close QUALIFY rank <= 20"""

COSINE_PAIRS = f"""
WITH {DOCUMENTS_CTE}, {_COSINES_CTE}
SELECT movie_id AS movie_a, similar_movie_id AS movie_b, similarity FROM close WHERE movie_id < similar_movie_id"""

DIRECTIONAL_NEIGHBOURS = f"""
WITH {DOCUMENTS_CTE}, {_COSINES_CTE}
SELECT movie_id, side, {rank("movie_id, side", _SIMILARITY_ORDER)}, similar_movie_id, similarity
FROM (SELECT *, if(similar_movie_id > movie_id, 'higher', 'lower') AS side FROM close) QUALIFY rank <= 20"""

NEW_MOVIE_NEIGHBOURS = f"""
WITH extended AS (
    SELECT movie_id, title, genres FROM movies
    UNION ALL SELECT movie_id, title, genres FROM ({MERGE_MOVIE_DELIVERY}) WHERE outcome = 'inserted'),
{documents_cte("extended")}, {_COSINES_CTE}
SELECT movie_id, {rank("movie_id", _SIMILARITY_ORDER)}, similar_movie_id, similarity FROM close
WHERE movie_id NOT {IN_CATALOGUE} AND similar_movie_id {IN_CATALOGUE} QUALIFY rank <= 20"""

RESCORE_STORED_PAIRS = f"""
WITH {DOCUMENTS_CTE}, {_COSINES_CTE}, {SIMILARITIES_CTE}
SELECT movie_id, similar_movie_id, l.similarity AS stored_similarity, coalesce(c.similarity, 0) AS cosine,
       cosine > 0.1 AS still_similar
FROM links l LEFT JOIN cosines c USING (movie_id, similar_movie_id)"""

NEIGHBOUR_DRIFT = f"""
WITH {SIMILARITIES_CTE}, fresh AS ({CONTENT_SIMILARITY_JOB}),
kept AS (SELECT *, {rank("movie_id", _SIMILARITY_ORDER)} FROM links QUALIFY rank <= 20)
SELECT movie_id, count(f.rank) AS n_fresh, count(k.rank) AS n_stored, count(f.rank + k.rank) AS n_common,
       n_common / count(*) AS overlap, coalesce(bool_or(f.rank = 1 AND k.rank = 1), false) AS same_top
FROM fresh f FULL JOIN kept k USING (movie_id, similar_movie_id) GROUP BY 1"""

JACCARD_PAIRS = f"""
WITH {WORDS_CTE},
members AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM (SELECT DISTINCT movie_id, token FROM words)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_shared, a.n + b.n - count(*) AS n_either
    FROM members a JOIN members b ON a.token = b.token AND a.movie_id <> b.movie_id GROUP BY 1, 2, a.n, b.n)
SELECT movie_id, similar_movie_id, n_shared::INT AS n_shared,
       ((20000 * n_shared + n_either) // (2 * n_either)) / 10000 AS similarity
FROM pairs WHERE 100 * n_shared > 15 * n_either"""

CO_LIKED_NEIGHBOURS = f"""
WITH {CURRENT_RATINGS_CTE},
fans AS (SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS n FROM rated WHERE rating >= 3.5),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_shared, count(*) / sqrt(a.n * b.n) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2, a.n, b.n)
SELECT movie_id, {rank("movie_id", "round(similarity, 9) DESC, similar_movie_id")}, * EXCLUDE (movie_id)
FROM pairs WHERE n_shared >= 2 AND round(similarity, 9) > 0.1 QUALIFY rank <= 20"""

EMBEDDING_NEIGHBOURS = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
pairs AS (
    SELECT a.vec_id, b.vec_id AS similar_vec_id, round(list_cosine_similarity(a.v, b.v), 6) AS similarity
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id)
SELECT vec_id, {rank("vec_id", "similarity DESC, similar_vec_id")}, similar_vec_id, similarity
FROM pairs WHERE similarity > 0.1 QUALIFY rank <= 20"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE close AS (
    SELECT movie_id AS a, similar_movie_id AS b FROM stored_similarities
    WHERE similarity >= 0.8 AND movie_id {IN_CATALOGUE} AND similar_movie_id {IN_CATALOGUE}),
both_ways AS (SELECT DISTINCT unnest([a, b]) AS a, unnest([b, a]) AS b FROM close),
reached(movie_id, origin) AS (
    SELECT movie_id, movie_id FROM movies
    UNION SELECT b, origin FROM reached JOIN both_ways ON a = movie_id WHERE origin < b)
SELECT movie_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY movie_id"""

MULTI_HOP_NEIGHBOURS = f"""
WITH one AS (SELECT DISTINCT movie_id AS a, similar_movie_id AS b, similarity AS s FROM stored_similarities),
two AS (SELECT x.a, y.b, max(x.s * y.s) AS s FROM one x JOIN one y ON x.b = y.a WHERE x.s * y.s > 0.09 GROUP BY ALL),
three AS (SELECT x.a, y.b, max(x.s * y.s) AS s FROM two x JOIN one y ON x.b = y.a WHERE x.s * y.s > 0.09 GROUP BY ALL),
paths AS (SELECT *, 1 AS n_steps FROM one UNION ALL SELECT *, 2 FROM two UNION ALL SELECT *, 3 FROM three),
best AS (
    SELECT * FROM paths WHERE a <> b AND round(s, 12) > 0.1
    QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY round(s, 12) DESC, n_steps) = 1)
SELECT a AS movie_id, {rank("a", "round(s, 12) DESC, b")}, b AS similar_movie_id, s AS score, n_steps
FROM best QUALIFY rank <= 20"""
