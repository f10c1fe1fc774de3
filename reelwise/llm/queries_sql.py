"""Brute-force DuckDB SQL reference implementations of two corpus queries."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS recurs FROM windows
), marked AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed FROM counted
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS island FROM marked WHERE is_removed
), spans AS (
    SELECT doc_id, list(span ORDER BY span) AS spans
    FROM (SELECT doc_id, {'start': min(place)::INT, 'stop': (max(place) + 1)::INT} AS span
          FROM islands GROUP BY doc_id, island)
    GROUP BY doc_id
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM marked WHERE NOT is_removed GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256, coalesce(spans, []) AS removed_spans
FROM split LEFT JOIN kept USING (doc_id) LEFT JOIN spans USING (doc_id)
"""

BENCHMARK_LEAKS = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT is_item, id, array_to_string(words[place + 1 : place + 5], ' ') AS shingle
    FROM (SELECT *, unnest(range(greatest(len(words) - 4, 1))) AS place FROM split WHERE len(words) > 0)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_item_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) AS n_shared, n_item_shingles, count(*) / n_item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_item_shingles
HAVING 5 * count(*) >= 4 * n_item_shingles
"""
