"""DuckDB SQL reference queries for the text jobs."""

from reelwise.plans.context_sql import DOCUMENTS_CTE

_UINT32_MODULUS = 2**32


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % {_UINT32_MODULUS}::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | ({value} >> {32 - bits}))"


def _mix_block(state: str, block: str) -> str:
    return f"xor({state}, {_multiply_uint32(_rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593)})"


def _read_block(offset: str) -> str:
    return (
        "("
        + " + ".join(
            f"coalesce(bytes[{offset} + {i + 1}], 0) * {256**i}" for i in range(4)
        )
        + ")::UBIGINT"
    )


# DuckDB has no MurmurHash3, so this implements the x86 32-bit variant with the standard constants and seed 42.
BUCKETS_CTE = f"""
encoded AS (
    SELECT token, list_transform(regexp_extract_all(hex(encode(token)), '..'), lambda h: ('0x' || h)::BIGINT) AS bytes
    FROM (SELECT DISTINCT token FROM tokens)),
after_blocks AS (
    SELECT *, list_reduce(
        list_transform(range(len(bytes) // 4), lambda i: {_read_block("4 * i")}),
        lambda h, k: {_multiply_uint32(_multiply_uint32(_rotate_left(_mix_block("h", "k"), 13), 5) + f" + {0xE6546B64}::UBIGINT", 1)},
        42::UBIGINT) AS h
    FROM encoded),
after_tail AS (
    SELECT token, xor({_mix_block("h", _read_block("len(bytes) // 4 * 4"))}, len(bytes)::UBIGINT) AS h FROM after_blocks),
stirred AS (SELECT token, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM after_tail),
stirred_again AS (SELECT token, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM stirred),
hashes AS (SELECT token, xor(h, h >> 16)::BIGINT AS h FROM stirred_again),
buckets AS (
    SELECT token, ((if(h >= {2**31}, h - {_UINT32_MODULUS}, h) % 2000 + 2000) % 2000)::INT AS bucket FROM hashes)"""

TOKENS_CTE = r"""
tokens AS (
    SELECT movie_id, unnest(string_split(rtrim(spaced, ' '), ' ')) AS token
    FROM (SELECT movie_id, regexp_replace(lower(text_features), '[\x09-\x0D]', ' ', 'g') AS spaced FROM docs)
    WHERE spaced = '' OR rtrim(spaced, ' ') <> '')"""

# TF-IDF vectors for every row of ``docs``, with IDF computed from catalogue movies only.
VECTORS_CTE = f"""{TOKENS_CTE}, {BUCKETS_CTE},
frequencies AS (SELECT movie_id, bucket, count(*) AS tf FROM tokens JOIN buckets USING (token) GROUP BY ALL),
idfs AS (
    SELECT bucket, ln(((SELECT count(*) FROM movies) + 1) / (count(m.movie_id) + 1)) AS idf
    FROM frequencies f LEFT JOIN movies m ON m.movie_id = f.movie_id GROUP BY bucket),
vectors AS MATERIALIZED (
    SELECT movie_id, bucket, tf, idf,
           coalesce(tf * idf / nullif(sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY movie_id)), 0), 0) AS weight
    FROM frequencies JOIN idfs USING (bucket))"""

WORDS_CTE = rf"""{DOCUMENTS_CTE},
words AS (
    SELECT movie_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) - 1 AS token_no
    FROM (SELECT movie_id, regexp_extract_all(text_features, '[^\x09-\x0D\x85\pZ]+') AS pieces FROM docs))"""

MERGED_TAGS = """
SELECT movie_id, count(*) AS n_tags, string_agg(tag, ' ' ORDER BY encode(tag)) AS tag_text
FROM movie_tags WHERE movie_id IS NOT NULL AND tag IS NOT NULL GROUP BY movie_id"""

MOVIE_DOCUMENTS = f"WITH {DOCUMENTS_CTE} SELECT * FROM docs"

DOCUMENT_TERMS = f"WITH {DOCUMENTS_CTE}, {TOKENS_CTE} SELECT *, count(*) AS n_occurrences FROM tokens GROUP BY ALL"

LABEL_TOKENS = f"""
WITH {WORDS_CTE}
SELECT movie_id, token_no::INT AS token_no, token, if(token_no < 3, 'genre', 'tag') AS kind FROM words"""

TFIDF_VECTORS = f"WITH {DOCUMENTS_CTE}, {VECTORS_CTE} SELECT * FROM vectors"

VOCABULARY_BUCKETS = f"""
WITH {DOCUMENTS_CTE}, {VECTORS_CTE}
SELECT token, bucket, count(*) AS n_occurrences, count(DISTINCT movie_id) AS n_movies,
       count(*) OVER (PARTITION BY bucket) AS n_bucket_tokens, idf
FROM tokens JOIN buckets USING (token) JOIN idfs USING (bucket) GROUP BY token, bucket, idf"""
