"""DuckDB reference queries for the CSV ingestion jobs."""

from reelwise.plans.context_sql import VALID_RATING
from reelwise.sources.schemas import MOVIES_CSV, RATINGS_CSV, TAGS_CSV, CsvLayout

_FIELD_PATTERN = '("(?:[^"]|"")*"|(?:[^",]+(?:"[^",]*"[^",]*)*)?)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _unquote_sql(field: str) -> str:
    return f"""nullif(if({field} LIKE '"%', replace(({field})[2:-2], '""', '"'), {field}), '')"""


def _is_castable_sql(expr: str, data_type: str) -> str:
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return f"(regexp_full_match({expr}, '{pattern}') AND try_cast({expr} AS {data_type}) IS NOT NULL)"


def parse_csv_sql(lines_sql: str, layout: CsvLayout, valid_condition: str) -> str:
    """Build SQL that parses each CSV record from ``lines_sql`` into its line_id, status and typed columns."""
    record_pattern = "^" + ",".join([_FIELD_PATTERN] * len(layout.fields)) + "$"
    field_exprs = [
        _unquote_sql(f"regexp_extract(line_text, '{record_pattern}', {group_index})")
        + f" AS {column}"
        for group_index, column in enumerate(layout.columns, 1)
    ]
    type_checks = [
        f"({name} IS NULL OR {_is_castable_sql(name, dtype)})"
        for _, name, dtype in layout.fields
        if dtype != "string"
    ]
    cast_exprs = [
        f"if(well_formed, try_cast({name} AS {dtype}), NULL) AS {name}"
        for _, name, dtype in layout.fields
    ]
    return f"""
    WITH texts AS (
        SELECT line_id, regexp_matches(line_text, '{record_pattern}') AS splits, {", ".join(field_exprs)}
        FROM ({lines_sql}) WHERE line_text NOT IN ('', '{layout.header}')),
    judged AS (SELECT *, splits AND {" AND ".join(type_checks)} AS well_formed FROM texts),
    typed AS (SELECT line_id, well_formed, {", ".join(cast_exprs)} FROM judged)
    SELECT line_id, CASE WHEN NOT well_formed THEN 'malformed' WHEN {valid_condition} THEN 'ok' ELSE 'invalid' END AS status,
           {", ".join(layout.columns)}
    FROM typed"""


INGEST_RATINGS_CSV = parse_csv_sql(
    "FROM source_lines WHERE dataset = 'ratings'", RATINGS_CSV, VALID_RATING
)

INGEST_MOVIES_CSV = parse_csv_sql(
    "FROM source_lines WHERE dataset = 'movies'", MOVIES_CSV, "movie_id IS NOT NULL"
)

INGEST_TAGS_CSV = parse_csv_sql(
    "FROM source_lines WHERE dataset = 'tags'",
    TAGS_CSV,
    "movie_id NOTNULL AND tag NOTNULL",
)

MERGE_MOVIE_DELIVERY = f"""
WITH delivered AS (
    SELECT movie_id, title, genres FROM ({INGEST_MOVIES_CSV}) WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT d.*,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN m.title IS DISTINCT FROM d.title OR m.genres IS DISTINCT FROM d.genres THEN 'updated'
            ELSE 'kept' END AS outcome
FROM delivered d LEFT JOIN movies m ON m.movie_id = d.movie_id
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)"""

INFER_CSV_SCHEMA = f"""
WITH split_lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1) AS fields
    FROM source_lines WHERE regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')),
heads AS (
    SELECT file_name, line_text, len(fields) AS n, unnest(fields) AS name, generate_subscripts(fields, 1) AS field_no
    FROM split_lines WHERE line_no = 1),
cells AS (
    SELECT h.file_name, field_no, name, {_unquote_sql("l.fields[field_no]")} AS cell
    FROM heads h LEFT JOIN split_lines l
      ON l.file_name = h.file_name AND l.line_text <> h.line_text AND len(l.fields) = h.n)
SELECT file_name, field_no::INT AS field_no, {_unquote_sql("name")} AS column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(cell IS NULL OR {_is_castable_sql("cell", "int")}) THEN 'int'
            WHEN bool_and(cell IS NULL OR {_is_castable_sql("cell", "bigint")}) THEN 'bigint'
            WHEN bool_and(cell IS NULL OR {_is_castable_sql("cell", "double")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values
FROM cells GROUP BY file_name, field_no, name"""
