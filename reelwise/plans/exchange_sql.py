"""DuckDB reference queries for the export and load reports."""

from reelwise.plans.context_sql import DOCUMENTS_CTE
from reelwise.plans.deliveries_sql import parse_csv_sql
from reelwise.sources.schemas import (
    EXPORTS,
    MOVIES_EXPORT,
    SERVING_TABLE_BY_EXPORT,
    CsvField,
    CsvLayout,
)


def _column_stats_sql(layout: CsvLayout, field: CsvField) -> str:
    is_string = field.data_type == "string"
    value = f"nullif({field.column}, '')" if is_string else field.column
    n_chars = f"coalesce(sum(length({value})), 0)" if is_string else "0"
    return f"""
    SELECT '{layout.name}' AS folder, '{field.header}' AS column_name, count(*) AS n_rows,
           count(*) - count({value}) AS n_empty, count(DISTINCT {value}) AS n_distinct, {n_chars}::BIGINT AS n_chars
    FROM {"docs" if layout == MOVIES_EXPORT else SERVING_TABLE_BY_EXPORT[layout]}"""


def _load_stats_sql(layout: CsvLayout) -> str:
    lines_sql = (
        f"FROM export_lines WHERE folder = '{layout.name}' AND file_name LIKE '%.csv'"
    )
    control_field = layout.fields[2]
    control_expr = (
        f"length({control_field.column})"
        if control_field.data_type == "string"
        else control_field.column
    )
    return f"""
    SELECT '{layout.name}' AS folder, (SELECT count(DISTINCT file_name) {lines_sql}) AS n_files, count(*) AS n_lines,
           count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status = 'invalid') AS n_null_key,
           count(*) FILTER (status = 'ok' AND NOT is_last) AS n_superseded,
           count(*) FILTER (status = 'ok' AND is_last) AS n_loaded,
           coalesce(sum({control_expr}) FILTER (status = 'ok' AND is_last), 0)::DOUBLE AS control_total
    FROM (SELECT *, line_id = max(line_id) OVER (PARTITION BY {", ".join(layout.key)}) AS is_last
          FROM ({parse_csv_sql(lines_sql, layout, " AND ".join(f"{name} IS NOT NULL" for name in layout.key))}))"""


EXPORT_SERVING_CSV = f"WITH {DOCUMENTS_CTE}" + " UNION ALL ".join(
    _column_stats_sql(layout, field) for layout in EXPORTS for field in layout.fields
)

LOAD_SERVING_TABLES = " UNION ALL ".join(_load_stats_sql(layout) for layout in EXPORTS)
