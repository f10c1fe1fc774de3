"""Shared test helpers for running DuckDB queries on Parquet tables and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Callable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.sources.schemas import TABLES


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference query from its companion ``_sql`` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def run_sql(data_dir: str | Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the declared schema of table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, TABLES[name]), path)


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write each table's rows to ``<folder>/<name>.parquet`` and return the folder."""
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _order(value):
    if isinstance(value, float):
        return (2, 0) if value != value else (1, round(value, 5))
    if isinstance(value, (list, tuple)):
        return 1, [_order(element) for element in value]
    return (0, 0) if value is None else (1, value)


def to_sorted_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Return the result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    return sorted(rows, key=_order)


def _columns_equal(left: pa.Table, right: pa.Table, tolerance: float) -> bool:
    """Compare tables column-wise as a fast path. False only means that a row-by-row comparison is needed."""
    if left.shape != right.shape or any(map(pa.types.is_nested, left.schema.types)):
        return False
    names = [str(index) for index in range(left.num_columns)]
    float_columns = [
        name
        for name, dtype in zip(names, left.schema.types)
        if pa.types.is_floating(dtype)
    ]
    sort_keys = [
        (name, "ascending") for name in sorted(names, key=float_columns.__contains__)
    ]
    left, right = (
        table.rename_columns(names).sort_by(sort_keys) for table in (left, right)
    )
    return all(
        (
            left[name].is_null().equals(right[name].is_null())
            and np.allclose(left[name], right[name], 0, tolerance, True)
            if name in float_columns
            else left[name].equals(right[name])
        )
        for name in names
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _columns_equal(actual, expected, tolerance)
    ):
        return
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, abs=tolerance, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, sql: str
) -> None:
    """Assert that the result has the same schema and rows as the SQL run on the same tables."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types or any(
        map(pa.types.is_list, actual.schema.types)
    )
    assert_same_rows(actual, expected)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))
