"""Synthetic corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_doc",
    "_variant",
    "row",
    "count",
    "rank",
    "key",
    "label",
    "size",
    "hash",
    "item",
    "spans",
    "lines",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 34 !?",
    "É é É\x0bA\x0cb\x1cC \U0001f600 \x00 東京\u0085x",
]


def make_unique_text(seed: int, n_words: int) -> str:
    """Generate a text of random words that is unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows."""
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may conflict with an operator's own columns."""
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the default columns added by ``with_conflicting_columns`` are still string columns."""
    return all(dict(df.dtypes)[name] == "string" for name in CONFLICTING_COLUMNS)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
