"""Tests that corpus queries expressible in SQL match their reference SQL."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelwise.llm import queries
from tests.llm.support import collect_dicts
from tests.support import run_sql, get_reference_sql


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.benchmark_leaks])
def test_query_matches_reference_sql(spark, sample_dir, query):
    tables = {
        name: pq.read_table(Path(sample_dir, f"{name}.parquet"))
        for name in ("documents", "benchmark")
    }
    expected = run_sql(sample_dir, get_reference_sql(query), **tables).to_pylist()
    assert expected and sorted(
        collect_dicts(query(spark, sample_dir)), key=str
    ) == sorted(expected, key=str)
