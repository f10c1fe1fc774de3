"""Tests that approximate jobs stay within their documented error bounds."""

import pandas as pd
import pytest

from reelwise.plans import reports, reports_sql
from tests.support import run_sql

pytestmark = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


def test_approx_audience_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(data_dir, reports_sql.EXACT_GENRE_AUDIENCE).to_pandas()
    estimated = reports.approx_genre_audience(spark, data_dir).toArrow().to_pandas()
    merged = exact.merge(estimated)
    assert len(merged) == len(exact) == len(estimated)
    assert ((merged.approx_users - merged.n_users).abs() <= 0.05 * merged.n_users).all()


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    report = reports.approx_score_quantiles(spark, data_dir).collect()
    assert len(report) == 28
    for row in report:
        table = (
            "stored_similarities"
            if row.score_name == "similarity"
            else "stored_recommendations"
        )
        values = pd.read_parquet(f"{data_dir}/{table}.parquet").drop_duplicates()[
            row.score_name
        ]
        assert row.n_values == len(values) and (values == row.score).any()
        assert (
            (values < row.score).mean() - 0.005
            <= row.pct / 100
            <= (values <= row.score).mean() + 0.005
        )
