"""Compare each job that has reference SQL with that query's output on sample, edge-case and empty datasets."""

import pytest

from reelwise.jobs import all_jobs
from tests.support import assert_matches_sql, get_reference_sql

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark, background):
    """Submit the selected tests' jobs in the background and return futures keyed by job name and dataset."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (case["name"], case["tables"]): background.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_job_matches_reference_sql(request, results, name, tables):
    assert_matches_sql(
        results[name, tables].result(),
        request.getfixturevalue(tables),
        get_reference_sql(JOBS[name]),
    )
