"""Tests that each job with reference SQL returns the same columns and rows as that query."""

import pytest

from rivalgauge.jobs import discover_jobs
from tests.support import assert_matches_sql, get_job_sql, run_selected_jobs

STATEMENTS = {
    name: get_job_sql(job) for name, job in discover_jobs().items() if get_job_sql(job)
}


@pytest.fixture(scope="module")
def results(request, spark, inputs):
    yield from run_selected_jobs(request, spark, inputs)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(inputs, results, name):
    assert assert_matches_sql(results[name].result(), inputs, STATEMENTS[name]) > 0
