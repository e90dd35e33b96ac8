"""Tests that every job expressible in SQL returns the same result as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterlink.catalog import get_all_jobs
from rosterlink.plain_sql import build_sql_query, list_query_names
from tests.support import to_multiset, run_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in list_query_names()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in list_query_names()]

# Maps each data directory fixture to the Spark session fixture that runs its jobs.
SESSION_FIXTURES = {
    "sample_dir": "spark",
    "awkward_dir": "crowded_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected test case, using a thread pool to keep the cores busy."""

    def run_job(name, spark, data_dir):
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(
            run_job, name, get_fixture(SESSION_FIXTURES[tables]), get_fixture(tables)
        )
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, tables):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), build_sql_query(name)
    )
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
    assert rows or tables == "empty_dir"


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_accept_empty_tables(results, name, tables):
    expected_row_counts = {"create_admissions_tables": 24, "approx_applicant_counts": 1}
    assert len(results[name, tables].result()[1]) == expected_row_counts.get(name, 0)
