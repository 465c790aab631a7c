"""Test that every job handles edge-case input and exactly matches its reference SQL, if any."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from corate.cli import all_jobs
from tests.building import write_tables
from tests.comparing import assert_matches_sql, collect_rows

JOBS = all_jobs()
CASES = [(name, tables) for tables in ("odd", "empty") for name in JOBS]


def check(spark, name: str, data_dir: str) -> None:
    job = JOBS[name]
    reference_sql = getattr(
        importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
    )
    if reference_sql:
        assert_matches_sql(job(spark, data_dir), reference_sql, data_dir)
    else:
        assert not any(
            value is None for row in collect_rows(job(spark, data_dir)) for value in row
        )


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, small_dir, tmp_path_factory):
    """Run the selected cases in a thread pool, since query planning dominates on tiny tables."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    data_dirs = {"odd": odd_dir, "empty": empty_dir, "sample": small_dir}
    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(check, spark, name, data_dirs[tables])
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_sql_or_returns_no_nulls(outcomes, name, tables):
    outcomes[name, tables].result()
