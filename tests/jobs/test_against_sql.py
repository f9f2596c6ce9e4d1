"""Each job that has equivalent SQL must return exactly what DuckDB returns."""

import pytest

from reshelve.jobs import equivalent_sql
from reshelve.jobs.registry import all_jobs
from tests.helpers import assert_same_rows, collect_records, run_sql

JOBS = all_jobs()


@pytest.mark.parametrize("name", [name for name in JOBS if equivalent_sql(name)])
def test_job_matches_equivalent_sql(spark, data_dir, name):
    columns, expected = run_sql(equivalent_sql(name), data_dir)
    result = JOBS[name](spark, data_dir)
    assert result.columns == columns
    assert_same_rows(collect_records(result), expected)
