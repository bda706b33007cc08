"""Every job with a SQL statement matches the result of running that statement in DuckDB."""

import pytest

from starcast.catalogue import JOBS
from starcast.statements import load_sql_statements
from tests.support.comparing import assert_tables_equal, run_sql_statement

SQL_JOBS = [name for name in JOBS if name in load_sql_statements()]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_edge_cases(job, made_up, name):
    assert_tables_equal(job(name).table, run_sql_statement(made_up, name))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_sample_data(job, sample_root, name):
    data_dir = sample_root / "sf0.001"
    assert_tables_equal(job(name, data_dir).table, run_sql_statement(data_dir, name))
