"""Tests that every job with a reference SQL query returns the same rows as that query."""

import pytest

from tabwright.catalogue import jobs, load_job_sql
from tests.support import assert_same_rows, run_sql

EXACT_JOBS = [
    pytest.param(job, id=name) for name, job in jobs().items() if load_job_sql(job)
]


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_sql_on_standard_tables(spark, tables, job):
    assert_same_rows(job(spark, tables).toArrow(), run_sql(load_job_sql(job), tables))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_large_input_code_path_matches_sql_on_edge_case_tables(
    spark, awkward_tables, job
):
    assert_same_rows(
        job(spark, awkward_tables).toArrow(), run_sql(load_job_sql(job), awkward_tables)
    )
