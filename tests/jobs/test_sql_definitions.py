"""Test job outputs against their reference SQL definitions."""

from mercastat.jobs import all_jobs, sql_definition
from tests.jobs.runs import parametrize_jobs
from tests.support import assert_same_rows


@parametrize_jobs(*filter(sql_definition, all_jobs().values()))
def test_job_matches_sql_definition(run, job, data):
    assert_same_rows(run.rows(), data.sql(sql_definition(job)))
