"""Tests that every job with a reference SQL query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

from cohortloom.jobs import JOBS
from tests.support import assert_frames_equal, run_sql, runs


def get_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_BY_JOB = {name: statement for name in JOBS if (statement := get_job_sql(name))}


@runs(*SQL_BY_JOB, on=["awkward"])
def test_job_matches_reference_sql_on_edge_cases(result, job, data):
    assert result.num_rows > 0
    assert_frames_equal(result, run_sql(SQL_BY_JOB[job], data))
