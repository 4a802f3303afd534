"""Test that each job with a reference SQL query returns the same columns, types and rows as that query."""

import inspect

import pytest

from tablewright.jobs import all_jobs
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = {
    name: (job, sql)
    for name, job in all_jobs().items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize(
    "tables", ["rough_dir", pytest.param("small_dir", marks=pytest.mark.slow)]
)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    job, sql = JOBS_WITH_SQL[name]
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir)
    assert_matches_sql(result, sql, data_dir)
    assert "CartesianProduct" not in get_physical_plan(
        result
    ) and "NestedLoopJoin" not in get_physical_plan(result)
