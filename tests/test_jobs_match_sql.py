"""Check each job that has a reference SQL query against that query, on both standard and dirty test data."""

import importlib
import importlib.util

import pytest

from tallymill.jobs import job_packages
from tests.support import assert_matches_sql, get_physical_plan, get_test_data_dir


def discover_jobs_with_sql():
    for package in job_packages():
        if importlib.util.find_spec(f"{package.__name__}.sql"):
            queries = vars(importlib.import_module(f"{package.__name__}.sql"))
            for name in package.__all__:
                if name.upper() in queries:
                    yield pytest.param(
                        getattr(package, name), queries[name.upper()], id=name
                    )


parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), list(discover_jobs_with_sql())
)


@parametrize_jobs
def test_job_matches_sql_on_standard_data(spark, job, sql):
    assert_matches_sql(
        job(spark, get_test_data_dir("sf0.01")), sql, get_test_data_dir("sf0.01")
    )


@parametrize_jobs
def test_job_matches_sql_on_dirty_data_with_large_scale_conf(
    spark, rough_tables, large_scale_paths, job, sql
):
    result_df = job(spark, rough_tables)
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert_matches_sql(result_df, sql, rough_tables)
