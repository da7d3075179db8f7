"""Tests that each job with a reference SQL query matches the result of that query in DuckDB."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from statloom.plans.registry import all_jobs
from tests.support import assert_same_rows, physical_plan, run_sql

JOBS = all_jobs()

# Matches joins without join keys, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
)


def get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


parametrize_jobs = pytest.mark.parametrize(
    "name", [name for name in JOBS if get_reference_sql(name)]
)


def assert_job_matches_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, physical_plan(result_df))
    actual = result_df.toArrow()
    expected = run_sql(data_dir, get_reference_sql(name))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
    return len(actual)


def test_reference_queries_are_discovered():
    assert sum(bool(get_reference_sql(name)) for name in JOBS) >= 64


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, data_dir, name):
    assert assert_job_matches_sql(spark, data_dir, name) > 0


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_on_edge_cases_with_large_data_plans(spark, odd_dir, name):
    assert assert_job_matches_sql(spark, odd_dir, name) > 0


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, empty_dir, name)
