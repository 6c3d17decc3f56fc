"""Compare each job with its reference SQL, where one exists, on supplied, messy and empty tables."""

import importlib
import importlib.util
import re

import pytest

from dealcast.catalog import discover_jobs
from tests.compare import assert_matches_sql, get_physical_plan

pytestmark = pytest.mark.filterwarnings("ignore:taking higher scores")


def _jobs_with_sql():
    for name, job in discover_jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


parametrize_jobs = pytest.mark.parametrize(("job", "sql"), list(_jobs_with_sql()))


@parametrize_jobs
def test_matches_sql_on_supplied_tables(spark, small_data, job, sql):
    assert_matches_sql(job(spark, small_data), small_data, sql)


@parametrize_jobs
def test_matches_sql_on_messy_tables_with_large_table_plans(
    spark, messy_data, as_if_large, job, sql
):
    result_df = job(spark, messy_data)
    assert_matches_sql(result_df, messy_data, sql)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_data, job, sql):
    assert_matches_sql(job(spark, empty_data), empty_data, sql)
