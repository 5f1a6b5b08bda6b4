"""Test every named query against its SQL definition and expected schema."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from cardlake.definitions import discover_queries, load_sql_statements
from cardlake.session import settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    collect_rows,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & load_sql_statements().keys())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - load_sql_statements().keys())
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)

# Plan nodes that evaluate a Cartesian product or a row-at-a-time Python UDF.
SLOW_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_scalable(df):
    plan = get_physical_plan(df.select("*"))
    assert not [node for node in SLOW_PLAN_NODES if node in plan], plan


@contextmanager
def checked_plans(spark):
    """Check the plan of every write and checkpoint, since the final plan only scans their output."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            assert_scalable(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", with_plan_check(df_class.checkpoint, lambda df: df)
        )
        for name in ("save", "parquet"):
            checked_write = with_plan_check(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, name, checked_write)
        yield


def run_queries_concurrently(request, spark, data_dir, query_names):
    """Return a (DataFrame, rows) future per selected query. Running serially leaves cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    selected_names = {test.callspec.params["name"] for test in tests}

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_scalable(result_df)
        if name in EXPECTED_COLUMNS:
            assert (
                result_df.schema.simpleString()
                == StructType.fromDDL(EXPECTED_COLUMNS[name]).simpleString()
            )
        return result_df, collect_rows(result_df)

    with checked_plans(spark), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in query_names
            if name in selected_names
        }


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def defined_runs(request, spark):
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "awkward" else {}):
        return data_dir, run_queries_concurrently(
            request, spark, data_dir, QUERIES_WITH_SQL
        )


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_queries_concurrently(request, spark, empty_dir, QUERIES_WITHOUT_SQL)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(empty_runs, name):
    _, rows = empty_runs[name].result()
    assert [row for row in rows if row.get("n_rows") != 0] == []
