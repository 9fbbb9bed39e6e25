"""Test built-in queries against their reference SQL on typical, edge-case and empty tables."""

import inspect
import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.queries import discover_queries
from tests.helpers import assert_equals_sql, get_physical_plan

QUERIES = discover_queries()
QUERY_DIRS = {Path(inspect.getfile(query)).parent for query in QUERIES.values()}
SQL_FILES = {
    path.stem: path for query_dir in QUERY_DIRS for path in query_dir.glob("*.sql")
}
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)
STREAMING_QUERY_NAMES = [name for name in QUERIES if name.startswith("stream_")]


def assert_no_expensive_operators(df):
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module", autouse=True)
def written_plans_checked():
    """Check plans at write time, since a job that materializes its result returns only a scan."""

    def with_plan_check(write_method):
        def wrapper(writer, *args, **kwargs):
            assert_no_expensive_operators(writer._df)
            return write_method(writer, *args, **kwargs)

        return wrapper

    patches = {
        name: with_plan_check(getattr(DataFrameWriter, name))
        for name in ("parquet", "csv")
    }
    with mock.patch.multiple(DataFrameWriter, **patches):
        yield


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)

    assert [" ".join(pair) for pair in result_df.dtypes] == EXPECTED_COLUMNS[name]
    assert_no_expensive_operators(result_df)
    if name in SQL_FILES:
        assert_equals_sql(
            result_df, SQL_FILES[name].read_text(encoding="utf-8"), data_dir
        )
    else:
        result_df.write.format("noop").mode("overwrite").save()


@pytest.fixture(scope="module")
def batch_checks(request, spark, any_dir):
    """Run the selected checks concurrently, because one small query leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.function is test_batch_query
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(check, spark, name, any_dir) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in STREAMING_QUERY_NAMES]
)
def test_batch_query(batch_checks, name):
    batch_checks[name].result()


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_streaming_query(spark, any_dir, name):
    check(spark, name, any_dir)


def test_detects_expensive_operator_before_write(spark, store):
    with pytest.raises(AssertionError):
        store.replace("pairs", spark.range(2).crossJoin(spark.range(2).toDF("other")))
