"""Test helpers for building DataFrames, comparing results and injecting failures."""

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.columns import to_struct_type
from tallyhouse.session import configured

# Prevents AQE from coalescing the shuffle partitions of a small table into one.
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_arrow_table(schema, rows):
    """Build an Arrow table with a DDL schema. Decimals, dates and timestamps may be strings."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def to_arrow_array(values, dtype):
        if pa.types.is_decimal(dtype) or pa.types.is_temporal(dtype):
            return pa.array(
                [None if v is None else str(v) for v in values], "string"
            ).cast(dtype)
        return pa.array(values, dtype)

    rows = list(rows)
    arrays = [
        to_arrow_array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return pa.Table.from_arrays(arrays, schema=arrow_schema)


def table(schema, rows):
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), to_struct_type(schema)
    )


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(rows):
    """Count occurrences of each row in a DataFrame or list for order-independent comparison."""
    rows = rows if isinstance(rows, list) else rows.collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def applied(column_fn, texts):
    """Apply a column function to `texts` and return the results in input order."""
    df = table("position int, text string", enumerate(texts)).repartition(1)
    results = df.select("position", column_fn("text")).collect()
    return [value for _, value in sorted(results, key=lambda row: row.position)]


def to_decimals(*amounts):
    return [None if amount is None else Decimal(str(amount)) for amount in amounts]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path if path.is_file() else path / "*.parquet"
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_equals_sql(result_df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        actual_rows = to_multiset(result_df)
        expected_rows = to_multiset(expected.fetchall())
    assert (
        not actual_rows - expected_rows and not expected_rows - actual_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"


def override_spark_conf(overrides):
    return configured(SparkSession.active(), overrides)


def get_physical_plan(df):
    """Return the physical plan, which is the final adaptive plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def inject_task_failure(df, key):
    """Return the same rows, but make tasks fail partway through their first attempt."""

    def fail_on_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0 and value % 7 == 3:
            raise RuntimeError("This attempt is lost.")
        return True

    return df.where(F.udf(fail_on_first_attempt, "boolean")(key))


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(owner, method, after=False):
    """Inject a crash before (or after) the first call to `method` and expect the block to raise."""
    original = getattr(owner, method)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("The job was stopped.")

    with mock.patch.object(owner, method, crash), pytest.raises(
        Exception, match="job was stopped"
    ):
        yield
