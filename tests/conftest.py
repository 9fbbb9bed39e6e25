"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.scratch import SCRATCH_DIR_CONFIG_KEY
from tallyhouse.session import STARTUP_CONFIG
from tallyhouse.sources.parquet import ParquetStore
from tests.awkward_tables import generate_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session with one task retry and a non-UTC time zone that must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=STARTUP_CONFIG)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SCRATCH_DIR_CONFIG_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, arrow_table in generate_edge_case_tables().items():
        (data_dir / f"{name}.parquet").mkdir()
        midpoint = len(arrow_table) // 2
        for index, part in enumerate([arrow_table[:midpoint], arrow_table[midpoint:]]):
            pq.write_table(part, data_dir / f"{name}.parquet" / f"part-{index}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, arrow_table in generate_edge_case_tables().items():
        pq.write_table(arrow_table[:0], data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session", params=["small", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def shop(spark, small_dir):
    return ParquetStore(spark, small_dir)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"))
