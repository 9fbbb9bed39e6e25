"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Path

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory, also making it the checkpoint directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or checkpoint_dir
        or _get_local_temp_dir(spark)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, preserving partitioning and row order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as a new Parquet table in the scratch directory and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def snapshot(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize `rows` as a Parquet table in the scratch directory and delete it on exit."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "snapshot")
    try:
        rows.write.partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Path(spark, path).remove()


def _get_local_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory as fallback scratch storage. Only allowed in local mode."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
