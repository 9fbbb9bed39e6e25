"""Helpers for running this package's Python code on Spark executors."""

import io
import pathlib
from collections.abc import Callable
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.files import Path
from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.scratch import new_scratch_path

_PACKAGE_DIR = pathlib.Path(__file__).parents[1]
_ARCHIVE_NAME = "tallyhouse-tasks.zip"
_upload_lock = Lock()

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once and limit the Arrow batch size.

    Data derived from a text can be many times its size, and Spark's default batch size is large.
    A batch size already configured by the cluster or the caller is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    with _upload_lock:
        is_uploaded = any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        )
        # If the package is running from an archive, the executors already have that archive.
        if _PACKAGE_DIR.is_dir() and not is_uploaded:
            path = Path(spark, new_scratch_path(spark, "library")) / _ARCHIVE_NAME
            path.write_bytes(_zip_package())
            spark.sparkContext.addPyFile(path.qualified())


def map_texts(
    func: Callable[..., object],
    result_type: str,
    text: ColumnOrName,
    *extra_cols: Column
) -> Column:
    """Apply `func` to each row's full text and `extra_cols` values. See `map_text_batches`."""
    return map_text_batches(
        lambda *columns: list(map(func, *columns)), result_type, text, *extra_cols
    )


def map_text_batches(
    func: Callable[..., list], result_type: str, text: ColumnOrName, *extra_cols: Column
) -> Column:
    """Apply `func` to each Arrow batch, passing the full texts and each of `extra_cols` as lists.

    Null text is passed as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_executors(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_args = (values.to_pylist() for values in columns)
        decoded = [data.decode(errors="replace") for data in texts]
        return pa.array(func(decoded, *extra_args), arrow_type)

    return apply(encode_utf8(text), *extra_cols)


def encode_utf8(text: ColumnOrName) -> Column:
    """Return the text as UTF-8 bytes, or empty bytes if it is null."""
    return F.coalesce(column(text).cast("binary"), F.lit(b""))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
