"""Run a pipeline of corpus stages incrementally, recomputing only missing or stale outputs.

Once a stage's table is written, a marker file records a hash of its input files' metadata.
Rewriting a table changes its files, which invalidates the downstream stages.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.files import Path
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.store import require_distinct_stores

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

REPORT_SCHEMA = (
    "position int, stage string, rows_in bigint, rows_out bigint, reused boolean"
)

_log = logging.getLogger(__name__)


def refresh_stages(
    stages: Sequence[tuple[str, Stage]],
    source: ParquetStore,
    target: ParquetStore,
    side_tables: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run the stages on `source`'s `documents`, writing each to a same-named table in `target`.

    `side_tables` lists the other `source` tables that each stage reads. A stage is skipped if its
    output is complete and neither its input nor its side tables have changed. Changes to a stage's
    code or configuration are not detected and require a new `target`. Returns one `REPORT_SCHEMA`
    row per stage.
    """
    require_distinct_stores(source, target)
    spark = source.spark
    docs = source.read("documents")
    report = []
    rows_in = docs.count()
    for position, (name, stage) in enumerate(stages, 1):
        inputs = [docs, *map(source.read, side_tables.get(name, ()))]
        marker = (
            Path(spark, target.location(name))
            / f"_MADE_FROM_{_hash_file_metadata(inputs)}"
        )
        reused = marker.exists()
        if not reused:
            target.replace(name, stage(spark, docs, source.root))
            marker.touch()
        docs = target.read(name)
        rows_out = docs.count()
        _log.info(
            "%s: %d of %d rows kept%s",
            name,
            rows_out,
            rows_in,
            " before" if reused else "",
        )
        report.append((position, name, rows_in, rows_out, reused))
        rows_in = rows_out
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _hash_file_metadata(tables: Sequence[DataFrame]) -> str:
    """Hash the tables' file names, sizes and modification times without reading data columns."""

    def hash_files(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        fields = (
            metadata["file_name"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )
        return df.select(F.xxhash64(*fields).alias("hash")).distinct()

    hashes = reduce(DataFrame.union, map(hash_files, tables)).distinct()
    return hashes.agg(F.hex(F.bit_xor("hash"))).first()[0] or "NOTHING"
