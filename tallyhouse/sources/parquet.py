"""Tables stored as plain Parquet under `<root>/<table>.parquet`.

Plain files have no transactions, so a write that depends on a table's existing rows has two phases:
it is fully staged in `<root>/_pending`, then published from there. Publishing is idempotent, so the
next writer can complete a write left behind by an interrupted job.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.files import Path
from tallyhouse.functions.columns import Schema
from tallyhouse.operators.reshape import create_empty_df
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.store import UpdatableStore

# Contents of a staging directory: the data and the marker files that track write progress.
_ROWS = "rows"
_WRITTEN = "_WRITTEN"
_PUBLISHED = "_PUBLISHED"


class IncompleteWriteError(RuntimeError):
    """The table has an unfinished write and may be incomplete."""


@dataclass(frozen=True)
class ParquetStore(UpdatableStore):
    """A directory of Parquet tables, each stored as a single file or a subdirectory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "ParquetStore":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def address(self) -> str:
        return Path(self.spark, self.root).qualified()

    def location(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read the full table. If `schema` is given, a missing table is returned as empty."""
        if self._unpublished(table):
            raise IncompleteWriteError(
                f"{table} is being changed. If its job stopped, run it again."
            )
        if schema is None:
            return self.spark.read.parquet(self.location(table))
        if not self._any_entry(table):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.location(table))

    def open(self, table: str, schema: Schema | None = None) -> DataFrame:
        self.settle(table)
        return self.read(table, None if self._any_entry(table) else schema)

    def replace(self, table: str, df: DataFrame) -> None:
        self.settle(table)
        df.write.parquet(self.location(table), mode="overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        existing_df = self.open(table, df.schema)
        if unknown_cols := set(df.columns) - set(existing_df.columns):
            raise ValueError(f"{table} has no columns {sorted(unknown_cols)}.")
        aligned_df = df.to(existing_df.schema)
        if "=" in self._any_entry(table):
            raise ValueError(f"{table} is partitioned; use append_to_partitions.")
        if Path(self.spark, self.location(table)).is_file():
            self.rewrite(table, existing_df.union(aligned_df))
        else:
            self._change(table, aligned_df, "append")

    def append_to_partitions(
        self, table: str, df: DataFrame, partition_col: str
    ) -> None:
        """Like `append`, for a table partitioned by `partition_col`. Rows are written only once."""
        self._change(
            table, df.hint("rebalance", partition_col), "append", partition_col
        )

    def update(
        self,
        table: str,
        source_df: DataFrame,
        join_key: str,
        assignments: Mapping[str, Column],
    ) -> None:
        existing_df = self.open(table)
        updated_df = existing_df.join(source_df, join_key, "left").withColumns(
            dict(assignments)
        )
        self.rewrite(table, updated_df.select(*existing_df.columns))

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Like `replace`, but `df` may derive from the table, and an interruption loses no data."""
        self._change(table, df, "rewrite")

    def rewrite_partitions(self, table: str, df: DataFrame, partition_col: str) -> None:
        """Like `rewrite`, but overwrite only the partitions present in `df`."""
        self._change(table, df, f"partitions-{partition_col}")

    def settle(self, table: str) -> None:
        """Publish an interrupted job's staged writes. They are marked as published, not deleted."""
        for change_id in self._unpublished(table):
            self._publish(table, change_id)
            (self._pending(table) / change_id / _PUBLISHED).touch()

    def claim(self, table: str, writer_id: str) -> None:
        """Register `writer_id` as the table's only writer, or raise if it already has another."""
        claims_dir = Path(self.spark, f"{self.root}/_writers/{table}")
        if other_writers := set(claims_dir.names()) - {writer_id}:
            raise RuntimeError(
                f"{table} is written by {', '.join(other_writers)}, not by {writer_id}."
            )
        (claims_dir / writer_id).touch()

    def _change(
        self, table: str, df: DataFrame, action: str, *partition_by: str
    ) -> None:
        self.settle(table)
        change_id = f"{action}-{uuid4().hex}"
        staging_dir = self._pending(table) / change_id
        df.write.partitionBy(*partition_by).parquet(str(staging_dir / _ROWS))
        (staging_dir / _WRITTEN).touch()
        self._publish(table, change_id)
        # Remove the marker first so a partially deleted directory never looks like a pending write.
        (staging_dir / _WRITTEN).remove()
        staging_dir.remove()

    def _publish(self, table: str, change_id: str) -> None:
        staged_path = self._pending(table) / change_id / _ROWS
        target_path = self.location(table)
        match change_id.rpartition("-")[0].split("-", 1):
            case ["append"]:
                self._move_in(staged_path, Path(self.spark, target_path))
            case ["rewrite"]:
                self.spark.read.parquet(str(staged_path)).write.parquet(
                    target_path, mode="overwrite"
                )
            case ["partitions", partition_col]:
                df = self.spark.read.parquet(str(staged_path)).hint(
                    "rebalance", partition_col
                )
                writer = df.write.option("partitionOverwriteMode", "dynamic")
                writer.parquet(target_path, mode="overwrite", partitionBy=partition_col)

    def _move_in(self, staged_path: Path, target_path: Path) -> None:
        if not target_path.exists():
            staged_path.move_to(target_path)
        for name in sorted(staged_path.names()):
            if "=" in name:
                self._move_in(staged_path / name, target_path / name)
            elif name.endswith(".parquet"):
                (staged_path / name).move_to(target_path / name)
        self.spark.catalog.refreshByPath(str(target_path))

    def _pending(self, table: str) -> Path:
        return Path(self.spark, f"{self.root}/_pending/{table}")

    def _unpublished(self, table: str) -> list[str]:
        pending_dir = self._pending(table)
        staged_ids = [
            name
            for name in pending_dir.names()
            if (pending_dir / name / _WRITTEN).exists()
        ]
        return [
            name
            for name in staged_ids
            if not (pending_dir / name / _PUBLISHED).exists()
        ]

    def _any_entry(self, table: str) -> str:
        """Return the name of one data file or partition, or an empty string if there are none."""
        entries = Path(self.spark, self.location(table)).names()
        return next((name for name in entries if not name.startswith(("_", "."))), "")
