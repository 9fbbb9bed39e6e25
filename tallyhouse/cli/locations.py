"""Resolve command-line location strings to stores, tables and topics."""

import os
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import Template

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources.csv import CsvStore, read_csv
from tallyhouse.sources.jdbc import JdbcStore
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.store import Store
from tallyhouse.sources.topics import FolderTopic, KafkaTopic, Topic

HELP = """\
locations:
  store   FOLDER of Parquet tables, csv:FOLDER, or jdbc:URL
  table   FILE.csv, FILE.parquet (either may be a folder of files), or STORE#TABLE
  topic   FOLDER#TOPIC, or kafka:SERVERS#TOPIC
A name from the --connections file may stand for a store or for the part before the #.
"""

Connections = Mapping[str, Mapping[str, object]]


class LocationError(ValueError):
    """Raised when a location is malformed or its type is not supported by the job."""


def read_connections(path: str) -> Connections:
    """Load named connections from a TOML file. Each section has a `location` and its options."""
    with open(path, "rb") as file:
        return tomllib.load(file)


@dataclass(frozen=True)
class CsvFile:
    """A deferred reader for a CSV file or directory. The command passes its schema to `read`."""

    read: Callable[..., DataFrame]


@dataclass(frozen=True)
class Locations:
    """Resolves locations in a Spark session. `separator` and later fields apply to all CSVs."""

    spark: SparkSession
    connections: Connections = field(default_factory=dict, repr=False)
    separator: str = ","
    multi_line: bool = True
    date_patterns: Sequence[str] = ()

    def store(self, spec: str) -> Store:
        location, options = self._resolved(spec)
        if location.startswith("jdbc:"):
            num_connections = int(options.pop("connections", JdbcStore.connections))
            return JdbcStore(self.spark, location, options, num_connections)
        if location.startswith("csv:"):
            root = location.removeprefix("csv:")
            return CsvStore(
                self.spark, root, schemas=TABLE_SCHEMAS, **self._csv_layout()
            )
        return ParquetStore(self.spark, location)

    def table(self, spec: str) -> DataFrame:
        """Read a table. Columns of a CSV file are read as strings for the job to cast."""
        store_spec, delimiter, table = spec.rstrip("/").rpartition("#")
        if delimiter:
            return self.store(store_spec).read(table)
        if table.endswith(".parquet"):
            return self.spark.read.parquet(table)
        return self.csv_file(table).read()

    def csv_file(self, path: str) -> CsvFile:
        return CsvFile(partial(read_csv, self.spark, path, **self._csv_layout()))

    def topic(self, spec: str) -> Topic:
        base_spec, delimiter, name = spec.rpartition("#")
        if not delimiter:
            raise LocationError(f"{spec} names no topic; add #TOPIC.")
        location, options = self._resolved(base_spec)
        if location.startswith("kafka:"):
            return KafkaTopic(
                self.spark, location.removeprefix("kafka:"), name, options
            )
        return FolderTopic(self.spark, location, name, options)

    def _csv_layout(self) -> dict[str, object]:
        return {
            name: getattr(self, name)
            for name in ("separator", "multi_line", "date_patterns")
        }

    def _resolved(self, spec: str) -> tuple[str, dict[str, str]]:
        """Return the location and options, expanding `${NAME}` env vars in named connections."""
        if spec not in self.connections:
            return spec.rstrip("/"), {}
        try:
            entries = self.connections[spec].items()
            options = {
                key: Template(str(value)).substitute(os.environ)
                for key, value in entries
            }
            return options.pop("location").rstrip("/"), options
        except KeyError as missing_key:
            raise LocationError(
                f"The connection {spec} needs {missing_key} to be set."
            ) from None
        except ValueError:
            raise LocationError(
                f"The connection {spec} has a lone $; write it as $$."
            ) from None
