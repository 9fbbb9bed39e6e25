"""Abstract interfaces for table storage backends."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.functions.columns import Schema


class Store(ABC):
    """A set of named tables. Each table supports one writer at a time."""

    spark: SparkSession

    @abstractmethod
    def address(self) -> str:
        """Return the store's location. Stores with the same address contain the same tables."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the full table."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must not derive from it. Rerun if interrupted."""


class UpdatableStore(Store):
    """A store that supports writes based on a table's existing contents."""

    @abstractmethod
    def open(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Recover any interrupted write, then read the table. Intended for the table's writer.

        If `schema` is given, a missing table is treated as an empty table with that schema.
        """

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` atomically. Missing columns get their default value, or null."""

    @abstractmethod
    def update(
        self,
        table: str,
        source_df: DataFrame,
        join_key: str,
        assignments: Mapping[str, Column],
    ) -> None:
        """Atomically set the columns in `assignments` on every row, leaving the others unchanged.

        The expressions are evaluated after a left join to `source_df` on the unique `join_key`.
        The columns of `source_df` are null for unmatched rows.
        """

    def load_if_empty(
        self, table: str, schema: Schema, build_rows: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Load the table if it is missing or empty, and return whether it was loaded.

        Only then is `build_rows` called. It receives the empty table and returns the rows to load.
        """
        existing_df = self.open(table, schema)
        if not existing_df.isEmpty():
            return False
        self.append(table, build_rows(existing_df))
        return True


def require_distinct_stores(*stores: Store) -> None:
    """Raise if any two stores share an address, as overwriting a table would destroy its source."""
    if len({store.address() for store in stores}) < len(stores):
        raise ValueError(
            "This job keeps the tables' names, so it needs separate stores."
        )
