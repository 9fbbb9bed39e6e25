"""Parquet tables with incremental, idempotent batch updates."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import to_struct_type
from tallyhouse.scratch import snapshot
from tallyhouse.sources.parquet import ParquetStore

BATCH_ID = "batch_id"

_WORD, _BITS = "id_word", "id_bits"


@dataclass(frozen=True)
class RunningTotals:
    """Per-key sums that count each entry exactly once, regardless of batch order.

    `schema` lists the `keys`, the date partition column `period`, and the sum columns. Each
    partition also stores a bitmap of processed entry IDs, 64 per row. A batch appends its sum and
    bitmap deltas in a single write, which keeps them consistent and rewrites no data. Deltas are
    merged on read, and a partition is compacted once `compact_every` batches have written to it.
    """

    store: ParquetStore
    table: str
    schema: str
    keys: Sequence[str]
    period: str
    compact_every: int = 20

    def read(self) -> DataFrame:
        """Return the current totals."""
        partial_sums = self._stored().filter(F.col(_WORD).isNull())
        return self._summed(partial_sums).select(*to_struct_type(self.schema).names)

    def add(self, batch_df: DataFrame, entry_id: str) -> None:
        """Add `batch_df` to the totals, skipping integer `entry_id` values from earlier batches."""
        self.store.settle(self.table)
        with snapshot(batch_df) as entries:
            periods = [
                period for (period,) in entries.select(self.period).distinct().collect()
            ]
            bitmap = self._stored().filter(
                self._within(periods) & F.col(_WORD).isNotNull()
            )
            batch_ids_by_period = dict(
                bitmap.groupBy(self.period).agg(F.collect_set(BATCH_ID)).collect()
            )
            batch_id = 1 + max(
                (max(ids) for ids in batch_ids_by_period.values()), default=0
            )
            with _exclude_seen_ids(bitmap, entries, entry_id) as new_entries:
                new_bits = new_entries.select(self.period, *_bitmap_position(entry_id))
                deltas = self._summed(
                    new_entries.unionByName(new_bits, allowMissingColumns=True),
                    batch_id,
                )
                if not new_entries.isEmpty():
                    self.store.append_to_partitions(self.table, deltas, self.period)
        if periods_to_compact := [
            period
            for period, ids in batch_ids_by_period.items()
            if len(ids) + 1 >= self.compact_every
        ]:
            compacted_df = self._summed(
                self._stored().filter(self._within(periods_to_compact)), batch_id
            )
            self.store.rewrite_partitions(self.table, compacted_df, self.period)

    def not_yet_added(
        self, rows: DataFrame, entry_id: str
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding rows with unseen IDs, valid only inside its block."""
        self.store.settle(self.table)
        return _exclude_seen_ids(
            self._stored().filter(F.col(_WORD).isNotNull()), rows, entry_id
        )

    def _stored(self) -> DataFrame:
        metadata_schema = f"{_WORD} bigint, {_BITS} bigint, {BATCH_ID} bigint"
        return self.store.read(self.table, f"{self.schema}, {metadata_schema}")

    def _within(self, periods: list) -> Column:
        period_col = F.col(self.period)
        in_periods = period_col.isin(
            [period for period in periods if period is not None]
        )
        return in_periods | period_col.isNull() if None in periods else in_periods

    def _summed(self, rows: DataFrame, batch_id: int = 0) -> DataFrame:
        group_cols = [*self.keys, self.period]
        fields = to_struct_type(self.schema)
        sum_exprs = (
            F.sum(field.name).alias(field.name)
            for field in fields
            if field.name not in group_cols
        )
        totals = rows.groupBy(*group_cols, _WORD).agg(
            *sum_exprs, F.bit_or(_BITS).alias(_BITS)
        )
        cast_exprs = (F.col(field.name).cast(field.dataType) for field in fields)
        return totals.select(
            *cast_exprs, _WORD, _BITS, F.lit(batch_id).cast("bigint").alias(BATCH_ID)
        )


def _bitmap_position(entry_id: str) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for an ID."""
    word_index = f"shiftright(bigint({entry_id}), 6)"
    bit_mask = f"shiftleft(1L, int({entry_id} & 63))"
    return F.expr(word_index).alias(_WORD), F.expr(bit_mask).alias(_BITS)


@contextmanager
def _exclude_seen_ids(
    bitmap: DataFrame, rows: DataFrame, entry_id: str
) -> Iterator[DataFrame]:
    """Yield the rows whose IDs are not in `bitmap`. Comparing as bitmaps keeps both sides small."""
    word_index, bit_mask = _bitmap_position(entry_id)
    seen_bits = bitmap.select(_WORD, F.col(_BITS).alias("known"))
    bits_by_word = (
        rows.select(word_index, bit_mask)
        .unionByName(seen_bits, allowMissingColumns=True)
        .groupBy(_WORD)
    )
    unseen_bits = bits_by_word.agg(
        F.expr(f"bit_or({_BITS}) & ~coalesce(bit_or(known), 0)").alias(_BITS)
    )
    with snapshot(unseen_bits.filter(F.col(_BITS) != 0)) as unseen_bitmap:
        is_unseen = (word_index == F.col(_WORD)) & (
            bit_mask.bitwiseAND(F.col(_BITS)) != 0
        )
        yield rows.join(unseen_bitmap, is_unseen, "left_semi")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of the latest row per key, for updates spread across all keys.

    Partition overwrites would rewrite the entire table on every batch. Instead, each batch appends
    its changed rows with its batch ID, readers select the latest version of each key, and
    compaction removes superseded versions every `compact_every` batches.
    """

    store: ParquetStore
    table: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 50

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(F.lit(True)).drop(BATCH_ID)

    def upsert(
        self, batch_id: int, compute_updates: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert the rows that `compute_updates` derives from the table state before this batch.

        A retried batch starts from the same state, so it writes the same result.
        """
        self.store.settle(self.table)
        is_prior_batch = F.col(BATCH_ID) < batch_id
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.store.rewrite(self.table, self._newest(is_prior_batch))
        updates_df = compute_updates(self._newest(is_prior_batch).drop(BATCH_ID))
        self.store.append(
            self.table, updates_df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        )

    def _newest(self, condition: Column) -> DataFrame:
        versions = self.store.read(
            self.table, f"{self.schema}, {BATCH_ID} bigint"
        ).filter(condition)
        value_cols = [name for name in versions.columns if name not in self.keys]
        return versions.groupBy(*self.keys).agg(
            *(F.max_by(c, BATCH_ID).alias(c) for c in value_cols)
        )
