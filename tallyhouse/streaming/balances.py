"""Live account balances from a stream of deposits and balance-checked withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.ledger.replay import BALANCES_SCHEMA, compute_updated_balances
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.streaming.runner import write_batches_to_table


def open_balances_table(store: ParquetStore, table: str = "balances") -> KeyedTable:
    """Return the table of balances and accepted and rejected operation counts per account."""
    return KeyedTable(store, table, BALANCES_SCHEMA, ["account_id"])


def update_balances(
    operations: DataFrame, balances_table: KeyedTable, allow_zero: bool = False
) -> DataStreamWriter:
    """Apply streamed operations to a table from `open_balances_table`, upserting changed rows.

    Rows may arrive in any order within a batch. Accept/reject decisions are final, so a late
    operation that predates an earlier batch takes effect on arrival.

    Each micro-batch runs the batch ledger replay, starting from the stored balances. Unlike per-key
    streaming state, this can split a high-volume account's operations across tasks.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        balances_table.upsert(
            batch_id,
            lambda existing_df: compute_updated_balances(
                existing_df, batch_df, allow_zero
            ),
        )

    return write_batches_to_table(operations, balances_table, upsert_batch)
