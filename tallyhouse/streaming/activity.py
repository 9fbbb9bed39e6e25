"""Streaming jobs that ingest, count and rank user activity."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.ranking import top_n_per_group, top_rows
from tallyhouse.plans.events.activity import (
    LEADERBOARD_SIZE,
    action_counts,
    leaderboard_sort_order,
    decode_activity,
)
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.topics import Topic
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.streaming.runner import write_batches_to_table

_log = logging.getLogger(__name__)

ACTIVITY_TABLE = "activity"


def ingest_activity(
    activity_topic: Topic, store: ParquetStore, table: str = ACTIVITY_TABLE
) -> DataStreamWriter:
    """Append every message to a typed table exactly once, with nulls for malformed messages."""
    decoded_df = decode_activity(activity_topic.subscribe())
    return decoded_df.writeStream.format("parquet").option(
        "path", store.location(table)
    )


def open_action_counts_table(
    store: ParquetStore, table: str = "action_counts"
) -> KeyedTable:
    """Return the table of all-time action counts per user."""
    return KeyedTable(store, table, "user_id string, action_count bigint", ["user_id"])


def update_action_counts(
    activity_topic: Topic, counts_table: KeyedTable
) -> DataStreamWriter:
    """Upsert only each batch's changed counts into a table from `open_action_counts_table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(batch_id, lambda _: batch_df)

    running_counts = action_counts(decode_activity(activity_topic.subscribe())).drop(
        "first_seen"
    )
    return write_batches_to_table(running_counts, counts_table, upsert_batch)


def open_leaderboard_table(
    store: ParquetStore, table: str = "leaderboard"
) -> KeyedTable:
    """Return the leaderboard table, which holds one user per rank."""
    schema = "place int, user_id string, action_count bigint, first_seen timestamp_ntz"
    return KeyedTable(store, table, schema, ["place"])


def update_leaderboard(
    activity_topic: Topic, leaderboard_table: KeyedTable, size: int = LEADERBOARD_SIZE
) -> DataStreamWriter:
    """Write the most active users to a table from `open_leaderboard_table` after every batch.

    Counts only increase, so only the previous leaderboard and the users in the batch need ranking.
    The cost of a batch does not grow with the total user count. `size` must not change for a table.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        def compute_leaderboard(previous_df: DataFrame) -> DataFrame:
            batch_top_df = batch_df.orderBy(*leaderboard_sort_order()).limit(size)
            candidates_df = batch_top_df.unionByName(previous_df.drop("place"))
            latest_df = top_n_per_group(
                candidates_df, ["user_id"], leaderboard_sort_order(), 1
            ).drop("place")
            return top_rows(latest_df, leaderboard_sort_order(), size)

        leaderboard_table.upsert(batch_id, compute_leaderboard)
        if _log.isEnabledFor(logging.INFO):
            for row in sorted(leaderboard_table.read().collect()):
                _log.info(
                    "%d. %s: %d actions", row.place, row.user_id, row.action_count
                )

    running_counts = action_counts(decode_activity(activity_topic.subscribe()))
    return write_batches_to_table(running_counts, leaderboard_table, upsert_batch)
