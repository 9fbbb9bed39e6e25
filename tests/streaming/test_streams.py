"""Test streaming jobs with incremental input, simulated failures, restarts and reference SQL."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import streaming
from tallyhouse.plans.ledger.replay import monthly_balances, replay
from tallyhouse.schemas import ACCOUNT_OPERATIONS, TOPIC_MESSAGES
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.topics import FolderTopic, stream_parquet
from tallyhouse.streaming import activity, balances, runner
from tests.helpers import (
    make_arrow_table,
    assert_equals_sql,
    to_multiset,
    collect_tuples,
    stopping_at,
)


class FileStreamSource:
    """The input directory and checkpoint location of a file-based test stream."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.checkpoint = base_dir / "checkpoint"
        self.folder.mkdir()

    def receive(self, table):
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def topic(self, name):
        return FolderTopic(self.spark, str(self.folder), name)

    def drain(self, job):
        runner.drain(job, str(self.checkpoint))

    def feed(self, table, job_factory):
        """Process `table` in three micro-batches, deleting the second commit to force a replay."""
        batch_size = len(table) // 3 + 1
        for batch_id in range(3):
            self.receive(table.slice(batch_id * batch_size, batch_size))
            self.drain(job_factory())
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    (self.checkpoint / "commits" / commit_file).unlink()


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def messages(awkward_dir):
    return pq.read_table(f"{awkward_dir}/topic_messages.parquet")


def sql(name):
    return Path(streaming.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def build_action_messages(minute, *user_ids):
    rows = [
        (0, "activity", f"2024-12-01 10:{minute}", f'{{"user_id": "{u}"}}')
        for u in user_ids
    ]
    return make_arrow_table(TOPIC_MESSAGES, rows)


def test_ingests_messages_exactly_once(inbox, messages, awkward_dir, store):
    inbox.feed(
        messages, lambda: activity.ingest_activity(inbox.topic("activity"), store)
    )
    assert_equals_sql(store.read("activity"), sql("stream_topic_ingest"), awkward_dir)


def test_counts_actions_exactly_once(inbox, messages, awkward_dir, store):
    counts_table = activity.open_action_counts_table(store)
    inbox.feed(
        messages,
        lambda: activity.update_action_counts(inbox.topic("activity"), counts_table),
    )
    assert_equals_sql(counts_table.read(), sql("stream_activity_counts"), awkward_dir)


def test_user_reenters_leaderboard_and_ties_break_by_first_seen(inbox, store):
    leaderboard = activity.open_leaderboard_table(store)

    def refresh_top_users():
        inbox.drain(
            activity.update_leaderboard(inbox.topic("activity"), leaderboard, size=2)
        )
        return collect_tuples(
            leaderboard.read().orderBy("place").select("user_id", "action_count")
        )

    inbox.receive(build_action_messages(10, "z"))
    assert refresh_top_users() == [("z", 1)]
    inbox.receive(build_action_messages(20, *"aabb"))
    assert refresh_top_users() == [("a", 2), ("b", 2)]
    inbox.receive(build_action_messages(30, "z"))
    with stopping_at(ParquetStore, "_publish"):
        refresh_top_users()
    assert refresh_top_users() == [("z", 2), ("a", 2)]


def test_streaming_balances_match_batch_replay(spark, inbox, awkward_dir, store):
    path = f"{awkward_dir}/account_operations.parquet"
    sorted_operations = pq.read_table(path).sort_by("operation_id").sort_by("op_time")
    balances_table = balances.open_balances_table(store)
    stream_df = stream_parquet(spark, str(inbox.folder), ACCOUNT_OPERATIONS)

    inbox.feed(
        sorted_operations, lambda: balances.update_balances(stream_df, balances_table)
    )

    months = (
        monthly_balances(replay(spark.read.parquet(path)))
        .orderBy("month_start")
        .collect()
    )
    actual = balances_table.read().collect()
    assert {row[0]: row.balance for row in actual} == {
        m[0]: m.closing_balance for m in months
    }
    assert sum(row.refused_count for row in actual) == sum(
        month.refused for month in months
    )
    assert sum(row.accepted_count + row.refused_count for row in actual) == len(
        sorted_operations
    )


def test_table_rejects_stream_with_different_checkpoint(inbox, store, tmp_path):
    counts_table = activity.open_action_counts_table(store)
    inbox.receive(build_action_messages(10, "a"))
    inbox.drain(activity.update_action_counts(inbox.topic("activity"), counts_table))
    with pytest.raises(Exception, match="is written by"):
        runner.drain(
            activity.update_action_counts(inbox.topic("activity"), counts_table),
            str(tmp_path / "new"),
        )


def test_running_stream_processes_new_messages(inbox, store):
    counts_table = activity.open_action_counts_table(store)
    job = activity.update_action_counts(inbox.topic("activity"), counts_table)
    query = runner.start(job, str(inbox.checkpoint))
    try:
        for expected_count in (1, 2):
            inbox.receive(build_action_messages(10, "a"))
            query.processAllAvailable()
            assert to_multiset(counts_table.read()) == to_multiset(
                [("a", expected_count)]
            )
    finally:
        query.stop()
