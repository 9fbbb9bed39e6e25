"""Run the streaming jobs to completion over the message log in a directory of Parquet tables.

Checkpoints and outputs are written to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.events.activity import ACTIVITY_TOPIC
from tallyhouse.plans.events.queries import open_log_topic
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.streaming import activity, alerts, runner


def stream_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the activity topic into a typed table, keeping every message."""
    store = ParquetStore.scratch(spark, "activity")
    _drain(
        spark,
        activity.ingest_activity(
            open_log_topic(spark, data_dir, ACTIVITY_TOPIC), store
        ),
    )
    return store.read(activity.ACTIVITY_TABLE)


def stream_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running all-time action count for each user."""
    counts_table = activity.open_action_counts_table(
        ParquetStore.scratch(spark, "activity")
    )
    _drain(
        spark,
        activity.update_action_counts(
            open_log_topic(spark, data_dir, ACTIVITY_TOPIC), counts_table
        ),
    )
    return counts_table.read()


def stream_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running leaderboard of the three most active users."""
    leaderboard_table = activity.open_leaderboard_table(
        ParquetStore.scratch(spark, "activity")
    )
    _drain(
        spark,
        activity.update_leaderboard(
            open_log_topic(spark, data_dir, ACTIVITY_TOPIC), leaderboard_table
        ),
    )
    return leaderboard_table.read().drop("first_seen")


def _drain(spark: SparkSession, job: DataStreamWriter) -> None:
    runner.drain(job, new_scratch_path(spark, "stream-checkpoint"))
