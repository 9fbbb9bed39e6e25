"""Batch jobs over the message log stored in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.events.activity import (
    ACTIVITY_TOPIC,
    build_daily_leaderboards,
    decode_activity,
)
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.topics import FolderTopic


def open_log_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open one topic of the message log stored in the `topic_messages` table."""
    return FolderTopic(
        spark, ParquetStore(spark, data_dir).location("topic_messages"), name
    )


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active users as of the end of each day."""
    messages = open_log_topic(spark, data_dir, ACTIVITY_TOPIC).history()
    return build_daily_leaderboards(decode_activity(messages))
