"""Topics of text messages, backed by Kafka or by a directory that emulates it.

Both implementations return the columns `message_id`, `arrived_at` and `payload`.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.files import Path
from tallyhouse.schemas import TOPIC_MESSAGES

_OFFSET_BITS = 47


class Topic(ABC):
    """An append-only log of messages."""

    @abstractmethod
    def history(self) -> DataFrame:
        """Read all existing messages as a batch DataFrame."""

    @abstractmethod
    def subscribe(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    @abstractmethod
    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each row's `payload` as an unkeyed message."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """One topic in a Parquet message log, stored as a single file or a growing directory.

    Publishing is exactly-once. Published messages have no `message_id`, and only one stream may
    publish to a directory. `options` are passed to Spark's file source, e.g. `maxFilesPerTrigger`.
    """

    spark: SparkSession
    path: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def history(self) -> DataFrame:
        return self._own(self.spark.read.schema(TOPIC_MESSAGES).parquet(self.path))

    def subscribe(self) -> DataFrame:
        return self._own(
            stream_parquet(self.spark, self.path, TOPIC_MESSAGES, self.options)
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        log_df = messages.select(
            F.lit(self.name).alias("topic"),
            F.localtimestamp().alias("arrived_at"),
            "payload",
        )
        return log_df.writeStream.format("parquet").option("path", self.path)

    def _own(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter(F.col("topic") == self.name).drop("topic")


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector. Publishing is at-least-once.

    `options` are passed to the connector, e.g. `maxOffsetsPerTrigger` or `startingOffsets`.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def history(self) -> DataFrame:
        return kafka_records_to_messages(
            self.spark.read.load(format="kafka", **self._subscription())
        )

    def subscribe(self) -> DataFrame:
        records = self.spark.readStream.load(format="kafka", **self._subscription())
        return kafka_records_to_messages(records)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        records = messages.select(F.col("payload").alias("value"))
        return records.writeStream.format("kafka").options(
            topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with UTC timestamps and IDs from partition and offset."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), epoch).alias(
            "arrived_at"
        ),
        F.col("value").cast("string").alias("payload"),
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or stream the rows of a single file."""
    if Path(spark, path).is_file():
        # Spark can stream a single file only if its path is a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)
