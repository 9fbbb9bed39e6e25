from datetime import datetime
from unittest import mock

from pyspark.sql import functions as F

from tallyhouse.sources.topics import KafkaTopic
from tests.helpers import collect_tuples, table


def test_subscribe_returns_messages_with_unique_ids_across_partitions():
    records_df = table(
        "partition int, offset bigint, value binary",
        [(0, 5, "Я".encode()), (1, 5, None)],
    ).withColumn("timestamp", F.timestamp_seconds(F.lit(60)))
    mock_spark = mock.Mock()
    mock_spark.readStream.load.return_value = records_df

    topic = KafkaTopic(
        mock_spark, "broker:9092", "activity", {"startingOffsets": "latest"}
    )
    first, second = collect_tuples(topic.subscribe())

    assert first == (5, datetime(1970, 1, 1, 0, 1), "Я")
    assert second[0] != first[0]
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "activity",
        "startingOffsets": "latest",
    }


def test_history_reads_batch_from_earliest_offsets():
    records_df = table("partition int, offset bigint, value binary", [(0, 0, b"first")])
    mock_spark = mock.Mock()
    mock_spark.read.load.return_value = records_df.withColumn(
        "timestamp", F.timestamp_seconds(F.lit(0))
    )

    history_df = KafkaTopic(mock_spark, "broker:9092", "activity").history()

    assert collect_tuples(history_df) == [(0, datetime(1970, 1, 1), "first")]
    assert mock_spark.read.load.call_args.kwargs["startingOffsets"] == "earliest"


def test_publisher_writes_only_payload_as_unkeyed_value(spark):
    messages_df = table("id int, payload string", [(1, "{}")])
    mock_writer = mock.Mock()
    published_dfs = []
    write_stream_spy = property(lambda df: published_dfs.append(df) or mock_writer)
    topic = KafkaTopic(spark, "broker:9092", "alerts", {"kafka.acks": "all"})

    with mock.patch.object(type(messages_df), "writeStream", write_stream_spy):
        topic.publisher(messages_df)

    assert [row.asDict() for row in published_dfs[0].collect()] == [{"value": "{}"}]
    mock_writer.format.assert_called_once_with("kafka")
    assert mock_writer.format().options.call_args.kwargs == {
        "topic": "alerts",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
    }
