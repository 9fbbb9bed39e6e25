"""Streaming alerts on suspicious payments, and their running totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.columns import to_struct_type
from tallyhouse.operators.messages import decode_json, encode_json
from tallyhouse.plans.events.transactions import SuspicionRule, decode_transactions
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.topics import Topic
from tallyhouse.sources.upserts import RunningTotals
from tallyhouse.streaming.runner import write_batches_to_table

ALERT_SCHEMA = """
    user_id bigint, transaction_id bigint, amount decimal(10,2), timestamp timestamp_ntz,
    location string, name string, registration_address string, last_known_location string
"""

_TOTALS_SCHEMA = (
    "user_id bigint, alert_day date, alert_count bigint, alert_amount decimal(20,2)"
)


def publish_alerts(
    transactions_topic: Topic,
    clients_df: DataFrame,
    alerts_topic: Topic,
    rule: SuspicionRule = SuspicionRule(),
) -> DataStreamWriter:
    """Publish one JSON alert per suspicious payment, enriched with client details if available.

    A database-backed `clients_df` is re-read every batch; a file-backed one lists files at startup.
    """
    suspicious_df = rule.apply(decode_transactions(transactions_topic.subscribe()))
    enriched_df = suspicious_df.join(clients_df, "user_id", "left").withColumnRenamed(
        "event_time", "timestamp"
    )
    payload = encode_json(*to_struct_type(ALERT_SCHEMA).names)
    return alerts_topic.publisher(enriched_df.select(payload.alias("payload")))


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Parse published JSON alerts into typed columns."""
    decoded_df = decode_json(messages.select("payload"), "payload", ALERT_SCHEMA)
    return decoded_df.withColumnRenamed("timestamp", "event_time")


def open_alert_totals_table(
    store: ParquetStore, table: str = "alert_totals"
) -> RunningTotals:
    """Return the table of suspicious payment counts and amounts per user and payment date."""
    return RunningTotals(store, table, _TOTALS_SCHEMA, ["user_id"], "alert_day")


def update_alert_totals(
    transactions_topic: Topic,
    totals_table: RunningTotals,
    rule: SuspicionRule = SuspicionRule(),
) -> DataStreamWriter:
    """Incrementally update a table from `open_alert_totals_table`.

    Payments can arrive arbitrarily late, so per-day streaming state could never be evicted. The
    stream is therefore stateless: each batch is added to the stored totals for the affected days.
    """

    def add_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.add(batch_df.withColumn("delivery", F.lit(batch_id)), "delivery")

    suspicious_df = rule.apply(
        decode_transactions(transactions_topic.subscribe())
    ).select(
        "user_id",
        F.col("event_time").cast("date").alias("alert_day"),
        F.lit(1).alias("alert_count"),
        F.col("amount").alias("alert_amount"),
    )
    return write_batches_to_table(suspicious_df, totals_table, add_batch)
