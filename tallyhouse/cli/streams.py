"""CLI commands for streaming jobs. Each command's docstring is used as its help text.

A job resumes from its CHECKPOINT directory, processes all available data and stops. With a trigger
interval such as `--every '10 seconds'`, it keeps running instead.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.events.activity import LEADERBOARD_SIZE
from tallyhouse.plans.events.transactions import CLIENT_SCHEMA, SuspicionRule
from tallyhouse.schemas import ACCOUNT_OPERATIONS
from tallyhouse.sources.csv import apply_schema
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.topics import Topic, stream_parquet
from tallyhouse.streaming import activity, alerts, balances, runner


def stream_alerts(
    transactions: Topic,
    clients: DataFrame,
    alert_topic: Topic,
    checkpoint: str,
    *,
    threshold: Decimal = SuspicionRule.threshold,
    night_hours: Sequence[int] = SuspicionRule.night_hours,
    every: str | None = None,
) -> None:
    """Publish an alert for each large or night-time payment, enriched with data from CLIENTS."""
    rule = SuspicionRule(threshold, tuple(night_hours))
    clients_df = apply_schema(clients, CLIENT_SCHEMA)
    _run_stream(
        alerts.publish_alerts(transactions, clients_df, alert_topic, rule),
        checkpoint,
        every,
    )


def stream_alert_totals(
    transactions: Topic,
    target: ParquetStore,
    checkpoint: str,
    *,
    threshold: Decimal = SuspicionRule.threshold,
    night_hours: Sequence[int] = SuspicionRule.night_hours,
    every: str | None = None,
) -> None:
    """Maintain the count and sum of suspicious payments per user and day in the TARGET store."""
    rule = SuspicionRule(threshold, tuple(night_hours))
    totals_table = alerts.open_alert_totals_table(target)
    _run_stream(
        alerts.update_alert_totals(transactions, totals_table, rule), checkpoint, every
    )


def stream_ingest(
    topic: Topic, target: ParquetStore, checkpoint: str, *, every: str | None = None
) -> None:
    """Ingest all messages from the activity TOPIC into a typed table in the TARGET store."""
    _run_stream(activity.ingest_activity(topic, target), checkpoint, every)


def stream_counts(
    topic: Topic, target: ParquetStore, checkpoint: str, *, every: str | None = None
) -> None:
    """Maintain per-user message counts for the activity TOPIC in the TARGET store."""
    _run_stream(
        activity.update_action_counts(topic, activity.open_action_counts_table(target)),
        checkpoint,
        every,
    )


def stream_top_users(
    topic: Topic,
    target: ParquetStore,
    checkpoint: str,
    *,
    size: int = LEADERBOARD_SIZE,
    every: str | None = None,
) -> None:
    """Log TOPIC's most active users after each micro-batch and write them to the TARGET store."""
    _run_stream(
        activity.update_leaderboard(
            topic, activity.open_leaderboard_table(target), size
        ),
        checkpoint,
        every,
    )


def stream_balances(
    inbox: str,
    target: ParquetStore,
    checkpoint: str,
    *,
    allow_zero: bool = False,
    every: str | None = None,
) -> None:
    """Maintain account balances in TARGET from operations arriving in INBOX as Parquet files."""
    operations_df = stream_parquet(target.spark, inbox, ACCOUNT_OPERATIONS)
    writer = balances.update_balances(
        operations_df, balances.open_balances_table(target), allow_zero
    )
    _run_stream(writer, checkpoint, every)


def _run_stream(writer: DataStreamWriter, checkpoint: str, every: str | None) -> None:
    if every is None:
        runner.drain(writer, checkpoint)
    else:
        runner.start(writer, checkpoint, every).awaitTermination()


COMMANDS = (
    stream_alerts,
    stream_alert_totals,
    stream_ingest,
    stream_counts,
    stream_top_users,
    stream_balances,
)
