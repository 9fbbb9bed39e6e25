"""Ledger report queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.ledger.replay import monthly_balances, replay, statement
from tallyhouse.sources.parquet import ParquetStore


def ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each operation was accepted and the resulting balance."""
    replayed = replay(_read_operations(spark, data_dir))
    return replayed.select("operation_id", "account_id", "accepted", "balance_after")


def ledger_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's accepted deposits, then accepted withdrawals, with time and balance."""
    return statement(replay(_read_operations(spark, data_dir)))


def ledger_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly opening and closing balances, inflows, outflows and rejections per account."""
    return monthly_balances(replay(_read_operations(spark, data_dir)))


def _read_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetStore(spark, data_dir).read("account_operations")
