"""Shop queries over a directory of Parquet tables. Any writes go to the scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.messages import encode_json
from tallyhouse.plans.shop import orders, validated_load
from tallyhouse.sources.parquet import ParquetStore

# Default load timestamp, fixed so that query results are reproducible.
REPORT_TIME = datetime(2025, 1, 9)


def shop_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load users, orders and order lines, and return the rejected rows."""
    target, quarantine = (
        ParquetStore.scratch(spark, name) for name in ("accepted", "quarantine")
    )
    validated_load.load_validated(ParquetStore(spark, data_dir), target, quarantine)
    return validated_load.read_rejected_rows(quarantine)


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count and approximate distinct buyer count per product."""
    store = ParquetStore(spark, data_dir)
    return orders.estimate_buyers_per_product(
        store.read("shop_orders"), store.read("order_details")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each order's date, integer date key, month, quarter and hour."""
    return orders.extract_order_date_parts(
        ParquetStore(spark, data_dir).read("shop_orders")
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each order as a JSON message for publishing."""
    orders_df = ParquetStore(spark, data_dir).read("shop_orders")
    return orders_df.select(
        "order_id", encode_json(*orders_df.columns).alias("payload")
    )
