"""Order and order line metrics that are not part of the sales mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_date_key
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.profile import estimate_distinct_count
from tallyhouse.sources.store import UpdatableStore


def update_order_totals(
    store: UpdatableStore, order_lines: DataFrame, table: str = "shop_orders"
) -> None:
    """Set each stored order's total to the sum of its `order_lines`, or 0 if it has none.

    The update is idempotent, so an interrupted run can safely be retried.
    """
    order_totals = order_lines.groupBy("order_id").agg(
        F.sum("total_price").alias("lines_total")
    )
    total = F.coalesce("lines_total", F.lit(0)).cast(MONEY_TYPE)
    store.update(table, order_totals, "order_id", {"total_amount": total})


def compare_order_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each order in `after` with its previous total and a `changed` flag."""
    previous_totals = before.select(
        "order_id", F.col("total_amount").alias("previous_total")
    )
    changed = F.col("previous_total") != F.col("total_amount")
    return after.join(previous_totals, "order_id", "left").select(
        "order_id",
        "user_id",
        "status",
        "previous_total",
        "total_amount",
        changed.alias("changed"),
    )


def extract_order_date_parts(orders: DataFrame) -> DataFrame:
    """Extract each order's date, integer date key, month, quarter and hour."""
    return orders.select(
        "order_id",
        F.col("order_date").cast("date").alias("order_day"),
        to_date_key("order_date").alias("day_key"),
        F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"),
        F.hour("order_date").alias("order_hour"),
    )


def estimate_buyers_per_product(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the order line count and approximate distinct buyer count per product.

    Each task shuffles one sketch per product, so best sellers do not skew the aggregation.
    """
    return (
        order_lines.filter(F.col("product_id").isNotNull())
        .join(orders.select("order_id", "user_id"), "order_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            estimate_distinct_count(F.col("user_id")).alias("approx_buyers"),
        )
    )
