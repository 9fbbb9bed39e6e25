"""Spend and revenue reports over parsed orders. Cancelled and duplicate orders are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import make_struct
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.text import list_items
from tallyhouse.operators.ranking import (
    last_rows,
    add_global_rank,
    sample_rows,
    top_rows,
)
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.sources.store import Store

INPUT_COLUMNS = """
    customer_id product_type payment_method total_price purchase_date shipping_type addon_total
""".split()


def compute_customer_spend(orders: DataFrame) -> DataFrame:
    """Compute each customer's spend and most frequent payment method, ignoring case.

    Ties go to the method that sorts first.
    """
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.mode(F.lower("payment_method"), deterministic=True).alias(
                "preferred_payment"
            ),
            sum_money("total_price").alias("total_spend"),
            sum_money("addon_total").alias("addon_spend"),
        )
    )


def sample_customers(orders: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a reproducible uniform sample of customers with their total spend."""
    spend = compute_customer_spend(orders).select("customer_id", "total_spend")
    return sample_rows(spend, "customer_id", sample_size, seed)


def rank_payment_methods(orders: DataFrame) -> DataFrame:
    """Rank payment methods by order count, merging case variants and listing them in `spellings`."""
    variant_counts = (
        orders.groupBy(F.col("payment_method").alias("spelling")).count().dropna()
    )
    method_counts = variant_counts.groupBy(
        F.lower("spelling").alias("payment_method")
    ).agg(
        F.sum("count").alias("order_count"),
        F.sort_array(F.collect_list("spelling")).alias("spellings"),
    )
    return add_global_rank(method_counts, [F.desc("order_count"), "payment_method"])


def compute_revenue_breakdown(orders: DataFrame) -> DataFrame:
    """Compute revenue by shipping and product type, and add-on revenue by month and quarter.

    Months and quarters are aggregated across years.
    """
    date_parts = {
        "month": F.month("purchase_date"),
        "quarter": F.quarter("purchase_date"),
    }
    subtotals = (
        orders.withColumns(date_parts)
        .groupBy("shipping_type", "product_type", *date_parts)
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("total_price", "addon_total")
            )
        )
    )
    sections = {
        "shipping": ("shipping_type", "total_price"),
        "product": ("product_type", "total_price"),
        "addon_month": ("month", "addon_total"),
        "addon_quarter": ("quarter", "addon_total"),
    }
    section_structs = [
        make_struct(
            section=section,
            group_value=F.col(dimension).cast("string"),
            amount=F.col(measure),
        )
        for section, (dimension, measure) in sections.items()
    ]
    return (
        subtotals.select(F.inline(F.array(*section_structs)))
        .filter(F.col("group_value").isNotNull())
        .groupBy("section", "group_value")
        .agg(sum_money("amount").alias("revenue"))
    )


def compute_addon_revenue(orders: DataFrame) -> DataFrame:
    """Compute add-on revenue by calendar month and quarter, plus a total including undated orders."""
    day = F.col("purchase_date")
    daily_totals = orders.groupBy(day).agg(F.sum("addon_total").alias("amount"))
    # Add a row with a null date and amount so that empty input still produces a total.
    placeholder = orders.sparkSession.range(1, numPartitions=1).select()
    month = make_struct(
        grain="month", period=F.format_string("%04d-%02d", F.year(day), F.month(day))
    )
    quarter = make_struct(
        grain="quarter", period=F.format_string("%04d-Q%d", F.year(day), F.quarter(day))
    )
    total = make_struct(grain="total", period="all")
    periods = F.when(day.isNull(), F.array(total)).otherwise(
        F.array(month, quarter, total)
    )
    return (
        daily_totals.unionByName(placeholder, allowMissingColumns=True)
        .select(F.inline(periods), "amount")
        .groupBy("grain", "period")
        .agg(sum_money("amount").alias("addon_revenue"))
    )


def filter_by_addon_count(orders: DataFrame, addon_count: int = 1) -> DataFrame:
    """Return orders with exactly `addon_count` non-blank add-ons, comma-separated in `addon`."""
    items = list_items("addons", skip_blank=True)
    return orders.filter(F.size(items) == addon_count).withColumn(
        "addon", F.array_join(items, ",")
    )


def get_head_and_tail(orders: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last `n` rows, numbered in file order within each `side`."""
    selectors = {"first": top_rows, "last": last_rows}
    return union_with_label(
        {side: fn(orders, ["row_no"], n) for side, fn in selectors.items()}, "side"
    )


def write_reports(orders: DataFrame, target: Store) -> None:
    """Write the customer, payment method, revenue and add-on reports."""
    target.replace("device_customer_report", compute_customer_spend(orders))
    target.replace("payment_method_counts", rank_payment_methods(orders))
    target.replace("device_revenue_report", compute_revenue_breakdown(orders))
    target.replace("addon_revenue_by_period", compute_addon_revenue(orders))
