"""Customer and product reports. `purchases` is the mart or any subset with the required columns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    apply_discount,
    line_total,
    sum_money,
    safe_divide,
)
from tallyhouse.operators.ranking import add_global_rank, top_n_per_group, top_rows
from tallyhouse.plans.customers.mart import MART_TABLE
from tallyhouse.plans.customers.matrices import write_matrices
from tallyhouse.sources.store import Store

MAIN_GROUPS = ("Apparel", "Devices", "Garden", "Kitchen", "Reading")
OTHER_GROUPS = "other_groups"


def compute_customer_totals(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute purchase count, exact discounted spend and reviewed purchase count per customer.

    Purchases without a parseable price are counted but add nothing to spend.
    """
    purchase_totals = purchases.groupBy("user_id").agg(
        F.count("purchase_id").alias("purchases"),
        sum_money(line_total("price", "quantity")).alias("spend"),
        F.count("product_feedback_id").alias("reviewed_purchases"),
    )
    totals = (
        customers.select("user_id", "discount")
        .join(purchase_totals, "user_id", "left")
        .fillna(0)
    )
    spend = (
        apply_discount("spend", "discount")
        .cast("decimal(24,4)")
        .alias("discounted_spend")
    )
    return totals.select("user_id", "purchases", spend, "reviewed_purchases")


def get_first_purchases(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Return each customer's first `n` purchases by `purchase_id`, with the rank in `place`."""
    valid_purchases = purchases.filter(F.col("purchase_id").isNotNull())
    return top_n_per_group(valid_purchases, ["user_id"], ["purchase_id"], n)


def aggregate_ratings(purchases: DataFrame, key: str) -> DataFrame:
    """Compute `rating_sum` and `rating_count` by product or any product attribute."""
    return purchases.groupBy(key).agg(
        F.sum("product_rating").alias("rating_sum"),
        F.count("product_rating").alias("rating_count"),
    )


def compute_rating_stats(
    rating_totals: DataFrame, key: str = "product_name"
) -> DataFrame:
    """Roll up `aggregate_ratings` output to a mean (rounded half-even) and a count per `key`.

    By default, products that share a name are aggregated together.
    """
    rating_count = F.sum("rating_count")
    mean = F.bround(safe_divide(F.sum("rating_sum"), rating_count), 2).cast(
        "decimal(12,2)"
    )
    valid_totals = rating_totals.filter(F.col(key).isNotNull())
    return valid_totals.groupBy(key).agg(
        mean.alias("mean_rating"), rating_count.alias("rating_count")
    )


def get_top_rated(
    stats: DataFrame, n: int = 10, key: str = "product_name"
) -> DataFrame:
    """Return the `n` products with the highest mean rating, with no minimum rating count."""
    return top_rows(stats, [F.desc_nulls_last("mean_rating"), key], n)


def get_most_rated(
    stats: DataFrame, n: int = 10, key: str = "product_name"
) -> DataFrame:
    """Return the `n` products with the most ratings."""
    return top_rows(stats, [F.desc("rating_count"), key], n)


def count_purchases(purchases: DataFrame, key: str) -> DataFrame:
    """Count purchases (not units) by product or any product attribute."""
    return purchases.groupBy(key).agg(F.count("*").alias("purchases"))


def rank_groups_by_purchases(counts: DataFrame) -> DataFrame:
    """Rank product groups by total purchases, given the output of `count_purchases`."""
    group_counts = (
        _drop_null_groups(counts)
        .groupBy("product_group")
        .agg(F.sum("purchases").alias("purchases"))
    )
    return add_global_rank(group_counts, [F.desc("purchases"), "product_group"])


def compute_group_spend(purchases: DataFrame) -> DataFrame:
    """Compute each customer's undiscounted `spend` in each product group they bought from."""
    spend = sum_money(line_total("price", "quantity")).alias("spend")
    return _drop_null_groups(purchases).groupBy("user_id", "product_group").agg(spend)


def compute_group_shares(purchases: DataFrame) -> DataFrame:
    """Compute group spend and its percentage of the customer's total (0 if the total is 0)."""
    total_spend = F.sum("spend").over(Window.partitionBy("user_id"))
    return compute_group_spend(purchases).withColumn(
        "share_pct", _percentage(F.col("spend"), total_spend)
    )


def build_spend_matrix(
    purchases: DataFrame, groups: Sequence[str] = MAIN_GROUPS
) -> DataFrame:
    """Pivot each customer's undiscounted spend to a column per group, plus one for all others."""
    group = F.col("product_group")
    spend = line_total("price", "quantity")
    conditions = {re.sub(r"\W+", "_", name.lower()): group == name for name in groups}
    conditions[OTHER_GROUPS] = ~group.isin(*groups)
    if len(conditions) <= len(groups):
        raise ValueError(
            f"The groups {list(groups)} do not give different column names."
        )
    agg_exprs = [
        sum_money(F.when(cond, spend)).alias(name) for name, cond in conditions.items()
    ]
    return _drop_null_groups(purchases).groupBy("user_id").agg(*agg_exprs)


def build_share_matrix(
    purchases: DataFrame, groups: Sequence[str] = MAIN_GROUPS
) -> DataFrame:
    """Build the spend matrix with each cell as a percentage of its row total."""
    matrix = build_spend_matrix(purchases, groups)
    spend_cols = matrix.columns[1:]
    with_total = matrix.withColumn("_whole", sum(map(F.col, spend_cols)))
    shares = [
        _percentage(F.col(name), F.col("_whole")).alias(name) for name in spend_cols
    ]
    return with_total.select("user_id", *shares)


def write_reports(
    store: Store, mart_table: str = MART_TABLE, groups: Sequence[str] = MAIN_GROUPS
) -> None:
    """Build every report from the stored mart and write them to the same store.

    The two pivots have a column for each of `groups`; the two matrices have a column for every
    group in the data.
    """
    mart = store.read(mart_table)
    customers = mart.select("user_id", "discount").distinct()
    first_purchases = get_first_purchases(
        mart.select("user_id", "purchase_id", "product_id", "price")
    )
    store.replace("customer_summary", compute_customer_totals(customers, mart))
    store.replace("first_purchases_per_customer", first_purchases)
    store.replace(
        "category_popularity",
        rank_groups_by_purchases(count_purchases(mart, "product_group")),
    )
    store.replace("category_spend_pivot", build_spend_matrix(mart, groups))
    store.replace("category_share", compute_group_shares(mart))
    store.replace("category_share_pivot", build_share_matrix(mart, groups))
    write_matrices(compute_group_shares(mart), store)
    store.replace(
        "product_rating_stats",
        compute_rating_stats(aggregate_ratings(mart, "product_name")),
    )
    stats = store.read("product_rating_stats")
    store.replace("top_rated_products", get_top_rated(stats))
    store.replace("most_reviewed_products", get_most_rated(stats))


def _drop_null_groups(purchases: DataFrame) -> DataFrame:
    return purchases.filter(F.col("product_group").isNotNull())


def _percentage(amount: Column, total: Column) -> Column:
    return F.coalesce(F.bround(safe_divide(amount, total), 4) * 100, F.lit(0)).cast(
        MONEY_TYPE
    )
