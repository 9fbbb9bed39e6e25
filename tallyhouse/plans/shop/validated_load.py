"""Load users, orders and order lines, enforcing the shop's constraints.

Invalid rows are quarantined with the first `reason` that applies, and the rejection cascades to
their child rows. Null values pass every rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import violates_any_rule
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.parallel import for_each
from tallyhouse.plans.shop.rules import (
    ORDER_STATUS,
    PRIMARY_KEYS,
    USER_LENGTHS,
    USER_STATUS,
)
from tallyhouse.sources.store import Store, require_distinct_stores

LOADED_TABLES = ("shop_users", "shop_orders", "order_details")


def validate_users(users: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each user, null if the user is valid.

    Among otherwise valid users with the same email, only the lowest `user_id` is accepted.
    """
    violation = F.when(violates_any_rule(USER_LENGTHS), "too_long").when(
        USER_STATUS.broken(), "bad_status"
    )
    email_owners = (
        users.filter(violation.isNull())
        .groupBy("email")
        .agg(F.min("user_id").alias("user_id"))
    )
    flagged, is_not_owner = _flag_missing_parents(users, email_owners, "user_id")
    reason = violation.when(
        F.col("email").isNotNull() & is_not_owner, "duplicate_email"
    )
    return flagged.select(*users.columns, reason.alias("reason"))


def validate_orders(orders: DataFrame, accepted_users: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each order, null if the order is valid."""
    flagged, user_missing = _flag_missing_parents(orders, accepted_users, "user_id")
    reason = F.when(ORDER_STATUS.broken(), "bad_status").when(user_missing, "no_user")
    return flagged.select(*orders.columns, reason.alias("reason"))


def validate_order_lines(
    order_lines: DataFrame, accepted_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a rejection `reason` to each order line, null if the line is valid."""
    flagged, order_missing = _flag_missing_parents(
        order_lines, accepted_orders, "order_id"
    )
    flagged, product_missing = _flag_missing_parents(flagged, products, "product_id")
    reason = F.when(order_missing, "no_order").when(product_missing, "no_product")
    return flagged.select(*order_lines.columns, reason.alias("reason"))


def load_validated(source: Store, target: Store, quarantine: Store) -> None:
    """Overwrite `LOADED_TABLES` with valid rows in `target` and rejected rows in `quarantine`."""
    require_distinct_stores(source, target, quarantine)

    def load_table(table: str, validated: DataFrame) -> DataFrame:
        is_valid = F.col("reason").isNull()
        outputs = [
            (target, validated.filter(is_valid).drop("reason")),
            (quarantine, validated.filter(~is_valid)),
        ]
        validated.persist()
        try:
            for_each(
                source.spark,
                lambda output: output[0].replace(table, output[1]),
                outputs,
            )
        finally:
            validated.unpersist()
        return target.read(table)

    users = load_table("shop_users", validate_users(source.read("shop_users")))
    orders = load_table(
        "shop_orders", validate_orders(source.read("shop_orders"), users)
    )
    products = source.read("shop_products")
    load_table(
        "order_details",
        validate_order_lines(source.read("order_details"), orders, products),
    )


def read_rejected_rows(quarantine: Store) -> DataFrame:
    """Return the `table_name`, `row_id` and `reason` of every quarantined row."""
    rejected = {
        table: quarantine.read(table).select(
            F.col(PRIMARY_KEYS[table]).alias("row_id"), "reason"
        )
        for table in LOADED_TABLES
    }
    return union_with_label(rejected, "table_name")


def _flag_missing_parents(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> tuple[DataFrame, Column]:
    """Left join to the parent keys and return the result with a predicate for orphaned rows.

    `join_key` must be unique in `parent_df`. Rows with a null key are not considered orphans.
    """
    match_col = f"_found_{join_key}"
    flagged = child_df.join(
        parent_df.select(join_key, F.lit(True).alias(match_col)), join_key, "left"
    )
    return flagged, F.col(join_key).isNotNull() & F.col(match_col).isNull()
