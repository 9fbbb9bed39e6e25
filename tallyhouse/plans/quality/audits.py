"""Check rows against the shop database's constraints and apply its column defaults."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import load_timestamp
from tallyhouse.functions.numbers import line_total
from tallyhouse.operators.constraints import (
    NotNull,
    Rule,
    find_rule_violations,
    find_duplicate_keys,
)
from tallyhouse.operators.joins import orphans
from tallyhouse.operators.reshape import union_with_label, union_all, apply_defaults
from tallyhouse.plans.shop import rules
from tallyhouse.sources.store import Store

ROW_RULES = {
    "shop_users": (*rules.USER_LENGTHS, rules.USER_STATUS),
    "shop_products": (rules.PRODUCT_NAME_LENGTH,),
    "shop_orders": (rules.ORDER_STATUS,),
    "catalog_feed": (
        NotNull("offer_text"),
        NotNull("price_text"),
        NotNull("stock_quantity"),
    ),
}

UNIQUE_COLUMNS = (
    ("shop_users", "email"),
    ("shop_products", "product_name"),
    ("customer_feedback", "feedback_id"),
)


def find_row_violations(
    store: Store, row_rules: Mapping[str, Sequence[Rule]] = ROW_RULES
) -> DataFrame:
    """Return one row per rule violation, using each table's first column as the row id."""
    violations = {}
    for table, table_rules in row_rules.items():
        df = store.read(table)
        violations[table] = find_rule_violations(df, df.columns[0], table_rules)
    return union_with_label(violations, "table_name")


def find_foreign_key_violations(
    store: Store, foreign_keys: Sequence[rules.ForeignKey] = rules.FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key value missing from its parent table's first column."""
    read_table = cache(store.read)

    def find_orphans(fk: rules.ForeignKey) -> DataFrame:
        child_df = read_table(fk.table)
        parent_df = read_table(fk.parent)
        return orphans(child_df, fk.column, parent_df, parent_df.columns[0]).select(
            F.lit(fk.table).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            F.col(child_df.columns[0]).alias("row_id"),
            F.col(fk.column).alias("missing_id"),
        )

    return union_all(map(find_orphans, foreign_keys))


def find_duplicate_values(
    store: Store, unique_columns: Sequence[tuple[str, str]] = UNIQUE_COLUMNS
) -> DataFrame:
    """Return one row per duplicated value in each column that should be unique."""
    return union_all(
        find_duplicate_keys(store.read(table), [col_name]).select(
            F.lit(table).alias("table_name"),
            F.lit(col_name).alias("column_name"),
            F.col(col_name).cast("string").alias("key_value"),
            "occurrences",
        )
        for table, col_name in unique_columns
    )


def find_line_total_mismatches(order_lines: DataFrame) -> DataFrame:
    """Return order lines whose total differs from unit price times quantity."""
    expected = line_total("price_per_unit", "quantity")
    return order_lines.filter(F.col("total_price") != expected).select(
        "order_detail_id",
        "order_id",
        "total_price",
        expected.alias("expected_total"),
        (F.col("total_price") - expected).alias("difference"),
    )


def fill_user_defaults(
    users: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Fill null loyalty statuses and registration dates with the database defaults."""
    default_status = rules.DEFAULT_LOYALTY_STATUS
    load_ts = load_timestamp(load_time)
    return apply_defaults(
        users, {"loyalty_status": default_status, "registration_date": load_ts}
    )


def fill_order_defaults(
    orders: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Fill null order statuses and order dates with the database defaults."""
    default_status = rules.DEFAULT_ORDER_STATUS
    load_ts = load_timestamp(load_time)
    return apply_defaults(orders, {"status": default_status, "order_date": load_ts})


def write_audits(source: Store, target: Store) -> None:
    """Run the audits on `source` and write each result to its own table in `target`."""
    target.replace("check_row_constraints", find_row_violations(source))
    target.replace("check_foreign_keys", find_foreign_key_violations(source))
    target.replace("check_unique", find_duplicate_values(source))
    target.replace(
        "line_total_audit", find_line_total_mismatches(source.read("order_details"))
    )
