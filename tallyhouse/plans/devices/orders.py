"""Column groups, schema enforcement and surrogate keys for the retailer's order file."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import Schema, to_struct_type
from tallyhouse.operators.ordered import next_surrogate_key, add_row_numbers
from tallyhouse.operators.reshape import conform_to_schema
from tallyhouse.schemas import DEVICE_SALES
from tallyhouse.sources.csv import apply_schema

ID_COLUMNS = ("row_no", "customer_id")
NUMBER_COLUMNS = (
    "age",
    "rating",
    "total_price",
    "unit_price",
    "quantity",
    "addon_total",
)
CATEGORY_COLUMNS = (
    "gender",
    "loyalty_member",
    "product_type",
    "sku",
    "order_status",
    "payment_method",
    "shipping_type",
)


def parse_orders(raw_df: DataFrame, schema: Schema = DEVICE_SALES) -> DataFrame:
    """Conform raw orders to `schema`. A `purchase_date` that is not an ISO date becomes null."""
    return conform_to_schema(raw_df, schema)


def parse_order_file(raw_df: DataFrame, required_cols: Collection[str]) -> DataFrame:
    """Apply the order schema to a file with its own headers and no `row_no`.

    The file must contain either all the other columns, or `required_cols` with recognisable headers.
    """
    fields = [field for field in to_struct_type(DEVICE_SALES) if field.name != "row_no"]
    has_all_cols = len(raw_df.columns) == len(fields)
    return apply_schema(
        raw_df,
        StructType([f for f in fields if has_all_cols or f.name in required_cols]),
    )


def assign_order_ids(orders: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Map each `row_no` to the next unused shop `order_id`, by purchase date then file position."""
    sort_order = [F.asc_nulls_last("purchase_date"), "row_no"]
    first_id = next_surrogate_key(shop_orders, "order_id")
    with_ids = add_row_numbers(
        orders.select("row_no", "purchase_date"), sort_order, "order_id", first_id
    )
    return with_ids.select("row_no", "order_id")
