"""Transform raw offers and load them into the product table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import next_surrogate_key, add_row_numbers
from tallyhouse.plans.catalog.offers import (
    deduplicate_by_name,
    with_name_and_description,
    with_prices,
)
from tallyhouse.plans.shop.rules import NAME_LENGTH
from tallyhouse.sources.store import UpdatableStore

PRODUCT_TABLE = "shop_products"

NEW_TABLE_SCHEMA = """
    product_id bigint, product_name string, description string, price decimal(10,2),
    stock_quantity int, feed_id bigint
"""


def select_candidate_products(offers: DataFrame) -> DataFrame:
    """Return the earliest offer per product name that meets the product table's constraints."""
    valid_df = with_prices(with_name_and_description(offers)).filter(
        F.length("product_name").between(1, NAME_LENGTH)
        & F.col("price").isNotNull()
        & F.col("stock_quantity").isNotNull()
    )
    return deduplicate_by_name(
        valid_df.select(
            "product_name", "description", "price", "stock_quantity", "feed_id"
        )
    )


def load_products(
    offers: DataFrame, store: UpdatableStore, table: str = PRODUCT_TABLE
) -> bool:
    """Load the product table from `offers` if the table is empty; return whether it was loaded."""

    def build_initial_products(existing_df: DataFrame) -> DataFrame:
        return _prepare_insert_rows(
            select_candidate_products(offers), existing_df, first_id=1
        )

    return store.load_if_empty(table, NEW_TABLE_SCHEMA, build_initial_products)


def merge_products(
    offers: DataFrame, store: UpdatableStore, table: str = PRODUCT_TABLE
) -> None:
    """Insert products whose names are not yet in the table, assigning the next surrogate keys.

    The merge is idempotent and never modifies existing products.
    """
    existing_df = store.open(table, NEW_TABLE_SCHEMA)
    existing_names_df = existing_df.select("product_name").distinct()
    new_products_df = select_candidate_products(offers).join(
        existing_names_df, "product_name", "left_anti"
    )
    store.append(
        table,
        _prepare_insert_rows(
            new_products_df, existing_df, next_surrogate_key(existing_df, "product_id")
        ),
    )


def _prepare_insert_rows(
    products_df: DataFrame, existing_df: DataFrame, first_id: int
) -> DataFrame:
    """Assign surrogate keys in feed order and select the columns present in the target table."""
    keyed_df = add_row_numbers(products_df, ["feed_id"], "product_id", first_id)
    return keyed_df.select(
        *(name for name in existing_df.columns if name.lower() in keyed_df.columns)
    )
