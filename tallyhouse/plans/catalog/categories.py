"""Category hierarchy loading, path resolution and sales rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.hierarchy import ancestry, tree_from_paths
from tallyhouse.schemas import PRODUCT_CATEGORIES
from tallyhouse.sources.store import UpdatableStore

CATEGORY_TABLE = "product_categories"


def extract_categories(offers_df: DataFrame) -> DataFrame:
    """Build an adjacency list of all categories in the offers' category paths."""
    return tree_from_paths(offers_df, "category_path").toDF(
        "category_id", "category_name", "parent_category_id", "category_path"
    )


def load_categories(
    offers_df: DataFrame,
    store: UpdatableStore,
    table: str = CATEGORY_TABLE,
    with_paths: bool = True,
) -> bool:
    """Load the category table from `offers_df` if the table is empty; return whether it was loaded.

    Set `with_paths` to False if the table has no `category_path` array column.
    """
    cols_to_drop = () if with_paths else ("category_path",)
    schema = PRODUCT_CATEGORIES + (
        ", category_path array<string>" if with_paths else ""
    )
    return store.load_if_empty(
        table, schema, lambda _: extract_categories(offers_df).drop(*cols_to_drop)
    )


def resolve_category_paths(categories_df: DataFrame) -> DataFrame:
    """Return each category's root, depth and path from the root, or nulls if no root is reachable."""
    has_root = F.col("rooted")
    path_from_root = F.reverse("lineage")
    return _get_category_ancestors(categories_df).select(
        "category_id",
        F.when(has_root, path_from_root[0]["id"]).alias("root_id"),
        F.when(has_root, F.size("lineage")).alias("depth"),
        F.when(has_root, path_from_root["name"]).alias("category_path"),
    )


def roll_up_sales(
    categories_df: DataFrame, products_df: DataFrame, order_lines_df: DataFrame
) -> DataFrame:
    """Return the line count, quantity and revenue of each category, including its descendants.

    Order lines are pre-aggregated by product and then by category before joining the hierarchy, so
    only one row per category is exploded across its ancestors.
    """
    agg_exprs = [
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("total_quantity"),
        sum_money("total_amount").alias("total_amount"),
    ]
    product_sales_df = order_lines_df.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_price").alias("total_amount"),
    )
    category_sales_df = (
        product_sales_df.join(
            products_df.select("product_id", "category_id"), "product_id"
        )
        .groupBy("category_id")
        .agg(*agg_exprs)
    )
    return (
        _get_category_ancestors(categories_df)
        .join(category_sales_df, "category_id", "left")
        .withColumn("category_id", F.explode("lineage.id"))
        .groupBy("category_id")
        .agg(*agg_exprs)
    )


def _get_category_ancestors(categories_df: DataFrame) -> DataFrame:
    return ancestry(categories_df, "category_id", "parent_category_id", "category_name")
