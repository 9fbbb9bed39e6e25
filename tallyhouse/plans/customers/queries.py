"""Customer mart and report queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.customers import mart, matrices, reports
from tallyhouse.plans.customers.sources import (
    LinkTableCustomerSource,
    ShopCustomerSource,
)
from tallyhouse.sources.parquet import ParquetStore


def customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of customer profiles, purchases, products and feedback."""
    target = ParquetStore.scratch(spark, "customers")
    mart.build_customer_mart(_create_shop_source(spark, data_dir), target)
    return target.read(mart.MART_TABLE).drop("product_feedback_id")


def customer_mart_from_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart using segments and contact channels from the link tables."""
    source = LinkTableCustomerSource(ParquetStore(spark, data_dir))
    return mart.build_mart_rows(source).drop("product_feedback_id")


def customer_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, contact channel and purchase."""
    return mart.build_wide_rows(_create_shop_source(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and reviewed purchase counts and spend after segment discount per customer."""
    source = _create_shop_source(spark, data_dir)
    purchases = mart.with_products(
        mart.with_feedback(source.purchases(), source), source
    )
    return reports.compute_customer_totals(
        mart.get_users_with_segments(source), purchases
    )


def first_purchases_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first five purchases with their prices."""
    source = _create_shop_source(spark, data_dir)
    purchases = mart.with_products(
        reports.get_first_purchases(source.purchases()), source
    )
    return purchases.select("user_id", "place", "purchase_id", "product_id", "price")


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count for every purchased product name."""
    source = _create_shop_source(spark, data_dir)
    per_product = reports.aggregate_ratings(
        mart.with_feedback(source.purchases(), source), "product_id"
    )
    return reports.compute_rating_stats(mart.with_products(per_product, source))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten product names with the highest mean rating."""
    return reports.get_top_rated(product_rating_stats(spark, data_dir))


def most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten product names with the most ratings."""
    return reports.get_most_rated(product_rating_stats(spark, data_dir))


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product groups by purchase count."""
    source = _create_shop_source(spark, data_dir)
    per_product = reports.count_purchases(source.purchases(), "product_id")
    return reports.rank_groups_by_purchases(mart.with_products(per_product, source))


def category_spend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-by-group matrix of undiscounted spend."""
    return reports.build_spend_matrix(_read_priced_purchases(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product group's percentage of each customer's spend."""
    return reports.compute_group_shares(_read_priced_purchases(spark, data_dir))


def category_share_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-by-group matrix of spend percentages."""
    return reports.build_share_matrix(_read_priced_purchases(spark, data_dir))


def category_matrices_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spend and share matrices with a column per group, and return them unpivoted."""
    target = ParquetStore.scratch(spark, "matrices")
    matrices.write_matrices(category_share(spark, data_dir), target)
    return matrices.read_matrix_cells(target)


def feedback_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product feedback record to its matching order line, if any."""
    store = ParquetStore(spark, data_dir)
    feedback = ShopCustomerSource(store).product_feedback()
    return mart.join_feedback_to_lines(feedback, store.read("order_details"))


def _create_shop_source(spark: SparkSession, data_dir: str) -> ShopCustomerSource:
    return ShopCustomerSource(ParquetStore(spark, data_dir))


def _read_priced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _create_shop_source(spark, data_dir)
    return mart.with_products(source.purchases(), source)
