"""Catalog jobs that read a directory of Parquet tables. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.catalog import categories, offers, products
from tallyhouse.sources.parquet import ParquetStore


def catalog_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the offers into an empty product table. The second load is a no-op."""
    feed_df = _read_catalog_feed(spark, data_dir)
    catalog_store = ParquetStore.scratch(spark, "catalog")
    products.load_products(feed_df, catalog_store)
    products.load_products(feed_df, catalog_store)
    return catalog_store.read(products.PRODUCT_TABLE)


def catalog_merge_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the offers into a copy of the product table, recording each new row's `feed_id`."""
    shop_store = ParquetStore(spark, data_dir)
    catalog_store = ParquetStore.scratch(spark, "catalog")
    table = products.PRODUCT_TABLE
    catalog_store.replace(
        table, shop_store.read(table).withColumn("feed_id", F.lit(None).cast("bigint"))
    )
    products.merge_products(shop_store.read("catalog_feed"), catalog_store)
    output_cols = ("product_id", "product_name", "price", "stock_quantity", "feed_id")
    return catalog_store.read(table).select(*output_cols)


def category_tree_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the offers' category paths into an adjacency list table."""
    catalog_store = ParquetStore.scratch(spark, "catalog")
    categories.load_categories(_read_catalog_feed(spark, data_dir), catalog_store)
    return catalog_store.read(categories.CATEGORY_TABLE)


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop category's root, depth and full path."""
    return categories.resolve_category_paths(
        ParquetStore(spark, data_dir).read("product_categories")
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, quantity and revenue of each shop category, including descendants."""
    shop_store = ParquetStore(spark, data_dir)
    tables = ("product_categories", "shop_products", "order_details")
    return categories.roll_up_sales(*map(shop_store.read, tables))


def split_name_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's product name and description."""
    parsed_df = offers.with_name_and_description(_read_catalog_feed(spark, data_dir))
    return parsed_df.select("feed_id", "product_name", "description")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's price as a number and flag unparseable values."""
    return offers.with_prices(_read_catalog_feed(spark, data_dir)).select(
        "feed_id", "price", "unreadable"
    )


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest offer for each product name."""
    parsed_df = offers.with_name_and_description(_read_catalog_feed(spark, data_dir))
    output_cols = ("product_name", "feed_id", "price_text", "stock_quantity")
    return offers.deduplicate_by_name(parsed_df.select(*output_cols))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's publication date from one of three newspaper date formats."""
    return offers.parse_publication_dates(_read_catalog_feed(spark, data_dir))


def expand_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each offer's date range into one row per day."""
    return offers.explode_offer_days(_read_catalog_feed(spark, data_dir))


def active_offers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active offers and their total stock per day."""
    return offers.aggregate_offers_by_day(_read_catalog_feed(spark, data_dir))


def extract_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the number and region code of the first license plate in each delivery note."""
    return offers.extract_license_plates(_read_catalog_feed(spark, data_dir))


def valid_plates_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per region, the delivery notes that consist of exactly one valid license plate."""
    return offers.count_plates_by_region(
        offers.extract_license_plates(
            _read_catalog_feed(spark, data_dir), whole_note=True
        )
    )


def _read_catalog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetStore(spark, data_dir).read("catalog_feed")
