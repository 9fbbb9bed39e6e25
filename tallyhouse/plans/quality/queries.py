"""Data quality and profiling queries over a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import profile
from tallyhouse.operators.inference import detect_roles
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.devices.orders import CATEGORY_COLUMNS, NUMBER_COLUMNS
from tallyhouse.plans.quality import audits
from tallyhouse.plans.shop.queries import REPORT_TIME
from tallyhouse.sources.parquet import ParquetStore


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a not-null, allowed-value or length constraint."""
    return audits.find_row_violations(ParquetStore(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the shop tables whose foreign key has no matching parent."""
    return audits.find_foreign_key_violations(ParquetStore(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails, product names and feedback ids."""
    return audits.find_duplicate_values(ParquetStore(spark, data_dir))


def line_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose total differs from unit price times quantity."""
    return audits.find_line_total_mismatches(
        ParquetStore(spark, data_dir).read("order_details")
    )


def fill_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the status and creation time of every user and order, filling nulls with defaults."""
    store = ParquetStore(spark, data_dir)
    users = audits.fill_user_defaults(store.read("shop_users"), load_time)
    orders = audits.fill_order_defaults(store.read("shop_orders"), load_time)
    output_cols = ("row_id", "status", "created_at")
    filled_tables = {
        "shop_users": users.select(
            "user_id", "loyalty_status", "registration_date"
        ).toDF(*output_cols),
        "shop_orders": orders.select("order_id", "status", "order_date").toDF(
            *output_cols
        ),
    }
    return union_with_label(filled_tables, "table_name")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather readings, treating nulls as equal."""
    return ParquetStore(spark, data_dir).read("city_weather").distinct()


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the device orders' categorical columns, including null."""
    orders = ParquetStore(spark, data_dir).read("device_sales")
    return profile.get_distinct_values(orders.select(*CATEGORY_COLUMNS))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, non-null count and exact distinct count of each device order column."""
    return profile.compute_exact_profile(
        ParquetStore(spark, data_dir).read("device_sales")
    )


def table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null and approximate distinct counts for each order and order line column."""
    store = ParquetStore(spark, data_dir)
    tables = ("shop_orders", "order_details")
    return union_with_label(
        {t: profile.compute_approx_profile(store.read(t)) for t in tables}, "table_name"
    )


def marginal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each numeric column of the device orders."""
    orders = ParquetStore(spark, data_dir).read("device_sales")
    percentiles = profile.compute_percentiles(orders.select(*NUMBER_COLUMNS))
    return percentiles.withColumn(
        "quantile_value", F.col("quantile_value").cast("decimal(12,2)")
    )


def column_role_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device order column as an id, categorical, numeric or date column."""
    return detect_roles(ParquetStore(spark, data_dir).read("device_sales"))
