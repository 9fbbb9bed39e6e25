"""Device order report queries over a directory of Parquet tables."""

import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import Schema
from tallyhouse.operators.fidelity import fidelity_report
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.devices import reports, spreads, upscaling
from tallyhouse.plans.devices.orders import (
    NUMBER_COLUMNS,
    assign_order_ids,
    parse_orders,
)
from tallyhouse.plans.devices.spreads import SALES_DAY
from tallyhouse.plans.devices.upscaling import DEFAULT_SEED, SYNTHETIC_ROWS
from tallyhouse.schemas import DEVICE_SALES
from tallyhouse.sources.parquet import ParquetStore


def typed_ingest(
    spark: SparkSession, data_dir: str, schema: Schema = DEVICE_SALES
) -> DataFrame:
    """Read the order file and conform it to `schema`."""
    return parse_orders(_read_raw_orders(spark, data_dir), schema)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive shop order ids to device orders, starting after the current maximum."""
    shop_orders = ParquetStore(spark, data_dir).read("shop_orders")
    return assign_order_ids(typed_ingest(spark, data_dir), shop_orders)


def first_and_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the raw order file."""
    raw_df = _read_raw_orders(spark, data_dir)
    output_cols = ("row_no", "customer_id", "sku", "purchase_date", "total_price")
    return reports.get_head_and_tail(raw_df.select(*output_cols))


def device_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's preferred payment method, total spend and add-on spend."""
    return reports.compute_customer_spend(typed_ingest(spark, data_dir))


def customer_spend_sample(
    spark: SparkSession, data_dir: str, count: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of customers with their total spend."""
    return reports.sample_customers(typed_ingest(spark, data_dir), count, seed)


def payment_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per payment method, ignoring case."""
    return reports.rank_payment_methods(typed_ingest(spark, data_dir))


def device_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by shipping and product type, and add-on revenue by month and quarter."""
    return reports.compute_revenue_breakdown(typed_ingest(spark, data_dir))


def addon_revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-on revenue by year-month and year-quarter, plus a grand total."""
    return reports.compute_addon_revenue(typed_ingest(spark, data_dir))


def single_addon_orders(
    spark: SparkSession, data_dir: str, count: int = 1
) -> DataFrame:
    """Return orders with exactly `count` non-blank add-ons (one by default)."""
    orders = reports.filter_by_addon_count(typed_ingest(spark, data_dir), count)
    return orders.select("row_no", "customer_id", "addon", "addon_total")


def price_spread(
    spark: SparkSession, data_dir: str, day: date = SALES_DAY, addon_count: int = 1
) -> DataFrame:
    """Return price spreads by gender, age and both for a day's orders with `addon_count` add-ons."""
    day_orders = spreads.filter_orders_for_day(
        _read_raw_orders(spark, data_dir), day, addon_count
    )
    return spreads.compute_price_spreads(parse_orders(day_orders)).drop("row_count")


def price_spread_reuse_modes(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Benchmark the price spread query under each reuse mode and return each mode's results.

    Mean run times are printed to stderr and stored in the `reuse_mode` column's metadata.
    """
    results = spreads.compare_reuse_modes(_read_raw_orders(spark, data_dir), runs)
    print(*results, sep="\n", file=sys.stderr)
    combined = union_with_label(
        {result.mode.value: result.answer for result in results}, "reuse_mode"
    )
    run_times = {result.mode.value: result.mean_run_seconds for result in results}
    return combined.withMetadata("reuse_mode", {"mean_run_seconds": run_times})


def copula_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a copula to the orders and return the correlations among numeric and date columns."""
    pairs = upscaling.fit_orders_model(typed_ingest(spark, data_dir)).pairs(spark)
    corr_cols = [*NUMBER_COLUMNS, "purchase_date"]
    return pairs.filter(
        F.col("column_a").isin(corr_cols) & F.col("column_b").isin(corr_cols)
    )


def copula_fit_detected_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a copula to the raw orders with inferred column roles and return all correlations."""
    return upscaling.fit_table_model(_read_raw_orders(spark, data_dir)).pairs(spark)


def copula_sample(
    spark: SparkSession,
    data_dir: str,
    count: int = SYNTHETIC_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate `count` synthetic rows that are statistically similar to the order file."""
    model = upscaling.fit_orders_model(typed_ingest(spark, data_dir))
    return upscaling.generate_synthetic_rows(spark, model, count, seed)


def upscaled_price_spread(
    spark: SparkSession,
    data_dir: str,
    count: int = SYNTHETIC_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute one day's price spreads on the synthetic orders."""
    return spreads.compute_price_spreads(
        spreads.filter_orders_for_day(copula_sample(spark, data_dir, count, seed))
    )


def synthetic_fidelity_report(
    spark: SparkSession,
    data_dir: str,
    count: int = SYNTHETIC_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report per-column divergence and information loss between source and synthetic orders."""
    synthetic = copula_sample(spark, data_dir, count, seed)
    return fidelity_report(typed_ingest(spark, data_dir), synthetic)


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetStore(spark, data_dir).read("device_sales")
