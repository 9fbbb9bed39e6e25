"""Price spreads (max minus min) for one day's orders, by gender and age."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_date_variants, is_on_date
from tallyhouse.functions.text import list_items
from tallyhouse.operators.reuse import BenchmarkResult, ReuseMode, run_benchmark

# Default sales date to analyse.
SALES_DAY = date(2024, 9, 3)

INPUT_COLUMNS = (
    "age",
    "gender",
    "total_price",
    "unit_price",
    "purchase_date",
    "addons",
)


def filter_orders_for_day(
    orders: DataFrame, day: date = SALES_DAY, addon_count: int = 1
) -> DataFrame:
    """Return orders placed on `day` with exactly `addon_count` add-ons, including blank items.

    String dates are compared without casting so that predicate pushdown can skip other days' files.
    """
    is_string = dict(orders.dtypes)["purchase_date"] == "string"
    date_col = F.col("purchase_date")
    date_filter = (
        date_col.isin(iso_date_variants(day))
        if is_string
        else is_on_date(date_col, day)
    )
    return orders.filter(date_filter & (F.size(list_items("addons")) == addon_count))


def compute_price_spreads(orders: DataFrame) -> DataFrame:
    """Compute row counts and price spreads by gender, by age and by both in a single scan.

    A null gender or age forms its own group. `grouped_by` distinguishes it from a null caused by
    the column being outside the grouping set.
    """
    grouped_by = (
        F.when(F.grouping("age") == 1, "gender")
        .when(F.grouping("gender") == 1, "age")
        .otherwise("age_gender")
    )
    groups = orders.groupingSets(
        [["gender"], ["age"], ["gender", "age"]], "gender", "age"
    )
    spreads = groups.agg(
        F.count("*").alias("row_count"),
        *_price_spread_exprs(),
        grouped_by.alias("grouped_by"),
    )
    return spreads.select("grouped_by", *spreads.columns[:-1])


def compare_reuse_modes(
    orders: DataFrame, runs: int, day: date = SALES_DAY
) -> list[BenchmarkResult]:
    """Benchmark the price spread query, grouped by gender and age, under each `ReuseMode`."""

    def build_query(df: DataFrame) -> DataFrame:
        return (
            filter_orders_for_day(df, day)
            .groupBy("gender", "age")
            .agg(*_price_spread_exprs())
        )

    return [run_benchmark(orders, build_query, mode, runs) for mode in ReuseMode]


def _price_spread_exprs() -> list[Column]:
    price_cols = ("unit_price", "total_price")
    return [(F.max(name) - F.min(name)).alias(f"{name}_spread") for name in price_cols]
