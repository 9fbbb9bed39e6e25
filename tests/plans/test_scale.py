"""Test the physical query plans used when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.queries import discover_queries
from tallyhouse.sources.parquet import ParquetStore
from tests.helpers import NO_COALESCE_CONFIG, get_physical_plan, override_spark_conf

# Spark's thresholds, scaled down to the size of the test tables.
LARGE_TABLE_CONF = NO_COALESCE_CONFIG | {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}
SHOP_TABLES = (
    "shop_users shop_orders order_details shop_products product_categories".split()
)
SHOP_TABLES += ["customer_feedback", "lookup_lists"]


@pytest.fixture(scope="module")
def skewed(spark, large_dir, tmp_path_factory):
    """Return a factory for dataset directories where half of one table's rows share a key value."""
    source = ParquetStore(spark, large_dir)
    baseline_dir = tmp_path_factory.mktemp("plain")
    for name in SHOP_TABLES:
        ParquetStore(spark, str(baseline_dir)).replace(
            name, source.read(name).repartition(4)
        )

    def make_skewed_dataset(table_name, key):
        skewed_dir = tmp_path_factory.mktemp("skewed")
        df = source.read(table_name)
        for name in set(SHOP_TABLES) - {table_name}:
            (skewed_dir / f"{name}.parquet").symlink_to(
                baseline_dir / f"{name}.parquet"
            )
        hot_key_expr = F.when(F.hash(df.columns[0]) > 0, df.agg(F.mode(key)).first()[0])
        df = df.withColumn(key, hot_key_expr.otherwise(F.col(key))).repartition(8)
        ParquetStore(spark, str(skewed_dir)).replace(table_name, df)
        return str(skewed_dir)

    return make_skewed_dataset


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("approx_product_buyers", "order_details", "order_id"),
        ("customer_summary", "order_details", "order_id"),
        ("customer_summary", "order_details", "product_id"),
        ("category_share", "shop_orders", "user_id"),
        ("customer_wide", "order_details", "product_id"),
        ("feedback_purchase_match", "customer_feedback", "purchase_id"),
        ("check_foreign_keys", "order_details", "product_id"),
    ],
)
def test_hot_key_triggers_aqe_skew_join(spark, skewed, name, table, key):
    skewed_dir = skewed(table, key)
    with override_spark_conf(LARGE_TABLE_CONF):
        result_df = discover_queries()[name](spark, skewed_dir)
        result_df.toArrow()
    assert re.search(rf"Join\(skew=true\) \[{key}#", get_physical_plan(result_df))


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("product_rating_stats", "EqualTo(kind,product)", "review"),
        ("price_spread", "In(purchase_date, [2024-09-03,2024-09-3,", "sku"),
        ("district_mean", "IsNotNull(temp_high)", "reading_date"),
        ("extract_plates", "IsNotNull(delivery_note)", "offer_text"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, pushed, unread
):
    with override_spark_conf({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(discover_queries()[name](spark, small_dir))
    assert pushed in plan
    assert unread not in plan
