"""Tests that compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.profile import compute_percentiles
from tallyhouse.operators.word_counts import find_frequent_words
from tallyhouse.plans.devices.orders import NUMBER_COLUMNS
from tallyhouse.plans.quality.queries import marginal_quantiles, table_profile_approx
from tallyhouse.plans.shop.queries import approx_product_buyers
from tallyhouse.plans.texts.queries import approx_frequent_words
from tests.helpers import (
    NO_COALESCE_CONFIG,
    connect_duckdb,
    collect_tuples,
    override_spark_conf,
    table,
)


@pytest.fixture(autouse=True)
def some_partitions_empty():
    with override_spark_conf(NO_COALESCE_CONFIG):
        yield


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_is_percentile_grid(grid, values):
    values, grid = sorted(values), [value for _, value in sorted(grid)]
    assert len(grid) == (101 if values else 0)
    assert grid == sorted(grid) and grid[:1] + grid[-1:] == values[:1] + values[-1:]
    rank_tolerance = len(values) / 1000 + 1
    for pct, value in enumerate(grid):
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= pct * len(values) / 100
            <= max_rank + rank_tolerance
        )


def assert_are_frequent_words(actual, texts, one_in):
    counts = Counter(word for text in texts if text for word in text.split(" ") if word)
    total = counts.total()
    assert {word for word, count in counts.items() if count * one_in >= total} <= {
        row.word for row in actual
    }
    for word, approx_count, total_words in actual:
        assert total_words == total
        assert abs(approx_count - counts[word]) <= total / (2 * one_in) <= counts[word]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    profile = collect_tuples(table_profile_approx(spark, data_dir))
    assert len(profile) == 12
    with connect_duckdb(data_dir) as conn:
        for table_name, column, *actual in profile:
            count_sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table_name}"
            [(row_count, non_null_count, distinct_count)] = conn.sql(
                count_sql
            ).fetchall()
            assert actual == [
                row_count,
                non_null_count,
                pytest.approx(distinct_count, rel=0.05),
            ]


def test_approx_buyer_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT product_id, count(*), count(DISTINCT user_id)
        FROM order_details JOIN shop_orders USING (order_id)
        WHERE product_id IS NOT NULL GROUP BY ALL ORDER BY ALL
    """)
    assert sorted(collect_tuples(approx_product_buyers(spark, data_dir))) == [
        (product_id, line_count, pytest.approx(buyer_count, rel=0.05))
        for product_id, line_count, buyer_count in exact_counts.fetchall()
    ]


def test_device_sales_percentiles(spark, data_dir):
    grids = collect_tuples(marginal_quantiles(spark, data_dir))
    for column in NUMBER_COLUMNS:
        values = (
            connect_duckdb(data_dir)
            .sql(f"SELECT {column} FROM device_sales")
            .fetchall()
        )
        assert_is_percentile_grid(
            [(pct, value) for name, pct, value in grids if name == column],
            [value for (value,) in values if value is not None],
        )


def test_percentiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(500_000, numPartitions=20).select(
        (F.col("id") * F.col("id")).alias("x")
    )
    grid = collect_tuples(compute_percentiles(df).drop("column_name"))
    assert_is_percentile_grid(grid, [n * n for n in range(500_000)])


def test_frequent_words_in_reviews(spark, data_dir):
    reviews = (
        connect_duckdb(data_dir).sql("SELECT review FROM customer_feedback").fetchall()
    )
    actual = approx_frequent_words(spark, data_dir).collect()
    assert_are_frequent_words(actual, [review for (review,) in reviews], one_in=1000)


def test_finds_words_at_threshold_when_vocabulary_exceeds_sketch_capacity():
    texts = [f"rare{n} edge{n % 25} below{n % 51} again{n}" for n in range(50_000)]
    actual = find_frequent_words(
        table("text string", zip(texts)), "text", one_in=100
    ).collect()
    assert len(actual) == 25
    assert_are_frequent_words(actual, texts, one_in=100)
