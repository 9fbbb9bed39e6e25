import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ranking
from tallyhouse.operators.ordered import (
    BLOCK,
    next_surrogate_key,
    add_row_numbers,
    running_total,
    sort_into_blocks,
)
from tests.helpers import (
    NO_COALESCE_CONFIG,
    to_multiset,
    inject_task_failure,
    collect_tuples,
    get_physical_plan,
    override_spark_conf,
    table,
)


@pytest.fixture(autouse=True)
def many_partitions():
    with override_spark_conf(NO_COALESCE_CONFIG):
        yield


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_row_numbers_are_consecutive_in_sort_order(count):
    keys = random.Random(1).sample(range(10**9), count)
    numbered_df = add_row_numbers(
        table("key bigint", zip(keys)), [F.desc("key")], "no", start=2**40
    )
    assert dict(collect_tuples(numbered_df)) == {
        key: 2**40 + i for i, key in enumerate(sorted(keys)[::-1])
    }


def test_row_numbers_are_correct_after_task_retries(spark):
    numbered_df = add_row_numbers(
        inject_task_failure(spark.range(1000), "id"), ["id"], "no"
    )
    assert to_multiset(numbered_df) == to_multiset(
        [(key, key + 1) for key in range(1000)]
    )


def test_next_surrogate_key_is_max_plus_one():
    assert next_surrogate_key(table("key bigint", []), "key") == 1
    assert next_surrogate_key(table("key bigint", [(-7,), (-9,)]), "key") == -6


def test_running_total_splits_skewed_key_across_blocks():
    rows = [(step if step % 50 == 0 else 1, step, step % 7 - 3) for step in range(2000)]
    blocks_df = sort_into_blocks(
        table("key int, step int, amount int", rows), ["key", "step"]
    )
    totals_df = running_total(blocks_df, F.col("amount"), "total", ["key"], ["step"])

    skewed_rows = totals_df.filter("key = 1").orderBy("step").collect()
    assert [row.total for row in skewed_rows] == list(
        accumulate(row.amount for row in skewed_rows)
    )
    assert len({row[BLOCK] for row in skewed_rows}) > 4
    assert totals_df.filter("key <> 1 AND total = amount").count() == 40


def test_top_rows_and_last_rows_follow_sort_order(spark):
    df = spark.range(100).repartition(5)
    assert collect_tuples(ranking.top_rows(df, ["id"], 2)) == [(1, 0), (2, 1)]
    assert collect_tuples(ranking.last_rows(df, ["id"], 2)) == [(1, 98), (2, 99)]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    top_df = ranking.top_n_per_group(df, ["key"], ["id"], 2)
    assert to_multiset(top_df) == to_multiset(
        [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_deduplicate_by_key_preserves_nulls_in_first_row():
    df = table(
        "key string, no int, value int", [("a", 2, 5), ("a", 1, None), (None, 3, 7)]
    )
    assert to_multiset(ranking.deduplicate_by_key(df, ["key"], "no")) == to_multiset(
        [("a", 1, None), (None, 3, 7)]
    )


def test_sample_depends_only_on_keys_and_seed(spark):
    def sample_ids(df, seed):
        return {row.id for row in ranking.sample_rows(df, "id", 1000, seed).collect()}

    keys_df = spark.range(10_000)
    sample = sample_ids(keys_df, seed=1)
    assert len(sample) == 1000
    assert sample == sample_ids(keys_df.repartition(3), seed=1)
    assert len(sample & sample_ids(keys_df, seed=2)) < 150
    assert 440 < sum(key < 5000 for key in sample) < 560
