from pyspark.sql import functions as F
from tallyhouse.operators.salting import find_skewed_keys, salted_left_join
from tests.helpers import NO_COALESCE_CONFIG, to_multiset, override_spark_conf, table


def test_salted_join_matches_unsalted_join():
    parents_df = table(
        "key int, name string", [(1, "busy"), (2, "quiet"), (3, "idle"), (None, "")]
    )
    keys = [1] * 30 + [2] + [9] * 10 + [None] * 10
    children_df = table("id int, key int", enumerate(keys))

    # With as many salts as child rows, some replicas of the skewed parent row have no match.
    skewed_keys = find_skewed_keys(
        children_df.groupBy("key").count(), "key", rows_per_salt=1
    )
    joined_df = salted_left_join(parents_df, children_df, "key", "id", skewed_keys)
    assert to_multiset(joined_df) == to_multiset(
        parents_df.join(children_df, "key", "left")
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    parents_df = spark.range(1000).toDF("key")
    children_df = spark.range(80_000).withColumn(
        "key", F.expr("if(id % 2 = 0, 7, id % 1000)")
    )
    skewed_keys = find_skewed_keys(
        children_df.groupBy("key").count(), "key", rows_per_salt=200
    )
    with override_spark_conf(
        NO_COALESCE_CONFIG | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = salted_left_join(parents_df, children_df, "key", "id", skewed_keys)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == parents_df.join(children_df, "key", "left").count()
    assert max(partition_sizes) < 80_000 / 5
