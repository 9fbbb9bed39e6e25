import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.files import Path
from tallyhouse.sources.parquet import ParquetStore, IncompleteWriteError
from tests.helpers import make_arrow_table, to_multiset, stopping_at, table


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_append_fills_missing_columns_and_rejects_unknown_columns(spark, store):
    store.replace("t", table("id bigint, note string", [(7, "old")]))
    store.append("t", spark.range(1))
    assert to_multiset(store.read("t")) == to_multiset([(7, "old"), (0, None)])
    with pytest.raises(ValueError, match="other"):
        store.append("t", spark.range(1).toDF("other"))


def test_append_supports_single_file_table(spark, tmp_path):
    pq.write_table(make_arrow_table("id bigint", [(7,)]), tmp_path / "t.parquet")
    store = ParquetStore(spark, str(tmp_path))
    store.append("t", spark.range(2))
    assert collect_sorted_ids(store.read("t")) == [0, 1, 7]


def test_failed_write_job_leaves_table_unchanged(spark, store):
    store.replace("t", spark.range(100))
    failing_df = store.read("t").withColumn(
        "id", F.expr("if(id = 99, raise_error('no good'), -id)")
    )
    for write in (store.append, store.rewrite):
        with pytest.raises(Exception, match="no good"):
            write("t", failing_df)
        assert collect_sorted_ids(store.read("t")) == list(range(100))


def test_interrupted_append_fails_reads_until_recovered_on_open(spark, store):
    store.replace("t", spark.range(10))
    with stopping_at(Path, "move_to", after=True):
        store.append("t", spark.range(10, 50, numPartitions=4))
    with pytest.raises(IncompleteWriteError):
        store.read("t")
    assert (
        collect_sorted_ids(store.open("t"))
        == collect_sorted_ids(store.read("t"))
        == list(range(50))
    )


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_rewrite_is_published_exactly_once(spark, store, after):
    store.replace("t", spark.range(3))
    with stopping_at(ParquetStore, "_publish", after):
        store.rewrite("t", store.read("t").withColumn("id", F.col("id") + 10))
    store.append("t", spark.range(1))
    assert collect_sorted_ids(store.open("t")) == [0, 10, 11, 12]


def test_load_if_empty_skips_populated_table(spark, store):
    store.replace("t", spark.range(0))
    assert store.load_if_empty("t", "id bigint", lambda _: spark.range(2))
    assert not store.load_if_empty(
        "t", "id bigint", lambda _: pytest.fail("Built again.")
    )
    assert collect_sorted_ids(store.read("t")) == [0, 1]
