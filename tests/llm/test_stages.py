import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.stages import refresh_stages
from tallyhouse.sources.parquet import ParquetStore
from tests.helpers import collect_tuples, stopping_at, table
from tests.llm.corpus import make_documents_df


def drop_empty(spark, docs, data_dir):
    return docs.filter(F.col("text") != "")


def drop_banned(spark, docs, data_dir):
    return docs.join(
        ParquetStore(spark, data_dir).read("banned"), "doc_id", "left_anti"
    )


@pytest.fixture
def source(spark, tmp_path):
    source = ParquetStore(spark, str(tmp_path / "source"))
    source.replace(
        "documents",
        make_documents_df(["a", "b", "", None]).withColumn("_metadata", F.lit(1)),
    )
    source.replace("banned", table("doc_id bigint", [(0,)]))
    return source


@pytest.fixture
def run(source, store):
    stages = [("filled", drop_empty), ("allowed", drop_banned)]
    return lambda: collect_tuples(
        refresh_stages(stages, source, store, {"allowed": ["banned"]})
    )


def test_reruns_only_stages_with_changed_inputs(source, run):
    assert run() == [(1, "filled", 4, 2, False), (2, "allowed", 2, 1, False)]
    assert run() == [(1, "filled", 4, 2, True), (2, "allowed", 2, 1, True)]

    source.replace("banned", table("doc_id bigint", []))
    assert run() == [(1, "filled", 4, 2, True), (2, "allowed", 2, 2, False)]

    source.replace("documents", make_documents_df([]))
    assert run() == [(1, "filled", 0, 0, False), (2, "allowed", 0, 0, False)]


def test_stale_tables_are_not_reused_after_interrupted_run(source, store, run):
    run()
    source.replace("documents", make_documents_df(["c", "d", "e"]))
    with stopping_at(ParquetStore, "replace", after=True):
        run()

    assert run() == [(1, "filled", 3, 3, False), (2, "allowed", 3, 2, False)]
    assert sorted(collect_tuples(store.read("allowed"))) == [(1, "d"), (2, "e")]


def test_rejects_same_source_and_target_store(source):
    with pytest.raises(ValueError, match="separate stores"):
        refresh_stages([("documents", drop_empty)], source, source, {})
