import pytest
from pyspark import StorageLevel

from tallyhouse.files import Path
from tallyhouse.operators.reuse import ReuseMode, run_benchmark, prepared
from tests.helpers import SimulatedCrash, collect_tuples, get_physical_plan


@pytest.mark.parametrize("mode", [ReuseMode.CACHED, ReuseMode.PERSISTED])
def test_cached_df_is_read_from_memory_and_unpersisted_on_failure(spark, mode):
    df = spark.range(10)
    with pytest.raises(SimulatedCrash), prepared(df, mode) as cached_df:
        assert "InMemoryTableScan" in get_physical_plan(cached_df.filter("id > 3"))
        raise SimulatedCrash
    assert df.storageLevel == StorageLevel.NONE


def test_checkpointed_df_is_read_from_files_deleted_on_exit(spark):
    with prepared(spark.range(10), ReuseMode.CHECKPOINTED) as checkpointed_df:
        files = [Path(spark, name) for name in checkpointed_df.inputFiles()]
        assert files and checkpointed_df.count() == 10
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("mode", ReuseMode)
def test_benchmark_result_is_readable_after_cleanup(spark, mode):
    result = run_benchmark(spark.range(10), lambda df: df.groupBy().sum(), mode, runs=2)
    assert collect_tuples(result.answer) == [(45,)]
    assert result.mean_run_seconds > 0
