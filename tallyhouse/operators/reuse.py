"""Caching and checkpointing strategies for reused DataFrames, and a benchmark to compare them."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tallyhouse.scratch import checkpoint, snapshot


class ReuseMode(StrEnum):
    """How a DataFrame is materialized for repeated reads."""

    PLAIN = "plain"
    CACHED = "cached"
    PERSISTED = "persisted"
    CHECKPOINTED = "checkpointed"


@dataclass(frozen=True)
class BenchmarkResult:
    """Timings and query result for one reuse mode."""

    mode: ReuseMode
    prepare_seconds: float
    mean_run_seconds: float
    answer: DataFrame

    def __str__(self) -> str:
        return (
            f"{self.mode}: prepared in {self.prepare_seconds:.3f} s, "
            f"then {self.mean_run_seconds:.3f} s per run on average"
        )


@contextmanager
def prepared(rows: DataFrame, mode: ReuseMode) -> Iterator[DataFrame]:
    """Materialize `rows` according to `mode`, releasing the storage when the context exits."""
    if mode == ReuseMode.PLAIN:
        yield rows
    elif mode == ReuseMode.CHECKPOINTED:
        with snapshot(rows) as snapshot_df:
            yield snapshot_df
    else:
        cached_df = (
            rows.cache()
            if mode == ReuseMode.CACHED
            else rows.persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            cached_df.count()
            yield cached_df
        finally:
            cached_df.unpersist()


def run_benchmark(
    rows: DataFrame,
    query_fn: Callable[[DataFrame], DataFrame],
    mode: ReuseMode,
    runs: int,
) -> BenchmarkResult:
    """Time `runs` full executions of `query_fn` on the prepared DataFrame, using the noop sink.

    An untimed warm-up run checkpoints the result so that it remains valid after the input has
    been released.
    """
    if runs < 1:
        raise ValueError(f"At least one run is needed, not {runs}.")
    start_time = time.perf_counter()
    with prepared(rows, mode) as prepared_df:
        prepare_seconds = time.perf_counter() - start_time
        result_df = query_fn(prepared_df)
        checkpointed_df = checkpoint(result_df)
        start_time = time.perf_counter()
        for _ in range(runs):
            result_df.write.save(format="noop", mode="overwrite")
        return BenchmarkResult(
            mode,
            prepare_seconds,
            (time.perf_counter() - start_time) / runs,
            checkpointed_df,
        )
