"""An exact self-join of 64-bit values by Hamming distance."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import literal_array
from tallyhouse.llm.frames import Workspace, materialize
from tallyhouse.llm.simhash import pigeonhole
from tallyhouse.llm.simhash.pigeonhole import BITS, ProbePlan, bit_matrix, bits_to_mask
from tallyhouse.llm.tasks import prepare_executors

MAX_BUCKET_SIZE = 256

# A bucket contains the values for which `value & mask` equals its key.
_BUCKET_KEYS = ["mask", "key"]
_ENTRY_SCHEMA = "mask bigint, key bigint, value bigint"


def find_hamming_pairs(
    df: DataFrame,
    value_col: str,
    max_distance: int,
    num_partitions: int | None = None,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs `low` < `high` of distinct non-null values within `max_distance` bits.

    Each value is indexed under every bit partition, probes the buckets selected by its thresholds,
    and is verified against the resulting candidates. Buckets larger than `max_bucket_size` are
    repeatedly split on additional bits, without losing any pairs. `num_partitions` is the number of
    bit partitions and defaults to the lowest-cost choice for the number of values. Neither it nor
    `max_bucket_size` affects the result.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(
            f"The distance must be from 0 to {BITS // 4 - 1}, not {max_distance}."
        )
    prepare_executors(df.sparkSession)
    with Workspace() as workspace:
        values = workspace.store(
            df.select(df[value_col].alias("value")).dropna().distinct()
        )
        num_values = values.count()
        if not num_values:
            return values.select(
                F.col("value").alias("low"), F.col("value").alias("high")
            ).limit(0)
        num_partitions = num_partitions or pigeonhole.choose_partition_count(
            num_values, max_distance
        )
        plan = _build_probe_plan(values, num_values, max_distance, num_partitions)
        masks = [bits_to_mask(partition) for partition in plan.partitions]
        index = values.withColumn("mask", F.explode(literal_array(masks, "bigint")))
        index = index.withColumn("key", F.col("value").bitwiseAND(F.col("mask")))
        probes = values.mapInArrow(
            lambda batches: _generate_probes(batches, plan), _ENTRY_SCHEMA
        )
        pair_dfs = []
        while True:
            child_masks = {mask: _refine_mask(mask, max_distance) for mask in masks}
            bucket_sizes = index.groupBy(*_BUCKET_KEYS).count()
            is_splittable = F.col("mask").isin(
                [mask for mask in masks if child_masks[mask]]
            )
            skewed_buckets = workspace.store(
                bucket_sizes.filter((F.col("count") > max_bucket_size) & is_splittable)
            )
            skewed_masks = [
                row.mask for row in skewed_buckets.select("mask").distinct().collect()
            ]
            if not skewed_masks:
                pair_dfs.append(_verify_candidates(index, probes, max_distance))
                return materialize(
                    reduce(DataFrame.union, pair_dfs).distinct(), "hamming"
                )
            index, probes = (
                workspace.store(side.join(skewed_buckets, _BUCKET_KEYS, "left"))
                for side in (index, probes)
            )
            is_leaf_bucket = F.col("count").isNull()
            pair_dfs.append(
                _verify_candidates(
                    index.filter(is_leaf_bucket),
                    probes.filter(is_leaf_bucket),
                    max_distance,
                )
            )
            child_masks = {mask: child_masks[mask] for mask in skewed_masks}
            index, probes = (
                _split_buckets(side.filter(~is_leaf_bucket), child_masks)
                for side in (index, probes)
            )
            masks = sorted(
                {child for children in child_masks.values() for child in children}
            )


def _build_probe_plan(
    values: DataFrame, num_values: int, max_distance: int, num_partitions: int
) -> ProbePlan:
    def count_cooccurrences(batch: np.ndarray) -> np.ndarray:
        bits = bit_matrix(batch).astype(np.float64)
        return (bits.T @ bits).astype(np.int64).ravel()

    cooccurrences = _summed(values, count_cooccurrences).reshape(BITS, BITS)
    partitions = pigeonhole.group_correlated_bits(
        cooccurrences, num_values, num_partitions
    )
    histograms = _summed(
        values, lambda batch: pigeonhole.slice_histograms(batch, partitions)
    )
    return ProbePlan.from_histograms(max_distance, num_values, partitions, histograms)


def _summed(
    values: DataFrame, count_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count_func` to each batch and sum the fixed-length count arrays element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.atleast_1d(
            sum(count_func(batch["value"].to_numpy()) for batch in batches)
        )
        yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})

    totals = (
        values.mapInArrow(sum_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    return totals.toArrow().sort_by("cell")[1].to_numpy()


def _generate_probes(
    batches: Iterator[pa.RecordBatch], plan: ProbePlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mask, keys, queries in plan.probes(batch["value"].to_numpy()):
            yield pa.record_batch(
                {"mask": np.full_like(keys, mask), "key": keys, "value": queries}
            )


def _verify_candidates(
    index: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    """Join the probes to the index and return the pairs within `max_distance` bits.

    Each value's own probes find all its neighbours, so only the smaller neighbours are kept.
    """
    low, high = F.col("low"), F.col("high")
    queries = probes.select(*_BUCKET_KEYS, F.col("value").alias("high"))
    candidates = queries.join(
        index.select(*_BUCKET_KEYS, F.col("value").alias("low")), _BUCKET_KEYS
    )
    is_match = (low < high) & (F.bit_count(low.bitwiseXOR(high)) <= max_distance)
    return candidates.filter(is_match).select(low, high)


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return `max_distance + 1` child masks, each adding a disjoint group of the mask's unset bits.

    Two values within `max_distance` bits agree on at least one group. Returns an empty list if
    there are too few unset bits.
    """
    unset_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    bit_groups = (
        np.array_split(unset_bits, max_distance + 1)
        if len(unset_bits) > max_distance
        else []
    )
    return [mask | bits_to_mask(group) for group in bit_groups]


def _split_buckets(entries: DataFrame, child_masks: dict[int, list[int]]) -> DataFrame:
    children = F.map_from_arrays(
        literal_array(child_masks.keys(), "bigint"),
        literal_array(child_masks.values(), "array<bigint>"),
    )
    added_bits = F.col("value").bitwiseAND(F.col("child").bitwiseXOR(F.col("mask")))
    return entries.withColumn("child", F.explode(children[F.col("mask")])).select(
        F.col("child").alias("mask"),
        F.col("key").bitwiseOR(added_bits).alias("key"),
        "value",
    )
