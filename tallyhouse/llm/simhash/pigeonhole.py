"""The generalised pigeonhole filter (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).

Split the 64 bits into m partitions and assign them thresholds of at least -1 that sum to d - m + 1.
Two values within d bits are then within the threshold on at least one partition. This holds for any
such allocation, so each value uses the thresholds that minimise its estimated candidate count, and
skips (-1) partitions on which it is not selective.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np

BITS = 64
# Maximum width of the partition slices whose exact histograms are used to estimate candidates.
_SLICE_BITS = 11

Partition = Sequence[int]


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    raw_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def bits_to_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    mask = sum(1 << int(bit) for bit in bits)
    return mask - (mask >> (BITS - 1) << BITS)


def choose_partition_count(num_values: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for `num_values` uniformly distributed values.

    Fewer partitions need more probes, but their buckets stay small in a larger corpus.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        budgets = [
            len(chunk)
            for chunk in np.array_split(range(max_distance + 1), num_partitions)
        ]
        num_probes = sum(
            comb(width, flips) for budget in budgets for flips in range(budget)
        )
        return num_partitions + num_probes * (1 + num_values / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrences: np.ndarray, num_values: int, num_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    `cooccurrences[i, j]` counts the values that have both bits set. Concentrating the skew in a few
    partitions keeps the others selective, and threshold allocation then avoids the skewed ones.
    """
    joint_probs = cooccurrences / max(num_values, 1)
    means = np.diag(joint_probs)
    stddevs = np.sqrt(means * (1 - means))
    scale = np.outer(stddevs, stddevs)
    # Treat constant bits as fully correlated: like duplicated bits, they add no information.
    correlation = np.ones((BITS, BITS))
    np.divide(
        np.abs(joint_probs - np.outer(means, means)),
        scale,
        out=correlation,
        where=scale > 0,
    )
    unassigned, partitions = list(range(BITS)), []
    for chunk in np.array_split(range(BITS), num_partitions):
        partition: list[int] = []
        while len(partition) < len(chunk):
            scores = correlation[np.ix_(unassigned, partition or unassigned)].sum(
                axis=1
            )
            partition.append(unassigned.pop(int(scores.argmax())))
        partitions.append(partition)
    return partitions


def split_partition(partition: Partition) -> list[np.ndarray]:
    return np.array_split(np.array(partition), ceil(len(partition) / _SLICE_BITS))


def slice_histograms(values: np.ndarray, partitions: Sequence[Partition]) -> np.ndarray:
    """Return the concatenated value histograms of every slice of every partition."""
    bits = bit_matrix(values)
    slices = (
        bit_slice
        for partition in partitions
        for bit_slice in split_partition(partition)
    )
    counts = [
        np.bincount(_encode_slice(bits, bit_slice), minlength=1 << len(bit_slice))
        for bit_slice in slices
    ]
    return np.concatenate(counts)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost thresholds for each value by dynamic programming over the partitions.

    `costs[p, t + 1, v]` is the cost of threshold t on partition p for value v, for t from -1 to d.
    The result is indexed by partition and value.
    """
    num_partitions, num_thresholds, num_values = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        splits = [
            cost[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        choices.append(np.array([split.argmin(axis=0) for split in splits]))
        min_costs = np.array([split.min(axis=0) for split in splits])
    allocated = np.empty((num_partitions, num_values), np.int64)
    remaining = np.full(num_values, num_thresholds - 1)
    for partition in range(num_partitions - 1, 0, -1):
        allocated[partition] = choices[partition - 1][remaining, np.arange(num_values)]
        remaining -= allocated[partition]
    allocated[0] = remaining
    return allocated - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics used to allocate thresholds. Under 1 MB for any corpus.

    `nearby[p][s][f, c]` is the fraction of all values whose slice s of partition p differs from the
    code c in exactly f bits.
    """

    distance: int
    values: int
    partitions: Sequence[Partition]
    nearby: Sequence[Sequence[np.ndarray]]

    @classmethod
    def from_histograms(
        cls,
        max_distance: int,
        num_values: int,
        partitions: Sequence[Partition],
        histograms: np.ndarray,
    ) -> "ProbePlan":
        distance_tables = []
        remaining = histograms / num_values
        for partition in partitions:
            distance_tables.append([])
            for bit_slice in split_partition(partition):
                probs, remaining = np.split(remaining, [1 << len(bit_slice)])
                codes = np.arange(len(probs))[:, None]
                masks_by_distance = (
                    _bit_flip_masks(range(len(bit_slice)), flips)
                    for flips in range(max_distance + 1)
                )
                distance_tables[-1].append(
                    np.array(
                        [
                            probs[codes ^ masks].sum(axis=1)
                            for masks in masks_by_distance
                        ]
                    )
                )
        return cls(max_distance, num_values, partitions, distance_tables)

    def probes(
        self, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield probe batches as (partition mask, lookup keys, query values) tuples."""
        bits = bit_matrix(values)
        thresholds = allocate_thresholds(
            np.array([self._costs(bits, p) for p in range(len(self.partitions))])
        )
        for partition, max_flips in zip(self.partitions, thresholds):
            mask = bits_to_mask(partition)
            for flips in range(max_flips.max(initial=-1) + 1):
                queries = values[max_flips >= flips]
                for flip_mask in _bit_flip_masks(partition, flips):
                    yield mask, (queries & mask) ^ flip_mask, queries

    def _costs(self, bits: np.ndarray, partition_index: int) -> np.ndarray:
        """Estimate the probe plus candidate count per threshold, assuming independent slices."""
        partition = self.partitions[partition_index]
        distances = range(self.distance + 1)
        candidate_counts = np.zeros((len(distances), len(bits)))
        candidate_counts[0] = self.values
        for bit_slice, table in zip(
            split_partition(partition), self.nearby[partition_index]
        ):
            probs = table[:, _encode_slice(bits, bit_slice)]
            candidate_counts = np.array(
                [
                    (candidate_counts[: f + 1] * probs[f::-1]).sum(axis=0)
                    for f in distances
                ]
            )
        probe_counts = np.array(
            [[comb(len(partition), flips)] for flips in distances], float
        )
        return np.vstack(
            [np.zeros(len(bits)), (candidate_counts + probe_counts).cumsum(axis=0)]
        )


def _encode_slice(bits: np.ndarray, bit_slice: np.ndarray) -> np.ndarray:
    return bits[:, bit_slice] @ (1 << np.arange(len(bit_slice)))


def _bit_flip_masks(bits: Sequence[int], num_flips: int) -> np.ndarray:
    return np.array(
        [bits_to_mask(subset) for subset in combinations(bits, num_flips)], np.int64
    )
