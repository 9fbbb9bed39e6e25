import random
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm.simhash import pigeonhole
from tallyhouse.llm.simhash.dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tallyhouse.llm.simhash.hamming import find_hamming_pairs
from tests.helpers import (
    applied,
    to_multiset,
    collect_tuples,
    get_physical_plan,
    override_spark_conf,
    table,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)

LONG_TEXT = generate_prose(0, 3_000)
ROWS = [
    (5, LONG_TEXT),
    (3, f"{LONG_TEXT} more"),
    (4, LONG_TEXT.upper()),
    (6, generate_prose(1)),
    (6, generate_prose(1)),
    (6, generate_prose(2)),
]
ROWS += [(8, None), (7, " \n"), (None, generate_prose(3))]


def test_fingerprints_match_reference_implementation():
    texts = [
        None,
        "",
        "\t",
        "One",
        "a b",
        "É\vÉ é\x1cx\xa0y z",
        "a b c d",
        generate_prose(0, 40_000),
    ]
    actual = [value % 2**64 for value in applied(simhash, texts)]
    assert actual == [brute_force.simhash(text) for text in texts]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(4, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=4)
        if sum(allocation) == 3 - 4 + 1
    ]
    for index in range(50):
        expected = min(
            valid_allocations,
            key=lambda allocation: costs[range(4), np.add(allocation, 1), index].sum(),
        )
        assert tuple(thresholds[:, index]) == expected


def test_correlated_bits_are_grouped_into_unprobed_partition():
    rng = np.random.default_rng(0)
    correlated_bits = list(range(0, 64, 3))
    mask = pigeonhole.bits_to_mask(correlated_bits)
    noise = rng.integers(-(2**63), 2**63, 5_000)
    shared_bit_values = rng.integers(2, size=5_000)
    fingerprints = noise & ~mask | mask * shared_bit_values
    bits = pigeonhole.bit_matrix(fingerprints).astype(float)

    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(fingerprints), 3)
    histograms = pigeonhole.slice_histograms(fingerprints, partitions)
    plan = pigeonhole.ProbePlan.from_histograms(
        2, len(fingerprints), partitions, histograms
    )

    assert sorted(partitions[0]) == correlated_bits and sorted(
        sum(partitions, [])
    ) == list(range(64))
    assert mask not in {probe_mask for probe_mask, _, _ in plan.probes(fingerprints)}


def test_larger_corpus_uses_wider_bit_partitions():
    assert [
        pigeonhole.choose_partition_count(corpus_size, 2)
        for corpus_size in (10**5, 10**10)
    ] == [3, 2]


@pytest.mark.parametrize(
    ("distance", "partitions", "largest_bucket"), [(2, None, 150), (3, 2, 9_999)]
)
def test_hamming_pairs_match_brute_force_on_dense_clusters(
    distance, partitions, largest_bucket
):
    rng = random.Random(distance)
    centres = [0] * 6 + [rng.getrandbits(64) - 2**63 for _ in range(6)]
    flip_masks = (
        pigeonhole.bits_to_mask(rng.sample(range(64), rng.randrange(5)))
        for _ in range(1_200)
    )
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    df = table("print bigint", [(value,) for value in [*fingerprints, None]])

    pairs_df = find_hamming_pairs(df, "print", distance, partitions, largest_bucket)

    assert sorted(collect_tuples(pairs_df)) == sorted(
        brute_force.close_pairs(fingerprints, distance)
    )


def test_assigns_min_doc_id_in_group_to_every_row():
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(table(DOCS_SCHEMA, ROWS))
    ).drop("fingerprint")
    expected = [
        (5, 3),
        (3, 3),
        (4, 3),
        (6, 6),
        (6, 6),
        (6, 6),
        (8, 7),
        (7, 7),
        (None, None),
    ]
    assert to_multiset(groups_df) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group():
    with override_spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            with_conflicting_columns(table(DOCS_SCHEMA, ROWS)).checkpoint()
        )
        assert get_physical_plan(deduplicated_df).count("Exchange") == 2
        actual = deduplicated_df.collect()
    assert to_multiset([row[:2] for row in actual]) == to_multiset(
        [ROWS[index] for index in (1, 3, 5, 7, 8)]
    )
    assert_conflicting_columns_preserved(actual)
