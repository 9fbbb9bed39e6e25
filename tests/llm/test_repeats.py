import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.repeats import bwt
from tallyhouse.llm.repeats.dedup import remove_duplicate_substrings
from tests import helpers
from tests.helpers import NO_COALESCE_CONFIG, inject_task_failure, table
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

BYTE_FRAGMENTS = st.sampled_from([b"\0", b"\xff", b"ab", b"abababab"])
LOW_ENTROPY_BYTES = st.lists(BYTE_FRAGMENTS, max_size=40).map(b"".join)


@settings(max_examples=300, deadline=None, database=None)
@given(LOW_ENTROPY_BYTES, st.integers(1, 30))
def test_bounded_lcp_is_exact_up_to_limit(data, limit):
    symbols = np.array([*(byte + 1 for byte in data), 0], np.uint16)
    suffix_array = bwt.suffix_array(symbols, limit)
    prefixes = [symbols[start : start + limit].tolist() for start in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(symbols))
    )
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert bwt.bounded_lcp(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize(("min_length", "largest_group"), [(12, 3), (100, 1_000)])
def test_dense_repeats_match_brute_force_with_skew_and_task_failures(
    min_length, largest_group
):
    rng = random.Random(min_length)
    fragments = [
        "a",
        "b",
        "é",
        "ab" * 7,
        "a" * 700,
        *(generate_prose(n, 14) for n in range(4)),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(150)]
    with helpers.override_spark_conf(
        NO_COALESCE_CONFIG | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        docs = inject_task_failure(make_documents_df(texts).coalesce(2), "doc_id")
        deduplicated_df = remove_duplicate_substrings(
            docs, min_length=min_length, largest_group=largest_group
        )
        actual = sorted(deduplicated_df.collect())
    assert [(row.removed, row.kept) for row in actual] == remove_repeated_substrings(
        texts, min_length
    )


def test_handles_document_boundaries_ties_and_edge_case_rows():
    passage = generate_prose(0, 40)[:100]
    long_text = generate_prose(1, 60_000)
    rows = [
        (1, passage[:60]),
        (2, passage[60:]),
        (3, f"<{passage}>"),
        (4, f"({passage})"),
    ]
    rows += [
        (5, f"[{passage[:99]}]"),
        (6, None),
        (7, ""),
        (8, long_text),
        (9, f"x{long_text}y"),
    ]
    rows += [
        (None, generate_prose(2)),
        (10, generate_prose(2)),
        (11, generate_prose(3)),
        (11, generate_prose(3)),
    ]
    rows += [(12, f"{generate_prose(4)}a"), (12, f"{generate_prose(4)}b")]

    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(table(DOCS_SCHEMA, rows))
    )
    actual = deduplicated_df.orderBy("doc_id", F.xxhash64("text")).collect()

    distinct_docs = list(dict.fromkeys(row[:2] for row in actual))
    expected = dict(
        zip(
            distinct_docs,
            remove_repeated_substrings([text for _, text in distinct_docs], 100),
        )
    )
    assert len(actual) == len(rows)
    assert all((row.removed, row.kept) == expected[row[:2]] for row in actual)
    assert [row.kept for row in actual if row.doc_id in (4, 9, 10)] == [
        b"()",
        b"xy",
        b"",
    ]
    assert_conflicting_columns_preserved(actual)
