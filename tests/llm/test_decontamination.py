import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination.index import ItemIndex, find_best_match
from tallyhouse.llm.decontamination.leaks import (
    EDIT_RATE,
    TARGET_RECALL,
    drop_contaminated,
    flag_contamination,
)
from tests.helpers import to_multiset, table
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
# The benchmark questions are synthetic.
QUESTION = "Which of the seven ferries that leave the north pier reaches the island before noon?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, generate_prose(2, 30)),
    (3, None),
    (4, "?!"),
    (5, "北桟橋を出る船はどれ"),
]
EDITED_QUESTION = (
    "WHICH of the 7 ferries, that leave the north pier, reaches island before noon"
)
EXPECTED_MATCHES = {
    f"İ {EDITED_QUESTION}!": [(1, 2, 15, 2, 2 + len(EDITED_QUESTION))],
    f"{QUESTION} {generate_prose(2, 30)}": [
        (1, 0, 15, 0, 83),
        (2, 0, 30, 85, 84 + len(generate_prose(2, 30))),
    ],
    "the " * 100_000 + QUESTION: [(1, 0, 15, 400_000, 400_083)],
    "問：北桟橋を出る船はどれですか": [(5, 0, 10, 2, 12)],
    QUESTION[:50]: [],
    generate_prose(3): [],
    "": [],
    None: [],
}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_bit_vector_edit_distance_matches_reference(item, words):
    distance, _ = find_best_match(item, np.array(words), 0, len(words))
    assert distance == edit_distance(item, words, anywhere=True)


def test_meets_target_recall_at_max_edit_rate_without_false_positives():
    rng = random.Random(1)
    items = [
        generate_words(n, size)
        for n, size in enumerate([6, 10, 15, 24, 40, 60, 80, 130] * 4)
    ]
    index = ItemIndex(
        [(n, " ".join(item)) for n, item in enumerate(items)],
        EDIT_RATE,
        TARGET_RECALL,
        0,
    )
    hits = []
    for trial in range(400):
        expected_id = trial % len(items)
        item, edited = items[expected_id], list(items[expected_id])
        for _ in range(int(EDIT_RATE * len(item))):
            position = rng.randrange(len(edited))
            edited[position : position + 1] = rng.choice(
                [[], ["x"], ["x", edited[position]]]
            )
        text = " ".join([*generate_words(-trial - 99, 30), *edited, "the", "end"])
        [matches] = index.search([text])
        hits.append([match[0] for match in matches] == [expected_id])
        for item_id, distance, word_count, start, end in matches:
            assert distance == edit_distance(items[item_id], text[start:end].split())
            assert distance <= EDIT_RATE * word_count
    assert sum(hits) >= TARGET_RECALL * len(hits)


@pytest.mark.parametrize("size", [1, 2, 3, 81, 500])
def test_exact_match_of_any_length_is_always_found(size):
    item = " ".join(generate_words(size, size))
    index = ItemIndex([("q", item)], EDIT_RATE, recall=0.01, seed=size)
    assert index.search(["", f"x {item}"]) == [[], [("q", 0, size, 2, 2 + len(item))]]


def test_matches_do_not_cross_document_boundaries():
    index = ItemIndex([(1, QUESTION)], EDIT_RATE, TARGET_RECALL, seed=0)
    assert index.search([QUESTION[:42], QUESTION[42:]]) == [[], []]


@pytest.mark.parametrize("block_characters", [10_000, 200])
def test_flags_edge_case_rows_regardless_of_block_size(block_characters):
    input_rows = [
        *enumerate(EXPECTED_MATCHES),
        (0, f"İ {EDITED_QUESTION}!"),
        (None, f"İ {EDITED_QUESTION}!"),
        (0, ""),
    ]
    docs_df = with_conflicting_columns(table(DOCS_SCHEMA, input_rows))
    benchmark_df = table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)

    flagged_rows = flag_contamination(
        docs_df, benchmark_df, block_characters=block_characters
    ).collect()

    assert to_multiset([row[:2] for row in flagged_rows]) == to_multiset(input_rows)
    assert [row.leaks for row in flagged_rows] == [
        EXPECTED_MATCHES[row.text] for row in flagged_rows
    ]
    assert_conflicting_columns_preserved(flagged_rows, replaced=["leaks"])


def test_drops_contaminated_documents_and_empty_benchmark_is_noop():
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, [(1, QUESTION), (2, "clean"), (3, None)])
    )
    clean_rows = drop_contaminated(
        docs_df, table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [2, 3]
    assert_conflicting_columns_preserved(clean_rows)
    assert drop_contaminated(docs_df, table(BENCHMARK_SCHEMA, [])).count() == 3
