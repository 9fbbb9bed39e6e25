"""Tests for PII redaction. All addresses and numbers are synthetic or published examples."""

import random

import pytest

from tallyhouse.llm import pii
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"
MASKING_CASES = {
    f"😀 ann@example.org paid with {CARD}.": "😀 [EMAIL] paid with [CARD].",
    "4111 1111 1111 1112 from 10.0.0.256": "4111 1111 1111 1112 from 10.0.0.256",
    "To GB82 WEST 1234 5698 7654 32, please": "To [IBAN], please",
    "To GB82WEST12345698765433": "To GB82WEST12345698765433",
    "SSN: 219-09-9999": "SSN: [SSN]",
    "Lot 219-09-9999": "Lot 219-09-9999",
    "SSN: 666-09-9999": "SSN: 666-09-9999",
    "NHS 943 476 5919 or 943 476 5918": "NHS [NHS_NUMBER] or 943 476 5918",
    "Téléphone (020) 7946 0018 now": "Téléphone [LOCAL_PHONE] now",
    "From 2024-01-02 10:30 on": "From 2024-01-02 10:30 on",
    "+12025550123@example.org!": "[EMAIL]!",
    "\ufeff1.2.3.4\ufeffa@b.c": "\ufeff[IP]\ufeff[EMAIL]",
    "": "",
    None: None,
}
CONTEXTS = ["version 1.2.3.4", "at 1.2.3.4", "1.2.3.4 is the host", "ghost 1.2.3.4"]
LONG_TEXTS = ["a" * 300_000 + " @", "1 " * 100_000, "7" * 200_000, "é a@b.c " * 20_000]
TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "_",
    "-",
    " ",
    "+",
    "1",
    "25",
    "256",
    "0",
    "1.2",
    "(",
    "😀",
    CARD,
]
RNG = random.Random(0)
RANDOM_TEXTS = ["".join(RNG.choices(TEXT_FRAGMENTS, k=40)) for _ in range(1500)]


@pytest.fixture(scope="module")
def redacted():
    texts = [
        *MASKING_CASES,
        *CONTEXTS,
        *LONG_TEXTS,
        *RANDOM_TEXTS,
        "a@b.c_d@e.f",
        "0001.02.3.0255.6.7.8.9",
    ]
    rows = pii.redact(with_conflicting_columns(make_documents_df(texts))).collect()
    assert len(rows) == len(texts)
    return {texts[row.doc_id]: row for row in rows}


def test_base_pii_spans_match_reference(redacted):
    base_kinds = {"email", "ip", "card", "phone"}
    seen_kinds = set()
    for text in redacted.keys() - set(LONG_TEXTS):
        expected = brute_force.find_base_pii_spans(text)
        assert [
            span[:3] for span in redacted[text].pii_spans if span.kind in base_kinds
        ] == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == base_kinds


@pytest.mark.parametrize("text", MASKING_CASES)
def test_masking_depends_on_checksums_and_context(redacted, text):
    assert redacted[text].text == MASKING_CASES[text]


def test_whole_word_context_keywords_adjust_score(redacted):
    assert [redacted[text].pii_spans[0].score for text in CONTEXTS] == [
        0.5,
        0.7,
        1.0,
        0.7,
    ]


def test_redact_handles_long_texts_and_many_spans(redacted):
    assert [len(redacted[text].pii_spans) for text in LONG_TEXTS] == [0, 0, 0, 20_000]
    assert redacted[LONG_TEXTS[-1]].text == "é [EMAIL] " * 20_000


def test_other_columns_pass_through(redacted):
    assert_conflicting_columns_preserved(redacted.values())


def test_redact_avoids_python_udfs_and_shuffles_and_handles_empty_input(shop):
    result_df = pii.redact(shop.read("documents"))
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert result_df.filter("doc_id < -9").isEmpty()
