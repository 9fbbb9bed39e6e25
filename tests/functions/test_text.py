import unicodedata
from functools import partial
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    collapse_repeats,
    list_items,
    split_name_and_description,
    words,
)
from tests.helpers import applied

# Fragments for generating text, including a combining accent and letters beyond U+FFFF.
TEXT_FRAGMENTS = [
    "go",
    "Go",
    "да",
    "ДА",
    " ",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    ",",
    "_",
    "1",
    "́",
]
TEXT_FRAGMENTS += ["😀", "\U00010400", "\U00010428"]


def reference_collapse_repeats(text):
    def classify_char(char):
        category = unicodedata.category(char)
        is_word_char = category[0] in "LM" or category == "Nd" or char == "_"
        return "word" if is_word_char else "space" if char.isspace() else "other"

    tokens = []
    for _, chars in groupby(text, classify_char):
        token = "".join(chars)
        follows_word = len(tokens) > 1 and tokens[-1].isspace()
        if token.isalpha() and follows_word and tokens[-2].lower() == token.lower():
            tokens.pop()
        else:
            tokens.append(token)
    return "".join(tokens)


def test_collapse_repeats_only_collapses_whole_alphabetic_words():
    cases = {
        "Да да ДА,": "Да,",
        "été\tÉté\n été the theme": "été the theme",
        "go, go": "go, go",
        "ago go": "ago go",
        "20 20 a1 a1": "20 20 a1 a1",
        " so  so ": " so ",
        "": "",
        None: None,
    }
    assert applied(collapse_repeats, cases) == list(cases.values())


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=100,
    )
)
def test_collapse_repeats_matches_reference_and_is_idempotent(texts):
    texts = [*texts, *(f"{text} {text}" for text in texts)]
    collapsed = applied(collapse_repeats, texts)
    assert collapsed == [reference_collapse_repeats(text) for text in texts]
    assert applied(collapse_repeats, collapsed) == collapsed


def test_collapse_repeats_handles_very_long_runs():
    texts = ["word " * 100_000 + "end", "\U00010400 " * 20_000 + "end", "a" * 500_000]
    assert applied(collapse_repeats, texts) == [
        "word end",
        "\U00010400 end",
        "a" * 500_000,
    ]


def test_collapse_repeats_can_be_restricted_to_one_alphabet():
    collapse_cyrillic = partial(collapse_repeats, letters="а-яА-Я")
    assert applied(collapse_cyrillic, ["да Да no no"]) == ["да no no"]


def test_collapse_repeats_matches_partial_words_when_requested():
    assert applied(partial(collapse_repeats, whole_words=False), ["the Theme"]) == [
        "theme"
    ]


def test_words_splits_on_single_spaces():
    assert applied(words, [" a  B,\tc "]) == [["a", "B,\tc"]]
    assert applied(partial(words, keep_empty=True), [" a  b"]) == [["", "a", "", "b"]]


def test_list_items_keeps_blanks_unless_skip_blank_is_set():
    texts = ["", "a,", " a , b", None]
    assert applied(list_items, texts) == [[""], ["a", ""], [" a ", " b"], None]
    assert applied(partial(list_items, skip_blank=True), texts) == [
        [],
        ["a"],
        ["a", "b"],
        None,
    ]


def test_splits_offer_into_name_and_description():
    cases = {
        "a | b|c": ["a ", " b"],
        "a|": ["a", ""],
        "": ["", "empty"],
        None: [None, None],
    }
    assert applied(lambda text: F.array(*split_name_and_description(text)), cases) == [
        *cases.values()
    ]


def test_case_folding_is_independent_of_surrounding_text():
    cases = {"ΟΔΟΣ οδοσ οδος": "ΟΔΟΣ", "İstanbul istanbul": "İstanbul", "ß SS": "ß SS"}
    for suffix in ("", ", \U00020000"):
        actual = applied(collapse_repeats, [text + suffix for text in cases])
        assert actual == [text + suffix for text in cases.values()]
