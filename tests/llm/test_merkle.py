from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import merkle
from tests.helpers import collect_tuples, table
from tests.llm.corpus import generate_prose

PARAGRAPHS = [f"{generate_prose(seed, 30)}\n" for seed in range(3_000)]
SHORT_TEXTS = st.text("a. \n#", max_size=12)


def compare_text_pairs(pairs):
    """Return (roots equal, similarity, changed substrings of the first text) for each pair."""
    pairs_df = table(
        "no int, a string, b string",
        [(index, *pair) for index, pair in enumerate(pairs)],
    )
    trees_df = pairs_df.select(
        "no",
        "a",
        merkle.fingerprint("a").alias("x"),
        merkle.fingerprint("b").alias("y"),
    )
    roots_equal = F.col("x.root") == F.col("y.root")
    metrics = roots_equal, merkle.tree_similarity("x", "y"), merkle.diff_spans("x", "y")
    rows = trees_df.select("no", "a", *metrics).collect()
    return [
        (roots_equal, similarity, [text[slice(*span)] for span in spans])
        for _, text, roots_equal, similarity, spans in sorted(rows)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(SHORT_TEXTS, SHORT_TEXTS)
def test_roots_match_iff_texts_match_and_levels_are_nested(text, other_text):
    tree = merkle.build_tree(text)
    assert (tree["root"] == merkle.build_tree(other_text)["root"]) == (
        text == other_text
    )
    assert (
        set(tree["section_ends"])
        <= set(tree["paragraph_ends"])
        <= set(tree["sentence_ends"])
    )
    assert max(tree["section_ends"], default=0) == len(text)


def test_insertion_changes_at_most_one_section_hash():
    hashes_before = merkle.build_tree("".join(PARAGRAPHS))["section_hashes"]
    edited_paragraphs = [*PARAGRAPHS[:9], "New.\n", *PARAGRAPHS[9:]]
    hashes_after = merkle.build_tree("".join(edited_paragraphs))["section_hashes"]
    assert len(hashes_before) > 200 and len(set(hashes_before) - set(hashes_after)) <= 1


def test_diff_locates_edits_and_similarity_decreases_with_edit_size():
    head = "".join(PARAGRAPHS[:2_000])
    tail = "".join(PARAGRAPHS[2_000:])
    text = f"{head}Kept. 😀 old! Gone too. Kept again.\n{tail}"
    small_edit, large_edit, reordered, unrelated = compare_text_pairs(
        [
            (text, text.replace("😀 old! Gone too.", "New!")),
            (head + tail, head),
            (head + tail, tail + head),
            ("One. Two.", "Three."),
        ]
    )
    assert small_edit[2] == ["😀 old! Gone too. "] and 0.99 < small_edit[1] < 1
    assert large_edit[2] == [tail] and 0.75 < large_edit[1] < 0.85
    assert reordered[2] == [] and not reordered[0] and reordered[1] < 1
    assert unrelated == (False, 0, ["One. Two."])


def test_handles_null_and_empty_inputs():
    actual = compare_text_pairs([(None, ""), ("", "a"), ("a", None), ("a", "a")])
    assert actual == [(True, 1, []), (False, 0, []), (False, 0, ["a"]), (True, 1, [])]
    assert compare_text_pairs([]) == []


def test_comparison_with_null_fingerprint_returns_null(spark):
    tree = merkle.fingerprint(F.lit("a"))
    trees_df = spark.range(1).select(
        tree.alias("x"), F.when(F.col("id") > 0, tree).alias("y")
    )
    assert collect_tuples(
        trees_df.select(merkle.tree_similarity("x", "y"), merkle.diff_spans("x", "y"))
    ) == [(None, None)]
