"""Tests for main text extraction. All pages, notices and reader comments are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.extraction.blocks import parse_page
from tallyhouse.llm.extraction.crf import Chain, ChainField
from tallyhouse.llm.extraction.layouts import in_new_layout
from tallyhouse.llm.extraction.main_text import Extractor, auto_label_pages
from tests.helpers import applied, table
from tests.llm.corpus import generate_prose

TITLE = "A bridge reopens"
FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 45)
THIRD = generate_prose(3, 70)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
PAGES = {
    "semantic": f"""<header><h1><a href=/>Daily</a></h1><nav>{MENU_HTML}</nav></header><main><article>
        <header><h1>{TITLE}</h1><p class=byline>By <a href=/a>Staff</a></p></header><p>{FIRST}</p>
        <aside>{generate_prose(4, 20)}</aside><p>{SECOND}</p>
        <div class=advert>{generate_prose(5, 15)}</div><p>{THIRD}</p>
        </article><section id=comments><h2>Comments</h2><article><p>{generate_prose(6, 400)}</p></article>
        <form><label>Your name</label><textarea>Type here</textarea></form></section></main>
        <footer><p>{generate_prose(7, 30)}</p></footer>""",
    "named": f"""<body class=has-sidebar><div class=cookie-bar>{generate_prose(4, 30)}</div>
        <div id=topMenu>{MENU_HTML}</div><div class="layout with-sidebar"><div class=post>{ARTICLE_HTML}</div>
        <div class=sidebar><h3>About</h3><p>{generate_prose(5, 50)}</p></div></div>
        <div class=reader-comments><p>{generate_prose(6, 40)}</p><p>{generate_prose(7, 40)}</p></div>""",
    "anonymous": f"""<div class=a>{MENU_HTML}</div><div class=b><div class=c>{ARTICLE_HTML}</div><div class=d>
        <div class=e><b>ren</b><p>{generate_prose(4, 40)}</p></div>
        <div class=e><b>kim</b><p>{generate_prose(5, 30)}</p>
        </div></div></div><div class=f>{generate_prose(6, 12)}</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>&copy; {generate_prose(4, 8)}</table>""",
    "one form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div class=footer>{generate_prose(4, 9)}</form>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark, small_dir):
    return Extractor.fit(
        auto_label_pages(spark.read.parquet(f"{small_dir}/pages.parquet"))
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d<p>e<br> <br>f", ["a bc d", "e", "f"]),
        ("x<script>'</p>y'</script><!-- <p>z --><style>p{}</style>", ["x"]),
        (
            "<P title='a>b'>1 &lt; 2 < 3 &amp;amp; &#x41;&nbsp;\n&eacute;</P>",
            ["1 < 2 < 3 &amp; A é"],
        ),
        ("<b><p>a</b>b</p></div>c", ["ab", "c"]),
        (
            "<p hidden>a<p style='display: none'>b<p class=hidden-xs>c<button>d</button>",
            ["c"],
        ),
        ("<head><title>t</title><body>a<script>never closed", ["a"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_parse_page_extracts_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = random.Random(0)
    for _ in range(50):
        weights = {name: rng.gauss() for name in "abcdefg"}
        transitions = [
            [[rng.gauss() for _ in range(2)] for _ in range(2)] for _ in range(2)
        ]
        edge_types = rng.choices([0, 1], k=len(weights))

        def score(labels):
            steps = zip(weights.values(), edge_types, [0, *labels], labels)
            return sum(
                weight * label + transitions[edge_type][prev_label][label]
                for weight, edge_type, prev_label, label in steps
            )

        decoded = ChainField(weights, transitions).decode(
            [[name] for name in weights], edge_types
        )
        assert tuple(decoded) == max(
            product([False, True], repeat=len(weights)), key=score
        )


def test_crf_learns_to_propagate_labels_to_featureless_neighbours():
    chains = [
        Chain([[str(label)], [], []], [0, 1, 1], [label] * 3) for label in (True, False)
    ]
    crf = ChainField.fit(chains * 50, tie_kinds=2)
    assert [crf.decode(chain.features, chain.ties) for chain in chains] == [
        [True] * 3,
        [False] * 3,
    ]


@pytest.mark.parametrize("design", PAGES)
def test_extracts_article_from_handwritten_pages(extractor, design):
    assert extractor.main_text(PAGES[design]).split("\n\n") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
    ]


def test_accuracy_on_unseen_layouts_and_words(extractor):
    correct_chars = incorrect_chars = 0
    for seed in range(300):
        html, expected = in_new_layout(generate_prose(seed, 2_000), seed)
        actual, expected = (
            set(text.split("\n\n")) for text in (extractor.main_text(html), expected)
        )
        correct_chars += sum(map(len, actual & expected))
        incorrect_chars += sum(map(len, actual ^ expected))
    assert incorrect_chars < 0.03 * correct_chars


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> <div> </div> <a <td> <h1> <li> <![ <!-- & ' x".split()
        )
    )
)
def test_malformed_html_does_not_raise(extractor, fragments):
    assert isinstance(extractor.main_text("".join(fragments)), str)


def test_extract_handles_edge_case_pages(extractor):
    long_page = "<div>" * 5_000 + "<article>" + f"<p>{FIRST}" * 3_000
    pages = [None, "", f"<nav>{MENU_HTML}</nav>", ARTICLE_HTML, ARTICLE_HTML, long_page]
    article_text = "\n\n".join([TITLE, FIRST, SECOND, THIRD])
    assert applied(extractor.extract, pages) == [
        "",
        "",
        "",
        article_text,
        article_text,
        "\n\n".join([FIRST] * 3_000),
    ]


def test_manual_labels_can_target_a_different_page_section():
    labelled_pages = [
        (f"{ARTICLE_HTML}<aside>{generate_prose(n, 9)}</aside>", generate_prose(n, 9))
        for n in range(40)
    ]
    extractor = Extractor.fit(
        table(
            "html string, main_text string", [*labelled_pages, (None, ""), ("x", None)]
        )
    )
    assert extractor.main_text(f"{ARTICLE_HTML}<aside>A note.</aside>") == "A note."


def test_extractor_save_load_round_trip(spark, extractor, tmp_path):
    extractor.save(spark, str(tmp_path / "extraction.npz"))
    assert Extractor.load(spark, str(tmp_path / "extraction.npz")) == extractor
