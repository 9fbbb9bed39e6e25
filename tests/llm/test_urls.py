"""Tests for URL filtering and alias extraction. All hostnames are fictitious."""

from urllib.parse import urljoin

import pytest

from tallyhouse.llm import urls
from tests.helpers import applied, to_multiset, collect_tuples, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

RULES = [
    ("block", "bad.test", "/"),
    ("allow", "ok.BAD.test", "/en/"),
    ("allow", "good.test", "/"),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", None, "/"),
]
# Covers an alias chain to a blocked site via an uncrawled URL, and a cycle that matches
# both a block rule and an allow rule.
ALIASES = [
    ("http://a.test/1", "http://short.test/x"),
    ("https://short.test/x", "http://bad.test/landing"),
    ("http://b.test/", "http://good.test/"),
    ("http://good.test/", "http://bad.test/copy"),
    ("http://bad.test/copy", "http://b.test/"),
    (None, "http://bad.test/landing"),
    ("no host", "http://bad.test/landing"),
]
EXPECTED_VERDICTS = {
    "https://www.Bad.test/en/?q#f": ("bad.test/", None, "block"),
    "https://ok.bad.test/en/x": ("ok.bad.test/en/", None, "allow"),
    "https://ok.bad.test/EN/x": ("bad.test/", None, "block"),
    "https://notbad.test/": (None, None, "allow"),
    "https://bad.test": (None, None, "allow"),
    "https://tie.test/": ("tie.test/", None, "allow"),
    "https://A.test/1#top": (None, "bad.test/", "block"),
    "http://a.test/1?page=2": (None, None, "allow"),
    "http://b.test/": (None, "good.test/", "allow"),
    "http://bad.test/copy": ("bad.test/", None, "block"),
    "http://" + "a." * 50_000 + "bad.test/": ("bad.test/", None, "block"),
    "no host": (None, None, "allow"),
    "": (None, None, "allow"),
    None: (None, None, "allow"),
}


def test_extracts_host_and_path():
    cases = ["x://É.Org:80/A/b?c/d", "a://h#/p", "a://h/b://c", "://", "h/p", None]
    assert applied(urls.host_of, cases) == ["É.org:80", "h", "h", "", "", ""]
    assert applied(urls.path_of, cases) == ["/A/b", "", "/b://c", "", "", ""]


def test_direct_rules_are_final_and_propagate_to_aliases_with_allow_precedence():
    pages = with_conflicting_columns(
        table(
            "url string", [(url,) for url in [*EXPECTED_VERDICTS, *EXPECTED_VERDICTS]]
        )
    )
    aliases = table("source string, target string", ALIASES)

    verdict_rows = urls.judge_urls(
        pages, urls.create_rule_table(pages.sparkSession, RULES), aliases
    ).collect()

    actual = [(row.url, row.rule, row.alias_rule, row.verdict) for row in verdict_rows]
    assert to_multiset(actual) == to_multiset(
        [(url, *verdict) for url, verdict in EXPECTED_VERDICTS.items()] * 2
    )
    assert_conflicting_columns_preserved(verdict_rows)


def test_rejects_unknown_rule_action(spark):
    pages = table("url string", [])
    aliases = table("source string, target string", [])
    with pytest.raises(Exception, match="not deny"):
        urls.judge_urls(
            pages, urls.create_rule_table(spark, [("deny", "a.test", "/")]), aliases
        )


def test_link_resolution_matches_urljoin():
    base_url = "https://site.test/a/b/page?old=1"
    hrefs = [
        "http://x.test/",
        "//x.test/y",
        "/top",
        "next?n=2",
        "../up/./x",
        "..",
        "?new",
        "#f",
    ]
    pages = [(base_url, f'<LINK href="{href}" rel=canonical>') for href in hrefs]
    actual = urls.extract_aliases(table("url string, html string", pages))
    assert to_multiset(actual) == to_multiset(
        [(base_url, urljoin(base_url, href)) for href in hrefs]
    )


def test_extracts_only_active_canonical_links_and_meta_redirects():
    html = """<!-- <link rel=canonical href=/a> --><script>'<link rel=canonical href=/b>'</script>
        <link rel=stylesheet href=/c><meta http-equiv=refresh content=30>
        <meta content="0; URL='/d?x=1&amp;y=2'" http-equiv='Refresh'>"""
    pages = table(
        "url string, html string", [("http://h.test", html), ("http://h.test", None)]
    )
    assert collect_tuples(urls.extract_aliases(pages)) == [
        ("http://h.test", "http://h.test/d?x=1&y=2")
    ]
