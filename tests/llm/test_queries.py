"""Tests for the built-in corpus queries and the pipeline on sample and empty tables."""

import html
import os
import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import bpe, queries
from tests.helpers import make_arrow_table, assert_equals_sql
from tests.llm import brute_force
from tests.llm.corpus import generate_prose
from tests.llm.test_bpe import make_reference_encoder

EXPECTED_SCHEMAS = {
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,"
    "decoded_sha256:string",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,n_items:bigint,matches:string",
    queries.main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string,"
    "alias_rule:string",
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    queries.languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    corpus_pipeline.run: "doc_id:bigint,lang:string,source:string,n_chars:bigint,"
    "token_ids:array<int>,n_tokens:bigint,lossless:boolean",
}


def digest(data):
    return sha256(data).hexdigest()


def read_sorted_rows(data_dir, table_name):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


@pytest.fixture(scope="module")
def encode():
    return make_reference_encoder(
        bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS))
    )


@pytest.fixture(scope="module")
def docs(medium_dir):
    return read_sorted_rows(medium_dir, "documents")


@pytest.fixture
def results(spark, medium_dir, docs):
    """Return a function that runs a query and pairs each document with its result row."""
    return lambda query: list(
        zip(docs, sorted(query(spark, medium_dir).collect()), strict=True)
    )


def test_personal_data(results):
    for doc, row in results(queries.personal_data):
        spans = brute_force.find_base_pii_spans(doc["text"])
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (spans_str.count(f"{kind}:") for kind in queries.BASE_KINDS)
        assert row == (doc["doc_id"], *counts, digest(spans_str.encode()), spans_str)


def test_token_round_trip(results, encode):
    for doc, row in results(queries.token_round_trip):
        ids = np.array(encode(doc["text"]), "<u4")
        assert row == (
            doc["doc_id"],
            len(ids),
            digest(ids),
            digest(doc["text"].encode()),
        )


def test_benchmark_leaks(results, medium_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(item["text"])
        for item in read_sorted_rows(medium_dir, "benchmark")
    ]
    actual = results(queries.benchmark_leaks)
    assert any(row.contaminated for _, row in actual)
    for doc, row in actual:
        assert row.n_items == sum(map(normalize_text(doc["text"]).__contains__, items))


def test_main_texts(spark, medium_dir):
    actual = sorted(queries.main_texts(spark, medium_dir).collect())
    for page, row in zip(read_sorted_rows(medium_dir, "pages"), actual, strict=True):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert row == (page["page_id"], page["url"], text, len(text))


def test_quality_scores_on_held_out_documents(results, medium_dir):
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_sorted_rows(medium_dir, "labels")
    }
    rows = [row for _, row in results(queries.quality_scores)]
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95


def test_url_verdicts(spark, medium_dir):
    sql = Path(queries.__file__).with_name("url_verdicts.sql").read_text()
    assert_equals_sql(queries.url_verdicts(spark, medium_dir), sql, medium_dir)


def test_repeated_passages(results, docs):
    expected = brute_force.remove_repeated_substrings(
        [doc["text"] for doc in docs], 100
    )
    for (doc, row), (spans, retained_bytes) in zip(
        results(queries.repeated_passages), expected
    ):
        size = len(doc["text"].encode())
        assert row == (
            doc["doc_id"],
            size,
            size - len(retained_bytes),
            len(spans),
            digest(retained_bytes),
        )


def test_language_accuracy_on_held_out_documents(results):
    is_correct = [
        row.lang_pred == doc["lang"]
        for doc, row in results(queries.languages)
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_near_duplicates(results, docs):
    fingerprints = [brute_force.simhash(doc["text"]) for doc in docs]
    components = brute_force.find_connected_components(
        fingerprints, brute_force.close_pairs(fingerprints, 2)
    )
    min_doc_ids = {}
    for (doc, row), fingerprint in zip(results(queries.near_duplicates), fingerprints):
        component_id = min_doc_ids.setdefault(components[fingerprint], doc["doc_id"])
        assert row == (doc["doc_id"], f"{fingerprint:016x}", component_id)


def test_pipeline_applies_every_stage(spark, tmp_path, encode):
    # The email address is fictitious.
    benchmark_item = generate_prose(-1, 20)
    email = "ann@example.org"
    texts = {
        n: generate_prose(n) if n % 2 else f"$$$ {n} " * 40 for n in range(2, 80)
    } | {80: None, 82: ""}
    labels = [(n, n % 2) for n in texts]
    texts |= {
        101: generate_prose(3),
        103: f"{generate_prose(103)} {benchmark_item}",
        105: f"{generate_prose(105, 20_000)} {email}",
    }
    documents = [
        (n, text, len(text or ""), "kept")
        for n, text in [*texts.items(), (5, generate_prose(5))]
    ]
    tables = {
        "documents": (
            "doc_id bigint, text string, n_chars bigint, score string",
            documents,
        ),
        "labels": ("doc_id bigint, quality int", labels),
        "benchmark": ("item_id bigint, text string", [(1, benchmark_item)]),
    }
    for name, schema_and_rows in tables.items():
        pq.write_table(make_arrow_table(*schema_and_rows), tmp_path / f"{name}.parquet")

    actual = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())

    expected_texts = {
        n: texts[n].replace(email, "[EMAIL]") for n in [*range(3, 80, 2), 105]
    }
    assert actual == [
        (n, len(t), "kept", encode(t), len(encode(t)), True)
        for n, t in expected_texts.items()
    ]


def test_empty_tables_return_empty_results_with_expected_schema(
    spark, small_dir, tmp_path
):
    for name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )

    def run_query(query):
        result = query(spark, str(tmp_path))
        return result.schema.simpleString(), result.collect()

    with ThreadPoolExecutor(5) as pool:
        assert list(pool.map(run_query, EXPECTED_SCHEMAS)) == [
            (f"struct<{c}>", []) for c in EXPECTED_SCHEMAS.values()
        ]
