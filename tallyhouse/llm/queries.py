"""Queries that run the corpus operators with production settings on full tables in a directory."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let
from tallyhouse.llm import pii, urls
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.decontamination.leaks import flag_contamination
from tallyhouse.llm.extraction.main_text import Extractor, auto_label_pages
from tallyhouse.llm.frames import held_out
from tallyhouse.llm.language.identifier import LanguageModel
from tallyhouse.llm.quality.classifier import QualityModel
from tallyhouse.llm.repeats.dedup import remove_duplicate_substrings
from tallyhouse.llm.simhash.dedup import find_near_duplicate_groups
from tallyhouse.operators.reshape import ensure_min_partitions
from tallyhouse.sources.parquet import ParquetStore

BASE_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def summarise_spans(spans: Column) -> Column:
        def filter_by_kind(*kinds: str) -> Column:
            return F.filter(spans, lambda span: span["kind"].isin(*kinds))

        counts = (
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        )
        digest = F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        )
        return F.array(F.struct(*counts, digest, format_spans(spans).alias("spans")))

    docs = ParquetStore(spark, data_dir).read("documents")
    return docs.select(
        "doc_id", F.inline(let(pii.detect_pii_spans("text"), summarise_spans))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        rows = token_ids.to_numpy(zero_copy_only=False)
        return pa.array(
            [sha256(ids.astype("<u4")).hexdigest() for ids in rows], pa.string()
        )

    tokenizer = Tokenizer(spark)
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing matches as `item:distance:start:end`."""

    def format_leak(leak: Column) -> Column:
        return F.concat_ws(
            ":", leak["item_id"], leak["distance"], leak["start"], leak["end"]
        )

    benchmark = ParquetStore(spark, data_dir).read("benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.transform("leaks", format_leak), ",").alias("matches"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, excluding boilerplate and user comments."""
    pages = ParquetStore(spark, data_dir).read("pages")
    text = Extractor.fit(auto_label_pages(pages)).extract("html")
    texts = ensure_min_partitions(pages).select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set's labels."""
    docs = ParquetStore(spark, data_dir).read("documents")
    scored = train_quality_model(spark, data_dir).score(ensure_min_partitions(docs))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule matching its URL or an alias."""
    pages = ParquetStore(spark, data_dir).read("pages")
    classified = urls.judge_urls(
        pages, urls.create_rule_table(spark, URL_RULES), urls.extract_aliases(pages)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, keeping the first occurrence.

    Returns each document's removal counts and a digest of its remaining bytes.
    """
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_duplicate_substrings(
        ParquetStore(spark, data_dir).read("documents")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = ParquetStore(spark, data_dir).read("documents")
    model = LanguageModel.fit(docs.filter(~held_out("doc_id")))
    predictions = model.identify(_read_documents(spark, data_dir))
    return predictions.select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on the labelled documents in `data_dir`, excluding the 20% holdout set."""
    docs, labels = map(ParquetStore(spark, data_dir).read, ("documents", "labels"))
    return QualityModel.fit(
        docs, labels.filter(~held_out("doc_id")), metadata=["n_chars"]
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        ParquetStore(spark, data_dir).read("documents").select("doc_id", "text")
    )
