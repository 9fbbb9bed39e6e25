"""CLI commands for the corpus operators. Each command's docstring is used as its help text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.cli.main import build_parser, run_command
from tallyhouse.llm import merkle, pii, urls
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.decontamination import leaks
from tallyhouse.llm.extraction.main_text import Extractor, auto_label_pages
from tallyhouse.llm.language.identifier import LanguageModel
from tallyhouse.llm.quality import classifier
from tallyhouse.llm.repeats import dedup as repeats
from tallyhouse.llm.simhash import dedup as near_copies
from tallyhouse.sources.store import Store


def learn_extraction(pages: DataFrame, model: str) -> None:
    """Train a main text extractor on the html of PAGES and save it to the file MODEL.

    If PAGES has no main_text column to train on, a sample is labelled automatically.
    """
    labelled = pages if "main_text" in pages.columns else auto_label_pages(pages)
    Extractor.fit(labelled).save(pages.sparkSession, model)


def extract_text(pages: DataFrame, model: str, target: Store, table: str) -> None:
    """Replace the html of PAGES by their main text, with a MODEL from learn-extraction."""
    text = Extractor.load(target.spark, model).extract("html")
    target.replace(table, pages.withColumn("text", text).drop("html"))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    target: Store,
    table: str,
    *,
    redirects: DataFrame | None = None,
) -> None:
    """Evaluate each url in PAGES against the table RULES (action, host, path).

    Aliases come from canonical links and meta refreshes in the html, and from --redirects
    (source, target).
    """
    aliases = urls.extract_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("source", "target"))
    target.replace(table, urls.judge_urls(pages.drop("html"), rules, aliases))


def learn_languages(labelled: DataFrame, model: str) -> None:
    """Train a language identifier on LABELLED (text, lang) and save it to the file MODEL."""
    LanguageModel.fit(labelled).save(labelled.sparkSession, model)


def identify_language(docs: DataFrame, model: str, target: Store, table: str) -> None:
    """Add the language of each text of DOCS, with a MODEL from learn-languages."""
    target.replace(table, LanguageModel.load(target.spark, model).identify(docs))


def learn_quality(
    docs: DataFrame, labels: DataFrame, model: str, *, metadata: Sequence[str] = ()
) -> None:
    """Train a quality model on DOCS and LABELS (doc_id, quality) and save it to the file MODEL."""
    classifier.QualityModel.fit(docs, labels, metadata=metadata).save(
        docs.sparkSession, model
    )


def score_quality(
    docs: DataFrame,
    model: str,
    target: Store,
    table: str,
    *,
    threshold: float = classifier.THRESHOLD,
) -> None:
    """Add the quality of each text of DOCS, with a MODEL from learn-quality."""
    quality_model = classifier.QualityModel.load(target.spark, model)
    target.replace(table, quality_model.score(docs, threshold=threshold))


def drop_near_duplicates(
    docs: DataFrame,
    target: Store,
    table: str,
    *,
    shingle_words: int = near_copies.SHINGLE_WORDS,
    max_distance: int = near_copies.MAX_DISTANCE,
) -> None:
    """Deduplicate DOCS, keeping one row from each cluster of near-duplicates."""
    options = {"shingle_words": shingle_words, "max_distance": max_distance}
    target.replace(table, near_copies.drop_near_duplicates(docs, **options))


def remove_repeats(
    docs: DataFrame, target: Store, table: str, *, min_length: int = repeats.MIN_LENGTH
) -> None:
    """Replace each text in DOCS with the bytes left after removing duplicate substrings."""
    target.replace(
        table,
        repeats.remove_duplicate_substrings(docs, min_length=min_length).drop("text"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    target: Store,
    table: str,
    *,
    edit_rate: float = leaks.EDIT_RATE,
    recall: float = leaks.TARGET_RECALL,
) -> None:
    """Drop the rows of DOCS that contain an item from the table BENCHMARK (item_id, text)."""
    clean_docs = leaks.drop_contaminated(
        docs, benchmark, edit_rate=edit_rate, recall=recall
    )
    target.replace(table, clean_docs)


def mask_personal_data(
    docs: DataFrame, target: Store, table: str, *, threshold: float = pii.THRESHOLD
) -> None:
    """Redact PII from each text in DOCS, replacing it with its entity type."""
    target.replace(table, pii.redact(docs, threshold=threshold))


def fingerprint(docs: DataFrame, target: Store, table: str) -> None:
    """Replace each text in DOCS with its Merkle tree."""
    target.replace(
        table, docs.withColumn("tree", merkle.fingerprint("text")).drop("text")
    )


def tokenize(
    docs: DataFrame, target: Store, table: str, *, ranks_file: str | None = None
) -> None:
    """Replace each text in DOCS with its token ids. The default ranks file is in $TOKENIZER_DIR."""
    token_ids = Tokenizer(target.spark, ranks_file).encode("text")
    target.replace(table, docs.withColumn("token_ids", token_ids).drop("text"))


COMMANDS = (
    learn_extraction,
    extract_text,
    judge_urls,
    learn_languages,
    identify_language,
    learn_quality,
    score_quality,
    drop_near_duplicates,
    remove_repeats,
    decontaminate,
    mask_personal_data,
    fingerprint,
    tokenize,
)


def main(argv: Sequence[str] | None = None) -> None:
    description = "Prepare a training corpus. Each command writes a MODEL file or a TABLE in TARGET."
    run_command(build_parser("python -m tallyhouse.llm", description, COMMANDS), argv)
