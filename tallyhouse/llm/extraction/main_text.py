"""Train the main-text extractor on labelled pages and apply it to a crawl in a single scan."""

import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from difflib import SequenceMatcher
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.llm.extraction.blocks import parse_page
from tallyhouse.llm.extraction.crf import Chain, ChainField
from tallyhouse.llm.extraction.features import (
    NUM_EDGE_TYPES,
    extract_page_features,
    build_element_contexts,
)
from tallyhouse.llm.extraction.layouts import in_new_layout
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.models import Model
from tallyhouse.llm.tasks import map_texts

SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_BLOCKS = 500
SAMPLE_PAGES = 200
NUM_SYNTHETIC_LAYOUTS = 1_000
# Maximum number of characters taken from a sampled page to fill synthetic layouts.
_FILLER_CHARACTERS = 8_000


@dataclass(frozen=True)
class Extractor(Model):
    """Classifies each leaf block of a page as main text or boilerplate."""

    field: ChainField

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        html_col: str = "html",
        main_text_col: str = "main_text",
        max_pages: int = MAX_TRAINING_PAGES,
        max_blocks: int = MAX_TRAINING_BLOCKS,
    ) -> "Extractor":
        """Train on a hash sample of `max_pages` pages, skipping any with over `max_blocks` blocks.

        `main_text_col` holds a page's main-text blocks, separated by blank lines. Rows with a null
        in either column are ignored. An extractor trained on no data always returns empty text.
        """
        pages_df = labelled_df.select(
            column(html_col).alias("html"), column(main_text_col).alias("main_text")
        )
        chain_col = map_texts(
            lambda html, main_text: _build_labelled_chain(html, main_text, max_blocks),
            "features array<string>, ties array<int>, labels array<boolean>",
            "html",
            F.col("main_text"),
        )
        sample_df = _sample_by_hash(pages_df.dropna(), max_pages)
        chain_rows = (
            sample_df.select("hash", chain_col.alias("chain"))
            .toArrow()
            .sort_by("hash")["chain"]
        )
        chains = [
            Chain(
                [list(map(sys.intern, names.split("\n"))) for names in features],
                edge_types,
                labels,
            )
            for features, edge_types, labels in (
                row.as_py().values() for row in chain_rows.drop_null()
            )
        ]
        return cls(ChainField.fit(chains, NUM_EDGE_TYPES))

    def extract(self, html: ColumnOrName) -> Column:
        """Return the main-text blocks of each full page, in order and separated by blank lines.

        Character references are decoded, and whitespace within a block is collapsed to one space. A
        page that is null, empty or has no main text yields an empty string. Malformed HTML is
        parsed leniently.
        """
        return map_texts(self.main_text, "string", html)

    def main_text(self, html: str) -> str:
        page = parse_page(html)
        labels = self.field.decode(*extract_page_features(page))
        return SEPARATOR.join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )

    def _contents(self) -> tuple[dict, Sequence[np.ndarray]]:
        return asdict(self.field), ()

    @classmethod
    def _restored(cls, metadata: dict, arrays: Sequence[np.ndarray]) -> "Extractor":
        return cls(ChainField(**metadata))


def auto_label_pages(
    pages_df: DataFrame,
    html: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    num_layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> DataFrame:
    """Build a training set with `html` and `main_text` columns from an unlabelled crawl.

    Sample `sample_pages` distinct pages and label those with unambiguous markup. Text from all
    sampled pages is also used to generate about `num_layouts` pages with synthetic layouts.
    """
    sample_df = _sample_by_hash(
        pages_df.select(column(html).alias("html")).dropna(), sample_pages
    )
    sample_df = materialize(
        sample_df.withColumn("text", map_texts(_filler, "string", "html")), "pages"
    )
    sample_df = sample_df.filter(F.col("text") != "")
    auto_label = map_texts(_extract_unambiguous_main_text, "string", "html").alias(
        "main_text"
    )
    layout_ids = F.sequence(
        F.lit(0), F.lit(ceil(num_layouts / max(sample_df.count(), 1)))
    )
    exploded_df = sample_df.select(
        "text", "hash", F.explode(F.array_remove(layout_ids, 0)).alias("turn")
    )
    seed = F.xxhash64("hash", "turn")
    page = map_texts(
        in_new_layout, "html string, main_text string", "text", seed
    ).alias("page")
    synthetic_df = exploded_df.select(page).select("page.*")
    return materialize(
        sample_df.select("html", auto_label).union(synthetic_df), "labelled-pages"
    ).dropna()


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` distinct rows with the lowest `hash`.

    Only the sampled rows have their content shuffled.
    """
    hashed_df = df.withColumn("hash", F.xxhash64(*df.columns))
    threshold_df = (
        hashed_df.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(sample_size)
        .agg(F.max("hash"))
    )
    return hashed_df.filter(F.col("hash") <= F.lit(threshold_df.first()[0])).distinct()


def _filler(html: str) -> str:
    return " ".join(block.text for block in parse_page(html).blocks)[
        :_FILLER_CHARACTERS
    ].strip()


def _extract_unambiguous_main_text(html: str) -> str | None:
    """Return the main text of the page's only `article`, or None if any label is ambiguous."""
    page = parse_page(html)
    articles = [element for element in page.elements if element.tag == "article"]
    if len(articles) != 1:
        return None
    article = articles[0]
    contexts = build_element_contexts(page)
    texts = []
    for block in page.blocks[article.first : article.last]:
        context = contexts[block.element]
        if context.furniture <= {"header"} and block.element.tag == "h1":
            texts.append(block.text)
        elif not context.furniture:
            if context.box is not article or context.wrapper or block.linked > 0.5:
                return None
            texts.append(block.text)
    return SEPARATOR.join(texts) or None


def _build_labelled_chain(html: str, main_text: str, max_blocks: int) -> tuple | None:
    page = parse_page(html)
    if len(page.blocks) > max_blocks:
        return None
    main_blocks = [" ".join(text.split()) for text in main_text.split(SEPARATOR)]
    alignment = SequenceMatcher(
        None, [block.text for block in page.blocks], main_blocks, autojunk=False
    )
    labels = [False] * len(page.blocks)
    for start, _, count in alignment.get_matching_blocks():
        labels[start : start + count] = [True] * count
    features, edge_types = extract_page_features(page)
    return ["\n".join(sorted(names)) for names in features], edge_types, labels
