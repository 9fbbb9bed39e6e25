"""Flag and drop documents that contain a benchmark item.

The benchmark is indexed and broadcast, so the corpus only needs to be scanned. A benchmark too large
for one index is split into blocks, with one scan per block, and only matches are stored and joined.
"""

from functools import reduce
from math import ceil

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.decontamination.index import ItemIndex
from tallyhouse.llm.frames import (
    Workspace,
    join_lookup,
    document_key,
    materialize,
    unique_column_name,
)
from tallyhouse.llm.tasks import map_text_batches

EDIT_RATE = 0.2
TARGET_RECALL = 0.99
# An index uses about 20 bytes per character of benchmark text.
BLOCK_CHARACTERS = 4_000_000


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    edit_rate: float = EDIT_RATE,
    recall: float = TARGET_RECALL,
    block_characters: int = BLOCK_CHARACTERS,
    output: str = "leaks",
    seed: int = 0,
) -> DataFrame:
    """Add a column listing the `benchmark` items (`item_id`, `text`) found in each document.

    Texts are compared as word sequences, ignoring case and punctuation. An item of n words matches
    if some span of the text is within `edit_rate * n` word edits of it. Exact copies are always
    found, edited copies are found at a rate of at least `recall`, and every match is verified.

    The `output` column overwrites any existing column of that name and is sorted by `item_id`. Each
    entry has the `distance` of the closest span found, the item's length in `words`, and the span's
    `start` and `end` in code points. Null or empty texts and items without words never match.
    Duplicate items count once, duplicate documents are preserved, and empty input yields no rows.
    """
    if not (0 <= edit_rate < 1 and 0 < recall <= 1):
        raise ValueError("The edit rate must be in [0, 1) and the recall in (0, 1].")
    items = benchmark.select("item_id", "text").filter(F.col("text") != "").distinct()
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_blocks = ceil(total_chars / block_characters)
    id_type = items.schema["item_id"].dataType.simpleString()
    match_schema = (
        f"struct<item_id: {id_type}, distance: int, words: int, start: int, end: int>"
    )

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        rows = sorted(
            map(tuple, block_items.collect()), key=lambda item: (item[1], str(item[0]))
        )
        return docs.sparkSession.sparkContext.broadcast(
            ItemIndex(rows, edit_rate, recall, seed)
        )

    def find_matches(index: Broadcast) -> Column:
        return map_text_batches(
            lambda texts: index.value.search(texts), f"array<{match_schema}>", text
        )

    if num_blocks == 1:
        return docs.withColumn(output, F.sort_array(find_matches(broadcast_index(0))))
    doc_key = document_key(doc_id, text)
    block_matches = []
    with Workspace() as workspace:
        for index in map(broadcast_index, range(num_blocks)):
            block_matches.append(
                workspace.store(
                    docs.select(doc_key.alias("doc"), F.explode(find_matches(index)))
                )
            )
            index.destroy()
        matches_by_doc = (
            reduce(DataFrame.union, block_matches)
            .groupBy("doc")
            .agg(F.collect_set("col").alias(output))
        )
        flagged_docs = join_lookup(
            docs, doc_key, materialize(matches_by_doc, "leaks"), "doc"
        )
    return flagged_docs.withColumn(
        output, F.sort_array(F.coalesce(column(output), F.array()))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop rows in which `flag_contamination`, called with `options`, finds a benchmark item."""
    temp_col = unique_column_name(docs, "leaks")
    return (
        flag_contamination(docs, benchmark, output=temp_col, **options)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )
