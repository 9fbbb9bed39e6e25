"""Group documents whose SimHash fingerprints (Charikar, 2002) differ in only a few bits."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    Workspace,
    document_key,
    materialize,
    unique_column_name,
)
from tallyhouse.llm.simhash.hamming import find_hamming_pairs
from tallyhouse.llm.tasks import map_texts

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Small enough that the per-bit counts of a batch fit in 16 bits.
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(
    text: ColumnOrName, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text as a signed integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    `shingle_words` words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes. Returns 0 if the text is null
    or has no words.
    """
    return map_texts(lambda text: _simhash(text, shingle_words, seed), "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, its `fingerprint` and the `component_id` of its group.

    Fingerprints are linked if they differ in at most `max_distance` bits. A group is a connected
    component, identified by its smallest id, or null if all its ids are null. Texts without words
    are linked like any other. Duplicate rows are preserved. Empty input returns an empty result.
    """
    with Workspace() as workspace:
        members = _assign_groups(
            docs, doc_id, text, shingle_words, max_distance, workspace
        )
        component_ids = workspace.store(
            members.groupBy("group").agg(F.min("doc.id").alias("component_id"))
        )
        labeled = members.join(component_ids, "group")
        result = labeled.select(
            F.col("doc.id").alias(doc_id), "fingerprint", "component_id"
        )
        return materialize(result, "simhash")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorting first. Ties are broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "doc")
    with Workspace() as workspace:
        members = _assign_groups(
            docs, doc_id, text, shingle_words, max_distance, workspace
        )
        representatives = materialize(
            members.groupBy("group").agg(F.min("doc").alias(key_col)), "simhash"
        )
    # Duplicate rows are dropped before the only shuffle of the texts. The join reuses that shuffle
    # only if the key exactly matches the stored type, including field nullability.
    doc_key = document_key(doc_id, text).cast(representatives.schema[key_col].dataType)
    distinct_docs = docs.withColumn(key_col, doc_key).dropDuplicates([key_col])
    return distinct_docs.join(representatives, key_col, "left_semi").select(
        *map(column, docs.columns)
    )


def _assign_groups(
    docs: DataFrame,
    doc_id: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each row's `doc`, `fingerprint` and `group`. Equal fingerprints are searched once."""
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    fingerprints = workspace.store(
        docs.select(document_key(doc_id, text).alias("doc"), fingerprint)
    )
    components = connected_components(
        find_hamming_pairs(fingerprints, "fingerprint", max_distance)
    )
    joined = fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    group = F.coalesce("component", "fingerprint").alias("group")
    return workspace.store(joined.select("doc", "fingerprint", group))


def _simhash(text: str, shingle_words: int, seed: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLE_BATCH_SIZE, num_shingles - offset)
        )
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )
