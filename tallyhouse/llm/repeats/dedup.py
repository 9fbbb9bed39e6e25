"""Exact substring deduplication (Lee et al., 2022) without a corpus-wide suffix array.

Texts are split into segments so that equal windows get equal anchors. A non-periodic segment with
a unique anchor cannot contain a duplicate and is filtered out. The rest are shuffled by anchor,
and each task indexes its partition in small blocks. Two steps prevent skew from passages shared by
many documents: identical texts and segments are indexed once, and an anchor that still has too
many segments is replaced by progressively longer ones, up to the full window.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import let
from tallyhouse.llm.frames import (
    Workspace,
    join_lookup,
    document_key,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from tallyhouse.llm.repeats import segments
from tallyhouse.llm.tasks import prepare_executors, encode_utf8

MIN_LENGTH = 100
MAX_GROUP_SIZE = 1_000

_RESULT_SCHEMA = "struct<removed: array<struct<start: int, end: int>>, kept: binary>"


def remove_duplicate_substrings(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_length: int = MIN_LENGTH,
    largest_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return every row with the merged `removed` byte ranges and `kept` bytes of its UTF-8 text.

    A byte is removed if it is part of a `min_length`-byte substring that also occurs earlier,
    either in a document with a smaller id or in the same document, including overlaps. Substrings
    are matched against the original input and never span documents. A removal may split a
    character, so `kept` is binary. `largest_group` limits the number of segments per anchor in a
    task and does not affect the result.

    Null text is treated as empty. Null ids sort first, and rows with the same id are ordered by
    text hash. Rows with the same id and text count as one document and get the same result.
    Existing columns with the output names are overwritten. Empty input returns an empty result.
    """
    if min_length < 1 or largest_group < 1:
        raise ValueError("The minimum length and the largest group must be at least 1.")
    prepare_executors(docs.sparkSession)
    doc_key = document_key(doc_id, text)
    ranges_col = unique_column_name(docs, "ranges")
    texts = docs.select(
        doc_key.alias("doc"), F.lit(0).alias("start"), encode_utf8(text).alias("bytes")
    )
    with Workspace() as workspace:
        ranges = reduce(
            DataFrame.union,
            _find_duplicate_ranges(texts, min_length, largest_group, workspace),
        )
        ranges_by_doc = ranges.groupBy("doc").agg(
            F.collect_set(F.array("start", "end")).alias(ranges_col)
        )
        docs_with_ranges = join_lookup(
            docs, doc_key, materialize(ranges_by_doc, "repeats"), "doc"
        )
    return with_struct_fields(
        docs_with_ranges, _build_removal_result(encode_utf8(text), F.col(ranges_col))
    ).drop(ranges_col)


def _find_duplicate_ranges(
    texts: DataFrame, window_size: int, largest_group: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield DataFrames of `doc`, `start` and `end` that together cover exactly the bytes to remove."""
    exact_duplicates = workspace.store(
        _find_exact_duplicates(texts.where(F.length("bytes") >= window_size), workspace)
    )
    yield exact_duplicates
    anchor_size = max(1, window_size // 3)
    candidates = _candidates(
        texts,
        texts.join(exact_duplicates, "doc", "left_anti"),
        window_size,
        anchor_size,
        workspace,
    )
    to_index = []
    while True:
        unique_segments = workspace.store(_deduplicate_segments(candidates))
        # Emit duplicate segments here, because only their first occurrence reaches the index.
        duplicate_segments = candidates.join(
            unique_segments, ["doc", "start"], "left_anti"
        )
        yield duplicate_segments.select(
            "doc", "start", (F.col("start") + F.col("length")).alias("end")
        )
        groups = workspace.store(_find_shared_anchors(unique_segments))
        needs_split = (F.col("members") > largest_group) & F.lit(
            anchor_size < window_size
        )
        to_index.append((unique_segments, groups.where(~needs_split)))
        if groups.where(needs_split).isEmpty():
            break
        skewed_segments = unique_segments.join(
            workspace.store(groups.where(needs_split)), "anchor", "left_semi"
        )
        anchor_size = window_size - (window_size - anchor_size) // 4
        candidates = workspace.store(
            _segment_texts(
                skewed_segments.repartition("doc", "start"),
                window_size,
                anchor_size,
                with_bytes=True,
            )
        )
    index_inputs = (
        unique_segments.join(groups, "anchor", "left_semi")
        for unique_segments, groups in to_index
    )
    partitioned = (
        reduce(DataFrame.union, index_inputs).drop("periodic").repartition("anchor")
    )
    yield workspace.store(
        partitioned.sortWithinPartitions("anchor", "doc", "start").mapInArrow(
            lambda batches: segments.find_duplicate_windows(batches, window_size),
            _schema_with_doc(texts, "start int, end int"),
        )
    )


def _find_exact_duplicates(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the full byte range of each text that duplicates an earlier document."""
    digest = F.unhex(F.sha2("bytes", 256)).alias("digest")
    end = F.length("bytes").alias("end")
    digests = workspace.store(texts.select(digest, "doc", "start", end))
    groups = digests.groupBy("digest").agg(
        F.min("doc").alias("first"), F.count("*").alias("rows")
    )
    joined = digests.join(workspace.store(groups.where(F.col("rows") > 1)), "digest")
    return (
        joined.where(F.col("doc") > F.col("first"))
        .select("doc", "start", "end")
        .distinct()
    )


def _candidates(
    texts: DataFrame,
    texts_to_search: DataFrame,
    window_size: int,
    anchor_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Filter segments of `texts_to_search` by anchor to possible duplicates, then add their bytes."""
    with Workspace() as temp_workspace:
        all_segments = temp_workspace.store(
            _segment_texts(texts_to_search, window_size, anchor_size, with_bytes=False)
        )
        candidates = all_segments.join(
            temp_workspace.store(_find_shared_anchors(all_segments)),
            "anchor",
            "left_semi",
        )
        spans = F.collect_set(F.struct("start", "length", "anchor", "periodic"))
        spans_by_doc = workspace.store(
            candidates.groupBy("doc").agg(spans.alias("places"))
        )

    def extract_segments(data: Column) -> Column:
        def add_bytes(span: Column) -> Column:
            return span.withField(
                "bytes", F.substring(data, span["start"] + 1, span["length"])
            )

        return F.transform("places", add_bytes)

    # Bind the text with `let` to avoid copying it out of the row for every segment.
    exploded_segments = F.inline(let(F.col("bytes"), extract_segments))
    return workspace.store(
        texts.join(spans_by_doc, "doc").select("doc", exploded_segments)
    )


def _segment_texts(
    texts: DataFrame, window_size: int, anchor_size: int, with_bytes: bool
) -> DataFrame:
    fields = "start int, length int, anchor bigint, periodic boolean"
    fields += ", bytes binary" if with_bytes else ""
    return texts.select("doc", "start", "bytes").mapInArrow(
        lambda batches: segments.split_into_segments(
            batches, window_size, anchor_size, with_bytes
        ),
        _schema_with_doc(texts, fields),
    )


def _find_shared_anchors(segments_df: DataFrame) -> DataFrame:
    """Return the anchors that may have duplicate windows, with their segment count as `members`."""
    anchor_stats = segments_df.groupBy("anchor").agg(
        F.count("*").alias("members"), F.bool_or("periodic").alias("periodic")
    )
    return anchor_stats.where((F.col("members") > 1) | F.col("periodic")).drop(
        "periodic"
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct segment in the corpus."""
    key_cols = ["anchor", "periodic", "bytes"]
    first_occurrence = F.min(F.struct("doc", "start")).alias("first")
    return (
        segments_df.groupBy(*key_cols)
        .agg(first_occurrence)
        .select(*key_cols, "first.*")
    )


def _schema_with_doc(texts: DataFrame, fields: str) -> StructType:
    return StructType([texts.schema["doc"], *StructType.fromDDL(fields)]).toNullable()


def _build_removal_result(data: Column, ranges: Column) -> Column:
    """Merge and remove a document's byte ranges. Texts with no ranges are not sent to Python."""
    arrow_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_ranges(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), boundaries.to_numpy(zero_copy_only=False))
        results = [
            None if text is None else _remove_byte_ranges(text, offsets.tolist())
            for text, offsets in rows
        ]
        return pa.array(results, arrow_type)

    unchanged = F.struct(F.array(), data).cast(_RESULT_SCHEMA)
    deduplicated = remove_ranges(
        F.when(ranges.isNotNull(), data), F.flatten(F.sort_array(ranges))
    )
    return F.coalesce(deduplicated, unchanged)


def _remove_byte_ranges(
    data: bytes, boundaries: list[int]
) -> tuple[list[tuple[int, int]], bytes]:
    merged = [0, -1]
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        if start > merged[-1]:
            merged += [start, end]
        else:
            merged[-1] = max(merged[-1], end)
    offsets = [0, *merged[2:], len(data)]
    kept_bytes = b"".join(
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return list(zip(offsets[1::2], offsets[2::2])), kept_bytes
