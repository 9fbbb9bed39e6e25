"""Merkle tree fingerprints for detecting identical documents and locating edits.

The root hashes the sections, each section hashes its paragraphs, and each paragraph hashes its
sentences, so even a single long paragraph supports partial matching. A paragraph is a line plus any
trailing blank lines. A section ends before a Markdown heading or after a paragraph whose hash is
divisible by `PARAGRAPHS_PER_SECTION`. These boundaries are content-defined, so an edit leaves the
hashes of other subtrees unchanged even when their offsets shift.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.llm.tasks import map_texts, prepare_executors

PARAGRAPHS_PER_SECTION = 8

# Each level below the root stores every node's 64-bit hash prefix and end offset in code points.
_LEVELS = ("section", "paragraph", "sentence")
TREE_SCHEMA = "root string, " + ", ".join(
    f"{level}_hashes array<bigint>, {level}_ends array<int>" for level in _LEVELS
)

_PARAGRAPH = re.compile(r"[^\n]*+\n(?:[^\S\n]*+\n)*+|[^\n]++")
_SENTENCE = re.compile(r"[^.!?。！？]*+[.!?。！？]++\s*+|[^.!?。！？]++")
_HEADING = re.compile(r"#{1,6} ")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

Tree = Mapping[str, Sequence]


def fingerprint(text: ColumnOrName) -> Column:
    """Return each full text's Merkle tree as a `TREE_SCHEMA` struct with a hex SHA-256 `root`.

    All characters are hashed, including whitespace. Null is treated as the empty string, whose tree
    has a root and no children.
    """
    return map_texts(build_tree, TREE_SCHEMA, text)


def tree_similarity(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the similarity of two fingerprints in [0, 1], or null if either is null.

    The result is 1 if and only if the roots match. Otherwise it is the Dice coefficient of the leaf
    sets, with each root counted as an extra element.
    """
    tree, other = column(tree), column(other)
    left, right = (F.array_distinct(side["sentence_hashes"]) for side in (tree, other))
    dice = (
        2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right) + 2)
    )
    return F.when(tree["root"] == other["root"], 1.0).when(
        tree["root"] != other["root"], dice
    )


def diff_spans(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the `start` and `end` code point offsets of spans in `tree` missing from `other`.

    Swap the arguments to find insertions. Moved text does not count as an edit. The result is null
    if either fingerprint is null.
    """
    prepare_executors(SparkSession.active())

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def diff_trees(trees: pa.Array, other_trees: pa.Array) -> pa.Array:
        pairs = zip(_unpack_trees(trees), _unpack_trees(other_trees))
        return pa.array(
            [a and b and find_missing_spans(a, b) for a, b in pairs], _SPANS_TYPE
        )

    return diff_trees(column(tree), column(other))


def build_tree(text: str) -> dict:
    paragraphs = _PARAGRAPH.findall(text)
    sentences = [_SENTENCE.findall(paragraph) for paragraph in paragraphs]
    # A per-level prefix byte provides domain separation, so text cannot mimic an internal node.
    leaves = [
        [sha256(b"\0" + part.encode()).digest() for part in parts]
        for parts in sentences
    ]
    nodes = [_hash_children(b"\1", children) for children in leaves]
    boundaries = [0, *_find_section_boundaries(paragraphs, nodes)]
    sections = [
        _hash_children(b"\2", nodes[start:end]) for start, end in pairwise(boundaries)
    ]
    paragraph_ends = list(accumulate(map(len, paragraphs)))
    return {
        "root": _hash_children(b"\3", sections).hex(),
        "section_hashes": _truncate_digests(sections),
        "section_ends": [paragraph_ends[boundary - 1] for boundary in boundaries[1:]],
        "paragraph_hashes": _truncate_digests(nodes),
        "paragraph_ends": paragraph_ends,
        "sentence_hashes": _truncate_digests(
            [leaf for children in leaves for leaf in children]
        ),
        "sentence_ends": list(
            accumulate(len(part) for parts in sentences for part in parts)
        ),
    }


def find_missing_spans(tree: Tree, other: Tree) -> list[tuple[int, int]]:
    """Find spans missing from `other`, traversing top-down and pruning matching subtrees."""
    if tree["root"] == other["root"] or not len(tree["section_ends"]):
        return []
    starts = np.array([0])
    ends = np.array([tree["section_ends"][-1]])
    for level in _LEVELS:
        offsets = np.concatenate([[0], tree[f"{level}_ends"]])
        other_hashes, hashes = (
            set(other[f"{level}_hashes"].tolist()),
            tree[f"{level}_hashes"].tolist(),
        )
        ranges = zip(
            offsets.searchsorted(starts).tolist(), offsets.searchsorted(ends).tolist()
        )
        missing_nodes = [
            node
            for span in ranges
            for node in range(*span)
            if hashes[node] not in other_hashes
        ]
        starts = offsets[:-1][missing_nodes]
        ends = offsets[1:][missing_nodes]
    # Merge adjacent spans: the symmetric difference removes their shared boundaries.
    merged_offsets = sorted(set(starts.tolist()) ^ set(ends.tolist()))
    return list(zip(merged_offsets[::2], merged_offsets[1::2]))


def _find_section_boundaries(
    paragraphs: list[str], nodes: list[bytes]
) -> Iterator[int]:
    for count, node in enumerate(nodes, 1):
        is_last = count == len(nodes)
        if (
            is_last
            or node[-1] % PARAGRAPHS_PER_SECTION == 0
            or _HEADING.match(paragraphs[count])
        ):
            yield count


def _hash_children(level_prefix: bytes, children: list[bytes]) -> bytes:
    return sha256(level_prefix + b"".join(children)).digest()


def _truncate_digests(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8")[::4].copy()


def _unpack_trees(trees: pa.StructArray) -> Iterator[Tree | None]:
    names = [field.name for field in trees.type]
    columns = [values.to_numpy(zero_copy_only=False) for values in trees.flatten()]
    return (
        dict(zip(names, row)) if row[0] is not None else None for row in zip(*columns)
    )
