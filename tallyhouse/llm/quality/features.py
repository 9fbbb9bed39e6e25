"""Sparse document features: hashed words, structural statistics and metadata."""

import sys
from collections.abc import Sequence
from functools import cache
from zlib import crc32

import numpy as np

from tallyhouse.llm.arrays import code_points

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10

# Each statistic is in [0, 1] and is encoded as both a continuous feature and a bin indicator.
_STATISTICS, _BINS = 16, 12
_STATISTIC_INDICES = WORD_BUCKETS + METADATA_BUCKETS + np.arange(_STATISTICS)
_BIN_OFFSETS = _STATISTIC_INDICES[-1] + 1 + np.arange(_STATISTICS) * _BINS
DIMENSIONS = int(_BIN_OFFSETS[-1]) + _BINS

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE = range(7)
_STOPS, _PAUSES = ".!?。！？", ",;:，、"


def vector(text: str, metadata: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a sparse vector (unique indices, values) from the full text and its metadata hashes."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    buckets, counts = np.unique(hashes % WORD_BUCKETS, return_counts=True)
    # The square root transform spreads out small ratios, where most of the variation is.
    statistics = np.sqrt(np.minimum(_structural_features(text, hashes, counts), 1))
    bins = _BIN_OFFSETS + np.minimum(statistics * _BINS, _BINS - 1).astype(int)
    metadata_indices = sorted(
        {WORD_BUCKETS + value % METADATA_BUCKETS for value in metadata}
    )
    indices = np.concatenate([buckets, _STATISTIC_INDICES, bins, metadata_indices])
    values = np.concatenate(
        [
            np.sqrt(counts / len(words)),
            statistics,
            [0.5] * (len(bins) + len(metadata_indices)),
        ]
    )
    return indices.astype(np.int32), values.astype(np.float32)


def _structural_features(
    text: str, hashes: np.ndarray, counts: np.ndarray
) -> list[float]:
    class_counts = np.bincount(
        _build_char_class_table().take(code_points(text)), minlength=7
    )
    symbols, letters, uppercase, digits, spaces, terminators, separators = (
        class_counts.tolist()
    )
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    char_count = max(len(text), 1)
    word_count = max(len(hashes), 1)
    line_count = max(len(lines), 1)
    return [
        (np.log2(word_count) / 16) ** 2,
        (char_count - spaces) / word_count / 20,
        word_count / line_count / 400,
        (letters + uppercase) / char_count,
        uppercase / char_count,
        digits / char_count,
        symbols / char_count,
        terminators / word_count,
        separators / word_count,
        len(counts) / word_count,
        len(counts) / word_count**0.5 / 60,
        counts.max(initial=0) / word_count,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count,
        np.count_nonzero(np.diff(np.sort(hashes[:-1] << 31 ^ hashes[1:])) == 0)
        / word_count,
        1 - len(set(lines)) / line_count,
        sum(line[-1] in _STOPS for line in lines) / line_count,
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.full(len(all_chars), _SYMBOL, np.uint8)
    char_classes[np.char.isalpha(all_chars)] = _LETTER
    char_classes[np.char.isupper(all_chars)] = _CAPITAL
    char_classes[np.char.isdigit(all_chars)] = _DIGIT
    char_classes[np.char.isspace(all_chars)] = _SPACE
    char_classes[list(map(ord, _STOPS))] = _STOP
    char_classes[list(map(ord, _PAUSES))] = _PAUSE
    return char_classes
