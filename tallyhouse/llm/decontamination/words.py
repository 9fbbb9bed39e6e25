"""Vectorized word tokenization that ignores case and punctuation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import code_points, build_lowercase_table

# Code points of kana and Han characters, each of which is treated as a separate word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


@dataclass(frozen=True)
class Words:
    """The lowercased alphanumeric words in a batch of texts, in order.

    The words of text t have indices in `[firsts[t], firsts[t + 1])`. `starts` and `ends` are code
    point offsets into the concatenated texts, where text t begins at `origins[t]`.
    """

    spellings: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        codes = _build_case_fold_table()[code_points(f" {' '.join(texts)} ")]
        is_alnum = codes != 0
        is_joinable = is_alnum & (
            (codes < _CJK_CODE_POINTS.start) | (codes >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts, ends = (
            np.flatnonzero(is_boundary & mask) + 1
            for mask in (is_alnum[1:], is_alnum[:-1])
        )
        byte_offsets = np.append(0, np.cumsum(ends - starts)) * codes.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(codes[is_alnum])]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(words, starts, ends, starts.searchsorted(text_offsets), text_offsets)

    def span(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Convert the word range `[start, end)` to code point offsets within its text."""
        text_offset = self.origins[text_idx]
        return int(self.starts[start] - text_offset), int(
            self.ends[end - 1] - text_offset
        )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to 0."""
    table = build_lowercase_table(np.char.isalnum, 0)
    table[ord("ς")] = ord("σ")
    return table
