"""NumPy steps that several operators use inside their tasks."""

import sys
from collections.abc import Callable

import numpy as np


def concat_ranges(starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The integers of the given ranges, end to end."""
    return np.repeat(starts - (np.cumsum(widths) - widths), widths) + np.arange(
        widths.sum()
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_lowercase_table(
    is_kept: Callable[[np.ndarray], np.ndarray], otherwise: int
) -> np.ndarray:
    """For every code point, its lower case if its character `is_kept`, or else `otherwise`."""
    every = np.arange(sys.maxunicode + 1, dtype="<u4")
    codes = np.where(is_kept(every.view("<U1")), every, otherwise)
    capitals = np.flatnonzero(np.char.isupper(codes.view("<U1")))
    codes[capitals] = [ord(chr(code).lower()[0]) for code in capitals.tolist()]
    return codes
