"""Find identical windows in a byte string using its suffix array and Burrows-Wheeler transform.

Longest common prefix (LCP) values are computed in increasing order by extending suffix intervals
backwards one symbol at a time (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform", 2013). The search stops at the window
length: adjacent suffixes that still match at that depth start with the same window.
"""

import numpy as np

from tallyhouse.llm.arrays import concat_ranges

# Symbols are byte values plus one, reserving 0 as the end sentinel. Seven fit in one sort key.
_SYMBOL_BITS, _PACKED = 9, 7


def window_classes(data: bytes, length: int) -> np.ndarray:
    """Return a class id per position. Ids match if and only if the next `length` bytes match."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    order = suffix_array(symbols, length)
    is_class_start = bounded_lcp(symbols[order - 1], length) < length
    class_ids = np.empty(len(symbols), np.int32)
    class_ids[order] = np.cumsum(is_class_start) - 1
    return class_ids[:-1]


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first `depth` symbols, using prefix doubling.

    This partial sort is sufficient for backward search on strings up to that length.
    """
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for offset in range(_PACKED):
        keys <<= _SYMBOL_BITS
        keys[: max(size - offset, 0)] |= symbols[offset:]
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied, sorted_depth = np.arange(size), _PACKED
    while True:
        key_order = keys.argsort()
        order[tied] = positions = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[positions] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        positions = positions[is_tied]
        if sorted_depth >= depth or not len(tied):
            return order
        keys = rank[positions] * size + rank[positions + sorted_depth]
        sorted_depth *= 2


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in sorted order, capped at `limit`.

    Iteration n processes the intervals of length-n strings. Prepending a symbol gives a new
    interval, whose upper bound is assigned the LCP value n unless an earlier iteration set it. Only
    intervals that set a new value are carried into the next iteration.
    """
    size = len(bwt)
    symbol_order = bwt.argsort(kind="stable").astype(np.int32)
    last_to_first = np.empty(size, np.int32)
    last_to_first[symbol_order] = np.arange(size)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[symbol_order[1:][is_same_symbol]] = symbol_order[:-1][
        is_same_symbol
    ]
    next_occurrence[symbol_order[:-1][is_same_symbol]] = symbol_order[1:][
        is_same_symbol
    ]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    lows = np.array([0], np.int32)
    highs = np.array([size], np.int32)
    for prefix_length in range(limit):
        if not len(lows):
            break
        widths = highs - lows
        rows = concat_ranges(lows, widths)
        # A symbol's first and last occurrences in an interval determine the extended interval.
        # Extended intervals are disjoint, so sorting aligns their lower and upper bounds.
        first_rows = rows[prev_occurrence[rows] < np.repeat(lows, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(highs, widths)]
        lows = np.sort(last_to_first[first_rows])
        highs = np.sort(last_to_first[last_rows]) + 1
        is_unset = lcp[highs] == limit
        lows, highs = lows[is_unset], highs[is_unset]
        lcp[highs] = prefix_length
    return lcp[:size]
