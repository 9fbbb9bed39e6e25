"""LSH index for searching texts for one block of benchmark items."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow.compute as pc

from tallyhouse.llm.arrays import concat_ranges
from tallyhouse.llm.decontamination.embedding import UNKNOWN, Walks, allowed_edits
from tallyhouse.llm.decontamination.words import Words

# The embedding degrades as edits accumulate, so longer items are indexed in equal chunks. At least
# one chunk has no more than its share of the edits. Candidates are verified against the whole item.
MAX_WINDOW_SIZE = 80
# Chunks whose lengths are within this ratio share the same walks.
_SIZE_RATIO = 1.25
_WINDOW_BATCH_SIZE = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ItemIndex:
    """Finds benchmark items in texts, allowing up to `edit_rate` word edits per item word."""

    def __init__(
        self,
        items: Sequence[tuple[object, str]],
        edit_rate: float,
        recall: float,
        seed: int,
    ):
        self._edit_rate = edit_rate
        words = Words.of([text for _, text in items])
        self._vocabulary = words.spellings.unique()
        self._items: list[tuple[object, list[int]]] = []
        symbols = self._symbols(words)
        size_buckets = defaultdict(list)
        for (item_id, _), (start, end) in zip(items, pairwise(words.firsts)):
            if start < end:
                item = symbols[start:end]
                for chunk in np.array_split(item, ceil(len(item) / MAX_WINDOW_SIZE)):
                    size_buckets[int(log(len(chunk), _SIZE_RATIO))].append(
                        (len(self._items), chunk)
                    )
                self._items.append((item_id, item.tolist()))
        rng = np.random.default_rng(seed)
        self._tables = [
            _HashTables(size_buckets[bucket], edit_rate, recall, rng)
            for bucket in sorted(size_buckets)
        ]
        # Map each word bigram hash to a bitmask of the size buckets that contain it.
        self._pair_bits = min(len(symbols).bit_length() + 5, 23)
        self._pair_sizes = np.zeros(1 << self._pair_bits, np.uint32)
        for bit, bucket in enumerate(sorted(size_buckets)):
            for _, chunk in size_buckets[bucket]:
                self._pair_sizes[self._pair_slots(chunk)] |= 1 << bit

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's matches as (item id, edit distance, item word count, start, end)."""
        words = Words.of(texts)
        matches = [[] for _ in texts]
        symbols = self._symbols(words)
        for (text_idx, item_idx), starts in sorted(
            self._candidates(symbols, words.firsts).items()
        ):
            item_id, item = self._items[item_idx]
            max_edits = allowed_edits(len(item), self._edit_rate)
            text_start, text_end = words.firsts[text_idx : text_idx + 2].tolist()
            regions = _merge_candidate_regions(
                sorted(starts), len(item) + 2 * max_edits, text_start, text_end
            )
            distance, end = min(
                find_best_match(item, symbols, *region) for region in regions
            )
            if distance <= max_edits:
                window = symbols[max(end - len(item) - max_edits, text_start) : end]
                _, length = find_best_match(item[::-1], window[::-1], 0, len(window))
                span = words.span(text_idx, end - length, end)
                matches[text_idx].append((item_id, distance, len(item), *span))
        return matches

    def _symbols(self, words: Words) -> np.ndarray:
        word_ids = pc.add(pc.index_in(words.spellings, self._vocabulary), 1)
        return word_ids.fill_null(UNKNOWN).to_numpy().astype(np.int64, copy=False)

    def _candidates(
        self, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> dict[tuple, list[int]]:
        """Map each candidate (text index, item index) pair to its colliding windows' starts."""
        bitmasks = self._pair_sizes[self._pair_slots(symbols)]
        bigram_positions = bitmasks.nonzero()[0]
        bitmasks = bitmasks[bigram_positions]
        candidates = defaultdict(list)
        for bit, tables in enumerate(self._tables):
            window_starts = tables.possible_starts(
                bigram_positions[bitmasks & (1 << bit) != 0], len(symbols)
            )
            for offset in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
                item_indices, starts = tables.collisions(
                    symbols, window_starts[offset:][:_WINDOW_BATCH_SIZE]
                )
                text_indices = word_offsets.searchsorted(starts, "right") - 1
                for text_idx, item_idx, start in zip(
                    text_indices.tolist(), item_indices.tolist(), starts.tolist()
                ):
                    candidates[text_idx, item_idx].append(start)
        return candidates

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        bigrams = (symbols[:-1] << 32 | symbols[1:]).view(np.uint64)
        return (bigrams * _HASH_MULTIPLIER >> np.uint64(64 - self._pair_bits)).view(
            np.int64
        )


class _HashTables:
    """LSH tables for the chunks in one size bucket, stored as a single sorted key array."""

    def __init__(
        self, entries: list, edit_rate: float, recall: float, rng: np.random.Generator
    ):
        item_indices, chunks = zip(*entries)
        max_edits = {
            len(chunk): allowed_edits(len(chunk), edit_rate) for chunk in chunks
        }
        self._reach = max(size + edits for size, edits in max_edits.items())
        self._intact_pairs = min(
            size - 1 - 2 * edits for size, edits in max_edits.items()
        )
        self._walks = Walks.reaching(recall, chunks, edit_rate, rng)
        offsets = range(0, len(chunks), _WINDOW_BATCH_SIZE)
        batches = [
            self._walks.keys_of_whole(chunks[offset:][:_WINDOW_BATCH_SIZE])
            for offset in offsets
        ]
        keys, in_bounds = (np.concatenate(arrays, axis=1) for arrays in zip(*batches))
        order = keys[in_bounds].argsort()
        self._keys = keys[in_bounds][order]
        self._owners = np.array(item_indices, np.int32)[in_bounds.nonzero()[1]][order]

    def possible_starts(
        self, bigram_positions: np.ndarray, num_words: int
    ) -> Sequence[int]:
        """Return window starts, pruning those with too few known bigrams to match any chunk.

        An edit breaks at most two word bigrams, so a match must retain all the others.
        """
        min_bigrams = self._intact_pairs
        if min_bigrams < 1:
            return np.arange(num_words)
        if len(bigram_positions) < min_bigrams:
            return ()
        max_starts = bigram_positions[: len(bigram_positions) - min_bigrams + 1]
        min_starts = bigram_positions[min_bigrams - 1 :] + (2 - self._reach)
        feasible = min_starts <= max_starts
        # Both bounds are increasing, so clipping each range to the previous stop removes overlaps.
        stops = max_starts[feasible] + 1
        starts = np.maximum(min_starts[feasible], np.append(0, stops)[:-1])
        return concat_ranges(starts, stops - starts)

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and window start of each (item, window) pair sharing a hash key."""
        windows = symbols.take(starts[:, None] + np.arange(self._reach), mode="clip")
        keys = self._walks.keys(windows.ravel(), np.arange(len(starts)) * self._reach)[
            0
        ].ravel()
        lower_bounds = self._keys.searchsorted(keys)
        hits = np.flatnonzero(self._keys.take(lower_bounds, mode="clip") == keys)
        counts = self._keys.searchsorted(keys[hits], "right") - lower_bounds[hits]
        item_indices = self._owners[concat_ranges(lower_bounds[hits], counts)].astype(
            np.int64
        )
        pairs = np.unique(
            item_indices * len(starts) + np.repeat(hits % len(starts), counts)
        )
        return pairs // len(starts), starts[pairs % len(starts)]


def find_best_match(
    item: list[int], text: np.ndarray, start: int, stop: int
) -> tuple[int, int]:
    """Return the edit distance and end of the closest match for `item` in `text[start:stop]`.

    Uses Myers' bit-vector algorithm (1999), packing a dynamic programming column into one integer.
    """
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(item):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)
    v_plus = full_mask
    v_minus = 0
    distance = len(item)
    best = (len(item), start)
    for end, symbol in enumerate(text[start:stop].tolist(), start + 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_plus) + v_plus) ^ v_plus | match_mask | v_minus
        h_plus = v_minus | ~(diag_zero | v_plus)
        h_minus = v_plus & diag_zero
        if h_plus & high_bit:
            distance += 1
        elif h_minus & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        v_minus = h_plus << 1 & diag_zero & full_mask
        v_plus = (h_minus << 1 | ~(h_plus << 1 | diag_zero)) & full_mask
    return best


def _merge_candidate_regions(
    starts: list[int], margin: int, low: int, high: int
) -> Iterator[tuple[int, int]]:
    """Yield merged intervals within `margin` of the sorted `starts`, clipped to `[low, high)`."""
    first_start = starts[0]
    for start, next_start in pairwise([*starts, float("inf")]):
        if next_start - start > 2 * margin:
            yield max(first_start - margin, low), min(start + margin, high)
            first_start = next_start
