"""Executor-side steps of substring deduplication, applied one Arrow batch at a time.

A window is a substring of the minimum match length. Its anchor is the minimum hash of its
substrings of a fixed, shorter length (a minimizer: Roberts et al., 2004), so equal windows have
equal anchors. A segment is a run of consecutive windows with the same anchor, and every window
belongs to exactly one segment.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import concat_ranges
from tallyhouse.llm.repeats.bwt import window_classes

Batches = Iterable[pa.RecordBatch]

# Limits segment length in periodic text, where the anchor never changes.
_MAX_WINDOWS = 512
# Sized so that the working arrays roughly fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_INDEX_BATCH_SIZE = 1 << 17

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(
    batches: Batches, window_size: int, anchor_size: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Split rows of `doc`, `start` and `bytes` into segments, using `anchor_size`-byte anchors.

    Each segment has `doc`, `start`, `length`, `anchor` and optionally `bytes`. It is `periodic` if
    its anchor recurs within it. Only a periodic segment can contain two equal windows.
    """
    for batch in batches:
        texts = batch["bytes"].to_pylist()
        data = b"".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        rows = np.flatnonzero(sizes >= window_size)
        if not len(rows):
            continue
        text_starts = (np.cumsum(sizes) - sizes)[rows]
        window_stops = text_starts + sizes[rows] - window_size + 1
        run_starts, anchors, recurrences = _find_anchor_runs(
            data, window_size, anchor_size
        )
        boundaries = np.sort(np.concatenate([run_starts, text_starts, window_stops]))
        text_indices = np.maximum(
            text_starts.searchsorted(boundaries[:-1], "right") - 1, 0
        )
        in_bounds = (boundaries[:-1] >= text_starts[text_indices]) & (
            boundaries[:-1] < window_stops[text_indices]
        )
        segment_counts = -(-np.diff(boundaries) // _MAX_WINDOWS) * in_bounds
        runs = np.repeat(np.arange(len(segment_counts)), segment_counts)
        first_windows = (
            boundaries[runs]
            + concat_ranges(np.zeros_like(segment_counts), segment_counts)
            * _MAX_WINDOWS
        )
        last_windows = (
            np.minimum(first_windows + _MAX_WINDOWS, boundaries[runs + 1]) - 1
        )
        source_rows = rows[text_indices[runs]]
        offsets = first_windows - text_starts[text_indices[runs]]
        columns = {
            "doc": batch["doc"].take(source_rows),
            "start": (batch["start"].to_numpy()[source_rows] + offsets).astype(
                np.int32
            ),
            "length": (last_windows - first_windows + window_size).astype(np.int32),
            "anchor": anchors[run_starts.searchsorted(first_windows, "right") - 1].view(
                np.int64
            ),
            "periodic": recurrences.searchsorted(last_windows)
            > recurrences.searchsorted(first_windows),
        }
        if with_bytes:
            byte_ranges = zip(
                first_windows.tolist(), (last_windows + window_size).tolist()
            )
            columns["bytes"] = pa.array(
                [data[start:end] for start, end in byte_ranges], batch["bytes"].type
            )
        yield pa.record_batch(columns)


def find_duplicate_windows(
    batches: Batches, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield `doc`, `start` and `end` for each run of windows that also occur earlier in the input.

    Segments must be sorted by anchor, document and start. Equal windows have the same anchor, so
    the first occurrence in this order is also the first in the corpus.
    """
    for block in _blocks(batches):
        texts = block["bytes"].to_pylist()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        segment_starts = np.cumsum(sizes) - sizes
        # Exclude windows that extend into the next segment, so matches never span segments.
        positions = concat_ranges(segment_starts, sizes - window_size + 1)
        classes = window_classes(b"".join(texts), window_size)[positions]
        first_positions = np.full(classes.max() + 1, positions[-1])
        np.minimum.at(first_positions, classes, positions)
        duplicate_positions = positions[first_positions[classes] < positions]
        if not len(duplicate_positions):
            continue
        rows = segment_starts.searchsorted(duplicate_positions, "right") - 1
        is_run_start = np.append(
            True, (np.diff(duplicate_positions) != 1) | (np.diff(rows) != 0)
        )
        is_run_end = np.append(is_run_start[1:], True)
        rows = rows[is_run_start]
        offsets = block["start"].to_numpy()[rows] - segment_starts[rows]
        starts = duplicate_positions[is_run_start] + offsets
        ends = duplicate_positions[is_run_end] + offsets + window_size
        columns = {
            "doc": block["doc"].take(rows),
            "start": starts.astype("i4"),
            "end": ends.astype("i4"),
        }
        yield from pa.table(columns).to_batches()


def _blocks(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about `_INDEX_BATCH_SIZE` bytes, splitting only between anchors."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        group_starts = np.flatnonzero(np.diff(buffer["anchor"].to_numpy())) + 1
        block_ids = (
            np.cumsum(pc.binary_length(buffer["bytes"]).to_numpy()) // _INDEX_BATCH_SIZE
        )
        offset = 0
        for boundary in group_starts[
            np.diff(block_ids[group_starts - 1], prepend=0) > 0
        ].tolist():
            yield buffer[offset:boundary]
            offset = boundary
        buffer = buffer[offset:]
    if buffer:
        yield buffer


def _find_anchor_runs(
    data: bytes, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return each run's start position and anchor, and the positions where an anchor recurs.

    A recurrence is a window that starts with its anchor and shares it with the next window.
    """
    symbols = np.frombuffer(data, np.uint8)
    run_starts = [np.zeros(1, np.int64)]
    anchors = []
    recurrences = []
    for offset in range(0, len(data) - window_size + 1, _HASH_BATCH_SIZE):
        chunk = symbols[offset : offset + _HASH_BATCH_SIZE + window_size].astype(
            np.uint64
        ) + np.uint64(1)
        hashes = _sliding_reduce(chunk, anchor_size, _combine_hashes)
        minimizers = _sliding_reduce(hashes, window_size - anchor_size + 1, np.minimum)
        is_unchanged = minimizers[1:] == minimizers[:-1]
        change_indices = np.flatnonzero(~is_unchanged) + 1
        run_starts.append(offset + change_indices)
        anchors += (
            [minimizers[change_indices]]
            if offset
            else [minimizers[:1], minimizers[change_indices]]
        )
        recurrences.append(
            offset
            + np.flatnonzero(
                is_unchanged & (hashes[: len(is_unchanged)] == minimizers[:-1])
            )
        )
    return (
        np.concatenate(run_starts),
        np.concatenate(anchors),
        np.concatenate(recurrences),
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
