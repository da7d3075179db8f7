"""Content-defined anchors (minimizers), which give identical byte windows the same partition key.

A window's anchor is its fixed-length substring with the smallest hash. It depends only on the
window's content, and adjacent windows usually share it. A segment is a run of windows with the
same anchor, so a text has far fewer segments than windows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from statloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    run_lengths,
    mix_hashes,
    is_run_start,
)

# A segment spans windows [start, stop). ``recurs`` is true if its anchor has multiple positions.
SEGMENTS_TYPE = "array<struct<anchor: long, start: int, stop: int, recurs: boolean>>"

_CHUNK_WINDOWS = 1 << 14
_MERGED_WINDOWS = 256
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def find_segments(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> pa.ListArray:
    """Return the segments of each text. Every window belongs to exactly one segment."""
    data, offsets = flatten_bytes(texts)
    window_stops = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_stops] = True
    padded = np.concatenate([data, np.zeros(window_bytes, np.uint8)])

    chunk_runs = []
    for chunk_start in range(0, len(is_boundary), _CHUNK_WINDOWS):
        boundary_mask = is_boundary[chunk_start : chunk_start + _CHUNK_WINDOWS]
        chunk = padded[
            chunk_start : chunk_start + len(boundary_mask) + window_bytes - 1
        ]
        anchors, starts, recurs = _find_anchor_runs(chunk, boundary_mask, anchor_bytes)
        chunk_runs.append((anchors, starts + chunk_start, recurs))
    anchors, starts, recurs = map(np.concatenate, zip(*chunk_runs))

    # Drop the last run, which starts at the end of the data, and runs that overrun their text.
    text_indices = np.searchsorted(offsets, starts[:-1], "right") - 1
    valid_runs = np.flatnonzero(starts[:-1] < window_stops[text_indices])
    start, stop = (
        (starts[runs] - offsets[text_indices[valid_runs]]).astype(np.int32)
        for runs in (valid_runs, valid_runs + 1)
    )
    fields = [anchors[valid_runs].view(np.int64), start, stop, recurs[valid_runs]]
    segments = pa.StructArray.from_arrays(fields, ["anchor", "start", "stop", "recurs"])
    return to_list_array(segments, np.searchsorted(starts[valid_runs], offsets))


def _find_anchor_runs(
    data: np.ndarray, is_boundary: np.ndarray, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first window index and recurrence flag of each run.

    ``is_boundary`` has one flag per window.
    """
    hashes = mix_hashes(
        _sliding_reduce(
            data + np.uint64(1), anchor_bytes, lambda a, b: mix_hashes(a) + b
        )
    )
    indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(
        indexed_hashes, len(hashes) - len(is_boundary) + 1, np.minimum
    )
    starts = np.flatnonzero(is_run_start(minimizers) | is_boundary)
    anchors = hashes[minimizers[starts] & _LOW_32_BITS_MASK]
    # Periodic text selects the same anchor at successive positions, so merge those runs.
    is_segment_start = (
        is_run_start(anchors, starts // _MERGED_WINDOWS) | is_boundary[starts]
    )
    return (
        anchors[is_segment_start],
        starts[is_segment_start],
        run_lengths(is_segment_start) > 1,
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
