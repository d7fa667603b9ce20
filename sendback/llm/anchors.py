"""Segment texts by minimizer, so identical byte windows fall in segments with the same anchor.

A window's *anchor* is its minimizer, the minimum hash of its k-grams, so it depends only on the
window's content. Adjacent windows usually share an anchor. A *segment* is a run of consecutive
windows with the same anchor; a typical run is about a third of the window length.
"""

from typing import NamedTuple

import numpy as np

from sendback.llm.batches import find_run_starts

MIN_WINDOW = 8

_CHUNK_WINDOWS = 1 << 16
_MAX_MERGED_WINDOWS = 256
_POSITION_MASK = np.uint64(2**32 - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays with one element per segment."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    is_periodic: np.ndarray


def anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Segments | None:
    """Return segments covering every window that lies within a single text.

    Return ``None`` if ``data`` is shorter than one window. A segment is *periodic* if its anchor
    occurs in it more than once. Only periodic segments can contain duplicate windows.
    """
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.union1d(offsets, window_ends)
    chunks = []
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
        chunk_end = min(chunk_start + _CHUNK_WINDOWS, len(data) - window + 1)
        hashes, minimizer_positions = _compute_minimizers(
            data[chunk_start : chunk_end + window - 1], window
        )
        chunk_boundaries = boundaries[
            slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))
        ]
        starts = np.union1d(
            chunk_start + find_run_starts(minimizer_positions), chunk_boundaries
        )
        anchors = hashes[minimizer_positions[starts - chunk_start]].view(np.int64)
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[rows]

        # In periodic text the same anchor recurs every few bytes; merge such runs into one segment.
        run_starts = find_run_starts(
            anchors, rows, in_bounds, (starts - offsets[rows]) // _MAX_MERGED_WINDOWS
        )
        merged = Segments(
            rows[run_starts],
            (starts - offsets[rows])[run_starts].astype(np.int32),
            np.diff(starts[run_starts], append=chunk_end).astype(np.int32),
            anchors[run_starts],
            np.diff(run_starts, append=len(starts)) > 1,
        )
        chunks.append([field[in_bounds[run_starts]] for field in merged])
    return Segments(*map(np.concatenate, zip(*chunks))) if chunks else None


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-gram hashes (k is about ``window / 3``) and each window's minimizer position.

    Ties resolve to the leftmost position.
    """
    n_words = max(1, window // 24)
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=1) * _ODD_MULTIPLIER
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(data) - 8 * n_words + 1, np.uint64)
    for word_index in range(n_words):
        hashes += words[8 * word_index : 8 * word_index + len(hashes)]
        hashes *= _ODD_MULTIPLIER

    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    kgrams_per_window = window - 8 * n_words + 1
    while span < kgrams_per_window:
        step = min(span, kgrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    return hashes, rolling_min & _POSITION_MASK
