"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of a single task's block of bytes.

A suffix is *S-type* if it is smaller than its successor, the suffix starting one byte later, and
*L-type* otherwise. Suffixes with the same first byte form a *bucket*, in which L-types sort first.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sendback.llm.batches import concatenated_ranges


def sort_suffixes(data: np.ndarray, selected: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions marked in ``selected``, sorted by their first ``depth`` bytes.

    Only S-type suffixes are sorted directly. The order of L-type suffixes is induced from them.
    """
    # The padding starts with an S-type suffix, so that every run of L-type suffixes terminates.
    padding = np.zeros(depth + 2, np.uint8)
    padding[1] = 0xFF
    text = np.concatenate([data, padding])
    selected = np.concatenate([selected, np.zeros(len(padding), bool)])
    is_s_type = _is_s_type(text)
    required = _with_successors(selected, is_s_type)

    s_positions = np.flatnonzero(required & is_s_type)
    prefixes = sliding_window_view(text, depth)[s_positions].view(f"S{depth}").ravel()
    order = _induce_sort(
        text, s_positions[np.argsort(prefixes, kind="stable")], required & ~is_s_type
    )
    return order[selected[order]]


def compute_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, capped at ``depth``."""
    prefixes = sliding_window_view(data, depth)[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return mismatches.argmax(axis=1)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal bytes takes the type of its last suffix."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.zeros(len(text), bool)
    run_is_s_type = text[run_ends] < text[run_ends + 1]
    is_s_type[: run_ends[-1] + 1] = np.repeat(
        run_is_s_type, np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _with_successors(selected: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask from each selected suffix to the next S-type one, which induces its order."""
    positions = np.arange(1, len(selected) + 1, dtype=np.int32)
    last_selected = np.maximum.accumulate(positions * selected)
    last_s_type = np.maximum.accumulate(positions * is_s_type)
    return last_selected > np.concatenate([[0], last_s_type[:-1]])


def _induce_sort(
    text: np.ndarray, sorted_s_positions: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, inserting each L-type predecessor at its bucket's head."""
    l_counts = np.bincount(text[is_l_type], minlength=256)
    s_counts = np.bincount(text[sorted_s_positions], minlength=256)
    bucket_ends = np.cumsum(l_counts + s_counts)
    bucket_heads = bucket_ends - s_counts - l_counts
    order = np.empty(bucket_ends[-1], np.int64)
    order[concatenated_ranges(bucket_ends - s_counts, s_counts)] = sorted_s_positions

    cursor = 0
    for bucket in range(256):
        while cursor < bucket_ends[bucket]:
            # L-type suffixes can induce more in the same bucket, so scan the S-type ones last.
            stop = (
                bucket_heads[bucket]
                if cursor < bucket_heads[bucket]
                else bucket_ends[bucket]
            )
            predecessors = order[cursor:stop] - 1
            predecessors = predecessors[is_l_type[predecessors]]
            counts = np.bincount(text[predecessors], minlength=256)
            by_bucket = np.argsort(text[predecessors], kind="stable")
            order[concatenated_ranges(bucket_heads, counts)] = predecessors[by_bucket]
            bucket_heads += counts
            cursor = stop
    return order
