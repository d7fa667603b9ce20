"""Byte-level prediction by partial matching (PPM): static model, escape method C with exclusion.

An *n-gram* is a byte and its preceding bytes (its *context*), packed into one integer with the
most recent byte in the lowest bits. The context tree is stored level by level as sorted arrays, so
lookups are vectorised over a whole batch of n-grams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding prepended to every text and used only as context. This byte never occurs in UTF-8.
PAD = 0xFF
MAX_ORDER = 6

_ALPHABET_SIZE = 256
_CHUNK_BYTES = 1 << 20


class ContextLevel(NamedTuple):
    """All contexts of one length, with code lengths in bits for observed bytes and for escapes."""

    length: int
    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def iter_ngram_chunks(data: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start, ngrams)`` chunks of the n-grams ending at each position from ``order`` on."""
    for start in range(order, len(data), _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, len(data))
        ngrams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : stop - lag]
        yield start, ngrams


def is_padding(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams that end in a pad byte and so are not part of any text."""
    return ngrams & 0xFF == PAD


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build the levels of a context tree, longest first, from highest-order n-gram counts.

    A context seen ``n`` times and followed by ``q`` distinct bytes gives a byte seen ``c`` times
    the probability ``c / (n + q)``, and escapes to the next shorter context with ``q / (n + q)``.
    The shorter context excludes the bytes already ruled out. That set depends only on the escaping
    context, so the renormalisation is included in its escape probability.
    """
    levels = []
    lower_order_ngrams = np.zeros(1, np.int64)
    lower_order_probs = np.array([1 / _ALPHABET_SIZE])
    for length in range(order + 1):
        level_ngrams, inverse = np.unique(
            _last_bytes(ngrams, length + 1), return_inverse=True
        )
        level_counts = np.bincount(inverse, counts)
        contexts, context_indices = np.unique(level_ngrams >> 8, return_inverse=True)
        n_distinct = np.bincount(context_indices)
        denominators = np.bincount(context_indices, level_counts) + n_distinct
        probs = level_counts / denominators[context_indices]

        lower_order_indices = np.searchsorted(
            lower_order_ngrams, _last_bytes(level_ngrams, length)
        )
        excluded_mass = np.bincount(
            context_indices, lower_order_probs[lower_order_indices]
        )
        escape_probs = n_distinct / denominators / (1 - excluded_mass)
        levels.append(
            ContextLevel(
                length, level_ngrams, -np.log2(probs), contexts, -np.log2(escape_probs)
            )
        )
        lower_order_ngrams = level_ngrams
        lower_order_probs = probs
    return levels[::-1]


def code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the exact code length in bits of each n-gram's last byte, given its context."""
    bits = np.zeros(len(ngrams))
    pending = np.flatnonzero(~is_padding(ngrams))
    for level in tree:
        suffixes = _last_bytes(ngrams[pending], level.length + 1)
        indices, found = _lookup_keys(level.grams, suffixes)
        bits[pending[found]] += level.gram_bits[indices[found]]
        pending = pending[~found]
        indices, escaped = _lookup_keys(level.contexts, suffixes[~found] >> 8)
        bits[pending[escaped]] += level.escape_bits[indices[escaped]]
    bits[pending] += np.log2(_ALPHABET_SIZE)
    return bits


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (1 << 8 * n_bytes) - 1


def _lookup_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys
