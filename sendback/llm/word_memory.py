"""A per-task cache of token ids that avoids re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CACHED_WORDS = 2_000_000


class WordCache:
    """Caches the results of a function that maps an array of words to their token id lists.

    Words are cached in first-seen order, which favours frequent ones. Once the cache is full,
    uncached words are tokenized once per call. The cache is also bounded by ``max_bytes``, because
    text without whitespace can produce arbitrarily long words.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.Array], max_bytes: int = 96 << 20
    ) -> None:
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = tokenize(self._words)

    def recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing only the cache misses."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        distinct_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[distinct_indices[distinct_indices >= 0]] = np.flatnonzero(
            distinct_indices >= 0
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())

        new_words = distinct_words.filter(is_miss)
        word_ids = pa.concat_arrays([self._word_ids, self._tokenize(new_words)])
        n_bytes = self._words.nbytes + new_words.nbytes + word_ids.nbytes
        if len(self._words) < _MAX_CACHED_WORDS and n_bytes <= self._max_bytes:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices).take(encoded.indices)
