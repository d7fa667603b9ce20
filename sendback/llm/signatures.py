"""Bit-sliced Bloom filter signatures for a block of documents, and top-k search within a block.

Each document has a Bloom filter of its terms. The filters are stored transposed: a *slice* holds
one bit per document, so the AND of a term's slices marks every document that may contain the term
(Goodwin et al., "BitFunnel", 2017). A term is inserted once for each frequency *tier* it reaches,
so the slices also give an upper bound on its term frequency. False positives only raise these
bounds and scores increase with frequency, so the weighted sum of the slices bounds every score.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sendback.llm.batches import byte_view

# Minimum term frequency of each tier.
FREQUENCY_TIERS = np.array([1, 2, 3, 5, 9])

_NUM_HASHES = 4
_TERMS_PER_SUM = 512
_INITIAL_RESCORE_COUNT = 32

# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to a space.
_TERM_BYTE_TABLE = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    ).lower(),
    np.uint8,
)

BLOCK_SCHEMA = pa.schema(
    [
        ("n_docs", pa.int64()),
        ("n_terms", pa.int64()),
        ("terms", pa.list_(pa.string())),
        ("n_holders", pa.list_(pa.int32())),
        *(
            (name, pa.binary())
            for name in ("documents", "slices", "entries", "frequencies")
        ),
    ]
)

_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("length", "<i8"), ("top_frequency", "<i8")]
)


class Bm25(NamedTuple):
    """Fixed-point BM25, for reproducible rankings. ``k1`` is in tenths and ``b`` in percent."""

    k1: int = 12
    b: int = 25

    def dampings(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the half-saturation term frequency for each document length, in thousandths."""
        length_norms = self.b * n_docs * lengths.astype(object) // n_terms
        return self.k1 * (100 - self.b + length_norms.astype(np.int64))


def tf_saturation(frequencies: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    """Return the BM25 saturation factor ``tf / (tf + damping)``, in millionths."""
    return 1_000_000_000 * frequencies // (1000 * frequencies + dampings)


class Ranking(NamedTuple):
    """The current top documents in descending score order, with their score upper bounds."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)
    bounds: np.ndarray = np.empty(0, np.int64)

    def floor(self, k: int) -> int:
        """Return the minimum score that can enter the top ``k``. Ties go to the smaller id."""
        return self.scores[-1] if len(self.scores) == k else 1

    def merged(self, other: "Ranking", k: int) -> "Ranking":
        """Merge two rankings and return the top ``k`` documents with a positive score."""
        doc_ids, scores, bounds = map(np.concatenate, zip(self, other))
        top_indices = np.lexsort((doc_ids, -scores))[: min(k, np.count_nonzero(scores))]
        return Ranking(doc_ids[top_indices], scores[top_indices], bounds[top_indices])


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts into a flat array of terms and the row index of each term."""
    data, offsets = byte_view(texts)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTE_TABLE[data])]
    term_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    terms = term_lists.flatten()
    is_term = pc.binary_length(terms).to_numpy() > 0
    return terms.filter(is_term), pc.list_parent_indices(term_lists).to_numpy()[is_term]


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Hash terms deterministically across processes. Collisions only add false positives."""
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, encoded), np.uint64, len(terms))


def build_block(
    doc_ids: np.ndarray, texts: pa.Array, bits_per_term: int
) -> pa.RecordBatch:
    """Index the documents that have at least one term into a single ``BLOCK_SCHEMA`` row.

    Besides the slices, the row holds the data needed for exact scoring: ``entries``, the sorted and
    delta-encoded (document, term) pairs over the block's ``terms``, and their ``frequencies``.
    """
    terms, rows = split_terms(texts)
    lengths = np.bincount(rows, minlength=len(doc_ids))
    doc_ids = doc_ids[lengths > 0]
    rows = np.cumsum(lengths > 0)[rows] - 1
    encoded = terms.dictionary_encode()
    vocabulary = encoded.dictionary
    stride = max(1, len(encoded.dictionary))
    entries, frequencies = np.unique(
        rows * stride + encoded.indices.to_numpy(), return_counts=True
    )
    doc_indices, term_ids = np.divmod(entries, stride)

    documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["length"] = doc_ids, lengths[lengths > 0]
    np.maximum.at(documents["top_frequency"], doc_indices, frequencies)

    avg_distinct_terms = len(entries) // max(1, len(doc_ids))
    bits = np.zeros((bits_per_term * avg_distinct_terms, len(doc_ids)), bool)
    hashes = hash_terms(vocabulary)
    for tier, min_frequency in enumerate(FREQUENCY_TIERS):
        in_tier = frequencies >= min_frequency
        bits[
            _get_slice_indices(hashes[term_ids[in_tier]], tier, len(bits)),
            doc_indices[in_tier],
        ] = True
    block = {
        "n_docs": [len(doc_ids)],
        "n_terms": [len(terms)],
        "terms": pa.ListArray.from_arrays(
            [0, len(vocabulary)], vocabulary.cast(pa.string())
        ),
        "n_holders": [
            np.bincount(term_ids, minlength=len(vocabulary)).astype(np.int32)
        ],
        "documents": [documents.tobytes()],
        "slices": [np.packbits(bits, axis=1).tobytes()],
        "entries": [np.diff(entries, prepend=0).astype("<u4").tobytes()],
        "frequencies": [frequencies.astype("<u4").tobytes()],
    }
    return pa.record_batch(block, BLOCK_SCHEMA)


class BlockSearcher:
    """Searches one stored block, given the distinct ``terms`` of a set of queries.

    Each query is passed as ``term_indices`` into ``terms`` and the corresponding ``weights``.
    """

    def __init__(
        self,
        block: pa.RecordBatch,
        terms: pa.Array,
        hashes: np.ndarray,
        scoring: Bm25,
        corpus_size: tuple[int, int],
    ) -> None:
        def read_array(name: str, dtype: np.dtype | str) -> np.ndarray:
            return np.frombuffer(block[name][0].as_buffer(), dtype)

        documents = read_array("documents", _DOCUMENT_DTYPE)
        self._doc_ids = documents["doc_id"]
        self._dampings = scoring.dampings(documents["length"], *corpus_size)

        slices = read_array("slices", "u1").reshape(-1, (len(documents) + 7) // 8)
        slices_by_tier = (
            slices[_get_slice_indices(hashes, tier, len(slices))]
            for tier in range(len(FREQUENCY_TIERS))
        )
        matches = np.stack(
            [np.bitwise_and.reduce(tier_slices) for tier_slices in slices_by_tier],
            axis=1,
        )
        self._may_reach = np.bitwise_and.accumulate(matches, axis=1)
        max_tf = documents["top_frequency"]
        tier_max_tf = np.vstack(
            [np.minimum.outer(FREQUENCY_TIERS[1:] - 1, max_tf), max_tf]
        )
        self._tier_gains = np.diff(
            tf_saturation(tier_max_tf, self._dampings), axis=0, prepend=0
        )

        vocabulary = block["terms"][0].values
        term_indices = pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()
        self._width = len(vocabulary)
        self._codes = np.full(len(terms), -1)
        self._codes[term_indices[term_indices >= 0]] = np.flatnonzero(term_indices >= 0)
        self._entries = np.cumsum(read_array("entries", "<u4"), dtype=np.int64)
        self._frequencies = read_array("frequencies", "<u4").astype(np.int64)

    def upper_bounds(self, term_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score, using only the signatures."""
        weight_sums = np.zeros(self._tier_gains.shape, np.int64)
        for start in range(0, len(term_indices), _TERMS_PER_SUM):
            chunk = slice(start, start + _TERMS_PER_SUM)
            bits = np.unpackbits(
                self._may_reach[term_indices[chunk]], axis=2, count=weight_sums.shape[1]
            )
            weight_sums += np.einsum("t,tld->ld", weights[chunk], bits)
        return (weight_sums * self._tier_gains).sum(axis=0)

    def scores(
        self, term_indices: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the exact scores of the documents at the given ``rows`` of the block."""
        in_block = self._codes[term_indices] >= 0
        lookup_keys = np.add.outer(
            rows * self._width, self._codes[term_indices[in_block]]
        )
        positions = np.searchsorted(self._entries, lookup_keys).clip(
            max=len(self._entries) - 1
        )
        frequencies = np.where(
            self._entries[positions] == lookup_keys, self._frequencies[positions], 0
        )
        return (
            tf_saturation(frequencies, self._dampings[rows, None]) @ weights[in_block]
        )

    def improve(
        self, top_k: Ranking, term_indices: np.ndarray, weights: np.ndarray, k: int
    ) -> Ranking:
        """Merge this block's documents into ``top_k``.

        Candidates are rescored in descending order of upper bound, until no remaining bound reaches
        the ``k``-th best score.
        """
        bounds = self.upper_bounds(term_indices, weights)
        candidates = np.flatnonzero(bounds >= top_k.floor(k))
        candidates = candidates[np.argsort(-bounds[candidates])]
        batch_size = _INITIAL_RESCORE_COUNT
        while len(candidates):
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            scores = self.scores(term_indices, weights, rows)
            top_k = top_k.merged(Ranking(self._doc_ids[rows], scores, bounds[rows]), k)
            candidates = candidates[bounds[candidates] >= top_k.floor(k)]
            batch_size *= 2 if len(term_indices) <= _TERMS_PER_SUM else 1
        return top_k


def _get_slice_indices(hashes: np.ndarray, tier: int, n_slices: int) -> np.ndarray:
    """Return the slice indices of the hashed terms in a tier, one row per hash function."""
    seeds = (
        np.arange(tier * _NUM_HASHES, (tier + 1) * _NUM_HASHES, dtype=np.uint64) << 32
    )
    mixed = (hashes | seeds[:, None]) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 32) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> 32) * np.uint64(n_slices) >> 32).astype(np.intp)
