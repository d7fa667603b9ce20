"""Pack tokenized examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments and loss tokens (those that contribute to the
loss). It is filled using the dot-product heuristic (Panigrahy et al., 2011), which picks the piece
whose demand vector has the largest weighted dot product with the remaining capacity. A sequence
with spare loss-token capacity therefore favours a long response, and one near that limit favours
a long prompt.

Each task packs its own partition, one bounded pool at a time, so packing never shuffles tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sendback.llm.columns import text_or_empty
from sendback.llm.tables import coalesce_small_partitions, store
from sendback.llm.tokens import CachingEncoder, Vocabulary

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)

_MAX_POOL_PIECES = 2048


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    By default, an example is split only if it exceeds a limit on its own. If ``padding`` is set,
    a gap of more than ``padding`` tokens that no piece fits into is filled with a prefix of
    another example.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """The ``start:stop`` slice of an example whose first ``n_prompt`` tokens are loss-masked."""

    doc_id: int | None
    ids: np.ndarray
    n_prompt: int
    start: int
    stop: int

    @property
    def length(self) -> int:
        return self.stop - self.start

    @property
    def loss_tokens(self) -> int:
        return max(0, self.stop - max(self.start, self.n_prompt))

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the limits and the rest. Either may be empty."""
        split_at = min(
            self.stop,
            self.start + max_tokens,
            max(self.start, self.n_prompt) + max_loss_tokens,
        )
        return self._replace(stop=split_at), self._replace(start=split_at)


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize and pack the examples, returning one row per packed piece.

    An example consists of the loss-masked ``prompt`` tokens, the ``text`` tokens and the EOS token.
    A piece covers ``length`` of the example's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in ``sequence_id``. Its ``ids`` are little-endian 32-bit integers, of which
    the last ``loss_tokens`` contribute to the loss. Sequence ids are unique but not consecutive.

    A null text is treated as empty and yields only the EOS token. Duplicate rows are packed
    separately, document ids may be null, and ties between pieces are broken by input order. Other
    columns are ignored, and an empty input produces no pieces.
    """
    input_df = examples.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (text_or_empty(prompt) if prompt else F.lit("")).alias("prompt"),
        text_or_empty(text).alias("text"),
    )
    pack = partial(_pack_partition, vocabulary=vocabulary, limits=limits)
    return coalesce_small_partitions(input_df).mapInArrow(
        pack, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group pieces into ``sequence_id, ids, segments``, with per-segment offsets and loss tokens.

    The pieces are materialized first because a retried task may assign different sequence ids, and
    the shuffle must not mix output from two task attempts.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    sorted_segments = F.sort_array(F.collect_list(segment)).alias("segments")
    ids = F.aggregate("segments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    segments = F.transform("segments", lambda x: x.dropFields("ids"))
    sequences_df = store(pieces).groupBy("sequence_id").agg(sorted_segments)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), segments.alias("segments")
    )


def fill_sequences(
    pool: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack pieces using the dot-product heuristic. Each piece must fit the limits on its own."""
    pool = list(pool)
    capacity = np.array(
        [limits.tokens, limits.segments, limits.loss_tokens], np.float64
    )
    demand = (
        np.array([_resource_demand(piece) for piece in pool], np.float64)
        .reshape(-1, 3)
        .T.copy()
    )
    # Normalise each capacity to 1 and weight it by the pool's total demand for that resource.
    weights = demand.sum(axis=1) / capacity**3
    pending = np.ones(len(pool), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] > 0 and remaining[1] > 0:
            fits = pending & (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            can_split = limits.padding is not None and remaining[0] > limits.padding
            eligible = pending if can_split and not fits.any() else fits
            best = ((weights * remaining) @ demand * eligible).argmax()
            head, tail = pool[best].cut(int(remaining[0]), int(remaining[2]))
            if not eligible[best] or head.length == 0:
                break
            sequence.append(head)
            remaining -= _resource_demand(head)
            pool[best], demand[:, best], pending[best] = (
                tail,
                _resource_demand(tail),
                tail.length > 0,
            )
        yield sequence


def _resource_demand(piece: Piece) -> tuple[int, int, int]:
    return piece.length, 1, piece.loss_tokens


def _pack_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, limits: SequenceLimits
) -> Iterator[pa.RecordBatch]:
    pieces = _tokenize_and_split(batches, vocabulary, limits)
    next_id = TaskContext.get().partitionId() << 32
    carryover = []
    while new_pieces := list(islice(pieces, _MAX_POOL_PIECES)):
        # The last sequence of a pool is rarely full, so carry its pieces over to the next pool.
        *sequences, carryover = fill_sequences(carryover + new_pieces, limits)
        yield _to_record_batch(sequences, next_id)
        next_id += len(sequences)
        # Arrow would otherwise retain freed buffers for the life of the worker, beyond this task.
        pa.default_memory_pool().release_unused()
    yield _to_record_batch([carryover], next_id)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, limits: SequenceLimits
) -> Iterator[Piece]:
    """Tokenize the rows and split any example that exceeds the sequence limits."""
    encoder = CachingEncoder(vocabulary)
    eos = np.array([vocabulary.end_id], "<u4")
    for batch in batches:
        prompts = encoder.encode(batch["prompt"])
        texts = encoder.encode(batch["text"])
        for doc_id, prompt, text in zip(batch["doc_id"].to_pylist(), prompts, texts):
            ids = np.concatenate([prompt, text, eos], dtype=eos.dtype)
            tail = Piece(doc_id, ids, len(prompt), 0, len(ids))
            while tail.length:
                head, tail = tail.cut(limits.tokens, limits.loss_tokens)
                yield head


def _to_record_batch(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = [
        {
            "doc_id": piece.doc_id,
            "start": piece.start,
            "length": piece.length,
            "loss_tokens": piece.loss_tokens,
            "doc_tokens": len(piece.ids),
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": piece.ids[piece.start : piece.stop].tobytes(),
        }
        for sequence_id, sequence in enumerate(sequences, first_id)
        for piece, offset in zip(
            sequence, accumulate((p.length for p in sequence), initial=0)
        )
    ]
    return pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)
