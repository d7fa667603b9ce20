"""SentencePiece encoding that tracks each piece's offsets in the original text, and decoding.

Texts are normalised here, recording the source offset of every normalised byte. The
``sentencepiece`` library then only tokenizes the normalised text, and the token boundaries are
mapped back through that alignment. Byte-span labels, such as PII or answer spans, can therefore be
transferred to tokens even where normalisation has changed, merged or dropped characters.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.llm.batches import byte_view, slice_rows_by_size
from sendback.llm.columns import bind_once, text_or_empty, with_struct_fields
from sendback.llm.normaliser import SPACE_MARK, AlignedBytes, CharacterMap, Normaliser
from sendback.llm.tables import repartition_small_input
from sendback.llm.word_memory import WordCache

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

# Protobuf field numbers and enum values used to parse a model file.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE, _SPACE_LAST = 3, 2, 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

# Later protobuf fields override earlier ones, so appending this suffix clears a model's character
# map and normalisation flags.
_NO_NORMALISATION_PROTO = bytes.fromhex("1a08 1200 1800 2000 2800")

# An alignment takes eight bytes per byte of text, so limit how much is encoded at a time.
_BYTES_PER_CALL = 512 << 10
_WORD_MEMORY_BYTES = 6 << 20

_INT_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class PieceModel:
    """The contents of a SentencePiece ``.model`` file, serialised with each task."""

    definition: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "PieceModel":
        """Read a model file from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def normaliser(self) -> Normaliser:
        """Build a ``Normaliser`` from the model's normalisation settings."""
        trainer_spec = self._settings(_TRAINER)
        normaliser_spec = self._settings(_NORMALISER)
        fields = _iter_protobuf_fields(self.definition)
        pieces = (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        return Normaliser(
            CharacterMap.parse(normaliser_spec.get(_CHARACTER_MAP, b"")),
            tuple(
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ),
            add_space=bool(normaliser_spec.get(_ADD_SPACE, True)),
            space_last=bool(trainer_spec.get(_SPACE_LAST, False)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
            mark_spaces=bool(normaliser_spec.get(_MARK_SPACES, True)),
        )

    def cuts_words_alone(self) -> bool:
        """Return whether a word and its leading space markers get the same ids in any context.

        BPE merges cannot cross a word boundary if no piece does, and a run of unknown characters
        ends at an in-vocabulary marker. Unused pieces and unigram ties depend on the whole text.
        """
        processor = _load_processor(self.definition)
        marker = SPACE_MARK.decode()
        ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(ids)
        return (
            self._settings(_TRAINER).get(_MODEL_TYPE) == _BPE
            and marker in pieces
            and not any(marker in piece.lstrip(marker) for piece in pieces)
            and not any(processor.is_unused(ids))
        )

    def _settings(self, section: int) -> dict[int, int | bytes]:
        parts = (
            value
            for field_number, value in _iter_protobuf_fields(self.definition)
            if field_number == section
        )
        return dict(_iter_protobuf_fields(b"".join(parts)))


class PieceEncoder:
    """A per-task SentencePiece encoder.

    With ``wordwise``, token ids are cached per distinct word. This is only valid for a model whose
    ``cuts_words_alone`` returns true.
    """

    def __init__(
        self, model: PieceModel, normaliser: Normaliser, wordwise: bool = False
    ) -> None:
        self._normaliser = normaliser
        self._cutter = processor = _load_processor(
            model.definition + _NO_NORMALISATION_PROTO
        )
        ids = list(range(processor.vocab_size()))
        piece_lengths = [len(piece.encode()) for piece in processor.id_to_piece(ids)]
        self._piece_bytes = np.where(processor.is_byte(ids), 1, piece_lengths)
        self._memory = WordCache(self._cut, _WORD_MEMORY_BYTES) if wordwise else None

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a UTF-8 text and the source offsets of the token boundaries."""
        return next(self.encode_all([text]))

    def encode_all(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode texts in batches, which is much faster than calling ``encode`` on each."""
        for row_slice in slice_rows_by_size(
            np.fromiter(map(len, texts), np.int64), _BYTES_PER_CALL
        ):
            aligned_texts = [
                self._normaliser.normalise(text) for text in texts[row_slice]
            ]
            normalised = pa.array(
                [aligned.data.tobytes() for aligned in aligned_texts], pa.string()
            )
            if self._memory:
                words, word_offsets = _split_marked_words(normalised)
                id_lists = self._memory.recall(words)
                offsets = id_lists.offsets.to_numpy()[word_offsets]
            else:
                id_lists = self._cut(normalised)
                offsets = id_lists.offsets.to_numpy()
            for aligned, ids in zip(
                aligned_texts, np.split(id_lists.flatten().to_numpy(), offsets[1:-1])
            ):
                yield ids, self._source_bounds(aligned, ids)

    def _cut(self, normalised: pa.Array) -> pa.Array:
        return pa.array(
            self._cutter.encode(normalised.to_pylist(), num_threads=1), _INT_LIST_TYPE
        )

    def _source_bounds(self, aligned: AlignedBytes, ids: np.ndarray) -> np.ndarray:
        piece_lengths = self._piece_bytes[ids]
        if self._cutter.unk_id() in ids:
            # An unknown piece has no fixed length, so measure the text it replaces.
            pieces = self._cutter.encode_as_pieces(aligned.data.tobytes().decode())
            piece_lengths = [len(piece.encode()) for piece in pieces]
        return aligned.origins[np.append(0, np.cumsum(piece_lengths))].astype(np.int32)


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add the token ``ids`` of each full text, without BOS or EOS ids, and their ``bounds``.

    Piece ``i`` covers the UTF-8 bytes from ``bounds[i]`` up to ``bounds[i + 1]`` of the original
    text. If one character produces several pieces, the last covers it and the rest get empty spans.

    A null or empty text has no ids and the single bound 0. Malformed UTF-8 is repaired first. Every
    row is encoded, including duplicates, and empty input gives empty output. Existing ``ids`` and
    ``bounds`` columns are replaced, and other columns pass through. No shuffle is required.
    """
    normaliser = model.normaliser()
    wordwise = model.cuts_words_alone()

    @F.arrow_udf("ids array<int>, bounds array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model, normaliser, wordwise)
        for texts in batches:
            encoded = list(encoder.encode_all(texts.to_pylist()))
            arrays = (
                pa.array([row[i] for row in encoded], _INT_LIST_TYPE) for i in (0, 1)
            )
            yield pa.StructArray.from_arrays(list(arrays), ["ids", "bounds"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the result.
    return with_struct_fields(
        repartition_small_input(docs),
        encode.asNondeterministic()(_to_utf8_bytes(text_col)),
    )


def decode_pieces(
    encoded: DataFrame, model: PieceModel, ids_col: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode each row's token ids into the ``output`` column, using SentencePiece's ``decode``.

    A null array decodes to the empty string. Null ids are skipped, and an out-of-vocabulary id
    fails the job. All rows and other columns pass through.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _load_processor(model.definition)
        for id_lists in batches:
            rows = (row.values.drop_null().to_numpy() for row in id_lists)
            yield pa.array([processor.decode(row) for row in rows], pa.string())

    return encoded.withColumn(
        output, decode(F.coalesce(F.col(ids_col).cast("array<int>"), F.array()))
    )


def piece_surfaces(text_col: str = "text", bounds_col: str = "bounds") -> Column:
    """Return the original substring covered by each piece in the output of ``encode_pieces``."""
    bounds = F.col(bounds_col)
    starts, ends = (
        F.slice(bounds, start_index, F.size(bounds) - 1) for start_index in (1, 2)
    )

    def extract_surfaces(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return bind_once(_to_utf8_bytes(text_col), extract_surfaces)


def _to_utf8_bytes(text_col: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_col)).cast("binary")


def _split_marked_words(normalised: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of space markers; return the words and per-text word offsets."""
    data, text_bounds = byte_view(normalised)
    markers = np.flatnonzero(data == SPACE_MARK[0])
    markers = markers[
        (data[markers + 1] == SPACE_MARK[1]) & (data[markers + 2] == SPACE_MARK[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + len(SPACE_MARK)] = False
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(bounds, text_bounds)


def _load_processor(model_proto: bytes) -> "SentencePieceProcessor":
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model_proto)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, start = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[start : start + size]
            offset = start + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, offset
