"""Encode texts as token ids on executors, using a Hugging Face ``tokenizers`` file."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sendback.llm.batches import slice_rows_by_size
from sendback.llm.columns import text_or_empty
from sendback.llm.word_memory import WordCache

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_ID_LIST_TYPE = pa.list_(pa.uint32())
_BYTES_PER_CALL = 64 << 10


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialised with each task, and its end-of-sequence (EOS) token id.

    Set ``wordwise`` if the tokenizer discards whitespace and encodes each word independently. Each
    task then encodes every distinct word once, which is several times faster and gives the same ids.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, wordwise: bool = False, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        if wordwise and not _ignores_whitespace(_tokenizer(definition)):
            raise ValueError(
                f"{name} encodes white space, so it cannot be applied word by word"
            )
        return cls(definition, end_id, wordwise)

    def id_count(self, text: str = "text") -> Column:
        """Count each text's tokens as packed, including EOS. Null texts are treated as empty."""

        @F.arrow_udf("long")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = CachingEncoder(self)
            for texts in batches:
                yield pa.array(
                    [len(ids) + 1 for ids in encoder.encode(texts)], pa.int64()
                )

        return count(text_or_empty(text))


class CachingEncoder:
    """A per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _tokenizer(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache(self._tokenize) if vocabulary.wordwise else None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without truncating or adding special tokens."""
        if not pc.max(pc.binary_length(texts)).as_py():
            return [np.empty(0, np.uint32)] * len(texts)
        if self._memory:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            id_lists = self._memory.recall(words.flatten())
            offsets = id_lists.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            id_lists = self._tokenize(texts)
            offsets = id_lists.offsets.to_numpy()
        return np.split(id_lists.flatten().to_numpy(), offsets[1:-1])

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        id_lists = [pa.array([], _ID_LIST_TYPE)]
        for rows in slice_rows_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_lists)


def _tokenizer(definition: str) -> "Tokenizer":
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _ignores_whitespace(tokenizer: "Tokenizer") -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    sample = " It's  one,\n\ntwo\t3 "
    return encode(sample) == [
        token_id for word in sample.split() for token_id in encode(word)
    ]
