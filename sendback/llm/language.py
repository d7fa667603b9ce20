"""Language identification: predict the language whose PPM model compresses the text best."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.llm import ppm
from sendback.llm.batches import byte_view
from sendback.llm.columns import text_or_empty, with_struct_fields
from sendback.llm.sampling import sample_by_label
from sendback.llm.tables import repartition_small_input

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One static PPM context tree per language, with contexts of up to ``order`` bytes."""

    trees: Mapping[str, list[ppm.ContextLevel]]
    order: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        order: int = 3,
        max_bytes_per_language: int = 2_000_000,
        max_labels: int = 2_000,
        text: str = "text",
        lang: str = "lang",
    ) -> "LanguageModel":
        """Fit on n-gram counts from a sample of about ``max_bytes_per_language`` of whole texts.

        Together with ``max_labels``, the maximum number of languages, this bounds the size of the
        trees, which are shipped to every executor. Rows with no language or no text are ignored,
        and duplicate texts are counted once.
        """
        if not 1 <= order <= ppm.MAX_ORDER:
            raise ValueError(f"order must be from 1 to {ppm.MAX_ORDER}")
        ngram_counts = (
            sample_by_label(labelled, lang, text, max_bytes_per_language, max_labels)
            .select("label", _pad_text(F.col("text"), order).alias("data"))
            .mapInArrow(
                partial(_count_ngrams, order=order), "label string, gram long, n long"
            )
            .groupBy("label", "gram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        trees = {
            language: ppm.build_context_tree(
                group["gram"].to_numpy(), group["n"].to_numpy(), order
            )
            for language, group in _group_by_label(ngram_counts)
        }
        return cls(trees, order)

    def identify(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, without a shuffle.

        The full text is scored under each language model. The prediction is the language with the
        shortest code length, with ties broken by name. ``score`` is its posterior under a uniform
        prior. Texts that are null or contain no letters get ``und``, score 0 and a null
        ``bits_per_byte``, as do all texts if the model has no languages. Existing columns with
        these names are replaced.
        """
        content = text_or_empty(text)
        scorable_text = F.when(content.rlike(r"\p{L}"), content).otherwise("")
        predict_udf = F.arrow_udf(
            self._judge, "lang_pred string, score double, bits_per_byte double"
        )
        # Nondeterministic to block filter pushdown, which would run the UDF twice on every text.
        prediction = predict_udf.asNondeterministic()(
            _pad_text(scorable_text, self.order)
        )
        return with_struct_fields(repartition_small_input(docs_df), prediction)

    def keep_recognised(
        self,
        docs_df: DataFrame,
        min_score: float = 0.6,
        max_bits_per_byte: float = 8.0,
        text: str = "text",
    ) -> DataFrame:
        """Run ``identify`` and drop undetermined, low-confidence and out-of-distribution texts.

        A text is out of distribution if even the best model needs more than ``max_bits_per_byte``.
        """
        return self.identify(docs_df, text).filter(
            (F.col("score") >= min_score)
            & (F.col("bits_per_byte") <= max_bits_per_byte)
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        n_bytes = np.diff(offsets) - self.order
        is_undetermined = (n_bytes == 0) | (not self.trees)
        bits = (
            self._text_bits(data, offsets) if self.trees else np.zeros((1, len(texts)))
        )
        min_bits = bits.min(axis=0)
        best_idx = np.where(is_undetermined, len(self.trees), bits.argmin(axis=0))
        fields = {
            "lang_pred": pa.array([*self.trees, UNDETERMINED]).take(best_idx),
            "score": pa.array(
                np.where(is_undetermined, 0, 1 / np.exp2(min_bits - bits).sum(axis=0))
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(n_bytes, 1), mask=is_undetermined
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _text_bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return code lengths in bits as a matrix of shape ``(n_languages, n_texts)``."""
        bits = np.zeros((len(self.trees), len(offsets) - 1))
        for start, ngrams in ppm.iter_ngram_chunks(data, self.order):
            # N-grams repeat heavily, so dictionary-encode them and look up each distinct one once.
            encoded = pa.array(ngrams).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            indices = np.asarray(encoded.indices, np.intp)
            first, last = (
                np.searchsorted(offsets, [start, start + len(ngrams) - 1], "right") - 1
            )
            chunk_offsets = np.maximum(offsets[first : last + 1] - start, 0)
            for language_bits, tree in zip(bits, self.trees.values()):
                byte_bits = ppm.code_lengths(tree, distinct_ngrams).take(indices)
                language_bits[first : last + 1] += np.add.reduceat(
                    byte_bits, chunk_offsets
                )
        return bits


def _pad_text(text: Column, order: int) -> Column:
    return F.concat(F.lit(bytes([ppm.PAD] * order)), text.cast("binary"))


def _group_by_label(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for label in sorted(table["label"].unique().to_pylist()):
        yield label, table.filter(pc.equal(table["label"], label))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, group in _group_by_label(batch):
            for _, ngrams in ppm.iter_ngram_chunks(byte_view(group["data"])[0], order):
                distinct_ngrams, counts = pc.value_counts(
                    ngrams[~ppm.is_padding(ngrams)]
                ).flatten()
                labels = pa.repeat(label, len(distinct_ngrams))
                yield pa.record_batch(
                    {"label": labels, "gram": distinct_ngrams, "n": counts}
                )
