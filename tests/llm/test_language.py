"""Test PPM code lengths against a byte-by-byte reference, and accuracy on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendback.llm import ppm
from sendback.llm.language import LanguageModel
from sendback.llm.queries import predicted_languages
from sendback.llm.sampling import sample_by_label
from sendback.llm.tables import read_corpus
from tests.llm.helpers import (
    get_physical_plan,
    generate_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(n, 80, language), language)
    for language in ("de", "en")
    for n in range(5)
]


def reference_surprisal(training_texts: list[str], text: str, order: int = 3) -> float:
    def iter_ngrams(source: str):
        padded = b"\xff" * order + source.encode()
        return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))

    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for context, byte in iter_ngrams(training_text):
            for start in range(order + 1):
                context_counts[context[start:]][byte] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return -sum(math.log2(compute_probability(*ngram)) for ngram in iter_ngrams(text))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    ignored_rows = [
        (None, "fr"),
        ("", "fr"),
        (generate_text(0, 80, "es"), None),
        TRAINING_ROWS[0],
    ]
    return LanguageModel.fit(
        table(spark, TRAINING_ROWS + ignored_rows, LABELLED_SCHEMA)
    )


def test_code_lengths_match_reference(spark, model):
    texts = [
        generate_text(9, 40, "de"),
        generate_text(9, 40),
        "z",
        "thü 漢字 ingsch",
        generate_text(9, 40, "fr"),
    ]
    for row in model.identify(table(spark, enumerate(texts))).collect():
        bits_by_lang = {
            language: reference_surprisal(
                [text for text, label in TRAINING_ROWS if label == language], row.text
            )
            for language in ("de", "en")
        }
        min_bits = min(bits_by_lang.values())
        assert bits_by_lang[row.lang_pred] == min_bits
        assert row.bits_per_byte * len(row.text.encode()) == pytest.approx(min_bits)
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - bits) for bits in bits_by_lang.values())
        )


@pytest.mark.parametrize("context", [b"\xff\xff\xff", b"ing", b"zth", b"zzz"])
def test_byte_probabilities_sum_to_one_allowing_for_pad_byte(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(255)
    probabilities = np.exp2(-ppm.code_lengths(model.trees["en"], ngrams))
    assert probabilities.sum() + probabilities[254] == pytest.approx(1)


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text("long", 2000, "de") * 200
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ?"),
        (4, long_text),
        (5, "th"),
        (5, "th"),
        (None, "sch"),
    ]
    actual = model.identify(
        with_clashing_columns(table(spark, rows), "score", "record")
    ).collect()
    assert Counter((row.doc_id, row.lang_pred) for row in actual) == Counter(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (4, "de"),
            (5, "en"),
            (5, "en"),
            (None, "de"),
        ]
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in actual)
    assert {row.record for row in actual} == {"mine"}


def test_filters_out_unrecognised_languages(spark, model):
    rows = enumerate(
        [
            generate_text(7, 50),
            "漢字かな交じり文" * 10,
            None,
            "1234",
            generate_text(7, 50, "de"),
        ]
    )
    recognised_df = model.keep_recognised(table(spark, rows))
    assert get_physical_plan(recognised_df).count("ArrowEvalPython") == 1
    assert sorted(row.doc_id for row in recognised_df.collect()) == [0, 4]


def test_breaks_ties_by_language_name(spark):
    tied_model = LanguageModel.fit(
        table(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    row = tied_model.identify(table(spark, [(1, "some")])).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
    assert empty_model.identify(table(spark, [(1, "text")])).first().lang_pred == "und"
    assert model.identify(table(spark, [])).collect() == []


def test_sample_is_bounded_and_includes_every_label(spark):
    rows = [(generate_text(n, 20), "en") for n in range(500)] + [
        (generate_text(0, 5000, "de"), "de")
    ] * 3
    sample_df = sample_by_label(
        table(spark, rows, LABELLED_SCHEMA), "lang", "text", 2000
    )
    sizes = dict(
        sample_df.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    assert 2000 <= sizes["en"] < 2200 and sizes["de"] == len(rows[-1][0].encode())


def test_duplicate_texts_do_not_change_sample(spark):
    rows = [(generate_text(n, 20), "en") for n in range(1000)]
    baseline, with_duplicates = (
        set(
            sample_by_label(
                table(spark, input_rows, LABELLED_SCHEMA), "lang", "text", 20_000
            ).collect()
        )
        for input_rows in (rows, rows + rows[:1] * 20_000)
    )
    assert baseline == with_duplicates and len(baseline) > 100


def test_fit_raises_when_max_labels_is_exceeded(spark):
    with pytest.raises(ValueError, match="raise max_labels"):
        LanguageModel.fit(table(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_labels=1)


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    true_labels = dict(
        read_corpus(spark, corpus, "documents").select("doc_id", "lang").collect()
    )
    rows = predicted_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.95
