"""Tests that each corpus pipeline stage handles its target cases and leaves other rows unchanged."""

import subprocess
import sys
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import DEFAULTS, identify_languages, mix_domains, pack_sequences
from sendback.llm.language import LanguageModel
from sendback.llm.mixing import MixTargets
from sendback.llm.tables import store
from sendback.sources.versions import get_current_version_path
from tests.llm.helpers import SYLLABLES, generate_text, table, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "en"
) -> tuple:
    return doc_id, text, lang, None, None


def test_each_stage_handles_its_target_cases(spark, tmp_path):
    languages = list(SYLLABLES) * 30
    clean = [
        make_document(n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(languages)
    ]
    long_text = generate_text("long", 20_000)
    passage = clean[0][1][:400]
    rejected = [
        make_document(200, None),
        make_document(201, ""),
        make_document(202, "漢字かな" * 30, None),
    ]
    duplicates = [
        make_document(210, clean[4][1]),
        make_document(211, f"{long_text} on"),
        clean[8],
    ]
    edge_cases = [
        make_document(150, long_text),
        make_document(220, f"{generate_text(1000, 100)}!{passage}!"),
        make_document(221, generate_text(1001, 100, "fr"), None),
        make_document(None, generate_text(1002, 100)),
    ]
    docs = table(spark, clean + rejected + duplicates + edge_cases, DOCUMENTS_SCHEMA)
    docs = with_clashing_columns(docs, "score", "key", "rate")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, str(tmp_path)))
        assert name == "packing" or docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        outputs[name] = docs.collect()

    def get_ids_and_texts(rows) -> list[tuple]:
        return sorted((row[:2] for row in rows), key=str)

    assert get_ids_and_texts(outputs["language_id"]) == get_ids_and_texts(
        clean + duplicates + edge_cases
    )
    assert [row.lang for row in outputs["language_id"] if row.doc_id == 221] == ["fr"]
    assert get_ids_and_texts(outputs["simhash_dedup"]) == get_ids_and_texts(
        clean + edge_cases
    )
    edge_cases[1] = make_document(220, f"{generate_text(1000, 100)}!!")
    assert get_ids_and_texts(outputs["suffix_array_dedup"]) == get_ids_and_texts(
        clean + edge_cases
    )
    assert all(row.n_chars == len(row.text) for row in outputs["suffix_array_dedup"])
    assert set(outputs["mixing"]) < set(outputs["suffix_array_dedup"])
    assert len(set(outputs["mixing"])) == len(outputs["mixing"])
    assert {row.doc_id for row in outputs["packing"]} == {
        row.doc_id for row in outputs["mixing"]
    }


def make_documents_by_language(**counts: int) -> list[tuple]:
    languages = Counter(counts).elements()
    return [
        make_document(n, generate_text(n, 30, lang), lang)
        for n, lang in enumerate(languages)
    ]


def test_low_resource_language_does_not_downsample_others_and_unweighted_is_kept(
    spark, caplog
):
    def count_sampled_by_language(rows) -> Counter:
        mixed = mix_domains(spark, table(spark, rows, DOCUMENTS_SCHEMA), "")
        return Counter(row.lang for row in mixed.collect())

    unweighted = [
        make_document(1000 + n, generate_text(n, 30, "de"), "it") for n in range(130)
    ]
    baseline = count_sampled_by_language(make_documents_by_language(en=620))
    combined = count_sampled_by_language(
        make_documents_by_language(en=620, es=1) + unweighted
    )
    assert baseline["en"] == pytest.approx(0.9 * 620, rel=0.05)
    assert combined == {"en": pytest.approx(baseline["en"], abs=2), "es": 1, "it": 130}
    assert "lack tokens" in caplog.text


def test_packed_tokens_match_target_weights_and_budget(spark):
    rows = make_documents_by_language(en=3000, de=1500, fr=1500)
    weights = {"en": 0.3, "de": 0.5, "fr": 0.2}
    mix = MixTargets(weights, total_tokens=200_000, max_rate=1.0)
    options = replace(DEFAULTS, mix=mix, count_ids=True)
    mixed = mix_domains(spark, table(spark, rows, DOCUMENTS_SCHEMA), "", options)
    token_shares = Counter()
    for piece in pack_sequences(spark, mixed, "").select("doc_id", "length").collect():
        token_shares[rows[piece.doc_id][2]] += piece.length / 200_000
    assert dict(token_shares) == pytest.approx(weights, abs=0.02)


def test_unlabelled_corpus_requires_a_language_model(spark):
    rows = make_documents_by_language(en=5, de=5)
    unlabelled = table(
        spark, [make_document(*row[:2], None) for row in rows], DOCUMENTS_SCHEMA
    )
    with pytest.raises(ValueError, match="give a fitted language model"):
        identify_languages(spark, unlabelled, "")
    options = replace(
        DEFAULTS, language_model=LanguageModel.fit(table(spark, rows, DOCUMENTS_SCHEMA))
    )
    assert sorted(identify_languages(spark, unlabelled, "", options).collect()) == rows
    assert mix_domains(spark, unlabelled, "").count() == len(rows)


def test_modules_import_without_tokenizer_libraries():
    block_imports = (
        "import sys; sys.modules.update(tokenizers=None, sentencepiece=None)"
    )
    command = [
        sys.executable,
        "-c",
        f"{block_imports}; import corpus_pipeline, sendback.llm.queries",
    ]
    subprocess.run(command, cwd=Path(corpus_pipeline.__file__).parent, check=True)


def test_end_to_end_run_produces_densely_packed_sequences(spark, corpus, tmp_path):
    corpus_pipeline.main([corpus, str(tmp_path)])
    pieces = spark.read.parquet(
        f"{get_current_version_path(spark, str(tmp_path))}/pieces"
    )
    lengths = pieces.groupBy("sequence_id").sum("length").collect()
    assert max(length for _, length in lengths) == 2048
    assert sum(length for _, length in lengths) > 0.9 * 2048 * len(lengths)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
