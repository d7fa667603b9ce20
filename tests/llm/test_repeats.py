"""Tests for suffix sorting and repeated-span detection against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendback.llm.queries import repeated_passages
from sendback.llm.repeats import find_repeats, remove_repeats
from sendback.llm.suffix_array import compute_lcp_array, sort_suffixes
from sendback.llm.tables import read_corpus
from tests.llm.helpers import generate_text, table, with_clashing_columns


def reference_spans(rows, window: int) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                covered[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", covered)]
    return spans


def collect_repeated_spans(docs, **options) -> dict[int, list[tuple[int, int]]]:
    rows = find_repeats(docs, **options).select("doc_id", "repeats").collect()
    return {doc_id: [tuple(span) for span in spans] for doc_id, spans in rows}


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()),
        min_size=9,
        max_size=80,
    ),
    st.integers(1, 8),
)
def test_two_stage_suffix_sort_and_lcp_array_match_brute_force(flagged_bytes, depth):
    data = bytes(value for value, _ in flagged_bytes)
    mask = np.array(
        [flag and i + depth <= len(data) for i, (_, flag) in enumerate(flagged_bytes)]
    )
    order = sort_suffixes(np.frombuffer(data, np.uint8), mask, depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(np.flatnonzero(mask)) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        list(compute_lcp_array(np.frombuffer(data, np.uint8), order, depth))
        == expected_lcp
    )


def test_query_matches_brute_force(spark, corpus):
    rows = read_corpus(spark, corpus, "documents").select("doc_id", "text").collect()
    spans, expected = reference_spans(rows, 100), []
    for doc_id, text in rows:
        deduped = bytearray(data := text.encode())
        for start, end in reversed(spans[doc_id]):
            del deduped[start:end]
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduped), len(spans[doc_id]), digest)
        )
    assert sorted(map(tuple, repeated_passages(spark, corpus).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "window, block_bytes", [(100, 512 << 10), (100, 4000), (13, 4000)]
)
def test_edge_case_texts_match_brute_force_across_block_sizes(
    spark, window, block_bytes
):
    rng = random.Random(window)
    passage = generate_text("passage", 60)
    phrase = generate_text("phrase", 30)[:70]
    long_text = generate_text("long", 30_000)
    texts = [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 3000,
        "abc" * 900,
        "\0" * 250,
        "é" * 130,
    ]
    texts += [
        passage[:99],
        passage[:100],
        passage,
        passage[:100] + passage[150:250],
        passage * 2,
    ]
    texts += [long_text, long_text[65_000:67_000], long_text[:50], long_text[50:120]]
    texts += [
        f"{generate_text(n, 25, 'de')} {phrase} {generate_text(n % 7, 25, 'fr')}"
        for n in range(80)
    ]
    texts += [
        "".join(rng.choices(["ab" * 20, "ba", "c" * 30], k=40)) for _ in range(10)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = collect_repeated_spans(
        table(spark, rows), window=window, block_bytes=block_bytes
    )
    assert actual == reference_spans(rows, window)


def test_duplicate_rows_count_as_one_document_and_null_ids_are_ignored(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (2, second),
        (None, first),
        (None, second),
    ]
    actual = find_repeats(table(spark, rows)).collect()
    assert len(actual) == 6
    assert [(row.doc_id, row.text) for row in actual if row.repeats] == [(2, first)]


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    passage = generate_text(1, 50)
    rows = [
        (1, f"ä{passage}é"),
        (2, f"before Ĥ{passage}è after"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = with_clashing_columns(table(spark, rows), "key", "spans", "repeats", "data")
    deduped = remove_repeats(docs)
    assert deduped.columns == docs.columns
    expected = [rows[0], (2, "before  after"), (4, None), (5, "")]
    assert sorted(map(tuple, deduped.collect())) == [
        (*row, *["mine"] * 5) for row in expected
    ]


def test_preserves_existing_replacement_character_next_to_truncated_character(spark):
    passage = generate_text(1, 50)
    rows = [(1, f"ä{passage}é"), (2, f"\ufffda\ufffdĤ{passage}è\ufffdb\ufffd")]
    assert max(remove_repeats(table(spark, rows)).collect()) == (
        2,
        "\ufffda\ufffd\ufffdb\ufffd",
    )


def test_empty_table_has_no_repeats(spark):
    assert collect_repeated_spans(table(spark, [])) == {}
