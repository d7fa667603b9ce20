"""Tests that sequence packing preserves token ids and respects the token, segment and loss limits."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from operator import le, sub

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sendback.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from sendback.llm.queries import packed_documents
from sendback.llm.tables import read_corpus
from sendback.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.helpers import (
    get_physical_plan,
    generate_text,
    table,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = ["", " ", "It's  A\tb\x0bc\x1cd\xa0e", "e \u0301e\u0301 ΟΔΟΣ İ"]
EDGE_CASE_TEXTS += ["a<|endoftext|>b", "漢😀 12"]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", 1, wordwise=True)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_rows(rows, key: str, order: str) -> dict[int, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]):
        groups[row[key]].append(row)
    for group in groups.values():
        assert [row[order] for row in group] == [
            0,
            *accumulate(row.length for row in group),
        ][:-1]
    return groups


def make_example(doc_id: int, length: int, n_prompt: int = 0) -> Piece:
    return Piece(doc_id, np.zeros(length), n_prompt, 0, length)


def test_query_packs_each_token_once_with_little_padding(spark, corpus, plain_ids):
    result = packed_documents(spark, corpus)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    by_document = group_rows(rows, "doc_id", "start")
    for doc_id, text in (
        read_corpus(spark, corpus, "documents").select("doc_id", "text").collect()
    ):
        ids, pieces = np.array([*plain_ids(text), 1], "<u4"), by_document.pop(doc_id)
        assert {piece.doc_tokens for piece in pieces} == {
            sum(p.length for p in pieces),
            len(ids),
        }
        assert all(
            p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length]) for p in pieces
        )
    assert not by_document
    lengths = [
        sum(p.length for p in group)
        for group in group_rows(rows, "sequence_id", "offset").values()
    ]
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.98 * 2048


def test_instruction_examples_are_packed_unsplit_within_limits(
    spark, vocabulary, plain_ids
):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=120)
    rows = [
        (n, generate_text(n, rng.randint(0, 40)), generate_text(-n, rng.randint(0, 30)))
        for n in range(300)
    ]
    rows += [(300, generate_text(1, 400), generate_text(2, 400)), (301, None, None)]
    examples = table(spark, rows, "doc_id long, question string, text string")
    pieces = pack_examples(examples, vocabulary, limits, prompt="question")

    restored = defaultdict(dict)
    for sequence in assemble_sequences(pieces).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 256 and len(sequence.segments) <= 5
        assert sum(segment.loss_tokens for segment in sequence.segments) <= 120
        for offset, length, loss_tokens, doc_id, start in sequence.segments:
            loss_mask = [i >= length - loss_tokens for i in range(length)]
            restored[doc_id][start] = list(
                zip(ids[offset : offset + length], loss_mask)
            )
    for doc_id, question, answer in rows:
        expected = [(token_id, False) for token_id in plain_ids(question)]
        expected += [(token_id, True) for token_id in (*plain_ids(answer), 1)]
        assert (
            sum((part for _, part in sorted(restored[doc_id].items())), []) == expected
        )
        assert len(restored[doc_id]) == 1 or doc_id == 300


def test_dot_product_heuristic_pairs_long_answers_with_long_prompts():
    pool = [make_example(n, 50, n_prompt=5) for n in range(4)]
    pool += [make_example(4 + n, 50, n_prompt=45) for n in range(4)]
    sequences = fill_sequences(
        reversed(pool), SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    doc_ids = [[piece.doc_id for piece in sequence] for sequence in sequences]
    assert doc_ids == [[3, 7], [2, 6], [1, 5], [0, 4]]


def test_placement_matches_reference_packer():
    rng, capacity = random.Random(2), (128, 4, 64)
    pool = [
        make_example(n, (k := rng.randint(1, 64)), rng.randint(0, k))
        for n in range(200)
    ]
    pending = {piece.doc_id: (piece.length, 1, piece.loss_tokens) for piece in pool}
    weights = [
        sum(demands) / limit**3
        for demands, limit in zip(zip(*pending.values()), capacity)
    ]
    expected = []
    while pending:
        expected.append([])
        remaining = capacity
        while candidates := [
            n for n, demand in pending.items() if all(map(le, demand, remaining))
        ]:
            best = max(
                candidates,
                key=lambda n: sum(map(math.prod, zip(pending[n], remaining, weights))),
            )
            remaining = tuple(map(sub, remaining, pending.pop(best)))
            expected[-1].append(best)
    sequences = fill_sequences(pool, SequenceLimits(*capacity))
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == expected


def test_splits_examples_to_fill_gaps_only_when_padding_is_limited():
    pool = [make_example(n, 60) for n in range(10)]
    assert len(list(fill_sequences(pool, SequenceLimits(100, 8, 100)))) == 10
    assert len(list(fill_sequences(pool, SequenceLimits(100, 8, 100, padding=5)))) == 6


def test_packs_edge_case_rows(spark, vocabulary, plain_ids):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, generate_text(1, 20_000)]),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[2]),
    ]
    docs = with_clashing_columns(table(spark, rows), "prompt", "ids", "start")
    pieces = pack_examples(
        docs, vocabulary, SequenceLimits(16, 4, 16, padding=0)
    ).collect()
    actual = Counter(
        (piece.doc_id, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*plain_ids(text), 1])
    )
    assert all(
        len(group) <= 4
        for group in group_rows(pieces, "sequence_id", "offset").values()
    )
    assert pack_examples(table(spark, []), vocabulary).collect() == []


def test_caching_encoder_matches_full_text_encoding(vocabulary, plain_ids):
    for encoder in (
        CachingEncoder(vocabulary),
        CachingEncoder(Vocabulary(vocabulary.definition, 1)),
    ):
        for texts in (
            EDGE_CASE_TEXTS,
            [generate_text(1, 50, "fr"), *EDGE_CASE_TEXTS],
            [generate_text(2, 50, "fr")],
        ):
            actual = [
                ids.tolist()
                for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
            ]
            assert actual == [plain_ids(text) for text in texts]


def test_wordwise_mode_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load("byte_bpe_50k.json", 50256, wordwise=True)
