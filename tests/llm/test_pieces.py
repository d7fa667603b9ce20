"""Tests that token ids, offsets and decoded text match the ``sentencepiece`` library."""

import hashlib
import random
from importlib import resources
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sendback.llm.pieces import (
    PieceEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
    piece_surfaces,
)
from sendback.llm.queries import piece_round_trips
from sendback.llm.tables import read_corpus
from tests.llm.helpers import (
    get_physical_plan,
    generate_text,
    table,
    with_clashing_columns,
)

# Whitespace, characters that NFKC splits, joins, widens or drops, and out-of-vocabulary characters.
FRAGMENTS = [
    *" \t\n\0\x01\xa0\u3000\u200b\ufeff\ufffd▁",
    "  ",
    "the",
    *"Ee\u0301\u0323",
]
FRAGMENTS += [
    *"ﬁ½㍿ｶﾞﷺ¨ẞİ😀\U00013000\u1112\u1161\u11ab",
    "<s>",
    "<0x41>",
    "<ﬁ>",
    "<ﬁ>>",
]


def encode_proto_field(field_number: int, value: bytes | int) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def encode_character_map(name: str) -> bytes:
    return encode_proto_field(
        2, (resources.files("sentencepiece") / f"package_data/{name}.bin").read_bytes()
    )


def encode_user_defined_symbol(text: str) -> bytes:
    return encode_proto_field(
        1, encode_proto_field(1, text.encode()) + encode_proto_field(3, 4)
    )


# Protobuf fields appended to the serialised model to override its normalisation or add pieces.
MODEL_VARIANTS = {
    "as published": b"",
    "nfkc": encode_proto_field(3, encode_character_map("nfkc")),
    "squeezed": encode_proto_field(3, encode_proto_field(4, 1)),
    "folded and squeezed": encode_proto_field(
        3, encode_character_map("nmt_nfkc_cf") + encode_proto_field(4, 1)
    ),
    "no added space": encode_proto_field(
        3,
        encode_character_map("nmt_nfkc")
        + encode_proto_field(3, 0)
        + encode_proto_field(4, 1),
    ),
    "space last": encode_proto_field(2, encode_proto_field(24, 1))
    + encode_proto_field(
        3, encode_character_map("nmt_nfkc") + encode_proto_field(4, 1)
    ),
    "own symbols": encode_user_defined_symbol("<ﬁ>")
    + encode_user_defined_symbol("<ﬁ>>")
    + encode_proto_field(3, encode_character_map("nmt_nfkc")),
    "a piece across words": encode_proto_field(
        1, encode_proto_field(1, "e▁the".encode())
    ),
}


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load("piece_bpe_32k.model")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_matches_sentencepiece(model: PieceModel) -> None:
    reference = SentencePieceProcessor(model_proto=model.definition)
    encoder = PieceEncoder(model, model.normaliser(), model.cuts_words_alone())

    @settings(max_examples=600, deadline=None, derandomize=True)
    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join) | st.text())
    def check_encoding(text):
        ids, bounds = encoder.encode(text.encode())
        expected = reference.encode_as_offset_mapping(text.encode())
        assert ids.tolist() == reference.encode(text)
        assert list(pairwise(bounds.tolist())) == expected["offsets"]

    check_encoding()


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_ids_and_offsets_match_sentencepiece_for_each_normalisation(model, variant):
    assert_matches_sentencepiece(PieceModel(model.definition + MODEL_VARIANTS[variant]))


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_unknown_piece_offsets_cover_the_replaced_text(model_type):
    pieces = [
        encode_proto_field(1, encode_proto_field(1, text.encode()))
        for text in ("▁", "t", "h", "e", "th", "▁the")
    ]
    unknown = encode_proto_field(
        1, encode_proto_field(1, b"<unk>") + encode_proto_field(3, 2)
    )
    specs = encode_proto_field(
        2, encode_proto_field(3, model_type)
    ) + encode_proto_field(3, encode_character_map("nmt_nfkc"))
    assert_matches_sentencepiece(PieceModel(b"".join([unknown, *pieces, specs])))


def test_wordwise_encoding_requires_bpe_without_cross_word_or_unused_pieces(model):
    unused_piece = encode_proto_field(
        1, encode_proto_field(1, b"thethe") + encode_proto_field(3, 5)
    )
    overrides = [
        MODEL_VARIANTS["a piece across words"],
        unused_piece,
        encode_proto_field(2, encode_proto_field(3, 1)),
    ]
    assert model.cuts_words_alone()
    assert not any(
        PieceModel(model.definition + override).cuts_words_alone()
        for override in overrides
    )


@pytest.mark.parametrize("memory_bytes", [0, 2_000, 1 << 20])
def test_batch_encoding_with_word_cache_matches_full_text_encoding(
    model, monkeypatch, memory_bytes
):
    monkeypatch.setattr("sendback.llm.pieces._BYTES_PER_CALL", 300)
    monkeypatch.setattr("sendback.llm.pieces._WORD_MEMORY_BYTES", memory_bytes)
    rng = random.Random(memory_bytes)
    normaliser = model.normaliser()
    parts = [*FRAGMENTS, *(f" {generate_text(seed, 2)}" for seed in range(30))]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(20))).encode() for _ in range(500)
    ]
    reference = SentencePieceProcessor(model_proto=model.definition)
    encoded = PieceEncoder(model, normaliser, wordwise=True).encode_all(texts)
    for text, (ids, bounds) in zip(texts, encoded, strict=True):
        assert ids.tolist() == reference.encode(text.decode())
        assert (
            list(pairwise(bounds.tolist()))
            == reference.encode_as_offset_mapping(text)["offsets"]
        )


def test_surface_forms_preserve_unnormalised_text(spark, model):
    case_folding_model = PieceModel(
        model.definition + MODEL_VARIANTS["folded and squeezed"]
    )
    encoded = encode_pieces(
        table(spark, [(1, "  The ﬁrst \t CAFE\u0301 ")]), case_folding_model
    )
    row = (
        decode_pieces(encoded, case_folding_model)
        .withColumn("surfaces", piece_surfaces())
        .first()
    )
    assert row.decoded == "the first café"
    assert row.surfaces == ["The", " ﬁrst", " \t CAFE\u0301"]


def test_query_digests_match_sentencepiece(spark, corpus, model):
    reference = SentencePieceProcessor(model_proto=model.definition)
    expected = []
    for doc_id, text in (
        read_corpus(spark, corpus, "documents").select("doc_id", "text").collect()
    ):
        ids = reference.encode(text)
        digests = sha256(",".join(map(str, ids))), sha256(reference.decode(ids))
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    actual = piece_round_trips(spark, corpus)
    assert get_physical_plan(actual).count("ArrowEvalPython") == 2
    assert sorted(actual.collect()) == sorted(expected)


def test_round_trips_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, generate_text(4, 100_000, "fr")),
        (None, "a😀"),
        (5, "x"),
    ] * 2
    docs = with_clashing_columns(
        table(spark, rows), "ids", "bounds", "decoded", "record"
    )
    result = decode_pieces(encode_pieces(docs, model), model)
    actual = result.withColumn("surfaces", piece_surfaces()).collect()
    assert len(actual) == len(rows) and {row.record for row in actual} == {"mine"}
    for row in actual:
        assert row.decoded == "".join(row.surfaces) == (row.text or "")
        assert row.text or (row.ids, row.bounds) == ([], [0])
    assert decode_pieces(encode_pieces(table(spark, []), model), model).collect() == []


def test_decoding_skips_null_and_control_ids_and_replaces_invalid_utf8(spark, model):
    rows = [(0, None), (1, [1, 272, None, 2]), (2, [3 + 0xF0, 272])]
    decoded = decode_pieces(table(spark, rows, "doc_id long, ids array<long>"), model)
    assert [row.decoded for row in sorted(decoded.collect())] == [
        "",
        "the",
        "\ufffd the",
    ]
