"""Tests for SimHash fingerprints and clusters against a pure-Python all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from sendback.llm.queries import simhash_duplicates
from sendback.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    estimate_pass_count,
    simhash_groups,
)
from sendback.llm.tables import read_corpus
from tests.llm.helpers import (
    reference_connected_components,
    get_physical_plan,
    generate_text,
    table,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_clusters(rows) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    cluster_ids = reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], cluster_ids[doc_id]) for doc_id, _ in rows
    )


def test_query_matches_brute_force(spark, corpus):
    rows = read_corpus(spark, corpus, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{bits:016x}", cluster_id)
        for doc_id, bits, cluster_id in reference_clusters(rows)
    ]
    assert sorted(map(tuple, simhash_duplicates(spark, corpus).collect())) == expected
    assert len({row[2] for row in expected}) < len(rows)


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text("long", 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ONE two",
        "É a b",
        "é a b",
        "a\xa0b c d",
        "a b c d",
    ]
    rows = [
        *enumerate([*texts, long_text, f"{long_text} more", "x y " * 50]),
        (3, "One"),
    ]
    actual = simhash_groups(
        with_clashing_columns(table(spark, rows), "key", "fingerprint", "words")
    )
    assert sorted(
        (a, bits % 2**64, b) for a, bits, b in actual.collect()
    ) == reference_clusters(rows)


@pytest.mark.parametrize(
    ("max_distance", "n_passes"), [(0, 2), (2, 2), (3, 1), (3, 2), (3, 8)]
)
def test_hamming_edges_match_brute_force_connected_components(
    spark, max_distance, n_passes
):
    rng = random.Random(max_distance)
    values = {0, 0b111, 0b1111_0000, 2**64 - 1, 2**61 - 1}
    for _ in range(100):
        base = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values |= {base, base ^ flip_mask}
    values |= {2**40 - 1 << 12 ^ rng.getrandbits(12) for _ in range(25)}
    signed = [value - 2**64 * (value >> 63) for value in values]
    fingerprints = table(spark, [(value,) for value in signed], "fingerprint long")

    edges = find_hamming_edges(fingerprints, max_distance, n_passes).collect()
    reference_edges = [
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(1 <= hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, reference_edges)


def test_keeps_one_row_per_cluster_with_all_columns(spark_at_scale):
    first, second, third, fourth = (generate_text(seed, 300) for seed in range(4))
    rows = [
        (5, first),
        (2, first.upper()),
        (None, first),
        (7, second),
        (7, second),
        (7, third),
    ]
    rows += [(None, fourth), (None, fourth), (9, None), (8, "")]
    docs = with_clashing_columns(table(spark_at_scale, rows), "key", "COPY", "keeper")
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    # Expect one shuffle for the documents and one for the retained keys.
    assert get_physical_plan(deduped).count("Exchange hashpartitioning") == 2
    expected = [(2, first.upper()), (7, second), (7, third), (None, fourth), (8, "")]
    assert sorted(map(tuple, deduped.collect()), key=str) == sorted(
        ((*row, *["mine"] * 4) for row in expected), key=str
    )


@pytest.mark.parametrize("n_repeats", [0, 50])
def test_shuffles_only_duplicate_rows_when_few_keys_are_dropped(spark, n_repeats):
    first, second, third = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, first),
        (2, first),
        (7, second),
        (None, third),
        *[(None, third)] * n_repeats,
    ]
    deduped = drop_near_duplicates(
        with_clashing_columns(table(spark, rows), "key", "goes")
    )
    plan = get_physical_plan(deduped)
    assert (
        plan.count("Exchange hashpartitioning") == ("Window" in plan) == (n_repeats > 0)
    )
    expected = [(2, first), (7, second), (None, third)]
    assert sorted((row[:2] for row in deduped.collect()), key=str) == expected


def test_pass_count_grows_for_short_texts_and_plateaus_with_corpus_size():
    assert [
        estimate_pass_count(n, 3, 2_000 * n) for n in (0, 10**3, 10**6, 10**10)
    ] == [1, 1, 4, 4]
    assert [
        estimate_pass_count(10**8, 3, size * 10**8) for size in (10_000, 500, 50)
    ] == [1, 16, 256]


def test_pass_count_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        find_hamming_edges(table(spark, [], "fingerprint long"), 3, n_passes=3)


def test_empty_table_has_no_clusters(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
    assert simhash_groups(table(spark, [])).collect() == []
