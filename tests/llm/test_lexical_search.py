"""Test BM25 rankings against exhaustive scoring, and the upper bounds used for pruning."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sendback.llm.definitions import BENCHMARK_MATCHES_SQL
from sendback.llm.lexical_search import SignatureIndex
from sendback.llm.queries import benchmark_matches
from sendback.llm.signatures import (
    BlockSearcher,
    Bm25,
    Ranking,
    build_block,
    hash_terms,
)
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.helpers import (
    generate_text,
    run_corpus_sql,
    table,
    with_clashing_columns,
)

QUERIES_SCHEMA = "query_id long, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_idf(n_docs: int, doc_freq: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))


def reference_bm25_search(
    docs, queries, k: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text in docs
        if reference_tokenize(text)
    ]
    n_docs = len(doc_terms)
    n_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)

    def score(tf: Counter, query_terms: list[bytes]) -> int:
        length_norm = k1 * (100 - b + b * tf.total() * n_docs // n_terms)
        return sum(
            reference_idf(n_docs, doc_freqs[term])
            * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term in query_terms
        )

    result = []
    for query_id, text in queries:
        ranking = sorted(
            (-score(tf, reference_tokenize(text)), doc_id) for doc_id, tf in doc_terms
        )[:k]
        result += [
            (query_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(ranking, 1)
            if neg_score
        ]
    return result


def generate_zipf_text(rng: random.Random, n_words: int) -> str:
    return " ".join(f"w{int(5000 ** rng.random())}" for _ in range(n_words))


def collect_rankings(result_df) -> list[tuple]:
    rows = result_df.collect()
    assert all(row.score <= row.upper_bound for row in rows)
    return [row[:4] for row in rows]


def test_query_matches_reference_sql(spark, corpus):
    expected = run_corpus_sql(corpus, BENCHMARK_MATCHES_SQL)
    assert_same_table(benchmark_matches(spark, corpus).toArrow(), expected)


def test_search_is_exact_with_signature_collisions_batching_and_two_index_paths(
    spark_at_scale, tmp_path
):
    rng = random.Random(1)
    paths = [str(tmp_path / name) for name in ("old", "new")]
    docs = [(n, generate_zipf_text(rng, int(500 ** rng.random()))) for n in range(600)]
    docs += [(-n, docs[7][1]) for n in range(1, 300)]
    queries = [(n, generate_zipf_text(rng, 1 + n)) for n in range(15)] + [
        (20, docs[7][1])
    ]
    queries.append((21, generate_zipf_text(rng, 3000)))
    for subset, path, bits in zip((docs[::2], docs[1::2]), paths, (1, 16)):
        SignatureIndex.build(table(spark_at_scale, subset), path, bits_per_term=bits)
    index = SignatureIndex.load(spark_at_scale, *paths)
    result_df = index.search(
        table(spark_at_scale, queries, QUERIES_SCHEMA), 7, Bm25(20, 75), 60
    )
    assert_same_rows(
        collect_rankings(result_df), reference_bm25_search(docs, queries, 7, 20, 75)
    )


def test_upper_bounds_hold_and_prune_most_documents(monkeypatch):
    rng = random.Random(2)
    texts = pa.array(
        [generate_zipf_text(rng, rng.randint(20, 300)) for _ in range(1000)]
    )
    block = build_block(np.arange(1000), texts, bits_per_term=32)
    terms = pa.array(sorted(set(generate_zipf_text(rng, 30).split())))
    corpus_size = (1000, block["n_terms"][0].as_py())
    searcher = BlockSearcher(block, terms, hash_terms(terms), Bm25(), corpus_size)
    doc_freqs = Counter(
        term for text in texts.to_pylist() for term in set(text.split())
    )
    weights = [reference_idf(1000, doc_freqs[term]) for term in terms.to_pylist()]
    query = np.arange(len(terms)), np.array(weights)
    exact_scores = searcher.scores(*query, np.arange(1000))
    assert (searcher.upper_bounds(*query) >= exact_scores).all()

    rescored = []
    monkeypatch.setattr(
        searcher,
        "scores",
        lambda *args: rescored.extend(args[2]) or exact_scores[args[2]],
    )
    assert (
        searcher.improve(Ranking(), *query, 10).scores.tolist()
        == sorted(exact_scores)[:-11:-1]
    )
    assert len(rescored) < 100


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(4, 100_000)),
        (5, "É é_A\0b"),
        (6, "th a"),
    ]
    docs += [(6, "th a"), (7, "a\xa0b TH")]
    queries = [
        (1, None),
        (2, "--"),
        (3, "unseen"),
        (4, "É"),
        (None, "a A b"),
        (5, "th"),
        (6, "b"),
    ]
    docs_df = with_clashing_columns(
        table(spark, [*docs, (None, "th")]), "terms", "score"
    )
    queries_df = table(spark, [*queries, (5, "th"), (6, "th")], QUERIES_SCHEMA)
    result_df = SignatureIndex.build(docs_df).search(
        with_clashing_columns(queries_df, "term", "batch")
    )
    assert_same_rows(
        collect_rankings(result_df),
        reference_bm25_search(docs, [*queries[:-1], (6, "b th")], 20),
    )


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_inputs_return_no_matches(spark, docs, queries):
    index = SignatureIndex.build(table(spark, docs))
    assert index.search(table(spark, queries, QUERIES_SCHEMA)).collect() == []
