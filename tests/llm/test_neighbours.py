"""Test multi-index nearest neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from sendback.llm.neighbours import MultiIndex, find_neighbours
from sendback.llm.quantiser import Quantiser
from sendback.llm.queries import nearest_neighbours
from sendback.llm.tables import read_corpus
from tests.llm.helpers import table, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def collect_neighbours(result_df) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def reference_neighbours(
    vectors: dict[int, np.ndarray], query_id: int, k: int
) -> list[int]:
    candidates = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidates, key=lambda vec_id: (-vectors[vec_id] @ vectors[query_id], vec_id)
    )[:k]


def recall(
    neighbours: dict[int, list[int]], vectors: dict[int, np.ndarray], k: int
) -> float:
    hits = [
        len({*ids} & {*reference_neighbours(vectors, query_id, k)})
        for query_id, ids in neighbours.items()
    ]
    return np.mean(hits) / k


def test_query_meets_recall_target_with_exact_scores(spark, corpus):
    rows = read_corpus(spark, corpus, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    result_df = nearest_neighbours(spark, corpus)
    assert result_df.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    neighbours = collect_neighbours(result_df)
    assert set(neighbours) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert {len(ids) for ids in neighbours.values()} == {20} and recall(
        neighbours, vectors, 20
    ) >= 0.95
    for row in result_df.collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )


def test_clustered_vectors_need_few_candidates_on_held_out_queries(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)]
    matrix += 0.2 * rng.normal(size=matrix.shape)
    embeddings_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(embeddings_df, sample_rows=1000, shard_rows=200)
    n_candidates = index.candidates_for(
        embeddings_df.filter("vec_id % 10 = 1"), 10, sample_queries=100
    )
    neighbours = collect_neighbours(
        index.search(embeddings_df.filter("vec_id % 30 = 0"), 10, n_candidates)
    )
    assert index.entries.count() == 3000 and n_candidates < 600
    assert recall(neighbours, dict(enumerate(matrix)), 10) >= 0.9


def test_isotropic_vectors_meet_recall_target_on_held_out_queries(spark):
    matrix = np.random.default_rng(5).normal(size=(2000, 32))
    embeddings_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(embeddings_df)
    n_candidates = index.candidates_for(embeddings_df.filter("vec_id % 20 = 1"), 20)
    neighbours = collect_neighbours(
        index.search(embeddings_df.filter("vec_id % 20 = 0"), 20, n_candidates)
    )
    assert (
        n_candidates < 2000 and recall(neighbours, dict(enumerate(matrix)), 20) >= 0.93
    )


def test_splits_skewed_cell_across_shards_and_breaks_ties_by_smaller_id(
    spark, monkeypatch
):
    monkeypatch.setattr("sendback.llm.neighbours._QUERIES_PER_TASK", 512)
    matrix = np.random.default_rng(2).integers(1, 5, (900, 5)).astype(float)
    matrix[::3] = 4.0
    embeddings_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(embeddings_df, shard_rows=100)
    assert (
        max(size for _, size in index.entries.groupBy("shard").count().collect()) < 150
    )
    neighbours = collect_neighbours(
        index.search(embeddings_df.filter("vec_id < 600"), 7, n_candidates=900)
    )
    vectors = dict(enumerate(matrix))
    assert neighbours == {
        query_id: reference_neighbours(vectors, query_id, 7) for query_id in range(600)
    }


def test_reranks_exactly_the_entries_in_probed_cells(spark):
    matrix = (
        np.random.default_rng(4).normal(size=(2000, 8)).astype(np.float32).astype(float)
    )
    embeddings_df = table(
        spark, enumerate(matrix.tolist()), "vec_id long, embedding array<float>"
    )
    index = MultiIndex.build(embeddings_df, shard_rows=300)
    neighbours = collect_neighbours(
        index.search(embeddings_df.filter("vec_id < 40"), 10, n_candidates=50)
    )
    quantiser = index.layout.quantiser
    cells = quantiser.cells_of(matrix)
    for query_id in range(40):
        probe_order, candidates = quantiser.traverse(matrix[query_id]), []
        while len(candidates) < 50:
            candidates += np.flatnonzero(cells == next(probe_order)).tolist()
        vectors = {vec_id: matrix[vec_id] for vec_id in (query_id, *candidates)}
        assert neighbours[query_id] == reference_neighbours(vectors, query_id, 10)


def test_traverse_yields_all_cells_by_descending_inner_product():
    rng = np.random.default_rng(3)
    quantiser = Quantiser(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    inner_products = np.add.outer(
        quantiser.first @ query[:3], quantiser.second @ query[3:]
    ).ravel()
    assert list(quantiser.traverse(query)) == list(np.argsort(-inner_products))


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [9.0, 9.0])]
    rows += [(10, [1.0, 0.0]), (10, [1.0, 0.0]), (11, [2.0, 1.0]), (12, [-1.0, 3.0])]
    embeddings_df = with_clashing_columns(
        table(spark, rows, VECTORS_SCHEMA), "cell", "vector", "score"
    )
    index = MultiIndex.build(embeddings_df)
    neighbours = collect_neighbours(
        index.search(embeddings_df, 20, index.candidates_for(embeddings_df, 20))
    )
    assert neighbours == {10: [11, 12], 11: [10, 12], 12: [11, 10]}


def test_searches_all_vectors_of_same_dimension_even_if_rare(spark):
    rows = [(n, [1.0, n]) for n in range(3)] + [
        (20, [1.0] * 3),
        (21, [2.0] * 3),
        (40, [1.0]),
    ]
    embeddings_df = table(spark, rows, VECTORS_SCHEMA)
    result_df = find_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 20
    )
    assert collect_neighbours(result_df) == {0: [1, 2], 20: [21]}
    with pytest.raises(ValueError, match="differ in length"):
        MultiIndex.build(embeddings_df)


def test_empty_index_returns_no_neighbours(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    index = MultiIndex.build(empty_df)
    for queries_df in (empty_df, single_row_df):
        assert (
            index.search(queries_df, 5, index.candidates_for(queries_df, 5)).collect()
            == []
        )
