"""Test embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from sendback.llm.definitions import EMBEDDING_DUPLICATES_SQL
from sendback.llm.embedding_dedup import Tile, embedding_groups, find_similar_pairs
from sendback.llm.queries import embedding_duplicates
from tests.comparing import assert_same_table
from tests.llm.helpers import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    run_corpus_sql,
    table,
    with_clashing_columns,
)


def test_query_matches_reference_sql(spark, corpus):
    expected = run_corpus_sql(corpus, EMBEDDING_DUPLICATES_SQL)
    assert_same_table(embedding_duplicates(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize(
    "within, tile_rows, block_rows", [("label", 25, 60), (None, 1024, 1024)]
)
def test_clusters_near_threshold_match_brute_force(
    spark_at_scale, within, tile_rows, block_rows
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 16)) * np.linspace(3, 0.3, 16)
    cluster_ids = np.concatenate([np.zeros(130, int), rng.integers(0, 30, 230)])
    vectors = (centroids[cluster_ids] + 0.3 * rng.normal(size=(360, 16))) * rng.uniform(
        1, 9, (360, 1)
    )
    vectors = np.concatenate([vectors, vectors[rng.integers(0, 10, 40)]])
    ids = rng.permutation(400).tolist()
    labels = rng.integers(0, 2, 400)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(400, dtype=bool)
    if within:
        adjacency &= np.equal.outer(labels, labels)
    component_ids = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    expected = [
        (i, n, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    assert 30 < len(set(component_ids.values())) < 350

    embeddings_df = table(
        spark_at_scale, zip(ids, vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    groups_df = embedding_groups(
        embeddings_df, 0.98, within, tile_rows, block_bytes=block_rows * 16 * 8
    )
    assert sorted(map(tuple, groups_df.collect())) == sorted(expected)


@pytest.mark.parametrize("dimension", [2, 3, 64, 768])
def test_rounded_bounds_do_not_prune_pairs_at_threshold(dimension):
    rng = np.random.default_rng(dimension)
    axes = np.linalg.qr(rng.normal(size=(dimension, dimension))).Q
    planes = np.linalg.qr(rng.normal(size=(200, dimension, 2))).Q
    cosines = 0.98 + np.tile([1e-12, -1e-12], 100)[:, None]
    rotated = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]

    tiles = (
        Tile.of(np.arange(200), vectors, axes) for vectors in (planes[..., 0], rotated)
    )
    left, right, is_similar = find_similar_pairs(*tiles, 0.98)
    matched_ids = left[(is_similar & np.equal.outer(left, right)).any(axis=1)]
    assert matched_ids.tolist() == list(range(0, 200, 2))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    singleton_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singleton_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
    ]
    similar_rows = [
        (30, [1e200, 1e200], 1),
        (31, [1e-200, 1e-200], 1),
        (32, [1.0, 1.0], 1),
    ]
    bad_id_rows = [similar_rows[0], (31, None, 1), (None, [1.0, 1.0], 1)]
    embeddings_df = table(
        spark, singleton_rows + similar_rows + bad_id_rows, EMBEDDINGS_SCHEMA
    )
    groups_df = embedding_groups(
        with_clashing_columns(embeddings_df, "vector", "group"), within="label"
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        *((row[0], 0, row[0], True) for row in singleton_rows),
        *((row[0], 2, 30, row[0] == 30) for row in similar_rows),
    ]


def test_compares_vectors_with_rare_dimensions(spark):
    rows = [(n, [1.0, n], 1) for n in range(5)]
    rows += [
        (10, [1.0, 2.0, 3.0], 1),
        (11, [1.0, 2.0, 3.1], 1),
        (12, [1.0, 2.0, 3.0], 2),
    ]
    rows += [(20, [1.0] * 4, 2), (21, [1.0] * 4, 2)]
    actual = sorted(
        embedding_groups(
            table(spark, rows, EMBEDDINGS_SCHEMA), within="label"
        ).collect()
    )
    assert [row.component_id for row in actual] == [0, 1, 2, 2, 2, 10, 10, 12, 20, 20]
    assert [row.n_links for row in actual] == [0, 0, 1, 2, 1, 1, 1, 0, 1, 1]


def test_empty_table_returns_no_groups(spark):
    assert embedding_groups(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
