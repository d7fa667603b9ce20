"""Histogram aggregation is exact and skips sums that can be derived from earlier passes."""

from collections import Counter

import numpy as np
import pytest

from sendback.models import binned_trees, histograms
from sendback.models.ensemble import training_table
from sendback.models.settings import BoostedSettings, ForestSettings
from tests.test_models import FEATURE_COLUMNS, make_lines_with_signal

BIN_COUNTS = [32, 2, 1, 3, 2, 17, 2, 5]
BIN_EDGES = [np.arange(size - 1.0) for size in BIN_COUNTS]


@pytest.fixture(scope="module")
def table(spark):
    with training_table(make_lines_with_signal(spark, 6_000)) as train_df:
        yield train_df


@pytest.fixture
def block():
    rng = np.random.default_rng(1)
    bins = np.array([rng.integers(size, size=1_003) for size in BIN_COUNTS], np.uint8)
    return histograms.Block(7, bins, rng.integers(2, size=1_003).astype(np.int8))


def test_boosting_aggregates_only_one_sibling_per_split(table, monkeypatch):
    pass_sums = []
    original_sum_over = binned_trees.sum_over
    monkeypatch.setattr(
        binned_trees,
        "sum_over",
        lambda *args: pass_sums.append(original_sum_over(*args)) or pass_sums[-1],
    )
    settings = BoostedSettings(trees=1, depth=3)
    (tree,) = binned_trees.grow_boosted(table, FEATURE_COLUMNS, 6_000, settings, seed=1)
    assert len(tree.splits) == 7 and [sums.shape[1] for sums in pass_sums] == [1, 1, 2]
    root_count, *deeper_counts = (sums[0, :, 0].sum() for sums in pass_sums)
    assert root_count == 6_000 and max(deeper_counts) <= 3_000
    assert sum(tree.nodes[leaf].n_lines for leaf in tree.leaves()) == 6_000


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_paired_and_unpaired_histograms_produce_same_forest(
    table, criterion, monkeypatch
):
    settings = ForestSettings(trees=4, depth=4, row_share=0.7, criterion=criterion)
    with monkeypatch.context() as patch:
        patch.setattr(binned_trees, "_target_sums", None)
        paired = binned_trees.grow_forest(
            table, FEATURE_COLUMNS, 6_000, settings, seed=1
        )
    monkeypatch.setattr(binned_trees, "_MAX_PAIRED_BINS", 0)
    monkeypatch.setattr(binned_trees, "_BINS_PER_PASS", 500)
    unpaired = binned_trees.grow_forest(table, FEATURE_COLUMNS, 6_000, settings, seed=1)
    assert [(t.splits, t.nodes) for t in paired] == [
        (t.splits, t.nodes) for t in unpaired
    ]


@pytest.mark.parametrize("n_bins", [32, 256, 600])
def test_feature_bundling_preserves_per_feature_counts(block, n_bins):
    bundles = histograms.FeatureBundles(BIN_EDGES, n_bins)
    counts = np.array(
        [np.bincount(row, minlength=n_bins) for row in bundles.combine(block.bins)]
    )
    expected = [np.bincount(row, minlength=n_bins).tolist() for row in block.bins]
    assert len(counts) < len(BIN_COUNTS)
    assert bundles.by_feature(counts[None, None])[0, 0].tolist() == expected


@pytest.mark.parametrize("n_splits", [0, 5, 300])
def test_router_matches_row_by_row_tree_traversal(block, n_splits):
    splits = {
        node: (node % 8, node % BIN_COUNTS[node % 8] // 2)
        for node in range(1, n_splits + 1)
    }
    leaves = binned_trees.Tree(BIN_EDGES, splits=splits).leaves()
    expected_leaves = []
    for row_bins in block.bins.T.tolist():
        node = histograms.ROOT
        while node in splits:
            node = 2 * node + (row_bins[splits[node][0]] > splits[node][1])
        expected_leaves.append(node)
    router = histograms.TreeRouter(block.bins)
    assert [
        leaves[leaf_index] for leaf_index in router.places(splits, leaves)
    ] == expected_leaves
    positive_counts = Counter(
        node for node, label in zip(expected_leaves, block.labels) if label
    )
    rows_by_leaf = router.rows_in_each(splits, sorted(leaves), block.labels == 1)
    assert list(map(len, rows_by_leaf)) == [
        positive_counts[leaf] for leaf in sorted(leaves)
    ]
