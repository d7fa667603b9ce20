"""Histogram-based training of random forests and boosted trees, with one Spark job per tree level.

Hyperparameters follow MLlib's semantics, and the result converts to an MLlib model. MLlib's own
trainer caches one object per row with a sample count for every tree, and iterates row by row.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from sendback.models.histograms import (
    ROOT,
    Block,
    FeatureBundles,
    TreeRouter,
    Splits,
    pack_targets,
    compute_bin_edges,
    compute_class_histograms,
    draws_by_lot,
    random_row_values,
    compute_node_histograms,
    pack_bin_pairs,
    sum_over,
    to_blocks,
)
from sendback.models.settings import BoostedSettings, ForestSettings, TreeSettings

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nodes are split in batches that evaluate this many candidate bins.
_BINS_PER_BATCH = 2**18

# Limits the task result size: a task returns two doubles per bin.
_BINS_PER_PASS = 2**19
_TREES_PER_CACHE = 5
_TREES_PER_CHECKPOINT = 100

# With more bins, zeroing the joint histogram of two bundles costs more than pairing them saves.
_MAX_PAIRED_BINS = 64

# Smaller gains are floating-point noise.
_MIN_GAIN = 1e-14

# One (splits, leaf IDs, weighted leaf values) tuple per tree.
TreeSteps = Sequence[tuple[Splits, Sequence[int], np.ndarray]]

# Returns the training targets for the given row indices of a block.
_TargetFn = Callable[[Block, np.ndarray], np.ndarray]


class Node(NamedTuple):
    """Statistics of a tree node: row count, mean target and split gain."""

    n_lines: float
    mean: float
    gain: float = -1.0


@dataclass
class Tree:
    """A decision tree over features binned by ``edges``, with its weight in the ensemble."""

    edges: Sequence[np.ndarray]
    weight: float = 1.0
    nodes: dict[int, Node] = field(default_factory=dict)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)

    def walk(self, node: int = ROOT) -> Iterator[int]:
        """Yield the node IDs in pre-order."""
        yield node
        if node in self.splits:
            yield from self.walk(2 * node)
            yield from self.walk(2 * node + 1)

    def leaves(self) -> list[int]:
        """Return the leaf IDs from left to right."""
        return [node for node in self.walk() if node not in self.splits]

    def steps(self) -> tuple[Splits, list[int], np.ndarray]:
        """Return the splits, leaf IDs and weighted leaf values for scoring; see ``TreeSteps``."""
        leaves = self.leaves()
        return (
            self.splits,
            leaves,
            self.weight * np.array([self.nodes[leaf].mean for leaf in leaves]),
        )

    def smaller_sibling(self, node: int) -> int:
        """Return whichever of the node and its sibling has fewer rows, or the root itself."""
        if node == ROOT:
            return node
        return min(
            node, node ^ 1, key=lambda node_id: (self.nodes[node_id].n_lines, node_id)
        )


@contextmanager
def cached_blocks(
    lines: DataFrame, columns: Sequence[str], n_rows: int, edges: Sequence[np.ndarray]
) -> Iterator[RDD]:
    """Bin the rows once and cache them for the duration of the context; see ``to_blocks``."""
    blocks = _cache_blocks(to_blocks(lines, columns, n_rows, edges))
    try:
        yield blocks
    finally:
        blocks.unpersist()


def grow_forest(
    lines: DataFrame,
    columns: Sequence[str],
    n_rows: int,
    settings: ForestSettings,
    seed: int,
) -> list[Tree]:
    """Train a random forest on a ``training_table`` with ``n_rows``; leaves hold return rates.

    The entropy criterion uses balanced class weights, and its leaf rates are then computed over
    all rows; see the ``leaves`` module.
    """
    edges = compute_bin_edges(lines, columns, n_rows, settings.bins, seed)
    with cached_blocks(lines, columns, n_rows, edges) as blocks:
        return fit_forest_on_blocks(blocks, edges, n_rows, settings, seed)


def fit_forest_on_blocks(
    blocks: RDD,
    edges: Sequence[np.ndarray],
    n_rows: int,
    settings: ForestSettings,
    seed: int,
) -> list[Tree]:
    """Train a random forest on already binned rows; see ``grow_forest``."""
    impurity = _variance_impurity
    if settings.criterion == "entropy":
        positive_rate = sum_over(blocks, lambda block: block.labels.sum()) / n_rows
        impurity = partial(
            _balanced_entropy, positive_rate if 0 < positive_rate < 1 else 0.5
        )
    draws = draws_by_lot(settings.row_share, with_replacement=True)
    subset_size = _feature_subset_size(settings, len(edges), math.sqrt(len(edges)))
    min_leaf = settings.min_leaf_share * n_rows
    builder = _TreeBuilder(
        settings, seed, edges, draws, subset_size, min_leaf, impurity
    )
    trees = builder.grow(blocks, range(settings.trees), _get_labels)
    if settings.criterion == "entropy":
        _set_leaf_return_rates(blocks, trees)
    return trees


def grow_boosted(
    lines: DataFrame,
    columns: Sequence[str],
    n_rows: int,
    settings: BoostedSettings,
    seed: int,
) -> Iterator[Tree]:
    """Yield boosted trees in order. As in MLlib, the first fits the labels without shrinkage."""
    edges = compute_bin_edges(lines, columns, n_rows, settings.bins, seed)
    draws = draws_by_lot(settings.row_share, with_replacement=False)
    subset_size = _feature_subset_size(settings, len(columns), len(columns))
    builder = _TreeBuilder(
        settings,
        seed,
        edges,
        draws,
        subset_size,
        settings.min_leaf_lines,
        _variance_impurity,
    )
    cached_rdds = [_cache_blocks(to_blocks(lines, columns, n_rows, edges))]
    recent_trees = ()
    try:
        for tree_id in range(settings.trees):
            if len(recent_trees) == _TREES_PER_CACHE:
                cached_rdds.append(
                    _cache_blocks(
                        cached_rdds[-1].map(partial(_with_margins, recent_trees))
                    )
                )
                recent_trees = ()
                if tree_id % _TREES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            targets = (
                partial(_compute_pseudo_residuals, recent_trees)
                if tree_id
                else _get_signed_labels
            )
            (tree,) = builder.grow(cached_rdds[-1], [tree_id], targets)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            tree.weight = settings.learning_rate if tree_id else 1.0
            recent_trees += (tree.steps(),)
            yield tree
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()


@dataclass(frozen=True)
class _TreeBuilder:
    """Builds the trees of one fit.

    ``impurity`` maps row counts and target sums to node weights and total impurity.
    """

    settings: TreeSettings
    seed: int
    edges: Sequence[np.ndarray]
    draws: np.ndarray
    n_tried: int
    min_leaf: float
    impurity: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    def grow(
        self, blocks: RDD, tree_ids: Sequence[int], targets: _TargetFn
    ) -> list[Tree]:
        """Grow the trees with the given IDs together, on the same targets.

        Uses histogram subtraction: only the smaller of two siblings is aggregated, and the other's
        histogram is derived by subtracting it from the parent's.
        """
        rng = np.random.default_rng([self.seed % 2**64, tree_ids[0]])
        trees = {tree_id: Tree(self.edges) for tree_id in tree_ids}
        bundles = FeatureBundles(self.edges, self.settings.bins)
        queue = [(tree_id, ROOT) for tree_id in tree_ids]
        parent_hists = {}
        batch_size = max(1, _BINS_PER_BATCH // (self.n_tried * self.settings.bins))
        while queue:
            nodes, queue = queue[:batch_size], queue[batch_size:]
            permutations = rng.random((len(nodes), len(self.edges))).argsort()
            features = np.sort(permutations[:, : self.n_tried])
            smaller_keys = [
                (tree_id, trees[tree_id].smaller_sibling(node))
                for tree_id, node in nodes
            ]
            smaller_hists = self._measure(blocks, targets, bundles, trees, smaller_keys)
            hists = []
            for key, smaller_key in zip(nodes, smaller_keys):
                parent_hist = parent_hists.pop(key, None)
                hists.append(
                    smaller_hists[key].copy()
                    if key == smaller_key
                    else parent_hist - smaller_hists[smaller_key]
                )
            feature_hists = bundles.by_feature(np.stack(hists, axis=1))
            best_splits = self._best_splits(
                feature_hists[:, np.arange(len(nodes))[:, None], features]
            )
            for (tree_id, node), candidates, hist, split in zip(
                nodes, features.tolist(), hists, best_splits
            ):
                tree = trees[tree_id]
                tree.nodes[node], candidate_idx, split_bin, *children = split
                if tree.nodes[node].gain > 0:
                    tree.splits[node] = candidates[candidate_idx], split_bin
                    for child, (child_stats, weight) in enumerate(
                        children, start=2 * node
                    ):
                        tree.nodes[child] = child_stats
                        if (
                            child < 2**self.settings.depth
                            and weight >= 2 * self.min_leaf
                        ):
                            queue.append((tree_id, child))
                            parent_hists[tree_id, child] = hist
            queue.sort()
        return list(trees.values())

    def _measure(
        self,
        blocks: RDD,
        targets: _TargetFn,
        bundles: FeatureBundles,
        trees: dict[int, Tree],
        nodes: Sequence[tuple[int, int]],
    ) -> dict[tuple[int, int], np.ndarray]:
        """Compute the histograms of all bundles by tree and node, in as few passes as possible."""
        nodes, hists = sorted(set(nodes)), {}
        use_pairs = targets is _get_labels and bundles.n_bins <= _MAX_PAIRED_BINS
        hist_fn = _label_sums if use_pairs else partial(_target_sums, targets)
        nodes_per_pass = max(
            1, _BINS_PER_PASS // (len(bundles.groups) * bundles.n_bins)
        )
        for start in range(0, len(nodes), nodes_per_pass):
            batch, nodes_by_tree = nodes[start : start + nodes_per_pass], defaultdict(
                list
            )
            for tree_id, node in batch:
                nodes_by_tree[tree_id].append(node)
            requests = [
                (tree_id, trees[tree_id].splits, node_ids)
                for tree_id, node_ids in nodes_by_tree.items()
            ]
            block_hist_fn = partial(hist_fn, self.seed, self.draws, bundles, requests)
            hists.update(zip(batch, sum_over(blocks, block_hist_fn).swapaxes(0, 1)))
        return hists

    def _best_splits(self, sums: np.ndarray) -> Iterator[tuple]:
        """Yield each node's statistics, best candidate index, split bin and weighted children."""
        left = sums.cumsum(axis=-1).reshape(*sums.shape[:2], -1)
        totals = left[:, :, -1:]
        stats = totals, left, totals - left
        weights, (parent_impurity, *child_impurities) = zip(
            *(self.impurity(*node_stats) for node_stats in stats)
        )
        gains = _safe_divide(parent_impurity - sum(child_impurities), weights[0])
        min_child_weight = np.minimum(*weights[1:])
        meets_min_gain = gains >= max(self.settings.min_gain, _MIN_GAIN)
        gains = np.where(
            meets_min_gain
            & (min_child_weight > 0)
            & (min_child_weight >= self.min_leaf),
            gains,
            -1.0,
        )
        for row, best in enumerate(gains.argmax(axis=1).tolist()):
            children = (
                (_make_node(*stats[side][:, row, best]), weights[side][row, best])
                for side in (1, 2)
            )
            parent = _make_node(*totals[:, row, 0], gains[row, best])
            yield parent, *divmod(best, self.settings.bins), *children


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist deserialized: blocks are already bytes, and other levels decompress on every pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _target_sums(
    targets: _TargetFn,
    seed: int,
    draws: np.ndarray,
    bundles: FeatureBundles,
    wanted: Sequence[tuple],
    block: Block,
) -> np.ndarray:
    """Compute node histograms for several trees, evaluating targets only for aggregated rows."""
    router = TreeRouter(block.bins)
    packed_targets = np.zeros(len(block.labels))
    hists = []
    bundled_block = block._replace(
        bins=np.vstack([block.bins, bundles.combine(block.bins)])
    )
    bundle_indices = range(len(block.bins), len(bundled_block.bins))
    for tree_id, splits, nodes in wanted:
        sample_counts = draws.take(random_row_values(block, seed, tree_id))
        rows = router.rows_in_any(splits, nodes, sample_counts > 0)
        packed_targets[rows] = pack_targets(targets(block, rows))
        features_by_node = dict.fromkeys(nodes, bundle_indices)
        hists.append(
            compute_node_histograms(
                bundled_block,
                packed_targets,
                sample_counts,
                splits,
                features_by_node,
                bundles.n_bins,
            )
        )
    return np.concatenate(hists, axis=1)


def _label_sums(
    seed: int,
    draws: np.ndarray,
    bundles: FeatureBundles,
    wanted: Sequence[tuple],
    block: Block,
) -> np.ndarray:
    """Compute ``_target_sums`` for binary labels by counting two bundles at a time."""
    router = TreeRouter(block.bins)
    pairs = pack_bin_pairs(block, bundles)
    hists = []
    sample_threshold = int(np.count_nonzero(draws == 0))
    for tree_id, splits, nodes in wanted:
        random_values = random_row_values(block, seed, tree_id)
        for rows in router.rows_in_each(
            splits, nodes, random_values >= sample_threshold
        ):
            hists.append(
                compute_class_histograms(
                    pairs, rows, draws.take(random_values.take(rows)), bundles
                )
            )
    return np.stack(hists, axis=1)


def _feature_subset_size(
    settings: TreeSettings, n_features: int, default_size: float
) -> int:
    return math.ceil(
        settings.feature_share * n_features if settings.feature_share else default_size
    )


def _make_node(n_lines: float, total: float, gain: float = -1.0) -> Node:
    return Node(float(n_lines), float(total / n_lines) if n_lines else 0.0, float(gain))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)


def _variance_impurity(
    counts: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights and total variance impurity, omitting the split-invariant sum of squares."""
    return counts, -_safe_divide(sums**2, counts)


def _balanced_entropy(
    rate: float, counts: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weighted_counts = np.stack([sums * 0.5 / rate, (counts - sums) * 0.5 / (1 - rate)])
    weights = weighted_counts.sum(axis=0)
    class_probs = np.where(
        weighted_counts > 0, _safe_divide(weighted_counts, weights), 1
    )
    return weights, -(weighted_counts * np.log2(class_probs)).sum(axis=0)


def _set_leaf_return_rates(blocks: RDD, trees: Sequence[Tree]) -> None:
    """Set each leaf's value to the return rate of all its rows, including out-of-bag rows."""
    forest = [(tree.splits, tree.leaves()) for tree in trees]

    def count_leaf_labels(block: Block) -> np.ndarray:
        router = TreeRouter(block.bins)
        labels = block.labels.astype(np.intp)
        counts_by_tree = []
        for splits, leaf_ids in forest:
            leaf_indices = router.places(splits, leaf_ids)
            class_counts = np.bincount(
                leaf_indices + len(leaf_ids) * labels, minlength=2 * len(leaf_ids)
            )
            counts_by_tree.append(class_counts.reshape(2, -1))
        return np.hstack(counts_by_tree)

    leaves = ((tree, leaf) for tree in trees for leaf in tree.leaves())
    for (tree, leaf), n_kept, n_returned in zip(
        leaves, *sum_over(blocks, count_leaf_labels)
    ):
        tree.nodes[leaf] = _make_node(n_kept + n_returned, n_returned)


def _with_margins(trees: TreeSteps, fields: tuple) -> tuple:
    block = Block(*fields)
    return tuple(
        block._replace(
            margins=_compute_margins(trees, block, np.arange(len(block.labels)))
        )
    )


def _compute_margins(trees: TreeSteps, block: Block, rows: np.ndarray) -> np.ndarray:
    router = TreeRouter(block.bins)
    margins = np.broadcast_to(block.margins, block.labels.shape)[rows]
    for splits, leaves, leaf_values in trees:
        margins += leaf_values.take(router.places(splits, leaves).take(rows))
    return margins


def _get_labels(block: Block, rows: np.ndarray) -> np.ndarray:
    return block.labels.take(rows)


def _get_signed_labels(block: Block, rows: np.ndarray) -> np.ndarray:
    return 2 * _get_labels(block, rows) - 1


def _compute_pseudo_residuals(
    recent: TreeSteps, block: Block, rows: np.ndarray
) -> np.ndarray:
    """Return the negative gradient of the deviance, which is MLlib's logistic loss."""
    return 2 * (
        _get_signed_labels(block, rows) - np.tanh(_compute_margins(recent, block, rows))
    )
