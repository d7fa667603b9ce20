"""Bin training rows into blocks and aggregate per-node histograms over them with Spark.

A row takes one byte per feature regardless of the number of trees, because each tree's sample is
regenerated from its seed on demand. All sums are over integers, so results do not depend on task
completion order or on how blocks are assigned to tasks.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, reduce
from operator import add, iadd, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendback.shop import LABEL, LINE_ID

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Targets lie within [-4, 4] and are quantized to steps of 1 / _QUANTIZATION_STEPS. With these sizes
# one double holds both a block's row count and, in multiples of _COUNT_OFFSET, its target sum.
_BLOCK_ROWS = 2**17
_QUANTIZATION_STEPS = 2**15
_COUNT_OFFSET = 2**18

# As in MLlib, bin edges are estimated from a sample. All rows are then binned and trained on.
_EDGE_SAMPLE_ROWS = 20_000
_MIN_LINES_PER_TASK = 600_000
_RANDOM_RANGE = 2**16
_SPLIT_CACHE_SIZE = 2**10

# Maps each internal node to (feature, last bin that goes left). Node n has children 2n and 2n + 1.
Splits = Mapping[int, tuple[int, int]]
ROOT = 1


class Block(NamedTuple):
    """A block of binned rows.

    ``bins`` has shape (features, rows). ``margins`` holds the cumulative boosting scores so far.
    """

    key: int
    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray | float = 0.0


class TreeRouter:
    """Routes binned rows to tree nodes using bitmasks. Split masks are cached across trees."""

    def __init__(self, bins: np.ndarray) -> None:
        self._n_lines = bins.shape[1]
        self._everything = np.packbits(np.ones(self._n_lines, bool))
        self._goes_left = lru_cache(_SPLIT_CACHE_SIZE)(
            lambda feature, split_bin: np.packbits(bins[feature] <= split_bin)
        )

    def rows_in_each(
        self, splits: Splits, nodes: Iterable[int], sample_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the indices of the sampled rows in each node."""
        for bitmask in self._members(splits, nodes, np.packbits(sample_mask)):
            yield self._rows(bitmask)

    def rows_in_any(
        self, splits: Splits, nodes: Iterable[int], sample_mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the sampled rows that fall into any of the given nodes."""
        return self._rows(
            reduce(or_, self._members(splits, nodes, np.packbits(sample_mask)))
        )

    def places(self, splits: Splits, leaves: Sequence[int]) -> np.ndarray:
        """Return each row's leaf as an index into ``leaves``, the tree's full list of leaves."""
        bit_planes = [
            np.zeros_like(self._everything) for _ in range(len(splits).bit_length())
        ]
        for leaf_idx, bitmask in enumerate(
            self._members(splits, leaves, self._everything)
        ):
            for bit, plane in enumerate(bit_planes):
                if leaf_idx >> bit & 1:
                    plane |= bitmask
        leaf_indices = np.zeros(self._n_lines, np.min_scalar_type(len(splits)))
        for plane in reversed(bit_planes):
            leaf_indices += leaf_indices + np.unpackbits(plane, count=self._n_lines)
        return leaf_indices

    def _members(
        self, splits: Splits, nodes: Iterable[int], root_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        path = [(ROOT, root_mask)]
        for node in nodes:
            depth = node.bit_length()
            while len(path) > depth or path[-1][0] != node >> (depth - len(path)):
                path.pop()
            while len(path) < depth:
                (parent, parent_mask), child = path[-1], node >> (depth - len(path) - 1)
                left_mask = self._goes_left(*splits[parent])
                path.append(
                    (child, parent_mask & (~left_mask if child % 2 else left_mask))
                )
            yield path[-1][1]

    def _rows(self, bitmask: np.ndarray) -> np.ndarray:
        return np.unpackbits(bitmask, count=self._n_lines).view(bool).nonzero()[0]


class FeatureBundles:
    """Bundles low-cardinality features, such as flags, so that each bundle needs one histogram."""

    def __init__(self, edges: Sequence[np.ndarray], n_bins: int) -> None:
        self.n_bins = n_bins
        self._sizes = [len(feature_edges) + 1 for feature_edges in edges]
        self.groups = [[]]
        for feature in np.argsort(self._sizes, kind="stable").tolist():
            if math.prod(self._sizes[i] for i in (*self.groups[-1], feature)) > n_bins:
                self.groups.append([])
            self.groups[-1].append(feature)

    def combine(self, bins: np.ndarray) -> np.ndarray:
        """Return joint bin indices of shape (bundles, rows), one bin per combination of bins."""
        bundled_bins = bins[[group[0] for group in self.groups]]
        bundled_bins = bundled_bins.astype(np.min_scalar_type(self.n_bins), copy=False)
        for joint_bins, group in zip(bundled_bins, self.groups):
            for feature in group[1:]:
                joint_bins *= self._sizes[feature]
                joint_bins += bins[feature]
        return bundled_bins

    def by_feature(self, bundle_hists: np.ndarray) -> np.ndarray:
        """Marginalize per-bundle histograms into per-feature histograms."""
        feature_hists = np.zeros(
            (*bundle_hists.shape[:2], len(self._sizes), self.n_bins)
        )
        for bundle_idx, group in enumerate(self.groups):
            sizes = [self._sizes[feature] for feature in group]
            joint_hist = bundle_hists[:, :, bundle_idx, : math.prod(sizes)]
            for i, (feature, size) in enumerate(zip(group, sizes)):
                reshaped = joint_hist.reshape(
                    *bundle_hists.shape[:2], math.prod(sizes[:i]), size, -1
                )
                feature_hists[:, :, feature, :size] = reshaped.sum(axis=(2, 4))
        return feature_hists


def compute_bin_edges(
    lines: DataFrame, columns: Sequence[str], n_rows: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Return each column's upper edges for at most ``n_bins`` quantile bins, except the last."""
    fraction = min(1.0, max(_EDGE_SAMPLE_ROWS, n_bins**2) / n_rows)
    sample = lines.select(*columns).sample(fraction=fraction, seed=seed).toArrow()
    return [
        _quantile_edges(column.to_numpy().astype(float), n_bins)
        for column in sample.columns
    ]


def to_bins(features: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Discretize feature values into bin indices of shape (features, rows)."""
    dtype = np.min_scalar_type(max(map(len, edges)))
    return np.array(
        [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, features)
        ],
        dtype,
    )


def to_blocks(
    lines: DataFrame, columns: Sequence[str], n_rows: int, edges: Sequence[np.ndarray]
) -> RDD:
    """Bin each partition of a ``training_table`` into blocks, stored as plain tuples."""
    numeric_cols = (F.col(name).cast("double") for name in (LABEL, *columns))
    blocks_df = lines.select(F.xxhash64(LINE_ID), *numeric_cols).mapInArrow(
        lambda batches: _pack_blocks(batches, edges), "block binary"
    )
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(parallelism, math.ceil(n_rows / _MIN_LINES_PER_TASK))
    return blocks_df.coalesce(n_partitions).rdd.map(lambda row: pickle.loads(row.block))


def select_block_features(blocks: RDD, features: Sequence[int]) -> RDD:
    """Project each block onto the given feature indices."""
    feature_indices = list(features)

    def project_block(fields: tuple) -> tuple:
        block = Block(*fields)
        return tuple(block._replace(bins=block.bins[feature_indices]))

    return blocks.map(project_block)


def sum_over(blocks: RDD, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Sum ``measure`` over all blocks, with a tree reduction when there are many partitions."""

    def sum_partition(partition: Iterator[tuple]) -> list[np.ndarray]:
        # Python workers run garbage collection after each task. Rescanning all imported modules
        # would take as long as a short pass.
        if not gc.get_freeze_count():
            gc.freeze()
        return [reduce(iadd, (measure(Block(*fields)) for fields in partition), 0.0)]

    partial_sums = blocks.mapPartitions(sum_partition)
    return (
        partial_sums.treeReduce(add)
        if partial_sums.getNumPartitions() > 16
        else partial_sums.reduce(add)
    )


def random_row_values(block: Block, seed: int, tree_id: int) -> np.ndarray:
    """Return a reproducible random 16-bit integer for each row."""
    bit_generator = np.random.PCG64([seed % 2**64, block.key, tree_id])
    n_rows = len(block.labels)
    return bit_generator.random_raw(math.ceil(n_rows / 4)).view(np.uint16)[:n_rows]


def draws_by_lot(fraction: float, with_replacement: bool) -> np.ndarray:
    """Build a lookup table from a row's random value to its sample count at this sampling rate."""
    poisson_pmf = [
        math.exp(-fraction) * fraction**n / math.factorial(n) for n in range(12)
    ]
    cdf = np.cumsum(poisson_pmf) if with_replacement else [1 - fraction]
    return np.searchsorted(
        cdf, (np.arange(_RANDOM_RANGE) + 0.5) / _RANDOM_RANGE
    ).astype(np.uint8)


def pack_targets(targets: np.ndarray) -> np.ndarray:
    """Pack each quantized target with a count of one, for ``compute_node_histograms``."""
    return np.rint(targets * float(_QUANTIZATION_STEPS)) * _COUNT_OFFSET + 1


def compute_node_histograms(
    block: Block,
    packed_targets: np.ndarray,
    sample_counts: np.ndarray,
    splits: Splits,
    features_by_node: Mapping[int, Sequence[int]],
    n_bins: int,
) -> np.ndarray:
    """Return the count and target sum of the sampled rows by node, feature and bin."""

    def build_histograms(rows: np.ndarray, features: Sequence[int]) -> list[np.ndarray]:
        weights = packed_targets.take(rows) * sample_counts.take(rows)
        return [
            np.bincount(block.bins[feature].take(rows), weights, n_bins)
            for feature in features
        ]

    rows_by_node = TreeRouter(block.bins).rows_in_each(
        splits, features_by_node, sample_counts > 0
    )
    packed_sums = np.array(
        list(map(build_histograms, rows_by_node, features_by_node.values()))
    )
    target_sums = np.floor(packed_sums / _COUNT_OFFSET)
    return np.stack(
        [packed_sums - target_sums * _COUNT_OFFSET, target_sums / _QUANTIZATION_STEPS]
    )


def pack_bin_pairs(block: Block, bundles: FeatureBundles) -> np.ndarray:
    """Encode each row's label and bins as one index per bundle pair, with shape (rows, pairs)."""
    bundled_bins = bundles.combine(block.bins)
    n_bins = bundles.n_bins
    n_pairs = math.ceil(len(bundled_bins) / 2)
    dtype = np.min_scalar_type(2 * n_pairs * n_bins**2)
    pair_label_ids = 2 * np.arange(n_pairs, dtype=dtype)[:, None] + block.labels.astype(
        dtype
    )
    pairs = (pair_label_ids * n_bins + bundled_bins[::2]) * n_bins
    pairs[: len(bundled_bins) // 2] += bundled_bins[1::2]
    return np.ascontiguousarray(pairs.T)


def compute_class_histograms(
    pairs: np.ndarray,
    rows: np.ndarray,
    sample_counts: np.ndarray,
    bundles: FeatureBundles,
) -> np.ndarray:
    """Compute one node's label histograms from its sampled ``rows`` of ``pack_bin_pairs`` output.

    The result matches ``compute_node_histograms``, but binary labels only need to be counted, and
    one joint count covers two bundles.
    """
    repeated_rows = [
        rows.take((sample_counts > n).nonzero()[0])
        for n in range(1, sample_counts.max(initial=0))
    ]
    shape = pairs.shape[1], 2, bundles.n_bins, bundles.n_bins
    sampled_pairs = pairs.take(np.concatenate([rows, *repeated_rows]), axis=0)
    joint_hist = np.bincount(sampled_pairs.ravel(), minlength=math.prod(shape)).reshape(
        shape
    )
    hists = np.concatenate(
        [np.einsum("plab->lpa", joint_hist), np.einsum("plab->lpb", joint_hist)], axis=2
    )
    hists[0] += hists[1]
    return hists.reshape(2, -1, bundles.n_bins)[:, : len(bundles.groups)]


def _quantile_edges(sample: np.ndarray, n_bins: int) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts[:-1])
    edge_indices = [-1]
    for target_rank in np.arange(1, n_bins) * len(sample) / n_bins:
        # A frequent value can span several quantiles; their edges shift to the following values.
        edge_indices.append(
            max(edge_indices[-1] + 1, np.abs(cumulative_counts - target_rank).argmin())
        )
    return midpoints[[i for i in edge_indices[1:] if i < len(midpoints)]]


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    parts = [_batch_to_block(batch, edges) for batch in batches if len(batch)]
    if not parts:
        return
    bins = np.hstack([part.bins for part in parts])
    labels = np.hstack([part.labels for part in parts])
    n_blocks = math.ceil(len(labels) / _BLOCK_ROWS)
    chunks = zip(
        np.array_split(bins, n_blocks, axis=1), np.array_split(labels, n_blocks)
    )
    for key, (block_bins, block_labels) in enumerate(chunks, start=parts[0].key):
        block = key, np.ascontiguousarray(block_bins), block_labels
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _batch_to_block(batch: pa.RecordBatch, edges: Sequence[np.ndarray]) -> Block:
    keys, labels, *features = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    if not np.isin(labels, (0, 1)).all() or not np.isfinite(features).all():
        raise ValueError("labels must be 0 or 1, and features finite numbers")
    return Block(int(keys[0]) % 2**64, to_bins(features, edges), labels.astype(np.int8))
