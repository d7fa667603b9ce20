"""Vectorized batch inference for trees trained on binned features.

Hyperparameter search and feature elimination evaluate many models and persist none. Converting each
to an MLlib model, which scores row by row, would cost about as much as training it.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendback.models.binned_trees import Tree, TreeSteps, grow_boosted, grow_forest
from sendback.models.histograms import Block, TreeRouter, sum_over, to_bins
from sendback.models.settings import BoostedSettings, TreeSettings

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CONCURRENT_BATCHES = 8


@dataclass(frozen=True)
class BinnedEnsemble:
    """An in-memory model that scores like an ``Ensemble`` of the same trees but cannot be saved."""

    columns: tuple[str, ...]
    settings: TreeSettings
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        lines: DataFrame,
        columns: Sequence[str],
        n_rows: int,
        settings: TreeSettings,
        seed: int,
    ) -> "BinnedEnsemble":
        """Train on the non-null feature ``columns`` of a ``training_table`` with ``n_rows``."""
        train_fn = (
            grow_boosted if isinstance(settings, BoostedSettings) else grow_forest
        )
        return cls(
            tuple(columns),
            settings,
            list(train_fn(lines, columns, n_rows, settings, seed)),
        )

    def with_probability(self, lines: DataFrame) -> DataFrame:
        """Add a ``probability`` column with each order line's predicted return probability."""
        edges = self.trees[0].edges
        predict = self._chances()

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            while chunk := list(islice(batches, _MAX_CONCURRENT_BATCHES)):
                yield pa.array(predict(_bin_features(pa.concat_arrays(chunk), edges)))

        features = F.struct(
            *(F.col(name).cast("double").alias(name) for name in self.columns)
        )
        return lines.select("*", probability(features).alias("probability"))

    def cut(self, trees: int) -> "BinnedEnsemble":
        """Truncate a boosted ensemble to its first ``trees``, equivalent to a fit of that size."""
        if trees == self.settings.trees:
            return self
        if (
            not isinstance(self.settings, BoostedSettings)
            or trees > self.settings.trees
        ):
            raise ValueError(
                f"only {trees} or more boosted trees can be cut to {trees}"
            )
        return BinnedEnsemble(
            self.columns, replace(self.settings, trees=trees), self.trees[:trees]
        )

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances, weighting forest trees equally."""
        totals = np.zeros(len(self.columns))
        for tree in self.trees:
            gains = np.zeros_like(totals)
            for node, (feature, _) in tree.splits.items():
                gains[feature] += tree.nodes[node].gain * tree.nodes[node].n_lines
            totals += (
                gains
                if isinstance(self.settings, BoostedSettings)
                else gains / (gains.sum() or 1)
            )
        return dict(zip(self.columns, (totals / (totals.sum() or 1)).tolist()))

    def accuracy(self, blocks: RDD) -> float:
        """Return the accuracy on blocks binned with the same edges as the training data."""
        predict = self._chances()

        def count_outcomes(block: Block) -> np.ndarray:
            return np.bincount((predict(block.bins) > 0.5) == block.labels, minlength=2)

        n_incorrect, n_correct = sum_over(blocks, count_outcomes).tolist()
        return n_correct / (n_incorrect + n_correct)

    def _chances(self) -> Callable[[np.ndarray], np.ndarray]:
        is_boosted = isinstance(self.settings, BoostedSettings)
        return partial(
            _predict_probabilities, [tree.steps() for tree in self.trees], is_boosted
        )


def _bin_features(lines: pa.Array, edges: Sequence[np.ndarray]) -> np.ndarray:
    features = [column.to_numpy(zero_copy_only=False) for column in lines.flatten()]
    if any(np.isnan(values).any() for values in features):
        raise ValueError("features must be numbers")
    return to_bins(features, edges)


def _predict_probabilities(
    trees: TreeSteps, is_boosted: bool, bins: np.ndarray
) -> np.ndarray:
    router = TreeRouter(bins)
    scores = np.zeros(bins.shape[1])
    for splits, leaves, leaf_values in trees:
        scores += leaf_values.take(router.places(splits, leaves))
    return 1 - 1 / (1 + np.exp(2 * scores)) if is_boosted else scores / len(trees)
