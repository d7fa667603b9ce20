"""Train, apply, inspect and persist a tree ensemble over named numeric columns."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from itertools import zip_longest

from pyspark import SparkContext
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.models import learners, leaves
from sendback.models.binned_ensemble import BinnedEnsemble
from sendback.models.binned_trees import Tree
from sendback.models.settings import TreeSettings, settings_from_document
from sendback.models.tree_files import to_mllib_model
from sendback.operators.splitting import SEED
from sendback.shop import LABEL, LINE_ID
from sendback.sources import files
from sendback.sources.scratch import ensure_checkpoint_dir

_MODEL_CLASSES = {
    model.__name__: model
    for model in (
        RandomForestRegressionModel,
        RandomForestClassificationModel,
        GBTClassificationModel,
    )
}

# Starting a training task costs about as much as processing this many rows.
_TASK_OVERHEAD_ROWS = 5_000
_MAX_ROWS_PER_TASK = 1_000_000

# Below this row count, much of the training time is task startup, which is cheaper in the JVM.
BINNED_FROM_LINES = 500_000

_binning_allowed: ContextVar[bool] = ContextVar("may_bin", default=False)


@contextmanager
def binned_fits() -> Iterator[None]:
    """Enable the ``binned_trees`` trainer for large fits in a ``with`` block or decorated job.

    It uses the same rows and settings as MLlib and is equally reproducible, but draws different
    samples. Results therefore differ from MLlib's as they would with a different seed.
    """
    token = _binning_allowed.set(True)
    try:
        yield
    finally:
        _binning_allowed.reset(token)


def get_binned_fit_row_count(lines: DataFrame) -> int | None:
    """Return the row count if ``binned_fits`` is active and the input is large enough, or None."""
    if _binning_allowed.get() and (n_rows := lines.count()) >= BINNED_FROM_LINES:
        return n_rows
    return None


@contextmanager
def training_table(
    lines: DataFrame, n_rows: int | None = None, n_folds: int = 1
) -> Iterator[DataFrame]:
    """Cache the training data, with partitioning determined only by line IDs and ``n_folds``.

    MLlib samples rows by partition and position. Deterministic partitioning and ordering make a
    seeded fit reproducible on any cluster, regardless of concurrent jobs or partitions recomputed
    after executor loss. Folds are trained concurrently, so each needs fewer tasks. Pass ``n_rows``
    if it can be obtained more cheaply than by counting ``lines``.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    n_rows = lines.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("there are no labelled lines to train on")
    n_partitions = _training_partition_count(n_rows, n_folds)
    train_df = lines.repartition(n_partitions, LINE_ID).sortWithinPartitions(LINE_ID)
    try:
        train_df.persist().count()
        yield train_df
    finally:
        train_df.unpersist()


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits on ``n_rows`` rows may run concurrently. This never affects results.

    Small fits leave most cores idle. Large ones saturate the cluster on their own, and since each
    caches a copy of the data, running several would only exhaust its memory.
    """
    return max(
        1, spark.sparkContext.defaultParallelism * _MAX_ROWS_PER_TASK // max(1, n_rows)
    )


@dataclass(frozen=True)
class Ensemble:
    """A fitted MLlib model with its settings and ordered feature columns.

    A random forest classifier also stores the return rate of each leaf.
    """

    columns: tuple[str, ...]
    settings: TreeSettings
    model: Model
    leaf_rates: leaves.LeafRates | None = None

    @classmethod
    def fit(
        cls,
        lines: DataFrame,
        columns: Sequence[str],
        settings: TreeSettings,
        seed: int = SEED,
        stop_on: Column | None = None,
    ) -> "Ensemble":
        """Train on the non-null feature ``columns`` of a ``training_table``.

        For boosting, ``stop_on`` flags the validation rows held out for early stopping. Training
        ends before the first tree that does not reduce the validation loss.
        """
        if stop_on is None and (n_rows := get_binned_fit_row_count(lines)):
            trees = BinnedEnsemble.fit(lines, columns, n_rows, settings, seed).trees
            return cls.of_trees(lines.sparkSession, columns, settings, trees)
        train_df = _assemble_features(lines, columns)
        estimator = settings.estimator(LABEL, seed)
        if stop_on is not None:
            flagged_df = train_df.select("features", LABEL, stop_on.alias("validates"))
            estimator.setParams(validationIndicatorCol="validates", validationTol=0.0)
            model = estimator.fit(flagged_df)
            return cls(
                tuple(columns), replace(settings, trees=model.getNumTrees), model
            )
        train_df = train_df.select("features", LABEL)
        if not isinstance(estimator, learners.RandomForestClassifier):
            return cls(tuple(columns), settings, estimator.fit(train_df))
        model = estimator.fit(leaves.with_class_weights(train_df))
        leaf_rates = leaves.compute_leaf_rates(model.transform(train_df))
        return cls(tuple(columns), settings, model, leaf_rates)

    @classmethod
    def of_trees(
        cls,
        spark: SparkSession,
        columns: Sequence[str],
        settings: TreeSettings,
        trees: list[Tree],
    ) -> "Ensemble":
        """Build an ensemble from ``binned_trees`` output, possibly only its first trees."""
        model = to_mllib_model(spark, settings.family, trees)
        return cls(tuple(columns), replace(settings, trees=len(trees)), model)

    def with_probability(self, lines: DataFrame) -> DataFrame:
        """Add a ``probability`` column with each order line's predicted return probability."""
        scored_df = self.model.transform(_assemble_features(lines, self.columns))
        if self.leaf_rates:
            probability = leaves.mean_leaf_rate(self.leaf_rates)
        elif isinstance(self.model, RandomForestRegressionModel):
            probability = F.col("prediction")
        else:
            probability = vector_to_array(F.col("probability"))[1]
        return scored_df.select(*lines.columns, probability.alias("probability"))

    def cut(self, trees: int) -> "Ensemble":
        """Truncate a boosted ensemble to its first ``trees``, equivalent to a fit of that size."""
        if trees == self.settings.trees:
            return self
        if (
            not isinstance(self.model, GBTClassificationModel)
            or trees > self.settings.trees
        ):
            raise ValueError(
                f"only {trees} or more boosted trees can be cut to {trees}"
            )
        java_package = SparkContext._jvm.org.apache.spark.ml.classification
        java_model = self.model._java_obj
        trees_and_weights = java_model.trees()[:trees], java_model.treeWeights()[:trees]
        truncated = java_package.GBTClassificationModel(
            java_model.uid(), *trees_and_weights
        )
        model = learners.GBTClassificationModel(truncated)
        return Ensemble(self.columns, replace(self.settings, trees=trees), model)

    def staged_losses(self, lines: DataFrame) -> list[float]:
        """Return the log loss after each boosting iteration, computed in a single pass."""
        features_df = _assemble_features(lines, self.columns).select("features", LABEL)
        eval_df = features_df.toDF("features", self.model.getLabelCol())
        # MLlib reports the deviance, which is twice the log loss.
        return [deviance / 2 for deviance in self.model.evaluateEachIteration(eval_df)]

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances by column."""
        importances = self.model.featureImportances.toArray().tolist()
        return dict(zip_longest(self.columns, importances, fillvalue=0.0))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, its settings and the feature column order to a new directory."""
        self.model.write().session(spark).save(f"{folder}/trees")
        metadata = {
            "model_class": type(self.model).__name__,
            "columns": self.columns,
            "settings": self.settings.to_document(),
            "leaf_rates": self.leaf_rates,
        }
        files.write_json(spark, f"{folder}/ensemble.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ensemble":
        """Load an ensemble written by ``save``."""
        metadata = files.read_json(spark, f"{folder}/ensemble.json")
        reader = _MODEL_CLASSES[metadata["model_class"]].read().session(spark)
        settings = settings_from_document(metadata["settings"])
        model = reader.load(f"{folder}/trees")
        return cls(
            tuple(metadata["columns"]), settings, model, metadata.get("leaf_rates")
        )


def count_feature_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the splits (``n_splits``) on each ``feature`` in a saved ``Ensemble``."""
    columns = F.lit(files.read_json(spark, f"{folder}/ensemble.json")["columns"])
    return (
        spark.read.parquet(f"{folder}/trees/data")
        .filter(F.col("nodeData.leftChild") >= 0)
        .groupBy(columns[F.col("nodeData.split.featureIndex")].alias("feature"))
        .agg(F.count("*").alias("n_splits"))
    )


def _training_partition_count(n_rows: int, n_folds: int) -> int:
    """Balance task overhead against task duration. Powers of two fill most clusters evenly."""
    balanced_count = math.sqrt(n_rows / n_folds / _TASK_OVERHEAD_ROWS)
    return 2 ** math.ceil(
        math.log2(max(1, balanced_count, n_rows / _MAX_ROWS_PER_TASK))
    )


def _assemble_features(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        lines
    )
