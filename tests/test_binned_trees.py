"""Histogram-based trees are reproducible and match MLlib when sampling is disabled."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sendback.models import binned_trees, ensemble, histograms
from sendback.models.binned_ensemble import BinnedEnsemble
from sendback.models.ensemble import (
    Ensemble,
    binned_fits,
    count_feature_splits,
    training_table,
)
from sendback.models.settings import BoostedSettings, ForestSettings
from tests.comparing import pairwise_auc
from tests.test_models import (
    FEATURE_COLUMNS,
    SMALL_MODEL_SETTINGS,
    make_lines_with_signal,
)


@pytest.fixture(autouse=True)
def any_size_is_large(monkeypatch):
    monkeypatch.setattr(ensemble, "BINNED_FROM_LINES", 1)


@pytest.fixture(scope="module")
def table(spark):
    """Synthetic training data in two partitions, rounded so each distinct value has its own bin."""
    rounded_columns = {name: F.round(name, 1) for name in FEATURE_COLUMNS}
    with training_table(
        make_lines_with_signal(spark, 6_000).withColumns(rounded_columns)
    ) as train_df:
        yield train_df


def fit_binned(df, settings, seed=1):
    with binned_fits():
        return Ensemble.fit(df, FEATURE_COLUMNS, settings, seed)


def predict_probabilities(model, df):
    return model.with_probability(df).toArrow()["probability"].to_pylist()


def vectors(df):
    return VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(df)


def test_boosting_without_sampling_matches_mllib(table, monkeypatch):
    monkeypatch.setattr(binned_trees, "_TREES_PER_CACHE", 2)
    monkeypatch.setattr(binned_trees, "_TREES_PER_CHECKPOINT", 4)
    settings = BoostedSettings(trees=7, depth=3, min_leaf_lines=200, min_gain=0.0005)
    binned = fit_binned(table, settings)
    mllib = Ensemble.fit(table, FEATURE_COLUMNS, settings)
    assert predict_probabilities(binned, table) == pytest.approx(
        predict_probabilities(mllib, table), abs=1e-5
    )
    assert binned.importances() == pytest.approx(mllib.importances(), abs=1e-5)
    assert binned.staged_losses(table) == pytest.approx(
        mllib.staged_losses(table), abs=1e-6
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_forest_without_sampling_matches_mllib(table, criterion, monkeypatch):
    # MLlib prunes sibling leaves that predict the same class, so compare only the root for entropy.
    depth = 4 if criterion == "gini" else 1
    settings = ForestSettings(
        1, depth, feature_share=1, min_leaf_share=0.05, criterion=criterion
    )
    estimator = settings.estimator("returned", 1).setBootstrap(False)
    unit_weights = histograms.draws_by_lot(1, with_replacement=False)
    monkeypatch.setattr(ForestSettings, "estimator", lambda *_: estimator)
    monkeypatch.setattr(binned_trees, "draws_by_lot", lambda *_, **__: unit_weights)
    binned = fit_binned(table, settings)
    mllib = Ensemble.fit(table, FEATURE_COLUMNS, settings)
    assert predict_probabilities(binned, table) == pytest.approx(
        predict_probabilities(mllib, table), abs=1e-12
    )
    assert binned.importances() == pytest.approx(mllib.importances(), abs=1e-9)


@pytest.mark.parametrize(
    "settings", SMALL_MODEL_SETTINGS, ids=["gini", "entropy", "boosted"]
)
def test_binned_model_generalises_and_reloads_exactly(spark, table, settings, tmp_path):
    fitted = fit_binned(table.filter("order_item_id >= 600"), settings)
    holdout_df = table.filter("order_item_id < 600")
    probabilities = predict_probabilities(fitted, holdout_df)
    labels = [row.returned for row in holdout_df.collect()]
    assert (
        pairwise_auc(probabilities, labels) > 0.85
        and 0 <= min(probabilities)
        and max(probabilities) <= 1
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)
    fitted.save(spark, str(tmp_path))
    assert (
        predict_probabilities(Ensemble.load(spark, str(tmp_path)), holdout_df)
        == probabilities
    )
    split_counts = dict(count_feature_splits(spark, str(tmp_path)).collect())
    assert sum(split_counts.values()) == sum(
        tree.numNodes // 2 for tree in fitted.model.trees
    )


@pytest.mark.parametrize(
    "settings", SMALL_MODEL_SETTINGS, ids=["gini", "entropy", "boosted"]
)
def test_batch_scoring_matches_mllib(spark, table, settings):
    binned = BinnedEnsemble.fit(table, FEATURE_COLUMNS, 6_000, settings, seed=1)
    mllib = Ensemble.of_trees(spark, FEATURE_COLUMNS, settings, binned.trees)
    if isinstance(settings, BoostedSettings):
        binned, mllib = binned.cut(2), mllib.cut(2)
    feature, last_bin = binned.trees[0].splits[histograms.ROOT]
    name = FEATURE_COLUMNS[feature]
    threshold = float(binned.trees[0].edges[feature][last_bin])
    boundary_col = F.when(F.col("order_item_id") < 500, threshold).otherwise(
        F.col(name)
    )
    df = table.withColumn(name, boundary_col).orderBy("order_item_id")
    assert predict_probabilities(binned, df) == pytest.approx(
        predict_probabilities(mllib, df), abs=1e-15
    )
    assert binned.importances() == pytest.approx(mllib.importances(), abs=1e-12)


def test_entropy_leaves_predict_return_rate_over_all_training_rows(table):
    fitted = fit_binned(table, replace(SMALL_MODEL_SETTINGS[1], row_share=0.3))
    rows = fitted.model.setLeafCol("leaves").transform(vectors(table)).collect()
    labels = np.array([row.returned for row in rows])
    leaves_by_tree = np.array([row.leaves.toArray() for row in rows], int).T
    rates = [
        (np.bincount(leaf, labels) / np.bincount(leaf))[leaf] for leaf in leaves_by_tree
    ]
    assert predict_probabilities(fitted, table) == pytest.approx(np.mean(rates, axis=0))


def test_fit_depends_on_seed_but_not_task_or_tree_count(table, monkeypatch):
    settings = SMALL_MODEL_SETTINGS[2]
    single_task_probabilities = predict_probabilities(
        fit_binned(table, settings), table
    )
    monkeypatch.setattr(histograms, "_MIN_LINES_PER_TASK", 1)
    larger_model = fit_binned(table, replace(settings, trees=6))
    assert (
        predict_probabilities(larger_model.cut(settings.trees), table)
        == single_task_probabilities
    )
    assert (
        predict_probabilities(fit_binned(table, settings, seed=2), table)
        != single_task_probabilities
    )


def test_sample_weights_match_requested_fraction():
    poisson, bernoulli = (
        histograms.draws_by_lot(0.7, with_replacement)
        for with_replacement in (True, False)
    )
    assert [poisson.mean(), poisson.var(), bernoulli.mean()] == pytest.approx(
        [0.7] * 3, abs=1e-3
    )
    assert bernoulli.max() == 1


@pytest.mark.parametrize("target", [-4.0, 4.0])
def test_histogram_sums_are_exact_at_max_bin_count(target):
    ones = np.ones(histograms._BLOCK_ROWS, np.uint8)
    block = histograms.Block(0, ones[None], ones)
    packed_targets = histograms.pack_targets(target * ones)
    sums = histograms.compute_node_histograms(
        block, packed_targets, ones, {}, {histograms.ROOT: [0]}, n_bins=2
    )
    assert sums.ravel().tolist() == [0, len(ones), 0, target * len(ones)]


def test_rejects_nan_features(table):
    col_with_nan = F.expr("IF(order_item_id = 7, DOUBLE('nan'), weak)")
    with pytest.raises(Exception, match="features finite numbers"):
        fit_binned(table.withColumn("weak", col_with_nan), SMALL_MODEL_SETTINGS[0])
