"""Ensembles learn a synthetic signal reproducibly and round-trip through save and load."""

import json

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from sendback.models.ensemble import Ensemble, count_feature_splits, training_table
from sendback.models.settings import (
    BoostedSettings,
    ForestSettings,
    settings_from_document,
)
from tests.comparing import pairwise_auc

FEATURE_COLUMNS = ("noise", "strong", "constant", "weak")

SMALL_MODEL_SETTINGS = [
    ForestSettings(trees=8, depth=3, feature_share=0.75),
    ForestSettings(trees=8, depth=3, feature_share=0.75, criterion="entropy"),
    BoostedSettings(trees=4, depth=2, row_share=0.8),
]


@pytest.fixture(scope="module")
def planted(spark):
    return make_lines_with_signal(spark, 3_000)


def make_lines_with_signal(spark, n_lines):
    """Generate order lines that are usually returned when `strong` and `weak` are both high.

    `user_id` is an uninformative categorical column.
    """
    uniform_exprs = {
        name: f"pmod(xxhash64('{name}', id), 1000) / 1000"
        for name in (*FEATURE_COLUMNS, "luck")
    }
    return spark.range(n_lines).selectExpr(
        "id AS order_item_id",
        "pmod(hash(id), 1000) AS user_id",
        "1 AS constant",
        *(f"{uniform_exprs[name]} AS {name}" for name in ("noise", "strong", "weak")),
        f"INT({uniform_exprs['luck']} < IF(strong > 0.5 AND weak > 0.25, 0.9, 0.1)) AS returned",
    )


@pytest.mark.parametrize(
    "settings", SMALL_MODEL_SETTINGS, ids=["gini", "entropy", "boosted"]
)
def test_ensemble_generalises_and_reloads_exactly(spark, planted, settings, tmp_path):
    with training_table(planted.filter("order_item_id >= 600")) as train_df:
        ensemble = Ensemble.fit(train_df, FEATURE_COLUMNS, settings)
    holdout_df = planted.filter("order_item_id < 600")
    predictions = ensemble.with_probability(holdout_df).collect()
    probabilities = [row.probability for row in predictions]
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert pairwise_auc(probabilities, [row.returned for row in predictions]) > 0.85

    importances = ensemble.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["strong"] > importances["weak"] > importances["noise"]
    assert importances["constant"] == 0

    ensemble.save(spark, str(tmp_path / "model"))
    reloaded = Ensemble.load(spark, str(tmp_path / "model"))
    assert reloaded.settings == settings
    assert reloaded.with_probability(holdout_df).collect() == predictions
    n_internal_nodes = sum(tree.numNodes // 2 for tree in ensemble.model.trees)
    split_counts = dict(count_feature_splits(spark, str(tmp_path / "model")).collect())
    assert (
        sum(split_counts.values()) == n_internal_nodes
        and "constant" not in split_counts
    )


def test_entropy_forest_averages_leaf_return_rates_with_imbalanced_labels(planted):
    imbalanced_df = planted.withColumn(
        "returned", planted.returned * (planted.user_id < 400).cast("int")
    )
    with training_table(imbalanced_df) as train_df:
        ensemble = Ensemble.fit(train_df, FEATURE_COLUMNS, SMALL_MODEL_SETTINGS[1])
    assembled_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(imbalanced_df)
    rows = ensemble.model.transform(assembled_df).collect()
    labels = np.array([row.returned for row in rows])
    leaves_by_tree = np.array([row.leaves.toArray() for row in rows], int).T
    rates = [
        (np.bincount(leaf, labels) / np.bincount(leaf))[leaf] for leaf in leaves_by_tree
    ]
    probabilities = [
        row.probability for row in ensemble.with_probability(imbalanced_df).collect()
    ]
    assert probabilities == pytest.approx(np.mean(rates, axis=0))
    assert max(probabilities) < 0.5 and np.mean(probabilities) == pytest.approx(
        labels.mean()
    )
    assert len(set(probabilities)) > 8 and pairwise_auc(probabilities, labels) > 0.75


def test_fit_is_independent_of_partitioning_and_row_order(planted):
    def compute_importances(df):
        with training_table(df) as train_df:
            return Ensemble.fit(
                train_df, FEATURE_COLUMNS, SMALL_MODEL_SETTINGS[0]
            ).importances()

    assert compute_importances(planted) == compute_importances(
        planted.repartition(3).sortWithinPartitions("noise")
    )


def test_fit_is_reproducible_after_cache_eviction(planted):
    with training_table(planted) as train_df:
        expected = Ensemble.fit(
            train_df, FEATURE_COLUMNS, SMALL_MODEL_SETTINGS[0]
        ).importances()
        train_df.unpersist(blocking=True)
        assert (
            Ensemble.fit(
                train_df, FEATURE_COLUMNS, SMALL_MODEL_SETTINGS[0]
            ).importances()
            == expected
        )


def test_training_table_rejects_empty_input(planted):
    with pytest.raises(ValueError, match="no labelled lines"), training_table(
        planted.limit(0)
    ):
        pass


def test_more_bins_allow_finer_splits(planted):
    df = planted.withColumn("returned", (planted.strong > 0.512).cast("int"))

    def count_misclassified(bins):
        settings = BoostedSettings(trees=1, depth=1, bins=bins)
        with training_table(df) as train_df:
            scored_df = Ensemble.fit(train_df, ["strong"], settings).with_probability(
                train_df
            )
            return scored_df.filter("INT(probability > 0.5) != returned").count()

    assert count_misclassified(1024) == 0 < count_misclassified(32)


@pytest.mark.parametrize("settings", SMALL_MODEL_SETTINGS)
def test_settings_round_trip_through_json(settings):
    assert (
        settings_from_document(json.loads(json.dumps(settings.to_document())))
        == settings
    )


@pytest.mark.parametrize(
    "document",
    [
        {"family": "svm"},
        {"family": "forest", "trees": 0},
        {"family": "forest", "criterion": "luck"},
        {"family": "forest", "learning_rate": 0.1},
        {"family": "boosted", "row_share": 1.5},
    ],
)
def test_rejects_invalid_settings(document):
    with pytest.raises((ValueError, TypeError), match=list(document)[-1]):
        settings_from_document(document)
