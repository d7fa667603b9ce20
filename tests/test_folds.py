"""Tests for random splits, and for out-of-fold encodings against a pure-Python reference."""

import math
from collections import Counter
from statistics import correlation, fmean

import pytest
from pyspark.sql import functions as F

from sendback.models.feature_sets import FINAL_ENCODING, FINAL_FEATURES
from sendback.operators.encoding import Encoding
from sendback.operators.splitting import with_folds
from sendback.plans.encodings import encoded_lines, folds
from sendback.plans.lines import read_known
from sendback.shop import SCORED_CATEGORIES
from tests.comparing import assert_same_rows, run_sql_definition, pairwise_auc


def load_pooled_lines(folder, known):
    lines = run_sql_definition(folder, "pooled_lines").to_pylist()
    return [line for line in lines if line["known"] == known]


def get_final_encoding_level(line, feature, singleton_users=()):
    if feature == "user_id" and line[feature] in singleton_users:
        return "misc"
    return "-1" if line[feature] is None else str(line[feature])


class OutOfFoldWoeReference:
    """Reference weight of evidence (WoE) for the final encoding, refitted per held-out fold."""

    def __init__(self, folder, fold_of):
        self.known = load_pooled_lines(folder, 1)
        user_counts = Counter(line["user_id"] for line in self.known)
        self.single_users = {user for user, count in user_counts.items() if count == 1}
        self.counts, self.totals = Counter(), Counter()
        for line in self.known:
            for fold in set(range(5)) - {fold_of[line["order_item_id"]]}:
                self.totals[fold, line["returned"]] += 1
                for feature in FINAL_ENCODING.features:
                    level = get_final_encoding_level(line, feature, self.single_users)
                    self.counts[fold, feature, level, line["returned"]] += 1

    def score(self, line, feature, fold):
        level = get_final_encoding_level(
            line, feature, self.single_users if line["known"] else ()
        )
        negative_share, positive_share = (
            self.counts[fold, feature, level, label] / self.totals[fold, label]
            or 0.00001
            for label in (0, 1)
        )
        return round(math.log(negative_share / positive_share), 4)

    def blended(self, line):
        features = FINAL_ENCODING.features
        return [
            sum(self.score(line, name, fold) for fold in range(5)) / 5
            for name in features
        ]


@pytest.fixture(scope="module")
def fold_of(spark, awkward):
    return dict(folds.stratified_folds(spark, awkward).drop("returned").collect())


@pytest.fixture(scope="module")
def refits(awkward, fold_of):
    return OutOfFoldWoeReference(awkward, fold_of)


def test_holdout_split_samples_20_percent_and_depends_on_seed(spark, shop):
    split, reseeded = (
        folds.holdout_split(spark, shop, seed=seed).collect() for seed in (2021, 7)
    )
    is_test = [int(row.subset == "test") for row in split]
    assert abs(sum(is_test) - 0.2 * len(split)) < 2 * math.sqrt(len(split))
    assert abs(correlation(is_test, [row.order_item_id for row in split])) < 0.1
    assert split != reseeded


@pytest.mark.parametrize(("n_lines", "n_folds"), [(0, 5), (3, 5), (11, 5), (5_003, 7)])
def test_fold_sizes_per_class_differ_by_at_most_one(spark, n_lines, n_folds):
    df = spark.range(n_lines).selectExpr(
        "id AS order_item_id", "INT(id % 4 = 0) AS returned"
    )
    sizes = Counter(
        (row.returned, row.fold) for row in with_folds(df, n_folds).collect()
    )
    sizes_by_class = [
        [sizes[label, fold] for fold in range(n_folds)] for label in (0, 1)
    ]
    assert sum(map(sum, sizes_by_class)) == n_lines
    assert all(max(counts) - min(counts) <= 1 for counts in sizes_by_class)


def test_folds_depend_on_seed_but_not_partitioning(spark, awkward, fold_of):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    repartitioned_df = read_known(other_session, awkward).repartition(
        5, F.col("user_id")
    )
    same_seed_folds, reseeded_folds = (
        dict(
            with_folds(repartitioned_df, seed=seed)
            .select("order_item_id", "fold")
            .collect()
        )
        for seed in (2022, 1)
    )
    assert same_seed_folds == fold_of != reseeded_folds
    assert abs(correlation(list(fold_of), list(fold_of.values()))) < 0.1


def test_fold_woe_matches_per_fold_refit(either_spark, awkward, fold_of, refits):
    expected = [
        (
            line["order_item_id"],
            fold,
            line["returned"],
            fold_of[line["order_item_id"]] == fold,
            *(refits.score(line, feature, fold) for feature in FINAL_ENCODING.features),
        )
        for line in refits.known
        for fold in range(5)
    ]
    assert_same_rows(folds.fold_woe(either_spark, awkward).collect(), expected)


def test_blended_woe_averages_per_fold_refits(either_spark, awkward, fold_of, refits):
    expected = [
        (
            line["known"],
            line["order_item_id"],
            line["returned"],
            fold_of[line["order_item_id"]] if line["known"] else None,
            *refits.blended(line),
        )
        for line in refits.known + load_pooled_lines(awkward, 0)
    ]
    assert_same_rows(folds.blended_woe(either_spark, awkward).collect(), expected)


def test_design_matrix_contains_imputed_features_and_blended_woe(
    spark, awkward, refits
):
    expected = [
        (
            line["known"],
            line["order_item_id"],
            *(
                float(-1 if line[name] is None else line[name])
                for name in FINAL_FEATURES.numeric
            ),
            *refits.blended(line),
        )
        for line in run_sql_definition(awkward, "build_features").to_pylist()
    ]
    design_df = folds.design_matrix(spark, awkward)
    features = [F.col(name).cast("double") for name in design_df.columns[4:]]
    assert len(features) == 17
    assert_same_rows(
        design_df.select("known", "order_item_id", *features).collect(), expected, 1e-6
    )


def test_fold_mean_encode_uses_only_out_of_fold_labels(spark, awkward, fold_of):
    known_lines = load_pooled_lines(awkward, 1)
    labels = [line["returned"] for line in known_lines]
    fold_ids = [fold_of[line["order_item_id"]] for line in known_lines]
    columns = [[line["order_item_id"] for line in known_lines], labels, fold_ids]
    for feature in SCORED_CATEGORIES:
        counts = Counter(line[feature] for line in known_lines)
        levels = [
            (
                "misc"
                if line[feature] is not None and counts[line[feature]] < 10
                else line[feature]
            )
            for line in known_lines
        ]
        rates = []
        for level, fold in zip(levels, fold_ids):
            rows = zip(levels, fold_ids, labels)
            oof_labels = [
                label
                for row_level, row_fold, label in rows
                if row_level == level and row_fold != fold
            ]
            rates.append(None if level is None else fmean(oof_labels or [0.5]))
        columns.append(rates)
    assert_same_rows(folds.fold_mean_encode(spark, awkward).collect(), zip(*columns))


def test_leakage_audit_measures_auc_gain_over_out_of_fold_scores(
    spark, awkward, fold_of, refits
):
    audit = {
        row.feature: row
        for row in folds.encoding_leakage_audit(spark, awkward).collect()
    }
    labels = [line["returned"] for line in refits.known]
    for index, feature in enumerate(FINAL_ENCODING.features):
        oof_scores = [
            -refits.score(line, feature, fold_of[line["order_item_id"]])
            for line in refits.known
        ]
        blended_scores = [-refits.blended(line)[index] for line in refits.known]
        assert audit[feature].out_of_fold_auc == pytest.approx(
            pairwise_auc(oof_scores, labels)
        )
        assert audit[feature].blended_auc == pytest.approx(
            pairwise_auc(blended_scores, labels), abs=1e-3
        )
    assert audit["user_id"].in_sample_optimism > 0.05
    assert audit["user_id"].blended_optimism > audit["brand_id"].blended_optimism


def test_collapse_rare_accepts_per_feature_thresholds(spark, awkward):
    collapsed = encoded_lines.collapse_rare_known(
        spark, awkward, [1, 10_000, 1, 1, 1, 1]
    ).collect()
    assert {row.user_id for row in collapsed} == {"misc"}
    assert "misc" not in {row.item_id for row in collapsed}
    with pytest.raises(ValueError, match="2 thresholds were given for 6 features"):
        encoded_lines.collapse_rare_pooled(spark, awkward, [10, 10])


@pytest.mark.parametrize(
    "bad",
    [{"method": "median"}, {"features": ()}, {"thresholds": 0}, {"correction": 0.0}],
)
def test_rejects_invalid_encodings(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Encoding(**({"method": "woe", "features": ("user_id",)} | bad))
