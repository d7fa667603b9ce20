"""Holdout and cross-validation splits of the labelled data, and per-fold target encodings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.functions.flags import is_labelled
from sendback.models.feature_sets import (
    FINAL_ENCODING,
    FINAL_FEATURES,
    WIDE_ENCODING,
    fill_missing_features,
)
from sendback.operators.cleaning import union_inputs
from sendback.operators.encoding import (
    Encoding,
    LevelScores,
    mean_fold_score,
    out_of_fold_score_columns,
)
from sendback.operators.metrics import evaluate
from sendback.operators.splitting import (
    HOLDOUT_SEED,
    N_FOLDS,
    SEED,
    TEST_SHARE,
    fold_column,
    is_held_out,
    with_folds,
)
from sendback.plans.features.model_tables import build_feature_rows, write_model_tables
from sendback.plans.lines import read_known, read_combined
from sendback.shop import LABEL, LINE_ID, COMBINED_KEY
from sendback.sources.scratch import stage_as_parquet, new_scratch_path
from sendback.sources.tables import Source


def holdout_split(
    spark: SparkSession,
    source: Source,
    test_share: float = TEST_SHARE,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Split the labelled rows into reproducible random training and test sets.

    A row's assignment depends only on its id and the seed, so it is stable as rows are added.
    """
    subset = F.when(is_held_out(test_share, seed), "test").otherwise("train")
    return read_known(spark, source).select(LINE_ID, LABEL, subset.alias("subset"))


def stratified_folds(
    spark: SparkSession, source: Source, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign the labelled rows to random folds, stratified by label.

    Within each class, fold sizes differ by at most one. The same rows and seed always produce the
    same folds.
    """
    return with_folds(read_known(spark, source).select(LINE_ID, LABEL), n_folds, seed)


def fold_woe(
    spark: SparkSession,
    source: Source,
    encoding: Encoding = FINAL_ENCODING,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each labelled row once per held-out fold, with the scores fitted on the other folds.

    These are the scores used in cross-validation: where ``held_out`` is true, the row's own label
    was excluded from the fit.
    """
    held_out_fold = F.col("cv_round")
    return (
        _with_fold_scores(read_known(spark, source), encoding, n_folds, seed)
        .withColumn("cv_round", F.explode(F.lit(list(range(n_folds)))))
        .withColumns(
            {
                "held_out": F.col("fold") == held_out_fold,
                **out_of_fold_score_columns(encoding, held_out_fold),
            }
        )
        .select(
            LINE_ID, "cv_round", LABEL, "held_out", *encoding.score_columns.values()
        )
    )


def fold_mean_encode(
    spark: SparkSession, source: Source, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Mean-encode the labelled rows with the out-of-fold return rate of each level.

    A level that occurs in no other fold is encoded as 0.5, and nulls are preserved.
    """
    encoding = replace(WIDE_ENCODING, method="mean")
    score_cols = out_of_fold_score_columns(encoding, F.col("fold"))
    encoded_df = _with_fold_scores(read_known(spark, source), encoding, n_folds, seed)
    return encoded_df.withColumns(score_cols).select(
        LINE_ID, LABEL, "fold", *score_cols
    )


def blended_woe(
    spark: SparkSession,
    source: Source,
    encoding: Encoding = FINAL_ENCODING,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Encode both datasets with each level's score averaged across folds.

    A fit in which the level is absent contributes 0, which shrinks the scores of rare levels
    toward neutral.
    """
    encoded_df = _with_blended_scores_for_all(
        read_combined(spark, source), encoding, n_folds, seed
    )
    return encoded_df.select(
        *COMBINED_KEY, LABEL, "fold", *encoding.score_columns.values()
    )


def design_matrix(
    spark: SparkSession, source: Source, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Build the final models' numeric, null-free design matrix from the stored model tables.

    Categorical features are encoded with their ``blended_woe`` scores, and other nulls are filled
    with -1. The scores are joined together with the features and stored alongside them, which
    avoids one extra shuffle by customer and another by item.
    """
    source = stage_as_parquet(spark, source)
    feature_set = FINAL_FEATURES
    combined_df = read_combined(spark, source)
    fold = fold_column(combined_df, n_folds, seed)
    level_scores = _fit_blended_scores(
        combined_df.withColumn("fold", fold), feature_set.encoding, n_folds
    )
    feature_rows = build_feature_rows(
        spark, source, extra=level_scores.lookups(combined_df)
    )
    score_cols = list(feature_set.encoding.score_columns.values())
    reloaded_df = union_inputs(
        *write_model_tables(
            feature_rows, new_scratch_path(spark, "features"), exact=score_cols
        )
    )
    encoded_df = level_scores.complete(
        reloaded_df.withColumn("fold", fold), counted=is_labelled()
    )
    design_df = fill_missing_features(
        encoded_df, feature_set.columns, feature_set.encoding
    )
    return design_df.select(*COMBINED_KEY, LABEL, "fold", *feature_set.columns)


def encoding_leakage_audit(
    spark: SparkSession,
    source: Source,
    encoding: Encoding = FINAL_ENCODING,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Measure the target leakage of in-sample and blended scores for each categorical feature.

    Each score is evaluated as a standalone predictor on the labelled rows. Out-of-fold scores
    exclude the row's own label, so any AUC gain over them (``*_optimism``) is leakage.
    """
    known_df = with_folds(read_known(spark, source), n_folds, seed)
    # Fit one extra, empty fold: holding it out excludes no rows, which gives the in-sample scores.
    encoded_df = encoding.fit_by_fold(known_df, n_folds + 1).transform(
        known_df, counted=True
    )
    score_sign = 1 if encoding.method == "mean" else -1
    score_selectors = {
        "in_sample": lambda scores: scores[n_folds],
        "blended": lambda scores: mean_fold_score(scores, n_folds),
        "out_of_fold": lambda scores: scores[F.col("fold")],
    }
    score_structs = (
        F.struct(
            F.lit(feature).alias("feature"),
            F.lit(f"{variant}_auc").alias("fit"),
            (score_sign * select_score(F.col(score_col))).alias("score"),
        )
        for feature, score_col in encoding.score_columns.items()
        for variant, select_score in score_selectors.items()
    )
    scores_df = encoded_df.select(LABEL, F.inline(F.array(*score_structs)))
    auc_df = evaluate(scores_df, ["feature", "fit"], "score")
    optimism_cols = {
        f"{variant}_optimism": F.col(f"{variant}_auc") - F.col("out_of_fold_auc")
        for variant in ("in_sample", "blended")
    }
    pivoted_df = (
        auc_df.groupBy("feature")
        .pivot("fit", [f"{variant}_auc" for variant in score_selectors])
        .max("auc")
    )
    return pivoted_df.withColumns(optimism_cols)


def _with_fold_scores(
    known_df: DataFrame, encoding: Encoding, n_folds: int, seed: int
) -> DataFrame:
    folds_df = with_folds(known_df, n_folds, seed)
    return encoding.fit_by_fold(folds_df, n_folds).transform(folds_df, counted=True)


def _with_blended_scores_for_all(
    combined_df: DataFrame, encoding: Encoding, n_folds: int, seed: int
) -> DataFrame:
    folds_df = with_folds(combined_df, n_folds, seed)
    return _fit_blended_scores(folds_df, encoding, n_folds).transform(
        folds_df, counted=is_labelled()
    )


def _fit_blended_scores(
    folds_df: DataFrame, encoding: Encoding, n_folds: int
) -> LevelScores:
    return encoding.fit_by_fold(folds_df.filter(is_labelled()), n_folds).blended()
