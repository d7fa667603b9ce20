"""Weight-of-evidence (WoE) tables and information values (IV), computed from level counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import sum_or_zero
from sendback.functions.evidence import (
    SUSPICIOUS_IV,
    OutcomeCounts,
    information_term,
    iv_strength,
    weight_of_evidence,
)
from sendback.operators.levels import RARE_LEVEL, count_levels
from sendback.operators.ordering import rank_report
from sendback.operators.reshaping import complete
from sendback.shop import LABEL

# Replaces a class share of zero, whose logarithm would be infinite.
WOE_SMOOTHING = 0.00001

MAX_THRESHOLD = 30

PROFILE_KEY = ("feature", "n_lines", "n_returned")


def count_outcomes(
    labelled_df: DataFrame,
    features: Sequence[str] | Mapping[str, Column],
    label: str = LABEL,
) -> DataFrame:
    """Count the labelled rows (``n_lines``) and the returns (``n_returned``) per level."""
    return count_levels(
        labelled_df.dropna(subset=label), features, n_returned=F.col(label) == 1
    )


def level_outcomes() -> OutcomeCounts:
    """Return references to the count columns produced by ``count_outcomes``."""
    return OutcomeCounts(F.col("n_lines"), F.col("n_returned"))


def class_totals(labelled_df: DataFrame, label: str = LABEL) -> OutcomeCounts:
    """Count the outcomes across all rows, reading only the label column."""
    return OutcomeCounts(
        *map(F.lit, labelled_df.agg(F.count(label), sum_or_zero(label)).first())
    )


def class_totals_from_counts(counts: DataFrame, feature: str) -> OutcomeCounts:
    """Derive ``class_totals`` from the stored ``count_outcomes`` result for any one feature."""
    feature_counts = counts.filter(F.col("feature") == feature)
    return OutcomeCounts(
        *map(F.lit, feature_counts.agg(*map(sum_or_zero, level_outcomes())).first())
    )


def woe_table(
    counts: DataFrame, totals: OutcomeCounts, correction: float = WOE_SMOOTHING
) -> DataFrame:
    """Return the non-null levels from ``count_outcomes`` with a ``woe`` column added."""
    woe = weight_of_evidence(level_outcomes(), totals, correction)
    return counts.dropna(subset="level").withColumn("woe", woe)


def outcome_profile(counts: DataFrame) -> DataFrame:
    """Count the non-null levels (``n_levels``) that have identical outcome counts.

    Such levels get the same score, so this compact table is sufficient to compute the IV.
    """
    return (
        counts.dropna(subset="level")
        .groupBy(*PROFILE_KEY)
        .agg(F.count("*").alias("n_levels"))
    )


def information_values(
    profile: DataFrame,
    totals: OutcomeCounts,
    features: Sequence[str],
    correction: float = WOE_SMOOTHING,
) -> DataFrame:
    """Compute level and row counts, ``iv`` and ``strength`` per ``outcome_profile`` feature."""
    n_levels = F.col("n_levels")
    iv_term = information_term(level_outcomes(), totals, correction)
    report = profile.groupBy("feature").agg(
        F.sum(n_levels).alias("n_levels"),
        F.sum(n_levels * F.col("n_lines")).alias("n_lines"),
        F.sum(n_levels * iv_term).alias("iv"),
    )
    return complete(
        report, {"feature": features}, ["n_levels", "n_lines", "iv"]
    ).withColumn("strength", iv_strength(F.col("iv")))


def rank_by_information_value(
    counts: DataFrame,
    totals: OutcomeCounts,
    features: Sequence[str],
    correction: float = WOE_SMOOTHING,
) -> DataFrame:
    """Rank features by ``iv``, ignoring floating-point noise and breaking ties by name."""
    profile = counts.dropna(subset="level").withColumn("n_levels", F.lit(1))
    iv_df = information_values(profile, totals, features, correction).drop(
        "n_levels", "n_lines"
    )
    return rank_report(iv_df, [F.round("iv", 12).desc(), "feature"], "iv_rank")


def threshold_sweep(
    counts: DataFrame,
    totals: OutcomeCounts,
    features: Sequence[str],
    max_threshold: int = MAX_THRESHOLD,
    correction: float = WOE_SMOOTHING,
) -> DataFrame:
    """Compute each feature's information value after merging rare levels at every threshold.

    Levels with the same row count become rare at the same threshold. They are pre-aggregated, so
    only a few rows per feature are exploded across the thresholds. ``suggested`` flags the lowest
    threshold at which the value is below ``SUSPICIOUS_IV``.
    """
    if max_threshold < 1:
        raise ValueError(f"max_threshold must be at least 1, not {max_threshold}")
    iv_term = information_term(level_outcomes(), totals, correction)
    sums = [
        F.sum(name).alias(name) for name in ("n_lines", "n_returned", "n_levels", "iv")
    ]
    max_unmerged_threshold = F.when(F.col("level") == RARE_LEVEL, 0).otherwise(
        F.least("n_lines", F.lit(max_threshold))
    )
    is_merged = F.col("merged")
    sweep_df = (
        counts.dropna(subset="level")
        .withColumns({"n_levels": F.lit(1), "iv": iv_term})
        .groupBy("feature", max_unmerged_threshold.alias("survives_up_to"))
        .agg(*sums)
        .withColumn("threshold", F.explode(F.sequence(F.lit(1), F.lit(max_threshold))))
        .withColumn("merged", F.col("threshold") > F.col("survives_up_to"))
        .groupBy("feature", "threshold", "merged")
        .agg(*sums)
        .groupBy("feature", "threshold")
        .agg(
            F.sum(F.when(is_merged, 1).otherwise(F.col("n_levels"))).alias("n_levels"),
            F.sum(F.when(is_merged, iv_term).otherwise(F.col("iv"))).alias("iv"),
        )
    )
    valid_threshold = F.when(F.col("iv") < SUSPICIOUS_IV, F.col("threshold"))
    is_suggested = F.col("threshold").eqNullSafe(
        F.min(valid_threshold).over(Window.partitionBy("feature"))
    )
    grid = {"feature": features, "threshold": range(1, max_threshold + 1)}
    return complete(sweep_df, grid, ["n_levels", "iv"]).withColumn(
        "suggested", is_suggested
    )
