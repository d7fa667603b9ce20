"""Information value (IV) and binning reports that show which features predict returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendback.functions import durations
from sendback.functions.evidence import information_term, weight_of_evidence
from sendback.operators import binning, information
from sendback.operators.information import WOE_SMOOTHING, MAX_THRESHOLD
from sendback.plans.lines import read_known
from sendback.shop import CATEGORIES, LABEL, LINE_ID
from sendback.sources.tables import Source


def information_value(
    spark: SparkSession,
    source: Source,
    features: Sequence[str] = CATEGORIES,
    correction: float = WOE_SMOOTHING,
) -> DataFrame:
    """Rank the categorical features by information value and rate their predictive power.

    A ``suspicious`` rating usually means that many levels have too few rows; see
    ``iv_threshold_sweep``.
    """
    known_df = read_known(spark, source)
    counts_df = information.count_outcomes(known_df, features)
    class_totals = information.class_totals(known_df)
    return information.rank_by_information_value(
        counts_df, class_totals, features, correction
    )


def iv_threshold_sweep(
    spark: SparkSession,
    source: Source,
    features: Sequence[str] = CATEGORIES,
    max_threshold: int = MAX_THRESHOLD,
    correction: float = WOE_SMOOTHING,
) -> DataFrame:
    """Compute each feature's IV over a range of rare-level thresholds and suggest a threshold.

    The suggestion is the lowest threshold, if any, at which the IV is no longer rated
    ``suspicious``.
    """
    known_df = read_known(spark, source)
    counts_df = information.count_outcomes(known_df, features)
    class_totals = information.class_totals(known_df)
    return information.threshold_sweep(
        counts_df, class_totals, features, max_threshold, correction
    )


def bin_count_search(spark: SparkSession, source: Source) -> DataFrame:
    """Find each numeric feature's finest binning with more than 5% of the rows in every bin.

    Smaller bins would give unstable scores. The result has one row per feature and bin.
    """
    return binning.find_bins(read_known(spark, source), _measures())


def bin_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Discretize the price, customer lifetime and delivery time of each labelled row.

    Uses the bins from ``bin_count_search``. Binning is unsupervised, and nulls are preserved.
    """
    known_df = read_known(spark, source)
    measures = _measures()
    binned_cols = binning.binned_columns(
        binning.find_bins(known_df, measures), measures
    )
    return known_df.withColumns(binned_cols).select(LINE_ID, *binned_cols)


def binned_information_value(
    spark: SparkSession, source: Source, correction: float = WOE_SMOOTHING
) -> DataFrame:
    """Compute WoE and IV for binned numeric features, to rank them alongside categorical ones.

    ``iv`` is repeated on every bin of a feature. Rows where the feature is null still count toward
    the class totals.
    """
    known_df = read_known(spark, source)
    bins_df = binning.find_bins(known_df, _measures(), n_returned=F.col(LABEL) == 1)
    outcomes = information.level_outcomes()
    class_totals = information.class_totals(known_df)
    iv = F.sum(information_term(outcomes, class_totals, correction)).over(
        Window.partitionBy("measure")
    )
    woe = weight_of_evidence(outcomes, class_totals, correction)
    return bins_df.select("measure", "bin", *outcomes, woe.alias("woe"), iv.alias("iv"))


def _measures() -> dict[str, Column]:
    return {
        "item_price": F.col("item_price"),
        "clt": durations.customer_lifetime(),
        "delivery_days": durations.delivery_days(),
    }
