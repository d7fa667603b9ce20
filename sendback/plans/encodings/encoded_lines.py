"""Rare-level collapsing and target encoding for the categorical features of order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.functions.arithmetic import sum_or_zero
from sendback.functions.flags import is_labelled
from sendback.models.feature_sets import MIN_LEVEL_COUNT, WIDE_ENCODING
from sendback.operators.encoding import Encoding
from sendback.operators.levels import collapse_rare, count_levels
from sendback.operators.reshaping import complete
from sendback.plans.lines import read_known, read_combined
from sendback.shop import LINE_ID, COMBINED_KEY, SCORED_CATEGORIES
from sendback.sources.tables import Source


def collapse_rare_pooled(
    spark: SparkSession,
    source: Source,
    thresholds: int | Sequence[int] = MIN_LEVEL_COUNT,
) -> DataFrame:
    """Collapse the levels that are rare across both datasets combined; nulls become ``nan``.

    A level is rare if it has fewer rows than its feature's threshold. Pass a single threshold or
    one per feature.
    """
    collapsed_df = collapse_rare(
        read_combined(spark, source), SCORED_CATEGORIES, thresholds, "nan"
    )
    return collapsed_df.select(*COMBINED_KEY, *SCORED_CATEGORIES)


def collapse_rare_known(
    spark: SparkSession,
    source: Source,
    thresholds: int | Sequence[int] = MIN_LEVEL_COUNT,
) -> DataFrame:
    """Collapse the levels that are rare in the labelled data; nulls are preserved.

    A level is rare if it has fewer rows than its feature's threshold. Pass a single threshold or
    one per feature.
    """
    collapsed_df = collapse_rare(
        read_known(spark, source), SCORED_CATEGORIES, thresholds
    )
    return collapsed_df.select(LINE_ID, *SCORED_CATEGORIES)


def mean_encode_in_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Mean-encode the labelled rows with in-sample return rates, which include each row's label.

    A level with a single row is encoded as that row's label. ``fold_mean_encode`` avoids this
    target leakage.
    """
    known_df = read_known(spark, source)
    encoding = Encoding("mean", SCORED_CATEGORIES)
    encoded_df = encoding.fit(known_df).transform(known_df, counted=True)
    return encoded_df.select(LINE_ID, *encoding.score_columns.values())


def woe_encode_lines(
    spark: SparkSession, source: Source, encoding: Encoding = WIDE_ENCODING
) -> DataFrame:
    """Fit a weight-of-evidence (WoE) encoding on the labelled rows and apply it to both datasets.

    Rare levels are collapsed when fitting. In unlabelled rows, null, unseen and rare values get the
    neutral score 0. The one exception is the literal value ``misc``, which is the name of the
    collapsed level and gets its score.
    """
    combined_df = read_combined(spark, source)
    encoded_df = encoding.fit(combined_df.filter(is_labelled())).transform(
        combined_df, counted=is_labelled()
    )
    return encoded_df.select(*COMBINED_KEY, *encoding.score_columns.values())


def scoring_coverage(
    spark: SparkSession, source: Source, threshold: int = MIN_LEVEL_COUNT
) -> DataFrame:
    """Count the unlabelled rows that the fitted encoding does not cover, by feature and reason.

    A value can be null, unseen in the labelled data, or seen in fewer than ``threshold`` labelled
    rows. Low coverage means that an encoded feature is less useful at inference than in training.
    """
    level_counts_df = count_levels(
        read_combined(spark, source),
        SCORED_CATEGORIES,
        n_known=is_labelled(),
        n_unknown=~is_labelled(),
    )
    is_null = F.isnull("level")
    n_known = F.col("n_known")
    conditions = {
        "n_null": is_null,
        "n_unseen": ~is_null & (n_known == 0),
        "n_rare": ~is_null & n_known.between(1, threshold - 1),
        "n_covered": ~is_null & (n_known >= threshold),
    }
    row_counts = {
        name: sum_or_zero(F.when(condition, F.col("n_unknown")))
        for name, condition in conditions.items()
    }
    coverage_df = level_counts_df.groupBy("feature").agg(
        *(count.alias(name) for name, count in row_counts.items()),
        F.try_divide(row_counts["n_covered"], F.sum("n_unknown")).alias(
            "covered_share"
        ),
    )
    return complete(coverage_df, {"feature": SCORED_CATEGORIES}, list(conditions))
