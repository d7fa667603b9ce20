"""Per-model evaluation metrics for stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.operators import metrics
from sendback.operators.calibration import fit_isotonic_calibration
from sendback.shop import LABEL, LINE_ID
from sendback.sources.tables import Source, read_table


def roc_auc_by_model(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of each model's stored scores.

    Duplicate scores are counted once; null and unlabelled scores are ignored. The AUC is null for
    a model whose scored rows all belong to one class.
    """
    return metrics.evaluate(
        _read_scores_with_labels(spark, source), ["model_name"]
    ).drop("log_loss")


def approx_roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each model's ROC AUC without ranking all of its scores.

    The estimate is within about 0.001 of ``roc_auc_by_model``, and the class counts are exact.
    """
    return metrics.estimate_auc(_read_scores_with_labels(spark, source), ["model_name"])


def log_loss_by_model(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the log loss (mean cross-entropy) of each model's stored scores.

    Unlike ROC AUC, log loss penalizes overconfidence. Probabilities are clipped away from 0 and 1
    to keep the loss finite.
    """
    return (
        _read_scores_with_labels(spark, source)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_lines"), F.avg(metrics.line_loss()).alias("log_loss")
        )
    )


def calibration_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Map each model's predicted probabilities to observed return rates.

    The curve is an isotonic regression fit, with one row per step. Where a step's mean probability
    is more extreme than its return rate, the model is overconfident.
    """
    return fit_isotonic_calibration(
        _read_scores_with_labels(spark, source), ["model_name"]
    )


def _read_scores_with_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Join non-null scores to their labels, deduplicating first to avoid join key skew."""
    scores_df = (
        read_table(spark, source, "past_scores")
        .filter(F.isnotnull("probability"))
        .distinct()
    )
    return scores_df.join(
        read_table(spark, source, "known_lines").select(LINE_ID, LABEL), LINE_ID
    )
