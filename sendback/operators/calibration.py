"""Calibrate scores to return rates by isotonic regression on a 0/1 label.

Uses the pool adjacent violators algorithm (PAVA; Ayer et al., 1955). Scores that are pooled within
any contiguous segment are also pooled in the global solution. Short segments are therefore fitted
in parallel and merged hierarchically, so a task holds only the few remaining steps of its segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions.arithmetic import clamp, integer_quotient
from sendback.operators.ordering import running_totals
from sendback.shop import LABEL
from sendback.sources.scratch import materialize

# Number of adjacent segments merged at a time.
_FAN_IN = 64


def fit_isotonic_calibration(
    scored_df: DataFrame,
    by: Sequence[str],
    score: str = "probability",
    label: str = LABEL,
) -> DataFrame:
    """Fit, per group, the increasing step function of the score that minimizes squared error.

    Returns one row per step, numbered from 1, with its ``low``, ``high`` and mean score,
    ``n_lines``, ``n_returned`` and ``return_rate``. Rates are compared as exact fractions.
    """
    counts = scored_df.groupBy(*by, score).agg(
        F.count("*").alias("n_lines"), F.count_if(F.col(label) == 1).alias("n_returned")
    )
    amounts = {
        "scores": F.lit(1),
        "lines": F.col("n_lines"),
        "returned": F.col("n_returned"),
    }
    initial_step = F.struct(
        F.col(score).alias("low"),
        F.col(score).alias("high"),
        "n_lines",
        "n_returned",
        (F.col(score) * F.col("n_lines")).alias("score_sum"),
        "running_lines",
        "running_returned",
    )
    segments = materialize(
        running_totals(counts, by, [score], amounts).select(
            *by,
            (F.col("running_scores") - 1).alias("stretch"),
            F.array(initial_step).alias("steps"),
        )
    )
    max_segment_id = segments.agg(F.max("stretch")).first()[0]
    sorted_steps = F.sort_array(F.flatten(F.collect_list("steps")))
    empty_steps = F.array().cast(segments.schema["steps"].dataType)
    while max_segment_id:
        grouped = segments.groupBy(*by, integer_quotient(F.col("stretch"), _FAN_IN))
        segments = grouped.agg(
            F.aggregate(sorted_steps, empty_steps, _append_and_merge_violators)
        ).toDF(*segments.columns)
        max_segment_id //= _FAN_IN

    step = F.col("col")
    mean_score = clamp(step["score_sum"] / step["n_lines"], step["low"], step["high"])
    return segments.select(*by, F.posexplode("steps")).select(
        *by,
        (F.col("pos") + 1).alias("step"),
        *(f"col.{name}" for name in ("low", "high", "n_lines", "n_returned")),
        mean_score.alias(f"mean_{score}"),
        (step["n_returned"] / step["n_lines"]).alias("return_rate"),
    )


def _append_and_merge_violators(steps: Column, new: Column) -> Column:
    """Append ``new`` to the increasing ``steps``, merging in any that violate monotonicity.

    A step is a violator if its rate is not below the combined rate of all the steps after it.
    """

    def is_monotonic(step: Column) -> Column:
        lines_after, returned_after = (
            (new[name] - step[name]).cast("decimal(18, 0)")
            for name in ("running_lines", "running_returned")
        )
        return step["n_returned"] * lines_after < step["n_lines"] * returned_after

    def merge_step(acc: Column, step: Column) -> Column:
        for name in ("n_lines", "n_returned", "score_sum"):
            acc = acc.withField(name, acc[name] + step[name])
        return acc.withField("low", F.least(acc["low"], step["low"]))

    def append_merged_step(monotonic_steps: Column) -> Column:
        violators = F.slice(steps, F.size(monotonic_steps) + 1, F.size(steps))
        return F.array_append(monotonic_steps, F.aggregate(violators, new, merge_step))

    return F.transform(F.array(F.filter(steps, is_monotonic)), append_merged_step)[0]
