"""Exact quantiles that never hold a group's values in memory.

Values are counted first, then the counts are cumulatively summed in value order. A quantile is then
an ordinary aggregate over the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions.arithmetic import ColumnOrName
from sendback.operators.ordering import running_totals
from sendback.operators.reshaping import to_long


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value: ColumnOrName,
    keep_empty: bool = False,
) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` in each group.

    With ``keep_empty``, null is included with a count of 0, so all-null groups are preserved.
    """
    value = F.col(value) if isinstance(value, str) else value
    values_df = df.select(*group_cols, value.alias("value"))
    if not keep_empty:
        values_df = values_df.filter(F.isnotnull("value"))
    return values_df.groupBy(*group_cols, "value").agg(F.count("value").alias("n"))


def with_cumulative_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    partition_col: str | None = None,
    **amounts: Column
) -> DataFrame:
    """Add the ``running_totals`` of ``n`` and any extra ``amounts`` to ``value_counts`` output."""
    return running_totals(
        counts_df, group_cols, ["value"], {"n": F.col("n"), **amounts}, partition_col
    )


def quantile(p: float) -> Column:
    """Return an aggregate for the value at position p * (n - 1), interpolated linearly.

    Apply it to the output of ``with_cumulative_counts``.
    """
    position = p * (F.col("total_n") - 1)
    lower, upper = (
        F.min(F.when(F.col("running_n") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def weighted_mean() -> Column:
    """Return an aggregate for the count-weighted mean of ``value_counts`` output."""
    return F.sum(F.col("value") * F.col("n")) / F.sum("n")


def five_number_summary() -> tuple[Column, ...]:
    """Return aggregates for the min, quartiles and max of ``with_cumulative_counts`` output."""
    return F.min("value"), quantile(0.25), quantile(0.5), quantile(0.75), F.max("value")


def overall_medians(
    df: DataFrame, value_exprs: Mapping[str, Column]
) -> dict[str, float | None]:
    """Compute each expression's exact global median in one pass; ``None`` if it has no values."""
    counts_df = value_counts(to_long(df, [], value_exprs), ["measure"], "value")
    medians_df = (
        with_cumulative_counts(counts_df, ["measure"])
        .groupBy("measure")
        .agg(quantile(0.5))
    )
    return dict.fromkeys(value_exprs) | dict(medians_df.collect())
