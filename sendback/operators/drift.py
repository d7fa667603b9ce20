"""Measure feature drift with the population stability index (PSI)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions.flags import flag
from sendback.operators.information import WOE_SMOOTHING
from sendback.operators.levels import LEVEL_KEY
from sendback.operators.quantiles import with_cumulative_counts, value_counts
from sendback.operators.reshaping import to_long
from sendback.sources.scratch import materialize

N_PARTS = 10


def quantile_bucket_columns(
    baseline: DataFrame, measures: Mapping[str, Column], n_buckets: int = N_PARTS
) -> dict[str, Column]:
    """Split each measure into ``n_buckets`` buckets at the baseline's exact quantiles.

    A value's bucket index is the number of boundaries below it. Nulls are preserved.
    """
    counts = value_counts(to_long(baseline, [], measures), ["measure"], "value")
    conditions = (
        n_buckets * F.col("running_n") >= n * F.col("total_n")
        for n in range(1, n_buckets)
    )
    quantiles = F.array(
        *(F.min(F.when(condition, F.col("value"))) for condition in conditions)
    )
    boundaries_by_measure = dict(
        with_cumulative_counts(counts, ["measure"])
        .groupBy("measure")
        .agg(quantiles)
        .collect()
    )

    def bucketize(value: Column, boundaries: Sequence[float]) -> Column:
        return F.when(
            value.isNotNull(),
            sum((flag(value > boundary) for boundary in boundaries), F.lit(0)),
        )

    return {
        name: bucketize(value, boundaries_by_measure.get(name, ()))
        for name, value in measures.items()
    }


def population_stability_indexes(
    lines: DataFrame,
    period: str,
    buckets: Mapping[str, Column],
    smoothing: float = WOE_SMOOTHING,
) -> DataFrame:
    """Compute the PSI of each ``period`` against the baseline, the lines whose period is null.

    Returns one row per period and ``feature``, with ``n_lines`` and the PSI in ``drift``. A bucket
    with proportion ``a`` in the baseline and ``b`` in the period contributes ``(a - b) ln(a / b)``,
    with ``smoothing`` replacing a zero proportion. Nulls form their own bucket. Without a baseline,
    ``drift`` is null. All features and periods are counted in a single scan. Periods must have low
    cardinality (e.g. months), but the number of buckets is unlimited.
    """
    long_df = to_long(lines, [period], buckets, LEVEL_KEY, "string")
    counts = materialize(long_df.groupBy(*LEVEL_KEY, period).count())
    is_baseline, n = F.isnull(period), F.col("count")
    period_sizes = counts.filter(F.col("feature") == next(iter(buckets))).groupBy(
        period
    )
    period_sizes = period_sizes.agg(F.sum(n).alias("n_lines"))
    n_baseline = period_sizes.filter(is_baseline).select("n_lines").scalar()
    periods = (
        period_sizes.filter(~is_baseline)
        .agg(F.collect_list(F.struct(period, "n_lines")))
        .scalar()
    )

    counts_by_period = F.map_from_entries(
        F.collect_list(F.when(~is_baseline, F.struct(period, n)))
    )
    expected = F.coalesce(F.col("n_before") / F.col("n_baseline"), F.lit(smoothing))
    actual = F.try_element_at("by_period", F.col(period)) / F.col("n_lines")
    actual = F.coalesce(actual, F.lit(smoothing))
    psi_term = F.when(
        F.isnotnull("n_baseline"), (expected - actual) * F.log(expected / actual)
    )
    return (
        counts.groupBy(*LEVEL_KEY)
        .agg(
            F.sum(F.when(is_baseline, n)).alias("n_before"),
            counts_by_period.alias("by_period"),
        )
        .withColumns({"n_baseline": n_baseline, "periods": periods})
        .select("*", F.inline("periods"))
        .groupBy(period, "feature", "n_lines")
        .agg(F.sum(psi_term).alias("drift"))
    )
