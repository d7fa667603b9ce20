"""Item price levels: overall, daily, and over a rolling window of trading days.

Order lines are aggregated to one row per item and day before any window is applied, so even a best
seller's window partition has at most one row per date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sendback.functions.arithmetic import array_median, ratio_or_zero
from sendback.operators.lookups import Lookup, join_lookups
from sendback.operators.quantiles import (
    with_cumulative_counts,
    weighted_mean,
    quantile,
    value_counts,
)
from sendback.operators.sizing import repartition_small_input
from sendback.operators.trading_days import with_day

AGGREGATES = ("mean", "median", "max")
ROLLING_DAYS = 7
ITEM_DAY = ("item_id", "order_date")


def validate_price_options(
    aggregates: Sequence[str], window: int = ROLLING_DAYS
) -> None:
    """Raise ``ValueError`` for empty, unknown or duplicate aggregates, or an invalid window."""
    requested = set(aggregates)
    if (
        not requested
        or not requested <= set(AGGREGATES)
        or len(requested) < len(aggregates)
    ):
        raise ValueError(
            f"aggregates must be distinct names from {AGGREGATES}, not {aggregates}"
        )
    if not isinstance(window, int) or window < 1:
        raise ValueError(f"window must be a positive number of days, not {window}")


def filter_priced(lines_df: DataFrame) -> DataFrame:
    """Keep the order lines with a non-null price, including a price of 0."""
    return lines_df.filter(F.col("item_price").isNotNull())


def price_levels(
    lines_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[str] = AGGREGATES,
) -> DataFrame:
    """Return ``<aggregate>_price`` for each group; null if none of its lines has a price."""
    counts_df = value_counts(lines_df, group_cols, "item_price", keep_empty=True)
    return price_levels_from_counts(counts_df, group_cols, aggregates).drop("n_prices")


def price_levels_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[str] = AGGREGATES,
    *extra_aggs: Column,
    together: str | None = None,
) -> DataFrame:
    """Compute ``price_levels`` from ``value_counts``, adding ``n_prices`` and ``extra_aggs``.

    ``together`` names the partition key of a downstream window; see ``partition_col`` in
    ``running_totals``.
    """
    validate_price_options(aggregates)
    level_exprs = {
        "mean": weighted_mean(),
        "median": quantile(0.5),
        "max": F.max("value"),
    }
    input_df = (
        with_cumulative_counts(counts_df, group_cols, together)
        if "median" in aggregates
        else counts_df
    )
    level_cols = (level_exprs[name].alias(f"{name}_price") for name in aggregates)
    return input_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n_prices"), *level_cols, *extra_aggs
    )


def item_day_window() -> WindowSpec:
    """Return a window partitioned by item and ordered by ``day`` number."""
    return Window.partitionBy("item_id").orderBy("day")


def with_rolling_levels(
    daily_df: DataFrame,
    days_df: DataFrame,
    aggregates: Sequence[str] = AGGREGATES,
    window: int = ROLLING_DAYS,
) -> DataFrame:
    """Add ``rolling_<aggregate>_price`` to daily per-item ``price_levels``.

    Each column applies the same aggregate to the item's daily levels over the last ``window``
    trading days in ``days_df``, not calendar days or the days on which the item was sold.
    """
    validate_price_options(aggregates, window)
    frame = item_day_window().rangeBetween(1 - window, 0)
    level_exprs = {
        "mean": F.avg("mean_price").over(frame),
        "median": array_median(F.collect_list("median_price").over(frame)),
        "max": F.max("max_price").over(frame),
    }
    rolling_cols = {f"rolling_{name}_price": level_exprs[name] for name in aggregates}
    return (
        with_day(repartition_small_input(daily_df, "item_id"), days_df)
        .withColumns(rolling_cols)
        .drop("day")
    )


def price_ratio_columns(levels: Sequence[str]) -> dict[str, Column]:
    """Return the ratio of the line's price to each ``<level>_price``, or 0 where undefined."""
    return {
        f"{level}_ref_price": ratio_or_zero("item_price", f"{level}_price")
        for level in levels
    }


def min_max_scaled(price: Column, low: Column, high: Column) -> Column:
    """Min-max scale a price so that ``low`` maps to 0 and ``high`` to 1; 0 if they are equal."""
    return F.when(price.isNotNull(), ratio_or_zero(price - low, high - low))


def with_scaled_price(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``scaled_price``, the price min-max scaled within its group."""
    ranges_df = lines_df.groupBy(*group_cols).agg(
        F.min("item_price").alias("low"), F.max("item_price").alias("high")
    )
    scaled_price = min_max_scaled(F.col("item_price"), F.col("low"), F.col("high"))
    joined_df = join_lookups(lines_df, Lookup.of(ranges_df, group_cols))
    return joined_df.withColumn("scaled_price", scaled_price).drop("low", "high")
