"""Dense price grids, with a cell for every item on every trading day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import array_median
from sendback.operators.prices import (
    AGGREGATES,
    ITEM_DAY,
    ROLLING_DAYS,
    item_day_window,
    validate_price_options,
    price_levels,
    filter_priced,
)
from sendback.operators.sizing import repartition_small_input, shuffle_partition_count
from sendback.operators.trading_days import date_axis, day_numbers, with_day


def filled_price_levels(lines_df: DataFrame, window: int = ROLLING_DAYS) -> DataFrame:
    """Return the rolling median and maximum price of every item on every order date.

    Where the last ``window`` dates have no price (``filled``), the level is forward-filled, or
    backfilled from the first one. Window functions run over sale days only; each of those rows is
    then exploded over the dates up to the item's next sale, so the dense result is never sorted
    or shuffled.
    """
    days_df = day_numbers(lines_df)
    item_window = item_day_window()
    max_day = days_df.agg(F.max("day")).scalar()
    first_day = F.when(F.lag("day").over(item_window).isNull(), 0).otherwise(
        F.col("day")
    )
    last_day = F.coalesce(F.lead("day").over(item_window) - 1, max_day)
    dense_df = (
        _sale_days(lines_df, days_df, window)
        .withColumns(
            {"first_day": first_day, "last_day": last_day, "sale_day": F.col("day")}
        )
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .drop("order_date")
    )
    is_sale_day = F.col("day") == F.col("sale_day")
    return (
        _with_filled_levels(dense_df, window)
        .join(F.broadcast(days_df), "day")
        .select(
            *ITEM_DAY,
            F.when(is_sale_day, F.col("median_price")).alias("daily_median"),
            F.when(is_sale_day, F.col("max_price")).alias("daily_max"),
            "rolling_median_price",
            "rolling_max_price",
            "filled",
        )
    )


def filled_price_levels_on_sale_days(
    lines_df: DataFrame, window: int = ROLLING_DAYS
) -> DataFrame:
    """Return the rolling levels of ``filled_price_levels`` only for dates the item was ordered."""
    levels_df = _with_filled_levels(
        _sale_days(lines_df, day_numbers(lines_df), window), window
    )
    return levels_df.select(*ITEM_DAY, "rolling_median_price", "rolling_max_price")


def _sale_days(lines_df: DataFrame, days_df: DataFrame, window: int) -> DataFrame:
    """Return one row per item and sale day, with a window of daily prices in ``recent``.

    The window ends on the item's latest priced day so far, or on its first if there is none yet.
    """
    validate_price_options(AGGREGATES, window)
    item_window = item_day_window()
    has_price = F.isnotnull("max_price")
    entry = F.when(has_price, F.struct("day", "median_price", "max_price"))
    recent_prices = F.when(
        has_price, F.collect_list(entry).over(item_window.rangeBetween(1 - window, 0))
    )
    unbounded_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_prices = F.coalesce(
        F.last("recent", ignorenulls=True).over(item_window),
        F.first("recent", ignorenulls=True).over(unbounded_window),
    )
    return (
        with_day(price_levels(lines_df, ITEM_DAY, ("median", "max")), days_df)
        .repartition(shuffle_partition_count(lines_df.sparkSession), "item_id")
        .withColumn("recent", recent_prices)
        .withColumn("recent", filled_prices)
    )


def _with_filled_levels(df: DataFrame, window: int) -> DataFrame:
    """Add the rolling levels for ``day`` from ``recent``, using the nearest frame with a price."""
    last_priced_day = F.array_max("recent.day")
    frame_end = F.least(
        F.greatest("day", last_priced_day), last_priced_day + window - 1
    )
    frame = F.filter("recent", lambda entry: entry["day"] > F.col("frame_end") - window)
    return (
        df.withColumn("frame_end", frame_end)
        .withColumn("frame", frame)
        .withColumns(
            {
                "rolling_median_price": array_median(F.col("frame.median_price")),
                "rolling_max_price": F.array_max("frame.max_price"),
                "filled": F.col("frame").isNull()
                | (F.col("frame_end") != F.col("day")),
            }
        )
    )


def price_matrix(lines_df: DataFrame, aggregate: str = "max") -> DataFrame:
    """Pivot daily price levels into one array per item, with null for days without a price.

    Element i corresponds to day i of ``day_numbers(filter_priced(lines_df))``.
    """
    days_df = day_numbers(filter_priced(lines_df))
    daily_df = with_day(
        price_levels(filter_priced(lines_df), ITEM_DAY, [aggregate]), days_df
    )
    price_by_day = F.map_from_entries(
        F.collect_list(F.struct("day", f"{aggregate}_price"))
    )
    return (
        repartition_small_input(daily_df, "item_id")
        .groupBy("item_id")
        .agg(price_by_day.alias("cells"))
        .withColumn("days", days_df.agg(F.sequence(F.lit(0), F.max("day"))).scalar())
        .select(
            "item_id",
            F.size("cells").alias("priced_dates"),
            F.transform("days", lambda day: F.col("cells")[day]).alias(
                f"daily_{aggregate}_prices"
            ),
        )
    )


def unpivot_price_matrix(
    matrix_df: DataFrame, days_df: DataFrame, aggregate: str = "max"
) -> DataFrame:
    """Unpivot a ``price_matrix`` into one row per item and day in ``days_df``, including nulls."""
    exploded_prices = F.posexplode(f"daily_{aggregate}_prices").alias(
        "day", f"{aggregate}_price"
    )
    return matrix_df.select("item_id", exploded_prices).select(
        "item_id",
        F.get(date_axis(days_df).scalar(), "day").alias("order_date"),
        f"{aggregate}_price",
    )
