"""Streaming jobs that maintain features, updating existing rows affected by late-arriving lines."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.concurrency import call_concurrently
from sendback.operators import baskets, changes, prices
from sendback.operators.baskets import BASKET_KEY
from sendback.operators.lookups import Lookup, join_lookups
from sendback.operators.prices import ITEM_DAY, ROLLING_DAYS
from sendback.operators.quantiles import value_counts
from sendback.operators.sizing import measure
from sendback.operators.trading_days import date_axis, day_numbers
from sendback.shop import LINE_ID
from sendback.sources.tables import Source
from sendback.streaming.jobs import CATCH_UP, Pace, follow
from sendback.streaming.store import Store, Table

BASKET_FLAGS = Table(
    "basket_flags",
    "order_item_id bigint, user_id bigint, order_date date, item_price double, "
    "basket_lines bigint, most_exp_item int, solo_purchase int, batch_id bigint",
    lambda rows: changes.latest(rows, [LINE_ID], ["batch_id"]),
    sorted_by="order_date",
)
PRICE_COUNTS = Table(
    "price_counts",
    "item_id bigint, order_date date, value double, n bigint",
    lambda rows: changes.summed(rows, [*ITEM_DAY, "value"]),
    sorted_by="order_date",
)
TRADING_DAYS = Table("trading_days", "day int, order_date date")
ROLLING_PRICES = Table(
    "rolling_prices",
    "item_id bigint, order_date date, n_prices bigint, rolling_mean_price double, "
    "rolling_median_price double, rolling_max_price double, batch_id bigint",
    lambda rows: changes.latest(rows, ITEM_DAY, ["batch_id"]),
)


def stream_basket_flags(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Flag most-expensive and solo-purchase lines, recomputing baskets that receive new lines.

    Basket state never expires, regardless of how far apart a basket's lines arrive.
    """
    lines_df = pace.read(spark, source, "unknown_lines").select(
        LINE_ID, *BASKET_KEY, "item_price"
    )
    flags_df = follow(lines_df, _update_basket_flags, output, pace).read(BASKET_FLAGS)
    return flags_df.select(LINE_ID, "basket_lines", "most_exp_item", "solo_purchase")


def stream_rolling_prices(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain rolling price statistics per item as lines arrive, including late ones.

    The result has one row per item and day with a price, and matches the equivalent batch job.
    """
    lines_df = pace.read(spark, source, "unknown_lines").select(*ITEM_DAY, "item_price")
    return (
        follow(lines_df, _update_rolling_prices, output, pace)
        .read(ROLLING_PRICES)
        .drop("batch_id")
    )


def _update_basket_flags(store: Store, batch: DataFrame) -> None:
    """Recompute flags for the batch's lines and the stored lines in the same baskets."""

    def filter_affected_baskets(rows: DataFrame) -> DataFrame:
        same_dates_df = rows.filter(_order_date_filter(_collect_order_dates(batch)))
        return join_lookups(
            same_dates_df, Lookup.of_keys(batch, BASKET_KEY), how="left_semi"
        )

    existing_df = measure(
        store.read(BASKET_FLAGS, filter_affected_baskets).select(*batch.columns)
    ).table
    lines_df = existing_df.union(batch)
    basket_stats_df = lines_df.groupBy(*BASKET_KEY).agg(*baskets.basket_aggregates())
    flagged_df = join_lookups(
        lines_df, Lookup.of(basket_stats_df, BASKET_KEY)
    ).withColumns(baskets.basket_flag_columns())
    store.upsert(BASKET_FLAGS, _with_batch_id(store, flagged_df))


def _update_rolling_prices(store: Store, batch: DataFrame) -> None:
    """Recompute the rolling window frames affected by the batch.

    A line affects its own item in every frame that contains its date. A previously unseen date
    also shifts those frames for all items, evicting an older date from each.
    """
    batch_counts_df = store.upsert(
        PRICE_COUNTS, value_counts(batch, ITEM_DAY, "item_price")
    )
    stored_dates_df = store.read(TRADING_DAYS).select("order_date")
    batch_dates_df = batch_counts_df.select("order_date")
    stored_dates, batch_dates, trading_days_df, item_lookup = call_concurrently(
        store.spark,
        lambda: _collect_order_dates(stored_dates_df),
        lambda: _collect_order_dates(batch_dates_df),
        lambda: store.replace(
            TRADING_DAYS, day_numbers(stored_dates_df.union(batch_dates_df))
        ),
        lambda: Lookup.of(
            batch_counts_df.groupBy("item_id").agg(F.lit(True).alias("in_batch")),
            ["item_id"],
        ),
    )
    axis = sorted(stored_dates | batch_dates)

    def filter_affected_rows(
        rows: DataFrame, lookback_days: int, spread_by: str
    ) -> DataFrame:
        in_batch_window, in_new_date_window = (
            _order_date_filter(
                _get_dates_in_window(axis, dates, lookback_days, ROLLING_DAYS - 1)
            )
            for dates in (batch_dates, batch_dates - stored_dates)
        )
        joined_df = join_lookups(
            rows.filter(in_batch_window), item_lookup, spread_by=spread_by
        )
        return joined_df.filter(F.col("in_batch") | in_new_date_window).drop("in_batch")

    counts_df = store.read(
        PRICE_COUNTS, lambda rows: filter_affected_rows(rows, ROLLING_DAYS - 1, "value")
    )
    rolling_df = prices.with_rolling_levels(
        prices.price_levels_from_counts(counts_df, ITEM_DAY), trading_days_df
    )
    store.upsert(
        ROLLING_PRICES,
        _with_batch_id(store, filter_affected_rows(rolling_df, 0, "order_date")),
    )


def _collect_order_dates(rows: DataFrame) -> set[date]:
    return set(date_axis(rows).first().dates)


def _get_dates_in_window(
    axis: Sequence[date], dates: Collection[date], preceding: int, following: int
) -> set[date]:
    """Return the ``axis`` dates within the given number of positions around any of ``dates``."""
    indices = (index for index, day in enumerate(axis) if day in dates)
    return {
        day
        for index in indices
        for day in axis[max(0, index - preceding) : index + following + 1]
    }


def _order_date_filter(dates: Collection[date]) -> Column:
    """Build a predicate that is pushed down to the Parquet scan to skip other date ranges."""
    return F.col("order_date").isin(sorted(dates))


def _with_batch_id(store: Store, rows: DataFrame) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(store.next_batch_id).cast("long"))
