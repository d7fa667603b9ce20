"""Cleaned order lines and their date, customer and basket features, one job per feature group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.functions.flags import indicator_columns, line_flag_columns
from sendback.operators import baskets, history
from sendback.operators.cleaning import (
    nullify_placeholder_birth_dates,
    with_default_ages_imputed,
)
from sendback.operators.features import time_columns
from sendback.operators.levels import indicator_levels, with_indicator_rows
from sendback.operators.lookups import Lookup, join_lookups
from sendback.operators.trading_days import day_numbers, with_day
from sendback.plans.lines import read_combined
from sendback.shop import COMBINED_KEY
from sendback.sources.tables import Source, get_shop_rules


def stack_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Union both inputs, with ids mapped to catalogue ids and placeholder birth dates set to null.

    All features are derived from this union, so that training and scoring data go through the same
    rules. Rows are not deduplicated.
    """
    return nullify_placeholder_birth_dates(
        read_combined(spark, source), get_shop_rules(source)
    )


def line_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag delivery anomalies, unsized items, summer sale orders and low- or high-return colours.

    Each flag is 0 or 1 and depends only on its own line. Strings are matched exactly.
    """
    return _select_line_features(
        read_combined(spark, source), line_flag_columns(get_shop_rules(source))
    )


def title_one_hot(spark: SparkSession, source: Source) -> DataFrame:
    """One-hot encode the observed customer titles in long format, one row per line and title.

    The first title is dropped as the reference level.
    """
    titles_df = read_combined(spark, source).select(*COMBINED_KEY, "user_title")
    column_name = F.concat(
        F.lit("title_"), F.translate(F.lower("title"), " ", "_")
    ).alias("column_name")
    return with_indicator_rows(titles_df, "user_title", "title").select(
        *COMBINED_KEY, "title", column_name, "flag"
    )


def title_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """One-hot encode the observed customer titles in wide format, dropping the first title."""
    combined_df = read_combined(spark, source)
    titles = indicator_levels(combined_df, "user_title")
    return _select_line_features(
        combined_df, indicator_columns("user_title", titles, "title")
    )


def time_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive day number, age, customer lifetime and delivery time, with median imputation.

    The medians are exact and computed over the lines of both inputs. They replace missing ages and
    negative delivery times; undelivered lines keep a null delivery time.
    """
    combined_df = stack_order_lines(spark, source)
    columns = {"orderday": F.col("orderday"), **time_columns(combined_df)}
    return _select_line_features(
        with_day(combined_df, day_numbers(combined_df), "orderday"), columns
    )


def impute_default_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Impute the median age of the labelled lines where the birth date is missing or a default.

    Default dates would otherwise show up as spikes in the age distribution. ``imputed`` flags the
    affected lines. Unlabelled lines never influence the median.
    """
    imputed_df = with_default_ages_imputed(
        read_combined(spark, source), get_shop_rules(source)
    )
    return imputed_df.select(*COMBINED_KEY, "age", "imputed")


def purchase_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each basket's sequence number per customer and its ratio to the days observed.

    Observation starts at registration or on the shop's first recorded day, whichever is later. The
    ratio is null if the registration date is missing, and is never affected by later baskets.
    """
    combined_df = read_combined(spark, source)
    joined_df = join_lookups(
        combined_df,
        Lookup.of(baskets.summarize_baskets(combined_df), baskets.BASKET_KEY),
    )
    frequency = baskets.relative_purchase_frequency(get_shop_rules(source))
    return joined_df.select(*COMBINED_KEY, "basket_no", frequency.alias("rel_pfreq"))


def basket_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the most expensive lines of each basket, and the lines in single-line baskets.

    Baskets span both inputs. A line with a null price is never flagged as the most expensive.
    """
    combined_df = read_combined(spark, source)
    basket_stats_df = combined_df.groupBy(*baskets.BASKET_KEY).agg(
        *baskets.basket_aggregates()
    )
    joined_df = join_lookups(
        combined_df, Lookup.of(basket_stats_df, baskets.BASKET_KEY)
    )
    return _select_line_features(joined_df, baskets.basket_flag_columns())


def first_line_per_basket(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first line of each basket, ordering labelled lines first and then by lowest id.

    All columns come from that one line, including nulls, so the result is deterministic.
    """
    columns = [*COMBINED_KEY, "item_price", "user_state", "user_reg_date"]
    return baskets.first_line_by_basket(read_combined(spark, source), columns)


def return_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute days since the customer's previous order and point-in-time return rates per line.

    Only strictly earlier order dates are used, so neither a line's own label nor a later one leaks
    in. Rates are computed per customer and per item over labelled lines, and default to 0.5.
    """
    return history.with_history(read_combined(spark, source)).select(
        *COMBINED_KEY, *history.HISTORY_COLUMNS
    )


def _select_line_features(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.withColumns(columns).select(*COMBINED_KEY, *columns)
