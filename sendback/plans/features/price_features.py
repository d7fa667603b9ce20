"""Features that compare each line's price with the reference prices of its item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sendback.concurrency import call_concurrently
from sendback.operators import price_grids, prices
from sendback.operators.lookups import Lookup, join_lookups
from sendback.operators.prices import AGGREGATES, ITEM_DAY, ROLLING_DAYS
from sendback.operators.trading_days import day_numbers
from sendback.plans.lines import read_combined
from sendback.shop import COMBINED_KEY
from sendback.sources.tables import Source, write_table
from sendback.sources.versions import new_version


def reference_prices(
    spark: SparkSession, source: Source, aggregates: Sequence[str] = AGGREGATES
) -> DataFrame:
    """Divide each price by the mean, median and maximum price of its item.

    A ratio below 1 indicates a discount. Reference prices are computed over both inputs, and
    undefined ratios are set to 0.
    """
    combined_df = read_combined(spark, source)
    reference_df = prices.price_levels(combined_df, ["item_id"], aggregates)
    return _compute_price_ratios(
        combined_df, Lookup.of(reference_df, ["item_id"]), aggregates
    )


def rolling_reference_prices(
    spark: SparkSession,
    source: Source,
    aggregates: Sequence[str] = AGGREGATES,
    window: int = ROLLING_DAYS,
) -> DataFrame:
    """Divide each price by its item's reference prices over a rolling window of trading days.

    This reveals short promotions that the overall reference prices hide. Days are weighted equally
    regardless of their line count, and undefined ratios are set to 0.
    """
    prices.validate_price_options(aggregates, window)
    combined_df = read_combined(spark, source)
    daily_df = prices.price_levels(combined_df, ITEM_DAY, aggregates)
    days_df = day_numbers(prices.filter_priced(combined_df))
    rolling_df = prices.with_rolling_levels(daily_df, days_df, aggregates, window)
    reference_names = [f"rolling_{name}" for name in aggregates]
    reference_df = rolling_df.select(
        *ITEM_DAY, *(f"{name}_price" for name in reference_names)
    )
    return _compute_price_ratios(
        combined_df, Lookup.of(reference_df, ITEM_DAY), reference_names
    )


def filled_rolling_prices(
    spark: SparkSession, source: Source, window: int = ROLLING_DAYS
) -> DataFrame:
    """Compute a rolling reference price for every item and trading day, even days without sales.

    ``filled`` flags the days whose window contains no price and whose value was gap-filled.
    """
    return price_grids.filled_price_levels(read_combined(spark, source), window)


def item_price_matrix(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    aggregate: str = "max",
) -> DataFrame:
    """Pivot daily prices into one array per item.

    Writes the result as ``matrix``, its date axis as ``dates`` and its long format as ``cells``.
    """
    combined_df = read_combined(spark, source)
    with new_version(spark, output) as folder:
        matrix_df, days_df = call_concurrently(
            spark,
            lambda: write_table(
                price_grids.price_matrix(combined_df, aggregate), f"{folder}/matrix"
            ),
            lambda: write_table(
                day_numbers(prices.filter_priced(combined_df)), f"{folder}/dates"
            ),
        )
        write_table(
            price_grids.unpivot_price_matrix(matrix_df, days_df, aggregate),
            f"{folder}/cells",
        )
    return matrix_df


def item_price_cells(
    spark: SparkSession, source: Source, aggregate: str = "max"
) -> DataFrame:
    """Return the price matrix in long format: one row per item and day, including empty cells."""
    combined_df = read_combined(spark, source)
    matrix_df = price_grids.price_matrix(combined_df, aggregate)
    return price_grids.unpivot_price_matrix(
        matrix_df, day_numbers(prices.filter_priced(combined_df)), aggregate
    )


def scaled_item_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Min-max scale prices to [0, 1] per item and input, so that discounts are comparable.

    An item with a single price scales to 0, and null prices stay null.
    """
    scaled_df = prices.with_scaled_price(
        read_combined(spark, source), ["known", "item_id"]
    )
    return scaled_df.select(*COMBINED_KEY, "item_id", "scaled_price")


def _compute_price_ratios(
    df: DataFrame, lookup: Lookup, reference_names: Sequence[str]
) -> DataFrame:
    ratio_columns = prices.price_ratio_columns(reference_names)
    return (
        join_lookups(df, lookup)
        .withColumns(ratio_columns)
        .select(*COMBINED_KEY, "item_id", *ratio_columns)
    )
