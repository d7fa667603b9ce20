"""Data profiling reports: column statistics, data quality checks and frequent values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.functions import durations
from sendback.functions.flags import is_delivered, is_labelled
from sendback.operators import profiling, sketches
from sendback.operators.information import count_outcomes
from sendback.operators.levels import LEVEL_KEY, count_levels, rank_by_cardinality
from sendback.operators.ordering import with_rank
from sendback.operators.quantiles import with_cumulative_counts, value_counts
from sendback.plans.lines import read_known, read_combined, read_raw_combined
from sendback.shop import CATEGORIES, LABEL, ShopRules
from sendback.sources.tables import Source, get_shop_rules


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report the data type and the non-null and null counts of every column in both inputs.

    Only nulls count as missing; empty strings, zero prices and placeholder dates do not.
    """
    lines_df = read_raw_combined(spark, source).drop("known")
    return profiling.explode_report(lines_df, profiling.column_profiles(lines_df))


def numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize price, durations and the label with exact quartiles, per input and overall.

    The data is not cleaned first, so placeholder values show up in the minimum and maximum.
    """
    measures = {**_raw_measures(), LABEL: F.col(LABEL)}
    return profiling.summarize_measures(read_raw_combined(spark, source), measures)


def approx_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles of price and durations, with a relative rank error of at most 0.001.

    Scans the data once and shuffles only sketches. The value counts are exact.
    """
    return sketches.estimate_quartiles(
        read_raw_combined(spark, source), _raw_measures()
    )


def quality_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines in each input that violate each data quality rule.

    Returns one row per input and rule, even if there are no violations. A line may violate several
    rules.
    """
    violation_counts = profiling.violation_counts(quality_rules(get_shop_rules(source)))
    return profiling.explode_report(read_raw_combined(spark, source), violation_counts)


def quality_rules(rules: ShopRules) -> dict[str, Column]:
    """Map each data quality rule to a predicate that is true when a line violates it."""
    price = F.col("item_price")
    return {
        "dob_missing": F.isnull("user_dob"),
        "dob_default": F.col("user_dob").isin(list(rules.default_birth_dates)),
        "delivery_missing": ~is_delivered(),
        "delivered_before_order": durations.delivery_days() < 0,
        "registered_after_order": durations.tenure_days() < 0,
        "price_unusable": price.isNull() | (price <= 0),
        "returned_undelivered": (F.col(LABEL) == 1) & ~is_delivered(),
    }


def category_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Rank categorical columns by cardinality in the labelled lines, counting null as a level.

    Low-cardinality columns can be one-hot encoded; high-cardinality ones need target encoding.
    """
    return rank_by_cardinality(
        count_levels(read_known(spark, source), CATEGORIES), CATEGORIES
    )


def approx_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of each categorical column, per input and overall.

    Estimates are usually within one percent. Nulls are not counted.
    """
    return sketches.estimate_cardinality(read_combined(spark, source), CATEGORIES)


def category_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Count each non-null level of each categorical column in both inputs, ranked by frequency.

    Levels are returned as strings, and ties are broken in code point order.
    """
    counts_df = count_levels(
        read_combined(spark, source),
        CATEGORIES,
        n_known=is_labelled(),
        n_unknown=~is_labelled(),
    )
    non_null_df = counts_df.dropna(subset="level").select(
        *LEVEL_KEY, "n_known", "n_unknown", "n_lines"
    )
    return with_rank(
        non_null_df, ["feature"], [-F.col("n_lines"), "level"], "freq_rank"
    )


def return_rate_by_value(spark: SparkSession, source: Source) -> DataFrame:
    """Rank delivery dates, delivery times and birth dates by frequency to detect default values.

    Undelivered lines are reported once, under the null delivery time.
    """
    return rank_date_values(
        count_outcomes(read_known(spark, source), date_attributes())
    )


def date_attributes() -> dict[str, Column]:
    """Return the date and duration columns in which defaults show up as frequent values."""
    return {
        "delivery_date": F.col("delivery_date"),
        "user_dob": F.col("user_dob"),
        "delivery_days": durations.delivery_days(),
    }


def rank_date_values(counts_df: DataFrame) -> DataFrame:
    """Build ``return_rate_by_value`` from the ``count_outcomes`` result for ``date_attributes``."""
    filtered_df = counts_df.filter(
        F.isnotnull("level") | (F.col("feature") == "delivery_days")
    )
    rates_df = filtered_df.withColumn(
        "return_rate", F.col("n_returned") / F.col("n_lines")
    )
    order_by = [-F.col("n_lines"), F.isnull("level"), "level"]
    return with_rank(rates_df, ["feature"], order_by, "freq_rank").select(
        F.col("feature").alias("attribute"),
        F.col("freq_rank").cast("int"),
        "level",
        "n_lines",
        "return_rate",
    )


def approx_frequent_values(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among dates, customers and items without counting every value.

    Returns the values that occur in at least ``min_share`` of labelled lines, with exact counts.
    """
    columns = ("delivery_date", "user_dob", "user_reg_date", "user_id", "item_id")
    return sketches.find_frequent_values(read_known(spark, source), columns, min_share)


def cumulative_price_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct price with its share and cumulative share of all labelled lines.

    Lines with a null price count toward the total, so the cumulative share may end below 1.
    """
    known_df = read_known(spark, source)
    n_lines = known_df.agg(F.count("*")).scalar()
    return with_cumulative_counts(
        value_counts(known_df, [], "item_price"), [], prices=F.lit(1)
    ).select(
        F.col("running_prices").alias("price_rank"),
        F.col("value").alias("item_price"),
        F.col("n").alias("n_lines"),
        (F.col("n") / n_lines).alias("share"),
        (F.col("running_n") / n_lines).alias("cum_share"),
    )


def _raw_measures() -> dict[str, Column]:
    return {
        "item_price": F.col("item_price"),
        "delivery_days": durations.delivery_days(),
        "age": durations.age(),
        "tenure_days": durations.tenure_days(),
    }
