"""Reports on customer purchase and return behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.functions.flags import is_delivered, is_labelled, line_flag_columns
from sendback.operators import baskets, cohorts
from sendback.operators.cleaning import union_inputs
from sendback.operators.lookups import Lookup, join_lookups
from sendback.plans.lines import read_known, read_combined
from sendback.sources.tables import Source, read_table, get_shop_rules


def return_rate_by_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize customer return rates by number of delivered order lines.

    Customers are weighted equally. Those whose delivered lines are all unlabelled are grouped
    under 0, with a null rate.
    """
    return cohorts.rate_by_activity(read_combined(spark, source))


def one_time_buyer_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the return rate of customers with a single labelled order line to the overall rate.

    These customers share one encoded value in the final models, so this checks whether they differ
    as a group.
    """
    return cohorts.summarize_one_time_buyers(read_known(spark, source))


def repeat_solo_basket_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the return rate of single-line baskets for customers who ordered on multiple days."""
    return cohorts.summarize_repeat_solo_baskets(read_known(spark, source))


def top_customers(
    spark: SparkSession, source: Source, count: int = cohorts.TOP_CUSTOMERS
) -> DataFrame:
    """Return the most active customers in each dataset, with their price statistics.

    Activity is the number of order lines with a price. Ties are broken by lowest customer id.
    """
    input_dfs = (
        read_table(spark, source, name) for name in ("known_lines", "unknown_lines")
    )
    return union_inputs(*(cohorts.most_active_customers(df, count) for df in input_dfs))


def top_customer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order history of the customer with the most delivered labelled lines.

    The history is in date order, covers both datasets and includes undelivered lines. Ties are
    broken by lowest customer id.
    """
    combined_df = read_combined(spark, source)
    delivered_counts_df = (
        combined_df.filter(is_labelled() & is_delivered()).groupBy("user_id").count()
    )
    top_customer = delivered_counts_df.orderBy(F.desc("count"), "user_id").first()
    return cohorts.customer_history(
        combined_df, top_customer.user_id if top_customer else None
    )


def flag_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the flagged row count, return rate and lift for each derived flag.

    A ``lift`` far from 1 means that the flag is informative. Baskets are aggregated across both
    datasets, but only labelled rows are counted.
    """
    combined_df = read_combined(spark, source)
    basket_stats_df = combined_df.groupBy(*baskets.BASKET_KEY).agg(
        *baskets.basket_aggregates()
    )
    known_df = join_lookups(
        combined_df.filter(is_labelled()),
        Lookup.of(basket_stats_df, baskets.BASKET_KEY),
    )
    flag_cols = (
        line_flag_columns(get_shop_rules(source)) | baskets.basket_flag_columns()
    )
    return cohorts.rates_by_flag(known_df, flag_cols)
