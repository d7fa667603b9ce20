"""Return rates for cohorts of customers and order lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import sum_or_zero
from sendback.functions.flags import is_delivered
from sendback.operators.baskets import BASKET_KEY, with_line_rank
from sendback.operators.ordering import rank_report
from sendback.operators.profiling import price_statistics
from sendback.operators.reshaping import complete, to_long
from sendback.shop import LABEL, COMBINED_KEY

TOP_CUSTOMERS = 3


def rate_by_activity(combined_df: DataFrame) -> DataFrame:
    """Average customer return rates, grouped by each customer's delivered labelled line count."""
    return (
        combined_df.filter(is_delivered())
        .groupBy("user_id")
        .agg(F.count(LABEL).alias("num_trx"), F.avg(LABEL).alias("rate"))
        .groupBy("num_trx")
        .agg(F.count("*").alias("n_users"), F.avg("rate").alias("mean_rate"))
    )


def summarize_one_time_buyers(labelled_df: DataFrame) -> DataFrame:
    """Return one row comparing the return rate of single-line customers with the overall rate."""
    is_one_time_buyer = F.col("n_lines") == 1
    return _count_outcomes_by(labelled_df, "user_id").agg(
        F.count_if(is_one_time_buyer).alias("n_one_time"),
        F.avg(F.when(is_one_time_buyer, F.col("n_returned"))).alias("one_time_rate"),
        sum_or_zero("n_lines").alias("n_lines"),
        (F.sum("n_returned") / F.sum("n_lines")).alias("overall_rate"),
    )


def summarize_repeat_solo_baskets(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the count and return rate of repeat customers' single-line baskets."""
    is_single_line = F.col("n_lines") == 1
    return (
        _count_outcomes_by(labelled_df, *BASKET_KEY)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("all_baskets"),
            F.count_if(is_single_line).alias("solo_baskets"),
            F.sum(F.when(is_single_line, F.col("n_returned"))).alias("n_returned"),
        )
        .filter((F.col("all_baskets") > 1) & (F.col("solo_baskets") > 0))
        .agg(
            sum_or_zero("solo_baskets").alias("n_baskets"),
            F.count("*").alias("n_users"),
            (F.sum("n_returned") / F.sum("solo_baskets")).alias("return_rate"),
        )
    )


def most_active_customers(lines: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` customers by number of priced lines, ranked in ``place``."""
    totals = lines.groupBy("user_id").agg(
        F.count("item_price").alias("n_prices"), *price_statistics()
    )
    return leading_customers(totals, count)


def leading_customers(totals: DataFrame, count: int = TOP_CUSTOMERS) -> DataFrame:
    """Like ``most_active_customers``, but from per-customer totals that include ``n_prices``."""
    sort_keys = [F.desc("n_prices"), F.asc("user_id")]
    top_customers = totals.orderBy(*sort_keys).limit(count)
    return rank_report(top_customers, sort_keys, "place").select(
        "place", *totals.columns
    )


def customer_history(combined_df: DataFrame, user_id: int | None) -> DataFrame:
    """Return one customer's lines, ranked by date, with the number of distinct order dates."""
    columns = ["user_id", *COMBINED_KEY, "order_date", "item_id", "item_price", LABEL]
    lines = combined_df.filter(F.col("user_id") == user_id).select(*columns)
    n_dates = lines.agg(F.count_distinct("order_date")).scalar()
    return with_line_rank(lines).select(
        "line_rank", *columns, n_dates.alias("n_order_dates")
    )


def rates_by_flag(labelled_df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Compute the return rate and lift over the overall rate for both values of each 0/1 flag."""
    long_df = to_long(labelled_df, [LABEL], flags, ("flag", "flag_value"), "int")
    counts = complete(
        _count_outcomes_by(long_df, "flag", "flag_value"),
        {"flag": list(flags), "flag_value": (0, 1)},
        ["n_lines", "n_returned"],
    )
    flag_window = Window.partitionBy("flag")
    total_lines, total_returned = (
        F.sum(name).over(flag_window) for name in ("n_lines", "n_returned")
    )
    overall_rate = F.try_divide(total_returned, total_lines)
    rate = F.try_divide("n_returned", "n_lines")
    return counts.withColumns(
        {"return_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def _count_outcomes_by(labelled_df: DataFrame, *keys: str) -> DataFrame:
    return labelled_df.groupBy(*keys).agg(
        F.count("*").alias("n_lines"), F.sum(LABEL).alias("n_returned")
    )
