"""Basket features. A basket is the set of lines that one customer ordered on one day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.flags import flag, is_labelled
from sendback.operators.ordering import with_rank
from sendback.shop import LINE_ID, DEFAULT_SHOP_RULES, ShopRules

BASKET_KEY = ("user_id", "order_date")

# Keeps the observed span positive for customers registered the day after their first order.
_SPAN_PADDING_DAYS = 2


def line_sort_keys() -> list[Column]:
    """Return the sort keys for the combined lines: labelled lines first, then by ID."""
    return [-F.col("known"), F.col(LINE_ID)]


def basket_aggregates() -> list[Column]:
    """Return the aggregate expressions required by ``basket_flag_columns``."""
    return [
        F.count("*").alias("basket_lines"),
        F.max("item_price").alias("basket_top_price"),
    ]


def basket_flag_columns() -> dict[str, Column]:
    """Return flags for a basket's highest-priced lines (including ties) and single-line baskets."""
    return {
        "most_exp_item": flag(F.col("item_price") == F.col("basket_top_price")),
        "solo_purchase": flag(F.col("basket_lines") == 1),
    }


def summarize_baskets(combined_df: DataFrame) -> DataFrame:
    """Return each basket's size, maximum price, per-customer sequence number and registration date.

    The window runs over one row per customer and date, so even the largest partition stays small.
    """
    # Two scalar ordering keys instead of a composite one keep this a hash aggregate, with no sort.
    labelled_reg_date = F.min_by("user_reg_date", F.when(is_labelled(), F.col(LINE_ID)))
    fallback_reg_date = F.min_by("user_reg_date", LINE_ID)
    reg_date = F.when(F.max("known") == 1, labelled_reg_date).otherwise(
        fallback_reg_date
    )
    customer_window = Window.partitionBy("user_id").orderBy("order_date")
    return (
        combined_df.groupBy(*BASKET_KEY)
        .agg(*basket_aggregates(), reg_date.alias("basket_reg_date"))
        .withColumn("basket_no", F.row_number().over(customer_window))
    )


def relative_purchase_frequency(rules: ShopRules = DEFAULT_SHOP_RULES) -> Column:
    """Return a customer's baskets to date per day observed. Requires ``summarize_baskets``."""
    reg_date = F.col("basket_reg_date")
    start_date = rules.observation_start
    observed_since = F.when(reg_date < start_date, start_date).otherwise(reg_date)
    days_observed = F.datediff("order_date", observed_since) + _SPAN_PADDING_DAYS
    return F.try_divide("basket_no", days_observed)


def first_line_by_basket(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of each basket's first line by ``line_sort_keys``, plus ``n_lines``."""
    first_line = F.min_by(F.struct(*columns), F.struct(*line_sort_keys()))
    return (
        combined_df.groupBy(*BASKET_KEY)
        .agg(first_line.alias("first"), F.count("*").alias("n_lines"))
        .select(*BASKET_KEY, "first.*", "n_lines")
    )


def with_line_rank(combined_df: DataFrame) -> DataFrame:
    """Add ``line_rank``, the position of each line in its customer's order history."""
    return with_rank(
        combined_df, ["user_id"], ["order_date", *line_sort_keys()], "line_rank"
    )
