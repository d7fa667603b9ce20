"""Daily time series of demand, discounts and returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import clamp
from sendback.operators.prices import ROLLING_DAYS, min_max_scaled
from sendback.shop import LABEL

_MOVING_AVERAGE_OF = {
    "n_lines": "moving_lines",
    "avg_price": "moving_price",
    "return_rate": "moving_return_rate",
}


def daily_trends(combined_df: DataFrame, window: int = ROLLING_DAYS) -> DataFrame:
    """Compute daily line count, mean scaled price and return rate, with moving averages.

    Each dataset is aggregated separately. A moving average covers the dataset's last ``window``
    days with orders, and is null unless all of them have a value.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    date_window = Window.partitionBy("known").orderBy("order_date")
    rolling_window = date_window.rowsBetween(1 - window, 0)
    moving_averages = (
        F.when(
            F.count(daily_col).over(rolling_window) == window,
            F.avg(daily_col).over(rolling_window),
        ).alias(name)
        for daily_col, name in _MOVING_AVERAGE_OF.items()
    )
    order_day = (F.row_number().over(date_window) - 1).alias("order_day")
    return _daily_aggregates(combined_df).select(
        "known", "order_date", order_day, *_MOVING_AVERAGE_OF, *moving_averages
    )


def _daily_aggregates(combined_df: DataFrame) -> DataFrame:
    """Aggregate order lines to one row per dataset and day.

    Min-max scaling is linear, so it can be applied to each item's daily mean price. This avoids
    joining or sorting the individual order lines.
    """
    daily_min = F.min("item_price")
    daily_max = F.max("item_price")
    item_daily_df = combined_df.groupBy("known", "item_id", "order_date").agg(
        F.count("*").alias("n_lines"),
        F.sum(LABEL).alias("n_returned"),
        F.count("item_price").alias("n_prices"),
        clamp(F.avg("item_price"), daily_min, daily_max).alias("price"),
        daily_min.alias("low"),
        daily_max.alias("high"),
    )
    item_window = Window.partitionBy("known", "item_id")
    item_min = F.min("low").over(item_window)
    item_max = F.max("high").over(item_window)
    scaled_sum = min_max_scaled(F.col("price"), item_min, item_max) * F.col("n_prices")
    return (
        item_daily_df.withColumn("scaled_sum", scaled_sum)
        .groupBy("known", "order_date")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.try_divide(F.sum("scaled_sum"), F.sum("n_prices")).alias("avg_price"),
            (F.sum("n_returned") / F.sum("n_lines")).alias("return_rate"),
        )
    )
