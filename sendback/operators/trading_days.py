"""Trading day calendar, built from the distinct order dates.

There are at most 366 dates per year regardless of data volume, so they fit in a single array and
are always safe to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_axis(df: DataFrame) -> DataFrame:
    """Return one row whose ``dates`` array holds the distinct order dates in ascending order."""
    dates_df = df.select("order_date").distinct()
    return dates_df.agg(F.sort_array(F.collect_list("order_date")).alias("dates"))


def day_numbers(df: DataFrame) -> DataFrame:
    """Map each distinct order date to a zero-based ``day`` index, skipping dates without rows."""
    return date_axis(df).select(F.posexplode("dates").alias("day", "order_date"))


def with_day(df: DataFrame, days_df: DataFrame, output_col: str = "day") -> DataFrame:
    """Add each row's day index by joining ``days_df``, the output of ``day_numbers``."""
    joined_df = df.join(
        F.broadcast(days_df.withColumnRenamed("day", output_col)), "order_date", "left"
    )
    return joined_df.select(*df.columns, output_col)
