"""Point-in-time customer and item features, computed from earlier order dates.

Order lines are first aggregated to one row per customer or item and day, so the size of each
window partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendback.concurrency import map_concurrently
from sendback.functions.evidence import OutcomeCounts, return_rate
from sendback.operators.lookups import Lookup, join_lookups
from sendback.shop import LABEL

HISTORY_COLUMNS = (
    "days_since_purchase",
    "user_lines",
    "user_rate",
    "item_lines",
    "item_rate",
)


def with_history(combined_df: DataFrame) -> DataFrame:
    """Add ``HISTORY_COLUMNS``, each computed from rows with strictly earlier order dates."""
    lookups = map_concurrently(
        combined_df.sparkSession,
        lambda entity: _daily_history_lookup(combined_df, entity),
        ("user", "item"),
    )
    return join_lookups(combined_df, *lookups).select(
        *combined_df.columns, *HISTORY_COLUMNS
    )


def _daily_history_lookup(combined_df: DataFrame, entity: str) -> Lookup:
    """Build a lookup of prior labelled count and return rate per ``user`` or ``item`` and day."""
    key = f"{entity}_id"
    count_column = f"_{entity}_day_lines"
    daily_df = combined_df.groupBy(key, "order_date").agg(
        F.count("*").alias(count_column),
        F.count(LABEL).alias("n_labelled"),
        F.count_if(F.col(LABEL) == 1).alias("n_returned"),
    )
    window = Window.partitionBy(key).orderBy("order_date")
    prior_counts = OutcomeCounts(
        *(F.sum(n).over(window) - F.col(n) for n in ("n_labelled", "n_returned"))
    )
    columns = {
        f"{entity}_lines": prior_counts.labelled,
        f"{entity}_rate": return_rate(prior_counts),
    }
    if entity == "user":
        columns["days_since_purchase"] = F.datediff(
            "order_date", F.lag("order_date").over(window)
        )
    history_df = daily_df.withColumns(columns).drop("n_labelled", "n_returned")
    return Lookup.of(history_df, [key, "order_date"], count_column)
