"""Streaming jobs that maintain reports by incrementally aggregating counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.concurrency import call_concurrently
from sendback.functions.arithmetic import sum_or_zero
from sendback.functions.evidence import OutcomeCounts
from sendback.functions.flags import is_delivered
from sendback.operators import changes, information
from sendback.operators.cleaning import align_ids
from sendback.operators.information import PROFILE_KEY
from sendback.operators.levels import LEVEL_KEY
from sendback.operators.lookups import filter_by_keys
from sendback.operators.sizing import measure
from sendback.shop import CATEGORIES, LABEL, LINE_ID
from sendback.sources.tables import Source, get_shop_rules
from sendback.streaming.jobs import CATCH_UP, Pace, follow
from sendback.streaming.store import Store, Table

LINE_STATES = Table(
    "line_states",
    "order_item_id bigint, changed_at timestamp, update_id bigint, voided boolean, "
    "order_date date, delivery_date date, returned int",
    changes.current_messages,
    sorted_by=LINE_ID,
)
DAILY_SERIES = Table(
    "daily_series",
    "order_date date, n_lines bigint, n_undelivered bigint, n_labelled bigint, "
    "n_returned bigint, return_rate double",
)
LEVEL_COUNTS = Table(
    "level_counts",
    "feature string, level string, n_lines bigint, n_returned bigint",
    lambda rows: changes.summed(rows, LEVEL_KEY),
    sorted_by="level",
)
OUTCOME_PROFILE = Table(
    "outcome_profile",
    "feature string, n_lines bigint, n_returned bigint, n_levels bigint",
)
CLASS_TOTALS = Table("class_totals", "n_lines bigint, n_returned bigint")
INFORMATION_VALUES = Table(
    "information_values",
    "feature string, n_levels bigint, n_lines bigint, iv double, strength string",
)


def stream_daily_series(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain daily order counts and return rates as deliveries and corrections arrive.

    Each line counts once, in its latest state. A corrected order date moves it to another day.
    """
    messages_df = pace.read(spark, source, "line_updates").select(*LINE_STATES.columns)
    return follow(messages_df, _update_daily_series, output, pace).read(DAILY_SERIES)


def stream_information_value(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain level counts and information value per categorical feature as labelled lines arrive.

    After every batch, the stored report equals ``information_value`` over all lines seen so far.
    """
    labelled_df = align_ids(
        pace.read(spark, source, "known_lines"), get_shop_rules(source)
    )
    store = follow(
        labelled_df.select(*CATEGORIES, LABEL), _update_information_values, output, pace
    )
    return store.read(INFORMATION_VALUES)


def _read_matching_rows(
    store: Store, table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the stored rows whose keys occur in ``rows``, skipping Parquet pages without them."""
    return measure(
        store.read(table, lambda stored_df: filter_by_keys(stored_df, rows, keys))
    ).table


def _update_daily_series(store: Store, batch: DataFrame) -> None:
    """Retract the previous states of the batch's lines from the daily counts and add the new ones."""
    previous_df = _read_matching_rows(store, LINE_STATES, batch, [LINE_ID])
    current_df = changes.current_messages(
        previous_df.union(batch.select(*previous_df.columns))
    )
    daily_counts_df = (
        store.read(DAILY_SERIES)
        .drop("return_rate")
        .union(changes.negated(_aggregate_daily_counts(previous_df), ["order_date"]))
        .union(_aggregate_daily_counts(store.upsert(LINE_STATES, current_df)))
    )
    totals_df = changes.summed(daily_counts_df, ["order_date"]).filter(
        F.col("n_lines") > 0
    )
    return_rate = F.try_divide("n_returned", "n_labelled")
    store.replace(DAILY_SERIES, totals_df.withColumn("return_rate", return_rate))


def _aggregate_daily_counts(states_df: DataFrame) -> DataFrame:
    return (
        states_df.filter("not voided")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~is_delivered()).alias("n_undelivered"),
            F.count(LABEL).alias("n_labelled"),
            F.count_if(F.col(LABEL) == 1).alias("n_returned"),
        )
    )


def _update_information_values(store: Store, batch: DataFrame) -> None:
    """Rescore the whole (small) outcome profile, as every level's score depends on class totals."""
    profile_df, class_totals = call_concurrently(
        store.spark,
        lambda: _update_outcome_profile(store, batch),
        lambda: _update_class_totals(store, batch),
    )
    store.replace(
        INFORMATION_VALUES,
        information.information_values(profile_df, class_totals, CATEGORIES),
    )


def _update_outcome_profile(store: Store, batch: DataFrame) -> DataFrame:
    """Add the batch to the level counts and apply the resulting deltas to the outcome profile."""
    counts_df = information.count_outcomes(batch, CATEGORIES).dropna(subset="level")
    added_df = store.upsert(LEVEL_COUNTS, counts_df)
    current_df = _read_matching_rows(store, LEVEL_COUNTS, added_df, LEVEL_KEY)
    previous_df = changes.summed(
        current_df.unionByName(changes.negated(added_df, LEVEL_KEY)), LEVEL_KEY
    )
    retracted_df = information.outcome_profile(previous_df.filter(F.col("n_lines") > 0))
    deltas_df = information.outcome_profile(current_df).union(
        changes.negated(retracted_df, PROFILE_KEY)
    )
    profile_df = changes.summed(
        store.read(OUTCOME_PROFILE).union(deltas_df), PROFILE_KEY
    )
    return store.replace(OUTCOME_PROFILE, profile_df.filter(F.col("n_levels") > 0))


def _update_class_totals(store: Store, batch: DataFrame) -> OutcomeCounts:
    batch_totals_df = batch.agg(F.count(LABEL), sum_or_zero(LABEL))
    totals_df = store.replace(
        CLASS_TOTALS,
        changes.summed(store.read(CLASS_TOTALS).union(batch_totals_df), []),
    )
    return OutcomeCounts(*map(F.lit, totals_df.first()))
