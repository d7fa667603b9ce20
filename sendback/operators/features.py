"""Feature engineering for the combined labelled and unlabelled order lines.

Statistics are computed in three narrow scans (baskets, prices, dates) and joined back in a fourth.
All join keys include the order date, so the wide rows are shuffled once, by day. Only if a single
day is too large for one task are they shuffled twice: by basket, and by item and day.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.concurrency import call_concurrently
from sendback.functions import durations
from sendback.functions.flags import indicator_columns, line_flag_columns
from sendback.operators import baskets, price_grids, prices
from sendback.operators.levels import indicator_levels
from sendback.operators.lookups import Lookup, merge_lookups, join_lookups
from sendback.operators.quantiles import overall_medians
from sendback.operators.reshaping import downcast_doubles
from sendback.operators.sizing import repartition_small_input, small_input_bytes
from sendback.operators.trading_days import day_numbers, with_day
from sendback.shop import (
    LINE_ID,
    COMBINED_KEY,
    SCORED_CATEGORIES,
    DEFAULT_SHOP_RULES,
    ShopRules,
)
from sendback.sources.schemas import KNOWN_LINES_SCHEMA
from sendback.sources.scratch import materialize
from sendback.sources.tables import create_literal_df

COMBINED_COLUMNS = ("known", *KNOWN_LINES_SCHEMA.names)

# Raw columns excluded from model input; models use only the features derived from them.
_NON_MODEL_COLUMNS = (
    "order_date",
    "delivery_date",
    "user_dob",
    "user_reg_date",
    "user_title",
)


@dataclass(frozen=True)
class FeatureOptions:
    """The aggregates used for price ratios and the rolling window size in trading days.

    With ``learn_titles``, title indicators are learned from the data instead of the shop rules.
    """

    aggregates: tuple[str, ...] = prices.AGGREGATES
    window: int = prices.ROLLING_DAYS
    learn_titles: bool = False

    def __post_init__(self) -> None:
        prices.validate_price_options(self.aggregates, self.window)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "FeatureOptions":
        """Deserialize the options from a stored table's JSON metadata."""
        learn_titles = document.get("learn_titles", False)
        return cls(tuple(document["aggregates"]), document["window"], learn_titles)


DEFAULT_OPTIONS = FeatureOptions()


class GlobalFeatureColumns(NamedTuple):
    """Feature expressions that depend only on the current row and a few global statistics."""

    times: dict[str, Column]
    titles: dict[str, Column]


class FeatureStatistics(NamedTuple):
    """Precomputed aggregates needed to derive the features of each row."""

    by_basket: Lookup
    by_item_day: Lookup
    days: DataFrame
    overall: GlobalFeatureColumns


def compute_feature_statistics(
    combined_df: DataFrame,
    options: FeatureOptions = DEFAULT_OPTIONS,
    rules: ShopRules = DEFAULT_SHOP_RULES,
) -> FeatureStatistics:
    """Compute feature statistics from cleaned data. None depends on the label or on row order."""

    def compute_price_statistics() -> tuple[Lookup, DataFrame]:
        counts = _materialize_price_counts(combined_df)
        price_days = day_numbers(counts.dropna(subset="value"))
        return _price_lookup(counts, price_days, options), day_numbers(counts)

    by_basket, (by_item_day, days), global_columns = call_concurrently(
        combined_df.sparkSession,
        lambda: _basket_lookup(combined_df),
        compute_price_statistics,
        lambda: _global_feature_columns(combined_df, options, rules),
    )
    return FeatureStatistics(by_basket, by_item_day, days, global_columns)


def derive_features(
    combined_df: DataFrame,
    statistics: FeatureStatistics,
    options: FeatureOptions = DEFAULT_OPTIONS,
    rules: ShopRules = DEFAULT_SHOP_RULES,
    extra: Sequence[Lookup] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add all feature columns to the DataFrame that ``statistics`` was computed from.

    Columns from the ``extra`` lookups are appended. Lookups keyed by customer or item need no
    additional shuffle of the input. The ``carried`` columns are passed through unchanged, last.
    """
    lookups = merge_lookups([statistics.by_basket, statistics.by_item_day], extra)
    lines = join_lookups(
        repartition_small_input(combined_df, LINE_ID), *lookups, shared_key="order_date"
    )
    columns = _output_columns(
        statistics.overall, _basket_columns(rules), _price_columns(options), rules
    )
    extra_columns = (
        name
        for lookup in extra
        for name in lookup.table.columns
        if name not in lookup.keys
    )
    return with_day(lines, statistics.days, "orderday").select(
        *columns, *extra_columns, *carried
    )


def update_features(
    table: DataFrame,
    previous_df: DataFrame,
    changes_df: DataFrame,
    options: FeatureOptions = DEFAULT_OPTIONS,
    rules: ShopRules = DEFAULT_SHOP_RULES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Incrementally update a feature table after some of its rows were replaced.

    ``previous_df`` is the table before the change, ``table`` is the table after it with stale or
    missing features, and ``changes_df`` holds the old and new versions of the changed rows. Only
    rows of the affected customers and items are aggregated and joined again. The rest need only a
    projection, unless a day with prices was added or removed, which shifts the window frames of
    all items. The ``carried`` columns are passed through unchanged.

    Stored features are twice as wide as their source columns, so widespread changes to a large
    table trigger a full recompute from the source columns instead. The result is the same.
    """
    spark = table.sparkSession
    lines = table.drop("orderday")
    key_lookups = _affected_key_lookups(changes_df, ("user_id", "item_id"))
    if _should_recompute_all(key_lookups, previous_df):
        combined_df = materialize(table.select(*COMBINED_COLUMNS, *carried))
        statistics = compute_feature_statistics(combined_df, options, rules)
        return derive_features(combined_df, statistics, options, rules, carried=carried)

    flagged_df = join_lookups(lines, *key_lookups)
    days_before, days_after, global_columns = call_concurrently(
        spark,
        lambda: _collect_order_dates(previous_df),
        lambda: _collect_order_dates(lines),
        lambda: _global_feature_columns(lines, options, rules),
    )
    price_days = {day for day, has_prices in days_after.items() if has_prices}
    frames_shifted = price_days != {
        day for day, has_prices in days_before.items() if has_prices
    }
    basket_stale = F.isnotnull("_shares_user_id")
    price_stale = F.isnotnull("_shares_item_id") | F.lit(frames_shifted)

    affected_df = materialize(flagged_df.filter(basket_stale | price_stale))
    lookups = call_concurrently(
        spark,
        lambda: _basket_lookup(affected_df),
        lambda: _price_lookup(
            _materialize_price_counts(affected_df),
            _build_day_index(spark, price_days),
            options,
        ),
    )
    # The recomputed statistics are complete only for the customers and items flagged as stale.
    basket_updates = _update_columns_where(basket_stale, _basket_columns(rules))
    price_updates = _update_columns_where(price_stale, _price_columns(options))
    joined_df = join_lookups(affected_df, *lookups, shared_key="order_date")
    recomputed_df = joined_df.withColumns(basket_updates | price_updates)
    updated_df = flagged_df.filter(~(basket_stale | price_stale)).union(
        recomputed_df.select(*flagged_df.columns)
    )
    column_refs = (
        {name: F.col(name) for name in names}
        for names in (basket_updates, price_updates)
    )
    indexed_df = with_day(updated_df, _build_day_index(spark, days_after), "orderday")
    return indexed_df.select(
        *_output_columns(global_columns, *column_refs, rules), *carried
    )


def time_columns(combined_df: DataFrame) -> dict[str, Column]:
    """Return age, customer lifetime and delivery time, imputing implausible values with medians."""
    return imputed_time_columns(compute_time_medians(combined_df))


def compute_time_medians(lines: DataFrame) -> dict[str, float | None]:
    """Compute the exact medians of ``age`` and of the non-negative delivery ``days``."""
    age = durations.rounded_age()
    days = durations.delivery_days()
    return overall_medians(lines, {"age": age, "days": F.when(days >= 0, days)})


def imputed_time_columns(medians: Mapping[str, float | None]) -> dict[str, Column]:
    """Like ``time_columns``, but with precomputed ``medians`` from ``compute_time_medians``."""
    age = durations.rounded_age()
    days = durations.delivery_days()
    return {
        "age": F.coalesce(age.cast("double"), F.lit(medians["age"])),
        "clt": durations.customer_lifetime(),
        "delivery_time": F.when(days < 0, medians["days"]).otherwise(
            days.cast("double")
        ),
    }


def for_models(
    features: DataFrame, encoded: bool = False, exact: Sequence[str] = ()
) -> DataFrame:
    """Drop the columns that models do not use, including the raw categories if ``encoded``.

    Double columns are downcast, except those listed in ``exact``.
    """
    excluded_columns = (*_NON_MODEL_COLUMNS, *(SCORED_CATEGORIES if encoded else ()))
    return downcast_doubles(features.drop(*excluded_columns), exact)


def derive_basic_features(
    combined_df: DataFrame, window: int = prices.ROLLING_DAYS
) -> DataFrame:
    """Derive a basic feature set with days per purchase, rolling prices and no imputation."""
    lines = combined_df.select(
        *COMBINED_KEY,
        "user_id",
        *prices.ITEM_DAY,
        "item_price",
        line_flag_columns()["dd_null"].alias("dd_null"),
        durations.rounded_age().alias("age"),
        durations.delivery_days().alias("delivery_time"),
        durations.customer_lifetime().alias("clt"),
    )
    ranked_df, rolling_df, overall_df = call_concurrently(
        combined_df.sparkSession,
        lambda: baskets.with_line_rank(lines),
        lambda: price_grids.filled_price_levels_on_sale_days(combined_df, window),
        lambda: prices.price_levels(combined_df, ["item_id"]),
    )
    price_lookup = Lookup.of(
        rolling_df.join(overall_df, "item_id", "left"), prices.ITEM_DAY
    )
    ratios = prices.price_ratio_columns(prices.AGGREGATES)
    return join_lookups(ranked_df, price_lookup, key_source=combined_df).select(
        *COMBINED_KEY,
        "item_id",
        "dd_null",
        "age",
        "delivery_time",
        "clt",
        (F.col("clt") / F.col("line_rank")).alias("pfreq"),
        *(ratio.alias(name) for name, ratio in ratios.items()),
        "rolling_median_price",
        "rolling_max_price",
    )


def _collect_order_dates(lines: DataFrame) -> dict[date, bool]:
    """Map each order date to whether it has at least one non-null price."""
    return dict(lines.groupBy("order_date").agg(F.count("item_price") > 0).collect())


def _build_day_index(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    return create_literal_df(spark, enumerate(sorted(days)), "day int, order_date date")


def _affected_key_lookups(changes_df: DataFrame, keys: Sequence[str]) -> list[Lookup]:
    """Build one lookup per key that sets ``_shares_<key>`` for the values in the changed rows."""
    changed_keys = materialize(changes_df.select(*keys))
    return [
        Lookup.of(
            changed_keys.select(key, F.lit(True).alias(f"_shares_{key}")).distinct(),
            [key],
        )
        for key in keys
    ]


def _should_recompute_all(key_lookups: Sequence[Lookup], stored_df: DataFrame) -> bool:
    """Return whether the table is large and the lookups would shuffle it or match most rows."""
    if small_input_bytes(stored_df) is not None or not any(
        lookup.n_bytes for lookup in key_lookups
    ):
        return False
    if any(lookup.strategy != "broadcast" for lookup in key_lookups):
        return True
    return (
        2 * join_lookups(stored_df, *key_lookups, how="left_anti").count()
        < stored_df.count()
    )


def _basket_lookup(lines: DataFrame) -> Lookup:
    return Lookup.of(
        baskets.summarize_baskets(lines), baskets.BASKET_KEY, "basket_lines"
    )


def _materialize_price_counts(lines: DataFrame) -> DataFrame:
    """Materialize price value counts per item and day. ``n_lines`` also counts null prices."""
    grouped = lines.groupBy(*prices.ITEM_DAY, F.col("item_price").alias("value"))
    return materialize(
        grouped.agg(F.count("item_price").alias("n"), F.count("*").alias("n_lines"))
    )


def _price_lookup(
    counts: DataFrame, price_days: DataFrame, options: FeatureOptions
) -> Lookup:
    """Combine overall price aggregates with those rolling over ``price_days``, for one join."""
    item_counts = counts.groupBy("item_id", "value").agg(F.sum("n").alias("n"))
    row_count = F.sum("n_lines").alias("item_day_lines")
    daily_df, overall_df = call_concurrently(
        counts.sparkSession,
        lambda: prices.price_levels_from_counts(
            counts, prices.ITEM_DAY, options.aggregates, row_count, together="item_id"
        ),
        lambda: prices.price_levels_from_counts(
            item_counts, ["item_id"], options.aggregates
        ),
    )
    rolling_df = prices.with_rolling_levels(
        daily_df, price_days, options.aggregates, options.window
    )
    unused_columns = ("n_prices", *(f"{name}_price" for name in options.aggregates))
    aggregates_df = rolling_df.drop(*unused_columns).join(
        overall_df.drop("n_prices"), "item_id"
    )
    return Lookup.of(aggregates_df, prices.ITEM_DAY, "item_day_lines")


def _global_feature_columns(
    combined_df: DataFrame, options: FeatureOptions, rules: ShopRules
) -> GlobalFeatureColumns:
    titles = (
        indicator_levels(combined_df, "user_title")
        if options.learn_titles
        else rules.titles
    )
    return GlobalFeatureColumns(
        time_columns(combined_df), indicator_columns("user_title", titles, "title")
    )


def _basket_columns(rules: ShopRules) -> dict[str, Column]:
    frequency = baskets.relative_purchase_frequency(rules)
    return {"rel_pfreq": frequency, **baskets.basket_flag_columns()}


def _price_columns(options: FeatureOptions) -> dict[str, Column]:
    aggregates = [
        variant for name in options.aggregates for variant in (name, f"rolling_{name}")
    ]
    return prices.price_ratio_columns(aggregates)


def _update_columns_where(
    condition: Column, columns: dict[str, Column]
) -> dict[str, Column]:
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in columns.items()
    }


def _output_columns(
    global_columns: GlobalFeatureColumns,
    basket_columns: dict[str, Column],
    price_columns: dict[str, Column],
    rules: ShopRules,
) -> list[Column | str]:
    """Return the feature table's columns: source columns first, then the features by group."""
    flags = line_flag_columns(rules)
    features = {
        "dd_null": flags.pop("dd_null"),
        "dd_1994": flags.pop("dd_1994"),
        "orderday": F.col("orderday"),
        **global_columns.times,
        **basket_columns,
        **flags,
        **global_columns.titles,
        **price_columns,
    }
    return [*COMBINED_COLUMNS, *(value.alias(name) for name, value in features.items())]
