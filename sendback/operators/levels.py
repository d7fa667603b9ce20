"""Levels of categorical features, stored in long-format tables keyed by ``feature`` and ``level``.

Any number of features can be counted with one scan and one shuffle. Customer and item cardinality
grows with the data, so these tables stay distributed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions.arithmetic import literal_map
from sendback.functions.flags import flag
from sendback.operators.lookups import Lookup, join_lookups
from sendback.operators.ordering import rank_report
from sendback.operators.reshaping import complete, to_long
from sendback.operators.sizing import (
    measure_bytes_by_value,
    memory_bytes,
    shuffle_partition_count,
)
from sendback.shop import LINE_ID
from sendback.sources.scratch import materialize

LEVEL_KEY = ("feature", "level")

# The level that rare values are merged into.
RARE_LEVEL = "misc"

# Caps the table width for one-hot encoding. Long-format indicators have no such limit.
MAX_INDICATOR_COLUMNS = 10_000


def count_levels(
    lines: DataFrame,
    features: Sequence[str] | Mapping[str, Column],
    **conditions: Column,
) -> DataFrame:
    """Count the rows per level (``n_lines``) and the rows that match each named condition.

    Levels are compared as strings, and a feature's missing values form a null level.
    """
    columns = (
        features
        if isinstance(features, Mapping)
        else {name: F.col(name) for name in features}
    )
    return (
        to_long(
            lines.withColumns(conditions),
            list(conditions),
            columns,
            LEVEL_KEY,
            "string",
        )
        .groupBy(*LEVEL_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(name).alias(name) for name in conditions),
        )
    )


def rank_by_cardinality(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank the features from ``count_levels`` by cardinality, counting null as a level."""
    cardinalities = counts.groupBy("feature").agg(F.count("*").alias("n_levels"))
    report = complete(cardinalities, {"feature": features}, ["n_levels"])
    return rank_report(report, [F.desc("n_levels"), "feature"], "size_rank")


def thresholds_by_feature(
    features: Sequence[str], thresholds: int | Sequence[int]
) -> dict[str, int]:
    """Map each feature to its threshold, given one shared threshold or one per feature."""
    values = (
        list(thresholds)
        if isinstance(thresholds, Sequence)
        else [thresholds] * len(features)
    )
    if not features or len(set(features)) < len(features):
        raise ValueError(
            f"features must be one or more distinct columns, not {features}"
        )
    if len(values) != len(features):
        raise ValueError(
            f"{len(values)} thresholds were given for {len(features)} features"
        )
    if not all(isinstance(value, int) and value >= 1 for value in values):
        raise ValueError(f"thresholds must be whole numbers from 1, not {thresholds}")
    return dict(zip(features, values))


def is_rare(thresholds: Mapping[str, int]) -> Column:
    """Flag the ``count_levels`` rows below their feature's threshold. Null is never rare."""
    threshold = literal_map(thresholds)[F.col("feature")]
    return F.col("level").isNotNull() & (F.col("n_lines") < threshold)


def merged_level(feature: str, is_frequent: Column, null_level: str | None) -> Column:
    """Return a row's level as a string, with rare values mapped to ``RARE_LEVEL``."""
    value = F.col(feature).cast("string")
    return (
        F.when(value.isNull(), null_level)
        .when(is_frequent, value)
        .otherwise(RARE_LEVEL)
    )


def build_level_lookups(
    lines: DataFrame,
    level_df: DataFrame,
    column: str,
    output_columns: Mapping[str, str],
) -> list[Lookup]:
    """Build lookups that join ``column`` of a stored level table as ``output_columns[feature]``.

    Each lookup is sized separately, so small ones (colours) are broadcast even when large ones
    (customers) need a shuffle. Levels are cast back to the feature's type because numeric join
    keys are faster than strings.
    """
    level_df = level_df.select(*LEVEL_KEY, column)
    bytes_by_feature = measure_bytes_by_value(level_df, "feature")
    return [
        Lookup(
            level_df.filter(F.col("feature") == feature).select(
                F.col("level").try_cast(lines.schema[feature].dataType).alias(feature),
                F.col(column).alias(output_column),
            ),
            [feature],
            bytes_by_feature[feature],
        )
        for feature, output_column in output_columns.items()
    ]


def collapse_rare(
    lines: DataFrame,
    features: Sequence[str],
    thresholds: int | Sequence[int],
    null_level: str | None = None,
    row_id: str = LINE_ID,
) -> DataFrame:
    """Cast ``features`` to strings and merge the values whose row count is below the threshold.

    Nulls become ``null_level`` and are never merged.
    """
    rare_condition = is_rare(thresholds_by_feature(features, thresholds))
    frequent_df = materialize(count_levels(lines, features).filter(~rare_condition))
    count_columns = {feature: f"_lines_of_{feature}" for feature in features}
    merged_columns = {
        feature: merged_level(feature, F.col(count_column).isNotNull(), null_level)
        for feature, count_column in count_columns.items()
    }
    lookups = build_level_lookups(lines, frequent_df, "n_lines", count_columns)
    joined_df = join_lookups(lines, *lookups, spread_by=row_id)
    return joined_df.withColumns(merged_columns).drop(*count_columns.values())


def indicator_levels(lines: DataFrame, column: str) -> list[str]:
    """Return the levels to one-hot encode, sorted by code point, with the first dropped."""
    rows = _distinct_levels(lines, column).take(MAX_INDICATOR_COLUMNS + 2)
    levels = sorted(level for (level,) in rows)[1:]
    if len(levels) > MAX_INDICATOR_COLUMNS:
        raise ValueError(
            f"{column} has too many levels for a column each; use the long form"
        )
    return levels


def with_indicator_rows(
    lines: DataFrame, column: str, level_column: str, row_id: str = LINE_ID
) -> DataFrame:
    """One-hot encode in long format: a ``flag`` row per line and level, dropping the first level.

    The levels stay in a DataFrame regardless of cardinality. The cross join is salted: rows are
    hashed into buckets, and the levels are replicated once per bucket.
    """
    levels_df = materialize(_distinct_levels(lines, column).toDF(level_column))
    n_buckets = shuffle_partition_count(lines.sparkSession)
    replicated_df = levels_df.filter(
        F.col(level_column) > levels_df.agg(F.min(level_column)).scalar()
    ).withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))))
    lookup = Lookup(replicated_df, ["_share"], n_buckets * memory_bytes(levels_df))
    return (
        lines.withColumn("_share", F.pmod(F.hash(row_id), F.lit(n_buckets)))
        .join(replicated_df.hint(lookup.strategy), "_share")
        .select(*lines.columns, level_column)
        .withColumn("flag", flag(F.col(column) == F.col(level_column)))
    )


def _distinct_levels(lines: DataFrame, column: str) -> DataFrame:
    return lines.select(F.col(column).cast("string")).dropna().distinct()
