"""Data profiling for the columns, measures and prices of order lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions.arithmetic import sample_std
from sendback.operators.quantiles import (
    with_cumulative_counts,
    weighted_mean,
    five_number_summary,
    value_counts,
)
from sendback.operators.reshaping import SCOPES, complete, to_long, with_scopes


def explode_report(df: DataFrame, report_expr: Column) -> DataFrame:
    """Evaluate an aggregate that returns an array of structs, and explode it into rows."""
    return df.agg(report_expr.alias("report")).select(F.inline("report"))


def column_profiles(df: DataFrame) -> Column:
    """Return an aggregate listing each column's data type, non-null count and null count."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("n_filled"),
            (F.count("*") - F.count(name)).alias("n_missing"),
        )
        for name, data_type in df.dtypes
    )
    return F.array(*profiles)


def summarize_measures(
    pooled_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per scope and measure."""
    group_cols = ["scope", "measure"]
    input_counts_df = value_counts(
        to_long(pooled_df, ["known"], measures), ["known", "measure"], "value"
    )
    counts_df = (
        with_scopes(input_counts_df)
        .groupBy(*group_cols, "value")
        .agg(F.sum("n").alias("n"))
    )
    deviation = F.col("value") - F.col("total_sum") / F.col("total_n")
    sum_of_squares = F.when(
        F.min("value") < F.max("value"), F.sum(F.col("n") * deviation * deviation)
    )
    stat_names = ("min_value", "q1", "median_value", "q3", "max_value")
    summary_df = (
        with_cumulative_counts(counts_df, group_cols, sum=F.col("value") * F.col("n"))
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_values"),
            weighted_mean().alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares.otherwise(0.0), F.sum("n") - 1)).alias(
                "std_value"
            ),
            *(
                stat.alias(name)
                for name, stat in zip(stat_names, five_number_summary())
            ),
        )
    )
    return complete(
        summary_df, {"scope": SCOPES, "measure": list(measures)}, ["n_values"]
    )


def violation_counts(rules: Mapping[str, Column]) -> Column:
    """Return an aggregate listing the count and share of matching lines per input and rule."""

    def count_violations(known: int, rule_name: str) -> Column:
        in_input = F.col("known") == known
        n_lines = F.count_if(in_input & rules[rule_name])
        return F.struct(
            F.lit(known).alias("known"),
            F.lit(rule_name).alias("rule"),
            n_lines.alias("n_lines"),
            F.try_divide(n_lines, F.count_if(in_input)).alias("share"),
        )

    return F.array(
        *(count_violations(known, rule_name) for known in (1, 0) for rule_name in rules)
    )


def price_statistics() -> list[Column]:
    """Return aggregates for the mean and sample standard deviation of the price."""
    return [
        F.avg("item_price").alias("mean_price"),
        sample_std("item_price").alias("std_price"),
    ]


def price_distributions(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the count, min, max and exact quartiles of the prices in each group."""
    stat_names = ("min_price", "q1", "median_price", "q3", "max_price")
    stats = (stat.alias(name) for name, stat in zip(stat_names, five_number_summary()))
    counts_df = value_counts(lines_df, group_cols, "item_price", keep_empty=True)
    return (
        with_cumulative_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n_prices"), *stats)
    )
