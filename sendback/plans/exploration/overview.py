"""Exploratory analysis of a new dataset: all main reports and their summary metrics."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.concurrency import call_concurrently, map_concurrently
from sendback.functions import durations
from sendback.functions.flags import flag, is_delivered, is_labelled
from sendback.operators import (
    cohorts,
    distributions,
    id_matching,
    information,
    profiling,
)
from sendback.operators.cleaning import (
    union_inputs,
    compute_median_age,
    split_inputs,
    with_imputed_ages,
)
from sendback.operators.levels import rank_by_cardinality
from sendback.plans.exploration import comparisons, profiles
from sendback.plans.lines import read_known, read_combined
from sendback.shop import CATEGORIES, ID_CATEGORIES, LABEL, ShopRules
from sendback.sources.scratch import stage_as_parquet, materialize
from sendback.sources.tables import Source, get_shop_rules, write_table
from sendback.sources.versions import new_version

Reports = Mapping[str, Callable[[], DataFrame]]

# Reports that do not share an aggregation with any other report.
_SEPARATE_REPORTS = (
    profiles.numeric_summary,
    comparisons.daily_series,
    comparisons.item_price_distributions,
)


def explore_order_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each main report as a table of the same name and return the ``findings`` summary.

    The thirteen reports share aggregations, so they need only eight scans of the inputs.
    """
    source = stage_as_parquet(spark, source)
    combined_df = read_combined(spark, source)
    separate_reports = {
        report.__name__: partial(report, spark, source) for report in _SEPARATE_REPORTS
    }
    with new_version(spark, output) as folder:
        metrics_df, id_tables, level_tables, _ = call_concurrently(
            spark,
            lambda: _write_overall_reports(combined_df, get_shop_rules(source), folder),
            lambda: _write_reports(spark, _id_reports(combined_df), folder),
            lambda: _write_reports(
                spark, _level_reports(read_known(spark, source)), folder
            ),
            lambda: _write_reports(spark, separate_reports, folder),
        )
        users_df = id_tables["key_overlap"].filter(F.col("feature") == "user_id")
        overlap_df = users_df.select(F.lit("user_overlap"), "overlap_share")
        iv_df = level_tables["information_value"].select(
            F.concat(F.lit("iv_"), "feature"), "iv"
        )
        return write_table(
            metrics_df.union(overlap_df).union(iv_df), f"{folder}/findings"
        )


def _write_reports(
    spark: SparkSession, reports: Reports, folder: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return write_table(reports[name](), f"{folder}/{name}")

    return dict(zip(reports, map_concurrently(spark, write_report, reports)))


def _level_reports(known_df: DataFrame) -> Reports:
    """Return builders for the category and date reports, which share one table of level counts."""
    category_columns = {name: F.col(name) for name in CATEGORIES}
    all_counts_df = materialize(
        information.count_outcomes(
            known_df, category_columns | profiles.date_attributes()
        )
    )
    is_category = F.col("feature").isin(*CATEGORIES)
    counts_df = all_counts_df.filter(is_category)
    class_totals = information.class_totals_from_counts(counts_df, CATEGORIES[-1])
    return {
        "category_cardinality": lambda: rank_by_cardinality(counts_df, CATEGORIES),
        "information_value": lambda: information.rank_by_information_value(
            counts_df, class_totals, CATEGORIES
        ),
        "iv_threshold_sweep": lambda: information.threshold_sweep(
            counts_df, class_totals, CATEGORIES
        ),
        "return_rate_by_value": lambda: profiles.rank_date_values(
            all_counts_df.filter(~is_category)
        ),
    }


def _id_reports(combined_df: DataFrame) -> Reports:
    """Return builders for the customer, item and brand reports, which share one table of totals."""
    totals_df = materialize(id_matching.id_totals(combined_df, ID_CATEGORIES))
    is_user = F.col("feature") == "user_id"
    users_df = (
        totals_df.filter(is_user)
        .drop("feature", "n_lines")
        .withColumnRenamed("key_id", "user_id")
    )
    row_counts = dict(
        totals_df.filter(is_user).groupBy("known").sum("n_lines").collect()
    )
    input_size = F.when(is_labelled(), row_counts.get(1)).otherwise(row_counts.get(0))
    return {
        "split_price_stats": lambda: id_matching.prices_by_id(
            totals_df.filter(~is_user), input_size
        ),
        "key_overlap": lambda: id_matching.id_overlap(totals_df, ID_CATEGORIES),
        "top_customers": lambda: union_inputs(
            *map(cohorts.leading_customers, split_inputs(users_df))
        ),
    }


def _write_overall_reports(
    combined_df: DataFrame, rules: ShopRules, folder: str
) -> DataFrame:
    """Write the reports that share one global aggregation and return its summary metrics."""
    median_age = compute_median_age(combined_df, rules)
    measures = comparisons.compared_measures()
    imputed_df = with_imputed_ages(combined_df, median_age, rules)
    summary_df = materialize(
        imputed_df.agg(
            profiling.column_profiles(combined_df.drop("known")).alias("profiles"),
            profiling.violation_counts(profiles.quality_rules(rules)).alias(
                "violations"
            ),
            distributions.measure_ranges(measures).alias("extents"),
            _summary_metrics(median_age, rules).alias("headlines"),
        )
    )
    reports = {
        "column_profile": lambda: summary_df.select(F.inline("profiles")),
        "quality_violations": lambda: summary_df.select(F.inline("violations")),
        "histogram_compare": lambda: distributions.compute_histograms(
            imputed_df, measures, "known", extents=summary_df.first().extents
        ),
    }
    _write_reports(combined_df.sparkSession, reports, folder)
    return summary_df.select(F.inline("headlines"))


def _summary_metrics(median_age: float | None, rules: ShopRules) -> Column:
    """Build an aggregate expression that yields an array of ``(finding, figure)`` structs.

    The label is null on unlabelled lines, so return rates cover labelled lines only.
    """

    def labelled_share(condition: Column) -> Column:
        return F.avg(F.when(is_labelled(), flag(condition)))

    segments = {
        "undelivered": ~is_delivered(),
        "default_delivery": F.col("delivery_date") == rules.placeholder_delivery_date,
        "sale": F.col("order_date").between(*rules.summer_sale),
    }
    metrics = {
        "known_count": F.count_if(is_labelled()),
        "unknown_count": F.count_if(~is_labelled()),
        "return_rate": F.avg(LABEL),
        "new_customer_share": labelled_share(durations.tenure_days() < 0),
        "median_age": F.lit(median_age),
    }
    for name, condition in segments.items():
        metrics[f"{name}_share"] = labelled_share(condition)
        metrics[f"{name}_return_rate"] = F.avg(F.when(condition, F.col(LABEL)))
    metric_structs = (
        F.struct(F.lit(name).alias("finding"), metric.cast("double").alias("figure"))
        for name, metric in metrics.items()
    )
    return F.array(*metric_structs)
