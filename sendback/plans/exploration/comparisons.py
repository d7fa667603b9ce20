"""Compare the labelled (training) and unlabelled (scoring) datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.functions import durations
from sendback.functions.flags import is_labelled
from sendback.operators import (
    distributions,
    drift,
    id_matching,
    profiling,
    sketches,
    trends,
)
from sendback.operators.cleaning import decode_id, with_default_ages_imputed
from sendback.operators.prices import ROLLING_DAYS
from sendback.operators.reshaping import to_long
from sendback.plans.lines import read_combined, read_raw_combined
from sendback.shop import ID_CATEGORIES
from sendback.sources.tables import Source, get_shop_rules


def daily_series(
    spark: SparkSession, source: Source, window: int = ROLLING_DAYS
) -> DataFrame:
    """Compute daily demand, discount level and return rate, which help identify promotions.

    Each dataset is aggregated separately. ``avg_price`` is the mean price after min-max scaling
    within each item, so that it does not depend on the product mix.
    """
    return trends.daily_trends(read_combined(spark, source), window)


def histogram_compare(
    spark: SparkSession, source: Source, n_bins: int = distributions.HISTOGRAM_BINS
) -> DataFrame:
    """Compute histograms of price, ids, age and customer lifetime per dataset, on shared bins.

    Each histogram is normalized to unit area, so datasets of different sizes can be overlaid.
    """
    combined_df = with_default_ages_imputed(
        read_combined(spark, source), get_shop_rules(source)
    )
    return distributions.compute_histograms(
        combined_df, compared_measures(), "known", n_bins
    )


def density_compare(
    spark: SparkSession, source: Source, n_points: int = 200
) -> DataFrame:
    """Estimate the densities of price, ids, age and customer lifetime per dataset.

    These are Gaussian kernel density estimates on a grid shared by both datasets, accurate to 0.3%
    of each curve's peak.
    """
    combined_df = with_default_ages_imputed(
        read_combined(spark, source), get_shop_rules(source)
    )
    values_df = to_long(combined_df, ["known"], compared_measures()).filter(
        F.isnotnull("value")
    )
    return distributions.densities_on_shared_grid(
        values_df, "measure", "known", n_points
    ).select(
        "measure",
        "known",
        "grid_point",
        distributions.grid_position(n_points).alias("x"),
        "bandwidth",
        "density",
    )


def item_price_distributions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, maximum and quartiles of price per item and dataset.

    If ids are aligned correctly, an item has similar prices in both datasets. Quartiles are exact.
    """
    return profiling.price_distributions(
        read_combined(spark, source), ["item_id", "known"]
    )


def brand_price_distributions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, maximum and quartiles of price per brand and dataset."""
    return profiling.price_distributions(
        read_combined(spark, source), ["brand_id", "known"]
    )


def item_price_density(
    spark: SparkSession, source: Source, n_points: int = 100
) -> DataFrame:
    """Estimate each item's price density per dataset, to check that item ids are aligned.

    There is one kernel density curve per dataset and item with at least two distinct prices.
    """
    group_cols = ["item_id", "known"]
    prices_df = (
        read_combined(spark, source)
        .select(*group_cols, F.col("item_price").alias("value"))
        .dropna()
    )
    return distributions.densities_on_group_grids(prices_df, group_cols, n_points)


def split_price_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the purchase share and prices of every brand and item between the datasets.

    There is one row per dataset and id. Large differences suggest that the ids are not aligned.
    """
    combined_df = read_combined(spark, source)
    totals_df = id_matching.id_totals(combined_df, ["brand_id", "item_id"])
    return id_matching.prices_by_id(totals_df, id_matching.input_size(combined_df))


def id_alignment_check(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate which recoding of the labelled brand and item ids best matches the unlabelled data.

    With the correct recoding, each id has a similar purchase share and price in both datasets. The
    id rules in ``ShopRules`` are based on this check.
    """
    raw_id = F.col("key_id")
    recodings = {
        ("brand_id", "same"): raw_id,
        ("brand_id", "minus_100"): decode_id(raw_id, shift=100),
        ("item_id", "same"): raw_id,
        ("item_id", "half"): decode_id(raw_id, factor=2),
        ("item_id", "half_minus_1"): decode_id(raw_id, factor=2, shift=1),
    }
    return id_matching.compare_id_recodings(read_raw_combined(spark, source), recodings)


def key_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the customer, item and brand ids that appear in both datasets or in only one.

    A fitted score applies to unlabelled rows only if the id appears in both datasets.
    """
    totals_df = id_matching.id_totals(read_combined(spark, source), ID_CATEGORIES)
    return id_matching.id_overlap(totals_df, ID_CATEGORIES)


def approx_key_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many customer, item and brand ids the datasets share, using HLL sketches.

    The error in ``n_shared`` is about 1% of the number of ids across both datasets.
    """
    return sketches.estimate_overlap(read_combined(spark, source), ID_CATEGORIES)


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each feature in the unlabelled data.

    Each month is compared with all labelled rows: categorical features by level, and numeric
    features by the labelled deciles. As a rule of thumb, a PSI above 0.25 calls for retraining.
    """
    combined_df = read_combined(spark, source)
    categorical_cols = (
        "brand_id",
        "item_size",
        "item_color",
        "user_title",
        "user_state",
    )
    measures = {
        "item_price": F.col("item_price"),
        "clt": durations.customer_lifetime(),
        "delivery_days": durations.delivery_days(),
    }
    bucket_cols = {name: F.col(name) for name in categorical_cols}
    bucket_cols |= drift.quantile_bucket_columns(
        combined_df.filter(is_labelled()), measures
    )
    with_month_df = combined_df.withColumn(
        "month_start", F.when(~is_labelled(), F.trunc("order_date", "month"))
    )
    return drift.population_stability_indexes(with_month_df, "month_start", bucket_cols)


def compared_measures() -> dict[str, Column]:
    """Return the numeric columns whose distributions are compared. Requires an ``age`` column."""
    measures = {name: F.col(name) for name in ("item_price", *ID_CATEGORIES, "age")}
    return measures | {"clt": durations.customer_lifetime()}
