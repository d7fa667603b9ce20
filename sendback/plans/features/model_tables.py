"""Build the model input tables from the source data. Every modelling job starts with this step."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sendback.concurrency import call_concurrently
from sendback.models.feature_sets import MIN_LEVEL_COUNT
from sendback.operators.cleaning import split_inputs
from sendback.operators.encoding import PRECOMPUTED_PREFIX, Encoding
from sendback.operators.features import (
    DEFAULT_OPTIONS,
    FeatureOptions,
    derive_features,
    for_models,
    compute_feature_statistics,
)
from sendback.operators.information import WOE_SMOOTHING
from sendback.operators.lookups import Lookup
from sendback.plans.features.line_features import stack_order_lines
from sendback.shop import CATEGORIES, SCORED_CATEGORIES
from sendback.sources.scratch import stage_as_parquet, materialize
from sendback.sources.shards import SHARD, is_sharded, read_shards
from sendback.sources.tables import Source, get_shop_rules, write_table

# Customers with fewer than five lines share one encoded value to limit overfitting.
LOG_ODDS_ENCODING = Encoding(
    "log_odds",
    SCORED_CATEGORIES,
    thresholds=tuple(5 if feature == "user_id" else 1 for feature in SCORED_CATEGORIES),
    correction=WOE_SMOOTHING,
    null_level="nan",
)

MEAN_ENCODING = Encoding("mean", SCORED_CATEGORIES, MIN_LEVEL_COUNT, null_level="nan")


class ModelTables(NamedTuple):
    """The stored model tables for the labelled and the unlabelled lines."""

    known: DataFrame
    unknown: DataFrame


def build_feature_rows(
    spark: SparkSession,
    source: Source,
    options: FeatureOptions = DEFAULT_OPTIONS,
    encoding: Encoding | None = None,
    extra: Sequence[Lookup] = (),
) -> DataFrame:
    """Derive all features for both inputs without writing them.

    If an encoding is given, levels that are rare across both inputs are merged and the encoded
    columns are appended. Columns from ``extra`` lookups are also appended; see ``derive_features``.
    """
    if encoding and not set(encoding.features) <= set(CATEGORIES):
        raise ValueError(f"only {CATEGORIES} can be encoded, not {encoding.features}")
    combined_df = stack_order_lines(spark, stage_as_parquet(spark, source))
    rules = get_shop_rules(source)
    if encoding is None:
        return derive_features(
            combined_df,
            compute_feature_statistics(combined_df, options, rules),
            options,
            rules,
            extra,
        )
    statistics, fitted_encoding = call_concurrently(
        spark,
        lambda: compute_feature_statistics(combined_df, options, rules),
        lambda: encoding.fit(combined_df),
    )
    features_df = derive_features(
        combined_df,
        statistics,
        options,
        rules,
        [*extra, *fitted_encoding.lookups(combined_df)],
    )
    return fitted_encoding.complete(features_df, counted=True, relabel=True)


def build_labelled_model_rows(
    spark: SparkSession, source: Source, encoding: Encoding | None = None
) -> DataFrame:
    """Build the labelled model table without materializing it, for reports that scan it once."""
    features_df = build_feature_rows(spark, source, encoding=encoding)
    known_df, _ = split_inputs(for_models(features_df, encoded=encoding is not None))
    return known_df


def build_labelled_model_table(
    spark: SparkSession, source: Source, encoding: Encoding | None = None
) -> DataFrame:
    """Materialize the labelled model table in scratch storage, for reports that need only that."""
    return materialize(build_labelled_model_rows(spark, source, encoding))


def write_model_tables(
    features_df: DataFrame,
    folder: str,
    encoded: bool = False,
    exact: Sequence[str] = (),
) -> ModelTables:
    """Write both model tables in one pass, as partitions of ``model_tables``; read them back."""
    model_df = for_models(features_df, encoded, exact)
    return ModelTables(
        *split_inputs(write_table(model_df, f"{folder}/model_tables", ["known"]))
    )


def read_model_tables(spark: SparkSession, folder: str) -> ModelTables:
    """Read the model tables written to ``folder``, excluding any precomputed score columns."""
    if is_sharded(spark, folder, "model_tables"):
        return ModelTables(
            *split_inputs(read_shards(spark, folder, "model_tables").drop(SHARD))
        )
    stored_df = spark.read.parquet(f"{folder}/model_tables")
    return ModelTables(
        *split_inputs(stored_df.drop(*precomputed_score_columns(stored_df)))
    )


def precomputed_score_columns(df: DataFrame) -> list[str]:
    """Return the names of the precomputed score columns, which are valid for one model only."""
    return [name for name in df.columns if name.startswith(PRECOMPUTED_PREFIX)]
