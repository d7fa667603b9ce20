"""Build and persist the feature tables."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sendback.operators.cleaning import union_inputs
from sendback.operators.encoding import Encoding
from sendback.operators.features import (
    DEFAULT_OPTIONS,
    FeatureOptions,
    derive_basic_features,
)
from sendback.plans.features.model_tables import (
    LOG_ODDS_ENCODING,
    MEAN_ENCODING,
    build_feature_rows,
    write_model_tables,
)
from sendback.plans.lines import read_combined
from sendback.sources import files
from sendback.sources.schemas import schema_to_ddl
from sendback.sources.tables import Source, write_table
from sendback.sources.versions import new_version


class FeatureTables(NamedTuple):
    """The stored full feature table (all lines and columns) and the model tables derived from it."""

    full: DataFrame
    known: DataFrame
    unknown: DataFrame


def variant_root(output: str, encoding: Encoding | None = None) -> str:
    """Return a separate output root per encoding, so that encodings never overwrite each other."""
    return f"{output}/{encoding.method if encoding else 'plain'}"


def publish_feature_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
    encoding: Encoding | None = None,
) -> FeatureTables:
    """Build ``full`` and ``model_tables`` as a new version under the ``variant_root``."""
    with new_version(spark, output and variant_root(output, encoding)) as folder:
        features = build_feature_rows(spark, source, options, encoding)
        return store_feature_tables(
            features, folder, options, encoded=encoding is not None
        )


def build_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build and write the feature tables with unencoded categories; return the full table.

    The full table has one row per line of either input and is read back from storage. The model
    tables are written alongside it.
    """
    return publish_feature_tables(spark, source, output, options).full


def build_features_woe(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build and write the feature tables with log-odds (WoE) encoding; return both model tables.

    The encoding is fitted on all labelled lines. This suits feature selection, but target leakage
    inflates the metrics of a model evaluated on the same lines.
    """
    tables = publish_feature_tables(spark, source, output, options, LOG_ODDS_ENCODING)
    return union_inputs(tables.known, tables.unknown)


def build_features_mean_encoded(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build and write the feature tables with mean target encoding; return both model tables.

    Each level is encoded as its return rate, or 0.5 if it has no labelled lines. As with log-odds
    encoding, a line's own label leaks into its encoded value.
    """
    tables = publish_feature_tables(spark, source, output, options, MEAN_ENCODING)
    return union_inputs(tables.known, tables.unknown)


def build_model_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write and return only the two unencoded model tables, which are sufficient for rescoring."""
    with new_version(spark, output) as folder:
        return union_inputs(
            *write_model_tables(build_feature_rows(spark, source, options), folder)
        )


def build_basic_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive unimputed date features, days per purchase, price ratios and rolling reference prices.

    Placeholder dates and negative durations are left unchanged, so the result shows the effect of
    the cleaning applied to the main feature table.
    """
    return derive_basic_features(read_combined(spark, source))


def store_feature_tables(
    features: DataFrame, folder: str, options: FeatureOptions, encoded: bool = False
) -> FeatureTables:
    """Write the full table, then derive the model tables from the stored copy."""
    metadata = asdict(options) | {"schema": schema_to_ddl(features.schema)}
    files.write_json(features.sparkSession, f"{folder}/description.json", metadata)
    full_df = write_table(features, f"{folder}/full", partition_by=["known"])
    return FeatureTables(full_df, *write_model_tables(full_df, folder, encoded))
