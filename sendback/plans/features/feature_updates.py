"""Incrementally update the stored feature tables, rewriting only the shards that change.

A price change affects the features of every line of that item, so the tables are sharded by item.
Stale shards are detected by comparing feature hashes rather than by predicting the impact of a
change, so a shifted median or a new trading day rewrites exactly the shards that it affects.
"""

import logging
from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sendback.operators import changes
from sendback.operators.cleaning import (
    align_ids,
    nullify_placeholder_birth_dates,
    union_inputs,
    split_inputs,
)
from sendback.operators.features import (
    DEFAULT_OPTIONS,
    COMBINED_COLUMNS,
    FeatureOptions,
    for_models,
    update_features,
)
from sendback.operators.sizing import shuffle_partition_count
from sendback.plans.features.feature_tables import variant_root
from sendback.plans.features.model_tables import build_feature_rows
from sendback.plans.ingestion.line_updates import record_new_messages
from sendback.plans.lines import read_combined
from sendback.sources import files
from sendback.sources.scratch import materialize, new_scratch_path
from sendback.sources.session import session_setting
from sendback.sources.shards import (
    SHARD,
    is_sharded,
    other_shards,
    read_shards,
    write_shards,
)
from sendback.sources.tables import Source, read_stored_table, get_shop_rules
from sendback.sources.versions import get_current_version_path, new_version

logger = logging.getLogger(__name__)

# Minimum row count that justifies another pair of shards (labelled and unlabelled).
_MIN_SHARD_ROWS = 20_000


def read_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full feature table of a version written by a full build or an incremental update."""
    return _read_full_table(spark, folder).drop(SHARD)


def update_feature_tables(
    spark: SparkSession, source: Source, output: str, n_shards: int | None = None
) -> DataFrame:
    """Apply the change feed to the unencoded tables under ``output``; return the new full table.

    Only the stored tables and the feed are read. Messages that were already applied, or are older
    than an applied one, are ignored. Tables that do not yet have ``n_shards`` shards per input are
    fully rewritten once. ``n_shards`` defaults to its previous value, or is derived from the table
    size on the first run.
    """
    root = variant_root(output)
    rules = get_shop_rules(source)
    previous_version = get_current_version_path(spark, root)
    metadata = files.read_json(spark, f"{previous_version}/description.json")
    options = FeatureOptions.from_document(metadata)
    previous_df = _read_full_table(spark, previous_version)
    n_shards = n_shards or metadata.get("n_shards") or _shard_count(previous_df)
    same_shard_count = n_shards == metadata.get("n_shards")
    if not same_shard_count:
        previous_df = previous_df.withColumn(
            SHARD, _shard_column(F.col("known"), n_shards)
        )
    known_df, unknown_df = split_inputs(
        previous_df.withColumn("stored_hash", _feature_hash(previous_df))
    )
    with new_version(spark, root) as folder, _eager_shuffle_cleanup(spark):
        messages_df = record_new_messages(spark, source, previous_version, folder).new
        replaced_df, unchanged_df = changes.split_by_mention(known_df, messages_df)
        aligned_df = align_ids(changes.labelled_lines(messages_df), rules)
        upserts_df = nullify_placeholder_birth_dates(aligned_df, rules).withColumn(
            SHARD, _shard_column(1, n_shards)
        )
        merged_df = union_inputs(
            unchanged_df.unionByName(upserts_df, allowMissingColumns=True), unknown_df
        )
        key_columns = ("user_id", "item_id", SHARD)
        changed_keys_df = materialize(
            upserts_df.select(*key_columns).union(replaced_df.select(*key_columns))
        )
        updated_df = update_features(
            merged_df,
            previous_df,
            changed_keys_df,
            options,
            rules,
            [SHARD, "stored_hash"],
        )
        features_df = updated_df.drop("stored_hash")
        if not same_shard_count or features_df.columns != previous_df.columns:
            return _write_shards(features_df, folder, options, n_shards)
        stale_shards = _collect_shard_ids(changed_keys_df)
        remaining_df = updated_df.filter(~F.col(SHARD).isin(stale_shards))
        stale_shards |= _collect_shard_ids(
            remaining_df.filter(
                ~F.col("stored_hash").eqNullSafe(_feature_hash(features_df))
            )
        )
        logger.info("replacing %d of %d shards", len(stale_shards), 2 * n_shards)
        rewrite_df = features_df.filter(F.col(SHARD).isin(stale_shards))
        return _write_shards(
            rewrite_df, folder, options, n_shards, previous_version, stale_shards
        )


def refresh_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Build the feature tables, then apply the change feed to them.

    The result equals a full rebuild from the merged lines. Use ``update_feature_tables`` to update
    tables that already exist.
    """
    output = output or new_scratch_path(spark, "output")
    n_shards = n_shards or _shard_count(read_combined(spark, source))
    with new_version(spark, variant_root(output)) as folder, _eager_shuffle_cleanup(
        spark
    ):
        features_df = build_feature_rows(spark, source).withColumn(
            SHARD, _shard_column(F.col("known"), n_shards)
        )
        _write_shards(features_df, folder, DEFAULT_OPTIONS, n_shards)
    return update_feature_tables(spark, source, output)


def _write_shards(
    rows: DataFrame,
    folder: str,
    options: FeatureOptions,
    n_shards: int,
    previous_version: str | None = None,
    stale_shards: Collection[int] = (),
) -> DataFrame:
    """Write the shards of all tables, reusing those of ``previous_version`` that are not stale."""
    spark = rows.sparkSession

    def write_sharded_table(
        table: str, df: DataFrame, gathered: bool = False
    ) -> DataFrame:
        reused_shards = (
            other_shards(spark, previous_version, table, stale_shards)
            if previous_version
            else {}
        )
        return write_shards(df, folder, table, reused_shards, gathered)

    write_sharded_table(
        "model_tables", for_models(write_sharded_table("full", rows)), gathered=True
    )
    files.write_json(
        spark, f"{folder}/description.json", asdict(options) | {"n_shards": n_shards}
    )
    return read_feature_table(spark, folder)


def _eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when each step ends, rather than on garbage collection.

    Every step materializes its result, so the shuffle files are never read again.
    """
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _collect_shard_ids(rows: DataFrame) -> set[int]:
    return {shard for (shard,) in rows.select(SHARD).distinct().collect()}


def _read_full_table(spark: SparkSession, folder: str) -> DataFrame:
    if is_sharded(spark, folder, "full"):
        return read_shards(spark, folder, "full")
    schema_ddl = files.read_json(spark, f"{folder}/description.json")["schema"]
    return read_stored_table(spark, f"{folder}/full", StructType.fromDDL(schema_ddl))


def _shard_count(lines: DataFrame) -> int:
    return min(
        shuffle_partition_count(lines.sparkSession),
        lines.count() // _MIN_SHARD_ROWS + 1,
    )


def _shard_column(known_flag: Column | int, n_shards: int) -> Column:
    """Hash ``item_id`` to a shard id: odd for labelled lines and even for unlabelled lines."""
    return (2 * F.pmod(F.xxhash64("item_id"), F.lit(n_shards)) + known_flag).cast("int")


def _feature_hash(table: DataFrame) -> Column:
    """Hash the derived columns, adding null indicators because ``xxhash64`` skips nulls."""
    derived_columns = [
        name for name in table.columns if name not in (*COMBINED_COLUMNS, SHARD)
    ]
    return F.xxhash64(*derived_columns, *map(F.isnull, derived_columns))
