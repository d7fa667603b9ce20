"""Batch processing of the change data capture (CDC) feed for the labelled lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sendback.operators import changes
from sendback.sources import files
from sendback.sources.scratch import materialize
from sendback.sources.tables import Source, read_table, write_table
from sendback.sources.versions import new_version


class ChangeMessages(NamedTuple):
    """The latest messages ``applied`` by earlier runs, and the ``new`` ones that supersede them."""

    applied: DataFrame
    new: DataFrame


def merge_line_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge new outcomes, corrections and deletes into a copy of the labelled lines.

    Each line is upserted from its latest message, or deleted if that message voids the line or
    reopens its outcome. The result is written to ``known_lines.parquet``.
    """
    known_df, feed_df = (
        read_table(spark, source, name) for name in ("known_lines", "line_updates")
    )
    with new_version(spark, output) as folder:
        merged_df = changes.merge_labelled(
            known_df, materialize(changes.current_messages(feed_df))
        )
        return write_table(merged_df, f"{folder}/known_lines.parquet")


def record_new_messages(
    spark: SparkSession, source: Source, previous_version: str, next_version: str
) -> ChangeMessages:
    """Find messages not yet applied in ``previous_version`` and record them in ``next_version``.

    Each version stores the latest message for every line that has ever changed. This makes updates
    idempotent, so messages can safely be redelivered, split across batches or sent out of order.
    """
    feed_df = read_table(spark, source, "line_updates")
    previous_path = f"{previous_version}/applied_messages"
    next_path = f"{next_version}/applied_messages"
    if not files.exists(spark, previous_path):
        return ChangeMessages(
            feed_df.limit(0), write_table(changes.current_messages(feed_df), next_path)
        )
    applied_df = spark.read.schema(feed_df.schema).parquet(previous_path)
    new_df = materialize(changes.newer_messages(feed_df, applied_df))
    write_table(changes.current_messages(applied_df.union(new_df)), next_path)
    return ChangeMessages(applied_df, new_df)
