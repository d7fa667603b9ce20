"""Shared readers for the order lines that most jobs use as input."""

from pyspark.sql import DataFrame, SparkSession

from sendback.operators.cleaning import align_ids, union_inputs
from sendback.sources.tables import Source, read_table, get_shop_rules


def read_known(spark: SparkSession, source: Source) -> DataFrame:
    """Read the labelled lines, with ids mapped to catalogue ids."""
    return align_ids(read_table(spark, source, "known_lines"), get_shop_rules(source))


def read_combined(spark: SparkSession, source: Source) -> DataFrame:
    """Union both inputs with a ``known`` flag, using catalogue ids but no other cleaning."""
    return union_inputs(
        read_known(spark, source), read_table(spark, source, "unknown_lines")
    )


def read_raw_combined(spark: SparkSession, source: Source) -> DataFrame:
    """Union both inputs with a ``known`` flag, leaving values exactly as stored."""
    return union_inputs(
        *(read_table(spark, source, name) for name in ("known_lines", "unknown_lines"))
    )
