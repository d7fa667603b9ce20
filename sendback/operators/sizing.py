"""Table size estimation for choosing join and ranking strategies.

All thresholds derive from the session's ``spark.sql.autoBroadcastJoinThreshold``. Setting it to -1
treats every table as large, which forces the query plans meant for large inputs.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from sendback.functions.arithmetic import sum_or_zero
from sendback.sources.scratch import materialize

_WORD_BYTES = 8

# Use more slices than shuffle partitions so that hash partitioning balances the load.
SLICES_PER_TASK = 8

# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 128 * 1024


class SizedTable(NamedTuple):
    """A DataFrame and its size. ``n_rows`` is only set for materialized tables."""

    table: DataFrame
    n_bytes: int
    n_rows: int | None = None


def small_table_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a small table, which a single task can easily hold and sort."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices to split a table into so that tasks are evenly loaded."""
    return SLICES_PER_TASK * shuffle_partition_count(spark)


def small_input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the distinct inputs of ``df``, or ``None`` if it is not small."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    total_bytes = sum(int(leaf.stats().sizeInBytes()) for leaf in inputs.values())
    return (
        total_bytes
        if total_bytes <= small_table_threshold_bytes(df.sparkSession)
        else None
    )


def measure(df: DataFrame) -> SizedTable:
    """Estimate the size of a DataFrame that has no more rows than its inputs.

    If the inputs are small, so is the DataFrame, and it stays lazy. Otherwise it is materialized to
    the shared checkpoint directory, unless already stored, and its uncompressed size is measured.
    """
    if (input_bytes := small_input_bytes(df)) is not None:
        return SizedTable(df, input_bytes)
    materialized_df = df if _is_parquet_scan(df) else materialize(df)
    return SizedTable(
        materialized_df,
        *materialized_df.agg(
            sum_or_zero(_row_bytes(materialized_df)), F.count("*")
        ).first(),
    )


def memory_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of a materialized table in bytes."""
    return df.agg(sum_or_zero(_row_bytes(df))).first()[0]


def measure_bytes_by_value(df: DataFrame, group_col: str) -> Mapping[str, int]:
    """Return the size in bytes of a materialized table per value of a low-cardinality column.

    The rows are always scanned, since long strings can take many times their compressed size.
    """
    return defaultdict(
        int, df.groupBy(group_col).agg(F.sum(_row_bytes(df.drop(group_col)))).collect()
    )


def repartition_small_input(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input so that expensive per-row work does not run in a single task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, (small_input_bytes(df) or 0) // _MIN_TASK_BYTES)
    return df.repartition(n_partitions, *partition_cols) if n_partitions > 1 else df


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain Parquet scan with no transformations."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of scalars, strings and numeric arrays."""
    size = F.lit(_WORD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += _WORD_BYTES * F.coalesce(F.array_size(field.name), F.lit(0))
    return size
