"""Ranks and running totals within groups of any size.

A plain window function sorts each group in a single task. Here, large groups are range-partitioned
into slices, the window runs per slice, and the totals of preceding slices are added as offsets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import ColumnOrName
from sendback.operators.sizing import (
    SLICES_PER_TASK,
    SizedTable,
    measure,
    slice_count,
    shuffle_partition_count,
    small_table_threshold_bytes,
)
from sendback.sources.scratch import materialize

# Target bytes for each task to sort when groups are partitioned without slicing.
_TASK_BYTES = 32 * 2**20


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    partition_col: str | None = None,
) -> DataFrame:
    """Add ``running_<name>``, which includes the current row, and the group's ``total_<name>``.

    ``order`` is ascending with nulls first, and must be unique within each group.

    ``partition_col`` names one of ``group_cols``. A large table is repartitioned by that column
    alone, so later steps keyed on it need no shuffle, unless one value would overload a task.
    """
    group_keys = list(group_cols) or ["_everything"]
    sized = measure(df if group_cols else df.withColumn("_everything", F.lit(0)))
    if partition_col and _can_partition_by(sized, partition_col, [*group_keys, *order]):
        n_partitions = max(
            shuffle_partition_count(df.sparkSession),
            math.ceil(sized.n_bytes / _TASK_BYTES),
        )
        totals_df = _window_totals(
            sized.table.repartition(n_partitions, partition_col),
            group_keys,
            order,
            amounts,
        )
    elif (bounds_df := _sample_range_bounds(sized, group_keys, order)) is None:
        totals_df = _window_totals(sized.table, group_keys, order, amounts)
    else:
        sliced_df = _with_range_slices(sized.table, group_keys, order, bounds_df)
        totals_df = _sliced_running_totals(sliced_df, group_keys, order, amounts)
    added_cols = (
        f"{prefix}_{name}" for name in amounts for prefix in ("running", "total")
    )
    return totals_df.select(*df.columns, *added_cols)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered as in ``running_totals``."""
    ranked_df = running_totals(df, group_cols, order, {"rows": F.lit(1)})
    return ranked_df.withColumnRenamed("running_rows", output_col).drop("total_rows")


def rank_report(
    report_df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number to a fixed-size report, such as one with a row per feature."""
    return report_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order)))


def with_bucket_index(
    df: DataFrame, value: Column, bounds: Column, max_bounds: int, output_col: str
) -> DataFrame:
    """Add the number of elements in the sorted array ``bounds`` that are at most ``value``.

    Uses a binary search unrolled into one projection per step, so it stays within codegen.
    """
    df = df.withColumn(output_col, F.lit(0))
    position = F.col(output_col)
    for power in reversed(range(max_bounds.bit_length())):
        candidate = position + 2**power
        should_advance = F.get(bounds, candidate - 1) <= value
        df = df.withColumn(
            output_col, F.when(should_advance, candidate).otherwise(position)
        )
    # Catalyst inlines the steps into one another when tracing a join key or pushing down a filter,
    # which takes exponential time. The generator acts as an optimization barrier.
    return df.withColumn(output_col, F.explode(F.array(position)))


def _window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    window_spec = Window.partitionBy(*group_cols).orderBy(*order)
    frames = {
        "running": window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{prefix}_{name}": F.sum(amount).over(frame)
            for name, amount in amounts.items()
            for prefix, frame in frames.items()
        }
    )


def _max_cuts(df: DataFrame) -> int:
    return 2 * slice_count(df.sparkSession) - 1


def _with_sort_keys(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    return df.withColumns({"_group": F.struct(*group_cols), "_key": F.struct(*order)})


def _can_partition_by(
    sized: SizedTable, partition_col: str, row_key: Sequence[ColumnOrName]
) -> bool:
    """Return whether the table is large and is not skewed on ``partition_col``."""
    is_large = sized.n_bytes > small_table_threshold_bytes(sized.table.sparkSession)
    return is_large and _sample_range_bounds(sized, [partition_col], row_key) is None


def _sample_range_bounds(
    sized: SizedTable, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame | None:
    """Sample sorted slice boundaries for each group that is too large for one task.

    Sampling is hash-based, so a group gets boundaries in proportion to its size regardless of its
    value distribution. Their number is capped so they can be broadcast. The sample affects only
    load balancing, never the result. Returns ``None`` if no group needs splitting.
    """
    spark = sized.table.sparkSession
    if sized.n_bytes <= small_table_threshold_bytes(spark):
        return None
    sample_hash = F.xxhash64("_group", "_key")
    bounds_df = materialize(
        _with_sort_keys(sized.table, group_cols, order)
        .filter(F.pmod(sample_hash, F.lit(sized.n_rows // slice_count(spark) + 1)) == 0)
        .orderBy(sample_hash)
        .limit(_max_cuts(sized.table))
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_key")).alias("_cuts"))
        .filter(F.size("_cuts") > SLICES_PER_TASK // 2)
    )
    return None if bounds_df.isEmpty() else bounds_df


def _with_range_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    bounds_df: DataFrame,
) -> DataFrame:
    """Add ``_slice``, an index that increases with ``order``, and ``_is_cut`` for split groups."""
    joined_df = (
        _with_sort_keys(df, group_cols, order)
        .join(F.broadcast(bounds_df), "_group", "left")
        .withColumn("_is_cut", F.isnotnull("_cuts"))
    )
    sliced_df = with_bucket_index(
        joined_df, F.col("_key"), F.col("_cuts"), _max_cuts(df), "_slice"
    )
    return sliced_df.drop("_group", "_key", "_cuts")


def _sliced_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    slice_keys = [*group_cols, "_slice"]
    # Each boundary adds at most two rows to this table, so it is safe to broadcast.
    slice_sums_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*slice_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )
    slice_totals_df = _window_totals(
        slice_sums_df, group_cols, ["_slice"], {n: F.col(n) for n in amounts}
    )
    total_cols = {
        f"{prefix}_{name}": name for name in amounts for prefix in ("running", "total")
    }
    offsets_df = slice_totals_df.select(
        F.struct(*slice_keys).alias("_piece"),
        *(
            (F.col(total) - F.col(name)).alias(f"_other_{total}")
            for total, name in total_cols.items()
        ),
    )
    return (
        _window_totals(sliced_df, slice_keys, order, amounts)
        .withColumn("_piece", F.struct(*slice_keys))
        .join(F.broadcast(offsets_df), "_piece", "left")
        .withColumns(
            {
                total: F.col(total) + F.coalesce(f"_other_{total}", F.lit(0))
                for total in total_cols
            }
        )
    )
