"""Bin numeric measures so that every bin has enough rows to be scored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import integer_quotient
from sendback.operators.ordering import running_totals
from sendback.operators.reshaping import to_long

# Each bin must hold more than 1/N of all lines, so there are always fewer than N bins.
DEFAULT_BIN_PARTS = 20


def find_bins(
    lines: DataFrame,
    measures: Mapping[str, Column],
    parts: int = DEFAULT_BIN_PARTS,
    **conditions: Column,
) -> DataFrame:
    """Find each measure's finest binning whose bins all hold more than 1/``parts`` of the lines.

    Distinct values are split evenly across the bins. Returns one row per measure and ``bin``, with
    ``n_bins``, the bin's bounds ``low`` and ``high``, ``n_lines``, a count for each named
    condition, and ``bin_value``, the unweighted mean of the bin's distinct values.
    """
    if parts < 2:
        raise ValueError(f"parts must be at least 2, not {parts}")
    counts_df = (
        to_long(lines.withColumns(conditions), list(conditions), measures)
        .dropna(subset="value")
        .groupBy("measure", "value")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(name).alias(name) for name in conditions),
        )
    )
    size_threshold = lines.agg(integer_quotient(F.count("*"), parts)).scalar()
    return _select_finest_binning(
        _candidate_binnings(counts_df, ["n_lines", *conditions], parts - 1),
        size_threshold,
    )


def binned_columns(
    bins: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Collect the small result of ``find_bins`` and build ``binned_<measure>`` expressions.

    An unseen value maps to the nearest bin that starts below it, or to the first bin if none does.
    """
    bin_rows = sorted(bins.collect(), key=lambda row: row.bin, reverse=True)
    columns = {}
    for name, value in measures.items():
        cases = (
            F.when(value >= row.low if row.bin else value.isNotNull(), row.bin_value)
            for row in bin_rows
            if row.measure == name
        )
        columns[f"binned_{name}"] = F.coalesce(*cases, F.lit(None).cast("double"))
    return columns


def _candidate_binnings(
    counts_df: DataFrame, count_cols: Sequence[str], max_bins: int
) -> DataFrame:
    """Bin each measure's distinct values once for every bin count from 1 to ``max_bins``."""
    n_bins = F.col("n_bins")
    # ceil(i * q / (m - 1)) - 1 for position i among m values and q bins, without rounding error.
    position = F.col("running_values") - 1
    last_position = F.col("total_values") - 1
    bin_index = F.when(
        position > 0, integer_quotient(position * n_bins - 1, last_position)
    )
    return (
        running_totals(counts_df, ["measure"], ["value"], {"values": F.lit(1)})
        .withColumn("n_bins", F.explode(F.sequence(F.lit(1), F.lit(max_bins))))
        .groupBy("measure", bin_index.otherwise(0).cast("int").alias("bin"), "n_bins")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.avg("value").alias("bin_value"),
        )
    )


def _select_finest_binning(candidates: DataFrame, size_threshold: Column) -> DataFrame:
    """Keep each measure's finest binning whose bins all have more than ``size_threshold`` lines."""
    n_bins = F.col("n_bins")
    measure_window = Window.partitionBy("measure")
    binning_window = measure_window.orderBy("n_bins").rangeBetween(0, 0)
    qualifies = (F.count_if("is_thick").over(binning_window) == n_bins) | (n_bins == 1)
    return (
        candidates.withColumn("is_thick", F.col("n_lines") > size_threshold)
        .withColumn("qualifies", qualifies)
        .withColumn(
            "finest", F.max(F.when(F.col("qualifies"), n_bins)).over(measure_window)
        )
        .filter(n_bins == F.col("finest"))
        .select(*candidates.columns)
    )
