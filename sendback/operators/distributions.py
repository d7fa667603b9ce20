"""Histograms, and kernel density estimates (KDE) of long-format tables with non-null ``value``."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import clamp, literal_map
from sendback.operators.lookups import Lookup, join_lookups
from sendback.operators.quantiles import value_counts
from sendback.operators.reshaping import to_long
from sendback.operators.sizing import shuffle_partition_count

HISTOGRAM_BINS = 50

# KDE cell width, in bandwidths. Values in the same cell are replaced by their mean, which changes
# a kernel by under 0.3% even in its far tail, and by under 0.001% near its centre.
_CELL_WIDTH = 1 / 256

# Kernels are truncated at the first grid point beyond this many bandwidths.
_KERNEL_CUTOFF = 6


def measure_ranges(measures: Mapping[str, Column]) -> Column:
    """Return an aggregate expression for the minimum and range (max - min) of each measure."""
    values = [value.cast("double") for value in measures.values()]
    return F.array(
        *(F.array(F.min(value), F.max(value) - F.min(value)) for value in values)
    )


def compute_histograms(
    df: DataFrame,
    measures: Mapping[str, Column],
    series: str,
    n_bins: int = HISTOGRAM_BINS,
    extents: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Compute a density histogram per measure and ``series``, with shared bins for each measure.

    Empty bins are included. A constant measure has zero range and produces no rows. Pass
    precomputed ``measure_ranges`` as ``extents`` to avoid an extra scan.
    """
    if n_bins < 1:
        raise ValueError(f"n_bins must be at least 1, not {n_bins}")
    values = {name: value.cast("double") for name, value in measures.items()}
    extents = extents or df.agg(measure_ranges(measures)).first()[0]
    lows, spans = (dict(zip(values, stat)) for stat in zip(*extents))
    bin_positions = {
        name: F.try_divide(n_bins * (value - lows[name]), F.lit(spans[name]))
        for name, value in values.items()
    }
    low = literal_map(lows)[F.col("measure")]
    width = literal_map(spans)[F.col("measure")] / n_bins
    n_values = F.coalesce(F.col("counts")[F.col("bin")], F.lit(0))
    return (
        to_long(df, [series], bin_positions, ("measure", "bin"), "int")
        .filter(F.isnotnull("bin"))
        .groupBy("measure", series, F.least("bin", F.lit(n_bins - 1)).alias("bin"))
        .count()
        .groupBy("measure", series)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .select(
            "measure",
            series,
            "bin",
            (low + F.col("bin") * width).alias("bin_start"),
            n_values.alias("n_values"),
            (n_values / (width * F.col("total"))).alias("density"),
        )
    )


def densities_on_shared_grid(
    long_df: DataFrame, measure: str, series: str, n_points: int
) -> DataFrame:
    """Compute a KDE per ``measure`` and ``series`` on a grid spanning the measure's full range."""
    measure_window = Window.partitionBy(measure)
    kde_params = _kde_parameters(long_df, [measure, series]).withColumns(
        {
            "low": F.min("least").over(measure_window),
            "high": F.max("most").over(measure_window),
        }
    )
    return _kernel_densities(long_df, kde_params, [measure, series], n_points)


def densities_on_group_grids(
    long_df: DataFrame, by: Sequence[str], n_points: int, margin: float = 2.0
) -> DataFrame:
    """Compute a KDE per group on a grid extending ``margin`` bandwidths past the group's range."""
    padding = margin * F.col("bandwidth")
    kde_params = _kde_parameters(long_df, by).withColumns(
        {"low": F.col("least") - padding, "high": F.col("most") + padding}
    )
    return _kernel_densities(long_df, kde_params, by, n_points)


def grid_position(n_points: int) -> Column:
    """Convert a ``grid_point`` index to its coordinate between ``low`` and ``high``."""
    return F.col("low") + F.col("grid_point") * (F.col("high") - F.col("low")) / (
        n_points - 1
    )


def _kde_parameters(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's count, minimum, maximum and bandwidth (Scott's rule)."""
    return long_df.groupBy(*by).agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        (F.stddev_samp("value") * F.count("*") ** -0.2).alias("bandwidth"),
    )


def _kernel_densities(
    long_df: DataFrame, kde_params: DataFrame, by: Sequence[str], n_points: int
) -> DataFrame:
    """Evaluate the Gaussian kernel ``density`` at each ``grid_point``, skipping constant groups."""
    if n_points < 2:
        raise ValueError(f"n_points must be at least 2, not {n_points}")
    group_cols = [*by, "n_values", "low", "high", "bandwidth"]
    value = F.col("value")
    bandwidth = F.col("bandwidth")
    span = F.col("high") - F.col("low")
    params_lookup = Lookup.of(
        kde_params.filter((F.col("least") < F.col("most")) & (bandwidth > 0)), by
    )

    def to_grid_index(x: Column) -> Column:
        return clamp((x - F.col("low")) / span, 0, 1) * (n_points - 1)

    # Evaluate each group's first cell over the whole grid so that every grid point gets a row.
    radius = F.when(F.col("cell") == 0, span).otherwise(_KERNEL_CUTOFF * bandwidth)
    first_index = F.floor(to_grid_index(value - radius)).cast("int")
    last_index = F.ceil(to_grid_index(value + radius)).cast("int")
    distance = (grid_position(n_points) - value) / bandwidth
    normalizer = F.col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    return (
        _bin_values(long_df, params_lookup)
        .repartition(shuffle_partition_count(long_df.sparkSession), *by)
        .withColumn("grid_point", F.explode(F.sequence(first_index, last_index)))
        .groupBy(*group_cols, "grid_point")
        .agg(
            (F.sum(F.col("n") * F.exp(-distance * distance / 2)) / normalizer).alias(
                "density"
            )
        )
        .select(*by, "grid_point", "low", "high", "bandwidth", "density")
    )


def _bin_values(long_df: DataFrame, params_lookup: Lookup) -> DataFrame:
    """Aggregate each group's values into narrow cells with a count ``n`` and a mean ``value``.

    The number of cells grows with roughly the fifth root of the group size, which limits skew:
    the largest group needs only slightly more kernel evaluations than the others.
    """
    if params_lookup.strategy == "broadcast":
        counts = long_df.withColumn("n", F.lit(1))
    else:
        counts = value_counts(long_df, params_lookup.keys, "value")
    offset = F.col("value") - F.col("least")
    cell = F.floor(offset / (F.col("bandwidth") * _CELL_WIDTH))
    return (
        join_lookups(counts, params_lookup, how="inner", spread_by="value")
        .groupBy(*params_lookup.table.columns, cell.alias("cell"))
        .agg(
            F.sum("n").alias("n"),
            (F.sum(offset * F.col("n")) / F.sum("n")).alias("offset"),
        )
        .withColumn("value", F.col("least") + F.col("offset"))
    )
