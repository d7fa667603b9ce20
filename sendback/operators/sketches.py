"""Approximate profiling with fixed-size sketches, which avoids shuffling all distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions.arithmetic import clamp, hash_bucket
from sendback.operators.reshaping import SCOPES, complete, to_long, with_scopes
from sendback.operators.sizing import shuffle_partition_count

# 2**16 HyperLogLog registers give a standard error of 0.4%.
_REGISTER_BITS = 16

# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384

# Hash buckets per possible frequent value. At most one in this many buckets can reach min_share.
_BUCKETS_PER_CANDIDATE = 32

_MAX_MERGE_GROUPS = 1_000


def estimate_cardinality(combined_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per scope and feature."""

    def build_summary(name: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _REGISTER_BITS
        )
        aggregates = F.count(name).alias("n_filled"), sketch.alias("sketch")
        return F.struct(F.lit(name).alias("feature"), *aggregates)

    partial_df = combined_df.groupBy("known", _merge_salt(combined_df)).agg(
        F.array(*map(build_summary, features)).alias("summaries")
    )
    estimates_df = (
        with_scopes(partial_df.select("known", F.inline("summaries")))
        .groupBy("scope", "feature")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_levels"),
        )
    )
    return complete(
        estimates_df, {"scope": SCOPES, "feature": features}, ["n_filled", "n_levels"]
    )


def estimate_overlap(combined_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct values common to both datasets by inclusion-exclusion."""
    n_known, n_unknown, n_union = (
        F.max(F.when(F.col("scope") == scope, F.col("n_levels"))) for scope in SCOPES
    )
    n_shared = clamp(n_known + n_unknown - n_union, 0, F.least(n_known, n_unknown))
    return (
        estimate_cardinality(combined_df, features)
        .groupBy("feature")
        .agg(
            n_known.alias("n_known"),
            n_unknown.alias("n_unknown"),
            n_shared.alias("n_shared"),
        )
        .withColumn("overlap_share", F.try_divide("n_shared", "n_unknown"))
    )


def quantile_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate each group's non-null values into a bounded number of KLL ``sketch`` rows."""
    sketch = F.kll_sketch_agg_double(value_col, _QUANTILE_SKETCH_SIZE)
    non_null_df = df.filter(F.isnotnull(value_col))
    return non_null_df.groupBy(*group_cols, _merge_salt(df)).agg(sketch.alias("sketch"))


def merge_quantile_sketches(
    sketches_df: DataFrame, group_cols: Sequence[str], n_parts: int
) -> DataFrame:
    """Merge ``quantile_sketches`` into ``n_values`` and the ``cuts`` for equal-frequency bins."""
    ranks = F.expr(f"array({', '.join(f'{i / n_parts}D' for i in range(1, n_parts))})")
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    return (
        sketches_df.groupBy(*group_cols)
        .agg(merged_sketch.alias("sketch"))
        .select(
            *group_cols,
            F.kll_sketch_get_n_double("sketch").alias("n_values"),
            F.kll_sketch_get_quantile_double("sketch", ranks).alias("cuts"),
        )
    )


def estimate_quartiles(
    combined_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Estimate the quartiles of each measure per scope. Every estimate is an observed value."""
    sketches_df = quantile_sketches(
        to_long(combined_df, ["known"], measures), ["known", "measure"], "value"
    )
    estimates_df = merge_quantile_sketches(
        with_scopes(sketches_df), ["scope", "measure"], n_parts=4
    )
    return (
        complete(
            estimates_df, {"scope": SCOPES, "measure": list(measures)}, ["n_values"]
        )
        .withColumn("quartile", F.explode(F.lit([1, 2, 3])))
        .withColumn("estimate", F.get("cuts", F.col("quartile") - 1))
        .select("scope", "measure", "quartile", "n_values", "estimate")
    )


def find_frequent_values(
    lines_df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values that occur in at least ``min_share`` of the rows (heavy hitters).

    The first pass counts rows in a fixed number of hash buckets. The bucket of a frequent value
    must reach ``min_share``, and at most 1 / ``min_share`` buckets per column can. The second pass
    counts only the values in those buckets, so no value is missed and the counts are exact.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must lie between 0 and 1, not {min_share}")
    n_buckets = round(_BUCKETS_PER_CANDIDATE / min_share)
    values_df = (
        to_long(
            lines_df,
            [],
            {c: F.col(c) for c in columns},
            ("attribute", "level"),
            "string",
        )
        .filter(F.isnotnull("level"))
        .withColumn("bucket", hash_bucket(F.xxhash64("level"), n_buckets))
    )
    total_count = lines_df.agg(F.count("*")).scalar()

    def find_frequent_keys(df: DataFrame, key: str) -> DataFrame:
        counts_df = df.groupBy("attribute", key).agg(F.count("*").alias("n_lines"))
        return counts_df.filter(F.col("n_lines") / total_count >= min_share)

    candidate_buckets_df = F.broadcast(find_frequent_keys(values_df, "bucket"))
    return find_frequent_keys(
        values_df.join(candidate_buckets_df, ["attribute", "bucket"], "left_semi"),
        "level",
    )


def _merge_salt(df: DataFrame) -> Column:
    """Return a salt column that keeps partial sketches from all being merged in a single task."""
    n_groups = min(shuffle_partition_count(df.sparkSession), _MAX_MERGE_GROUPS)
    return F.pmod(F.spark_partition_id(), F.lit(n_groups)).alias("merge_group")
