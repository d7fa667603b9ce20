"""Reproducible train/test splits and stratified folds.

Rows are assigned by a seeded hash of their id (``lot``), so the result is independent of row
order and partitioning, and is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import hash_bucket, integer_quotient
from sendback.functions.flags import flag
from sendback.operators.sizing import slice_count
from sendback.shop import LABEL, LINE_ID

SEED = 2022
HOLDOUT_SEED = 2021
TEST_SHARE = 0.2
N_FOLDS = 5


def lot(seed: int, id_col: str = LINE_ID) -> Column:
    """Return a uniform signed 64-bit hash of the row id. Distinct integer ids never collide."""
    return F.xxhash64(F.lit(seed).cast("long"), id_col)


def is_held_out(
    test_share: float = TEST_SHARE, seed: int = HOLDOUT_SEED, id_col: str = LINE_ID
) -> Column:
    """Return true for test set rows, each of which is sampled with probability ``test_share``."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return lot(seed, id_col) < round((test_share - 0.5) * 2**64)


def validate_fold_count(n_folds: int) -> None:
    """Raise ``ValueError`` if there are too few folds for cross-validation."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")


def with_folds(
    lines_df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    label_col: str = LABEL,
    id_col: str = LINE_ID,
) -> DataFrame:
    """Add a stratified ``fold`` column, null for unlabelled rows. See ``fold_column``."""
    return lines_df.withColumn(
        "fold", fold_column(lines_df, n_folds, seed, label_col, id_col)
    )


def fold_column(
    lines_df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    label_col: str = LABEL,
    id_col: str = LINE_ID,
) -> Column:
    """Return a stratified fold expression for these rows, usable on any table that holds them.

    Each class is ordered by hash and split into ranges whose sizes differ by at most one. Only the
    range boundaries are collected. Folds are assigned by comparing each hash with the boundaries,
    so the full rows are never shuffled.
    """
    validate_fold_count(n_folds)
    row_hash = lot(seed, id_col)
    hashes_df = lines_df.select(
        F.col(label_col).alias("label"), row_hash.alias("lot")
    ).dropna()
    boundary_flags = (
        flag((F.col(label_col) == boundary.label) & (row_hash >= boundary.lot))
        for boundary in _fold_boundaries(hashes_df, n_folds).collect()
    )
    return F.when(F.col(label_col).isNotNull(), sum(boundary_flags, F.lit(0)))


def _fold_boundaries(hashes_df: DataFrame, n_folds: int) -> DataFrame:
    """Return the lowest hash of every fold except fold 0, per class.

    A histogram of the hashes' leading bits locates the bucket that contains each boundary rank, so
    only those few buckets need to be sorted.
    """
    hashes_df = hashes_df.withColumn(
        "bucket", hash_bucket(F.col("lot"), slice_count(hashes_df.sparkSession))
    )
    class_window = Window.partitionBy("label")
    boundary_rank = integer_quotient(
        F.col("fold") * F.col("class_size") + n_folds - 1, n_folds
    )
    boundary_buckets_df = (
        hashes_df.groupBy("label", "bucket")
        .count()
        .withColumn("class_size", F.sum("count").over(class_window))
        .withColumn(
            "before",
            F.sum("count").over(class_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds - 1))))
        .withColumn("position", boundary_rank - F.col("before") + 1)
        .filter(F.col("position").between(1, F.col("count")))
    )
    bucket_window = Window.partitionBy("label", "bucket", "fold").orderBy("lot")
    return (
        hashes_df.join(F.broadcast(boundary_buckets_df), ["label", "bucket"])
        .withColumn("is_start", F.row_number().over(bucket_window) == F.col("position"))
        .filter("is_start")
        .select("label", "lot")
    )
