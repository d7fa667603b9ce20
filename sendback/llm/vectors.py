"""Validate and deduplicate embedding tables, and convert their vectors to NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType


def deduplicate_vectors(
    df: DataFrame, vec_id: str, embedding: str, **extra_columns: Column
) -> DataFrame:
    """Return one row per id, with ``vec_id``, ``vector`` and the ``extra_columns``.

    ``vector`` is null if the embedding is null, all zeros, or has a null or non-finite component.
    For duplicate ids, the row with the greatest valid vector is kept. Rows with a null id are
    dropped.
    """
    vector = _to_float_array(df, embedding)
    valid_vector = F.when(_is_valid_vector(vector), vector)
    row = F.struct(
        valid_vector.alias("vector"),
        *(column.alias(name) for name, column in extra_columns.items())
    )
    return (
        df.select(F.col(vec_id).cast("long").alias("vec_id"), row.alias("row"))
        .filter(F.isnotnull("vec_id"))
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*")
    )


def get_vector_dimensions(
    df: DataFrame, embedding: str, min_rows: int = 1
) -> list[int]:
    """Return the dimensions shared by at least ``min_rows`` valid vectors, in ascending order."""
    vector = _to_float_array(df, embedding)
    length_counts = (
        df.filter(_is_valid_vector(vector))
        .groupBy(F.size(vector).alias("length"))
        .count()
    )
    return sorted(
        row.length for row in length_counts.filter(F.col("count") >= min_rows).collect()
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack non-null vectors as the rows of a float64 matrix."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        combined.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(combined), dimension)
    )


def _to_float_array(df: DataFrame, embedding: str) -> Column:
    """Cast the embedding to a floating-point array.

    Float32 input is not widened until a task computes with it, which halves the shuffle size.
    """
    data_type = df.select(embedding).schema[0].dataType
    is_float32 = (
        isinstance(data_type, ArrayType) and data_type.elementType == FloatType()
    )
    return F.col(embedding).cast("array<float>" if is_float32 else "array<double>")


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    all_finite = F.forall(vector, lambda x: F.isnotnull(x) & (F.abs(x) < float("inf")))
    return all_finite & F.exists(vector, lambda x: x != 0)
