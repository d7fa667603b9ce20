"""Bucketed tables, which Spark can join on their bucket keys without a shuffle.

Spark stores bucketing metadata in its catalog. These tables are registered there only temporarily,
as external tables, so a later session needs only the directory to read them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sendback.sources import files

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def write_bucketed_table(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write a new Parquet table with one file per bucket, sorted by the bucket keys."""
    spark = df.sparkSession
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*keys)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))


def read_bucketed_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed_table``. Schema, keys and bucket count must match."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"sendback_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
