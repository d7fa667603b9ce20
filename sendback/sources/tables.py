"""Locate, read and write tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sendback.shop import LABEL, DEFAULT_SHOP_RULES, ShopRules
from sendback.sources import schemas
from sendback.sources.session import session_setting

# RFC 4180 with a header row; whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maximum concurrent partition writers per task. Only rows beyond this limit need to be sorted.
_MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class Inputs:
    """Input table paths and the business ``rules`` of the shop they come from.

    A table without an explicit path defaults to ``<folder>/<table>.parquet``. Paths ending in
    ``.csv`` or ``.csv.gz`` are read as CSV, all others as Parquet. A path may be a directory.
    """

    folder: str | None = None
    known_lines: str | None = None
    unknown_lines: str | None = None
    line_updates: str | None = None
    export_lines: str | None = None
    past_scores: str | None = None
    rules: ShopRules = DEFAULT_SHOP_RULES


Source = str | Inputs


def get_shop_rules(source: Source) -> ShopRules:
    """Return the shop rules for a data directory or explicit ``Inputs``."""
    return source.rules if isinstance(source, Inputs) else DEFAULT_SHOP_RULES


def table_path(source: Source, table_name: str) -> str:
    """Return the path of an input table, given a data directory or explicit ``Inputs``."""
    inputs = source if isinstance(source, Inputs) else Inputs(folder=str(source))
    if path := getattr(inputs, table_name):
        return path.rstrip("/")
    if inputs.folder is None:
        raise ValueError(f"no path is given for {table_name}")
    return f"{inputs.folder.rstrip('/')}/{table_name}.parquet"


def is_csv(path: str) -> bool:
    """Return whether an input path has a CSV extension."""
    return path.rstrip("/").endswith((".csv", ".csv.gz"))


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(source, table_name)
    schema = schemas.SCHEMAS_BY_TABLE[table_name]
    if is_csv(path):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    source: Source,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving Parquet or CSV files.

    Every CSV header must match that of the existing files, or the declared schema if there are none.
    """
    path = table_path(source, table_name)
    schema = schemas.SCHEMAS_BY_TABLE[table_name]
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    parent, separator, basename = path.rpartition("/")
    glob_pattern = f"{parent}{separator}{{{basename}}}"
    if not is_csv(path):
        return reader.schema(schema).parquet(glob_pattern)
    if spark.read.text(path).isEmpty():
        header = [
            schemas.CSV_LABEL_COLUMN if name == LABEL else name for name in schema.names
        ]
    else:
        header = spark.read.csv(path, **CSV_OPTIONS).columns
    return _load_csv_with_schema(reader, glob_pattern, header, schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header row in FAILFAST mode, so a malformed record fails the job.

    Columns are matched by header name, in any order. Empty fields and ``NaN`` become null.
    """
    return _load_csv_with_schema(
        spark.read, path, spark.read.csv(path, **CSV_OPTIONS).columns, schema
    )


def _load_csv_with_schema(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: Sequence[str],
    schema: StructType,
) -> DataFrame:
    csv_names = {name: name for name in schema.names}
    if LABEL in csv_names and LABEL not in header:
        csv_names[LABEL] = schemas.CSV_LABEL_COLUMN
    if missing_columns := set(csv_names.values()) - set(header):
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    types = {csv_names[field.name]: field.dataType for field in schema}
    csv_schema = StructType(
        [
            StructField(csv_name, types.get(csv_name, StringType()))
            for csv_name in header
        ]
    )
    raw_df = reader.csv(
        path, csv_schema, mode="FAILFAST", enforceSchema=False, **CSV_OPTIONS
    )
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    projected_df = raw_df.select(
        *(F.col(csv_name).alias(name) for name, csv_name in csv_names.items())
    )
    return projected_df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in double_columns}
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with header rows to a new directory and read them back."""
    df.write.csv(path, **CSV_OPTIONS)
    return df.sparkSession.read.csv(path, df.schema, **CSV_OPTIONS)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back.

    Partitioned tables are the widest, so they use Zstandard for better compression than the default.
    """
    if partition_by:
        write_partitioned_table(df, path, partition_by, compression="zstd")
    else:
        df.write.parquet(path)
    return read_stored_table(df.sparkSession, path, df.schema)


def write_partitioned_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    compression: str | None = None,
) -> None:
    """Write a new partitioned Parquet table, using concurrent writers to avoid a sort."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_setting(df.sparkSession, conf_key, str(_MAX_OPEN_FILES)):
        df.write.parquet(path, partitionBy=list(partition_by), compression=compression)


def read_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_table``, restoring the original column order."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
