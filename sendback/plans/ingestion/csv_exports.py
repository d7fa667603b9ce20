"""Parse raw CSV exports into typed order lines and report on their data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.concurrency import map_concurrently
from sendback.functions.flags import is_labelled
from sendback.operators import exports
from sendback.operators.cleaning import union_inputs
from sendback.operators.ordering import with_rank
from sendback.shop import LINE_ID
from sendback.sources.schemas import KNOWN_LINES_SCHEMA, UNKNOWN_LINES_SCHEMA
from sendback.sources.scratch import materialize
from sendback.sources.tables import Source, read_table, write_table
from sendback.sources.versions import new_version


def ingest_order_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the CSV lines in ``export_lines``, then write and return the accepted ones.

    Writes ``known_lines.parquet`` and ``unknown_lines.parquet``, so that the published folder can
    serve as the source for other jobs. Rejected lines are written to ``quarantine.parquet``.
    """
    return _ingest(read_table(spark, source, "export_lines"), output)


def ingest_csv_folder(
    spark: SparkSession, csv_folder: str, output: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV files with header rows; see ``ingest_order_csv``."""
    return _ingest(_read_text_lines(spark, csv_folder).drop("place"), output)


def numbered_csv_lines(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read CSV files as ``file_name, raw_text, record_id``, numbered by file name and line."""
    lines_df = materialize(_read_text_lines(spark, csv_folder))
    return with_rank(lines_df, [], ["file_name", "place"], "record_id").drop("place")


def audit_order_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of accepted lines, rejections by reason and duplicates for each export.

    Returns one row per file. An accepted line is a duplicate if its id was accepted earlier in any
    file.
    """
    parsed_df = exports.parse_export_lines(read_table(spark, source, "export_lines"))
    validation_df = parsed_df.select(
        "file_name", "line_no", "record_id", LINE_ID, "verdict"
    )
    return exports.audit_files(materialize(validation_df))


def _read_text_lines(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read text files line by line, with a ``place`` sort key that increases within each file."""
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    return spark.read.text(csv_folder).select(
        "_metadata.file_name", F.col("value").alias("raw_text"), sort_key.alias("place")
    )


def _ingest(raw_df: DataFrame, output: str | None) -> DataFrame:
    spark = raw_df.sparkSession
    with new_version(spark, output) as folder:
        parsed_df = exports.parse_once(raw_df)
        accepted_df = parsed_df.filter(exports.is_accepted())
        tables = {
            "known_lines": accepted_df.filter(is_labelled()).select(
                "file_name", *KNOWN_LINES_SCHEMA.names
            ),
            "unknown_lines": accepted_df.filter(~is_labelled()).select(
                "file_name", *UNKNOWN_LINES_SCHEMA.names
            ),
            "quarantine": exports.rejected_lines(parsed_df),
        }
        known_df, unknown_df, _ = map_concurrently(
            spark,
            lambda name: write_table(tables[name], f"{folder}/{name}.parquet"),
            tables,
        )
    return union_inputs(known_df, unknown_df).select(
        "file_name", "known", *KNOWN_LINES_SCHEMA.names
    )
