"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sendback.shop import LABEL, LINE_ID

UNKNOWN_LINES_SCHEMA = StructType(
    [
        StructField(LINE_ID, LongType()),
        StructField("order_date", DateType()),
        StructField("delivery_date", DateType()),
        StructField("item_id", LongType()),
        StructField("item_size", StringType()),
        StructField("item_color", StringType()),
        StructField("brand_id", LongType()),
        StructField("item_price", DoubleType()),
        StructField("user_id", LongType()),
        StructField("user_title", StringType()),
        StructField("user_dob", DateType()),
        StructField("user_state", StringType()),
        StructField("user_reg_date", DateType()),
    ]
)

KNOWN_LINES_SCHEMA = StructType(
    [*UNKNOWN_LINES_SCHEMA, StructField(LABEL, IntegerType())]
)

# CSV column name used for both the label and its predicted probability.
CSV_LABEL_COLUMN = "return"

# Columns that must be non-null in every order line.
REQUIRED_COLUMNS = (LINE_ID, "order_date", "item_id", "brand_id", "user_id")

LINE_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("voided", BooleanType()),
        *KNOWN_LINES_SCHEMA,
    ]
)

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("raw_text", StringType()),
    ]
)

PAST_SCORES_SCHEMA = StructType(
    [
        StructField(LINE_ID, LongType()),
        StructField("model_name", StringType()),
        StructField("probability", DoubleType()),
    ]
)

SCHEMAS_BY_TABLE = {
    "known_lines": KNOWN_LINES_SCHEMA,
    "unknown_lines": UNKNOWN_LINES_SCHEMA,
    "line_updates": LINE_UPDATES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "past_scores": PAST_SCORES_SCHEMA,
}


def schema_to_ddl(schema: StructType) -> str:
    """Format a flat schema as a DDL column list. Unlike ``toDDL``, this needs no SparkSession."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
