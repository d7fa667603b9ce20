"""Column expressions shared by several operators."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` uses it repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def typed_literal(value: Any, ddl: str) -> Column:
    """Convert nested Python lists and dicts to a single literal of the given DDL type."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a short list of records, inlined in the query plan."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(records, f"array<struct<{schema}>>"))
    )


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def word_shingles(words: Column, shingle_size: int) -> Column:
    """Return all space-joined n-grams of ``shingle_size`` words; fewer words give one shingle.

    ``words`` must already be bound (see ``bind_once``).
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_size, F.lit(0)))
    shingles = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + n) for n in range(shingle_size))
        ),
    )
    return F.when(F.size(words) > 0, shingles).otherwise(words)


def hash_to_uniform(*cols: Column) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / 2.0**53


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key from a document's id and a hash of its text.

    Duplicate rows share a key, while different texts with the same id get different keys.
    """
    # Make the fields nullable to match a stored key, so joins avoid a cast and an extra shuffle.
    key = F.struct(F.col(id_col), F.hash(text_or_empty(text_col)))
    return key.cast("struct<doc_id long, text_hash int>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
