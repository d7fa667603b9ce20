"""Helpers for reshaping DataFrames and converting column types."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sendback.functions.flags import is_labelled
from sendback.sources.tables import create_literal_df

# Sentinel for missing feature values, since tree learners do not accept nulls.
MISSING = -1

SCOPES = ("known", "unknown", "both")


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
    output_cols: tuple[str, str] = ("measure", "value"),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot the named expressions into long format, keeping null values."""
    aliases = {name: f"_value_{index}" for index, name in enumerate(value_exprs)}
    wide_df = df.select(
        *id_cols,
        *(value_exprs[name].cast(value_type).alias(aliases[name]) for name in aliases),
    )
    return wide_df.unpivot(
        list(id_cols),
        [F.col(aliases[name]).alias(name) for name in aliases],
        *output_cols,
    )


def with_scopes(pooled_df: DataFrame) -> DataFrame:
    """Replace ``known`` with ``scope``, emitting each row under its own scope and ``both``."""
    known, unknown, both = (F.lit(scope) for scope in SCOPES)
    row_scope = F.when(is_labelled(), known).otherwise(unknown)
    return pooled_df.withColumn("scope", F.explode(F.array(row_scope, both))).drop(
        "known"
    )


def complete(
    report_df: DataFrame,
    key_values: Mapping[str, Sequence],
    zero_fill_cols: Sequence[str] = (),
) -> DataFrame:
    """Reindex a small report to have a row for every combination of ``key_values``.

    Added rows have 0 in ``zero_fill_cols`` and null in the other columns.
    """
    schema = report_df.select(*key_values).schema.simpleString()
    combinations_df = create_literal_df(
        report_df.sparkSession, product(*key_values.values()), schema
    )
    return combinations_df.join(report_df, list(key_values), "left").fillna(
        0, subset=list(zero_fill_cols)
    )


def downcast_doubles(df: DataFrame, exclude_cols: Sequence[str] = ()) -> DataFrame:
    """Cast all double columns except ``exclude_cols`` to float, halving their size."""
    fields = (field for field in df.schema if field.name not in exclude_cols)
    double_cols = [field.name for field in fields if field.dataType == DoubleType()]
    return df.withColumns({name: F.col(name).cast("float") for name in double_cols})


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in numeric and string columns with the ``MISSING`` sentinel."""
    return df.fillna(MISSING, subset=list(columns)).fillna(
        str(MISSING), subset=list(columns)
    )
