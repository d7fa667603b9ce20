"""Arithmetic expressions that behave the same with ANSI mode on or off."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def literal_map(mapping: Mapping) -> Column:
    """Convert a small Python mapping to a literal map column."""
    return F.create_map(
        *(F.lit(element) for entry in mapping.items() for element in entry)
    )


def nested_literal(values: Sequence, ddl: str) -> Column:
    """Convert a large or nested list to a typed literal, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), ddl)


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning 0 if either operand is null or the divisor is 0."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def integer_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def hash_bucket(hash64: Column, min_buckets: int) -> Column:
    """Map a 64-bit hash to one of at least ``min_buckets`` equal-width, ordered buckets."""
    return F.shiftright(hash64, 64 - min_buckets.bit_length())


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sample_std(value: ColumnOrName) -> Column:
    """Aggregate function: return the sample standard deviation.

    Two or more values that are all equal give exactly 0, with no floating-point error.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def array_median(values: Column) -> Column:
    """Return the exact median of a small array without nulls, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
