"""Temporary overrides of Spark session configuration."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a config option for the block. It must not affect results, as other threads see it.

    Overlapping blocks are reference counted: the first sets the option and the last restores it.
    """
    session_key = spark, key
    with _lock:
        if not _ref_counts[session_key]:
            _original_values[session_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _ref_counts[session_key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[session_key] -= 1
            if not _ref_counts[session_key]:
                del _ref_counts[session_key]
                if (original_value := _original_values.pop(session_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
