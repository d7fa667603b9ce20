"""Assertion helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sendback.definitions import sql_definitions
from sendback.sources import schemas

SQL_DEFINITIONS = sql_definitions()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in schemas.SCHEMAS_BY_TABLE:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run a report's reference SQL definition and return the result."""
    return run_sql(data_dir, SQL_DEFINITIONS[name])


def assert_matches_definition(actual_df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a reference SQL definition."""
    assert_same_table(actual_df.toArrow(), run_sql_definition(data_dir, name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal within floating-point tolerance, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    tolerance = 1e-6 if pa.float32() in actual.schema.types else 1e-9
    assert_same_rows(_rows(actual), _rows(expected), tolerance)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that two row collections are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            list(actual_row), list(expected_row), tolerance
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by brute force over all pairs of a returned and a non-returned line."""
    scores = np.array(scores)
    is_returned = np.array(labels) == 1
    return (
        np.sign(np.subtract.outer(scores[is_returned], scores[~is_returned])).mean() + 1
    ) / 2


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected
