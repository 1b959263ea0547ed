"""Helpers for comparing Spark results with expected rows."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epimart.plans.sql import load_statement
from epimart.sources.deliveries import TABLES


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def run_duckdb_statement(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(load_statement(name)))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates; doubles may differ by `tolerance`."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_equals_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that column names, types and rows match the result of the named SQL statement."""
    actual = df.toArrow()
    expected = run_duckdb_statement(data_dir, name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    doubles_last = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in doubles_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for col_name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if actual_col.type == pa.float64():
            assert actual_col.is_null() == expected_col.is_null(), col_name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=5e-10, atol=5e-10, err_msg=col_name
            )
        else:
            assert actual_col == expected_col, col_name


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _close(actual_row: tuple, expected_row: tuple, tolerance: float) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual_row, expected_row, strict=True)
    )
