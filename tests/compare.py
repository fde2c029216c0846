"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table | Iterable[tuple]


def rows_of(result: Result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(actual: Result, expected: Result, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(rows_of(result), key=_sort_key) for result in (actual, expected)
    )
    for idx, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        assert actual_row == expected_row or _close(
            actual_row, expected_row, tolerance
        ), f"row {idx} is {actual_row}, not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point rounding differences cannot misalign rows."""
    exact = [repr(value) for value in row if not isinstance(value, float | tuple)]
    return exact, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
