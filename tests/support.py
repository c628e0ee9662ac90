"""Helpers for comparing query results with expected rows or DuckDB output."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TOLERANCE = 1e-7

Rows = DataFrame | Iterable[Sequence]


def sample_tables_path(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Return only the rows from :func:`run_sql`."""
    return run_sql(statement, data_dir)[1]


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the SQL result, ignoring row order."""
    columns, rows = run_sql(statement, data_dir)
    assert actual.columns == columns
    assert_rows(actual, rows)


def assert_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: Rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 5))
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    return (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right
