"""Helpers for comparing results regardless of row order."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_rows, expected_rows = (
        _sort_rows(data.collect() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row!r:.600} != {expected_row!r:.600}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL query's result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.dtypes == [
            (name, _SPARK_TYPES.get(str(dtype)))
            for name, dtype in zip(result.columns, result.types, strict=True)
        ]
        assert_rows(df, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
