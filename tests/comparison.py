"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from jobgauge import schemas

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in schemas.SCHEMAS_BY_TABLE:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table_name)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            (1, value) if isinstance(value, float) else (0, 0.0) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` run over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types)), (
            df.dtypes,
            expected.columns,
        )
        assert_same_rows(df.collect(), expected.fetchall())


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
