"""Order-insensitive comparison of DataFrames with expected rows or a reference SQL query."""

import math
from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sojourn.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, selecting ``columns`` if given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is None, 0.0 if isinstance(v, float) else v) for v in row]
        return exact_key, [round(v, 7) for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly these rows, in any order, with floats within ``tolerance``."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"columns {df.columns}\nfound    {row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def open_extracts(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per extract in the folder."""
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def fetch_records(result: duckdb.DuckDBPyRelation) -> list[tuple]:
    """Fetch the rows of a DuckDB result as named tuples."""
    record_type = namedtuple("Record", result.columns)
    return [record_type(*row) for row in result.fetchall()]


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL query's result."""
    result = connection.sql(sql)
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    ]
    assert df.dtypes == list(zip(result.columns, types, strict=True))
    assert_rows_equal(df, result.fetchall())
