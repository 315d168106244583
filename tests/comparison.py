"""Helpers for comparing Spark results with DuckDB reference queries."""

import importlib
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.catalog import QUERIES
from tillhouse.sources.feeds import INPUT_TABLES

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its package's ``sql`` module, or None if it has none."""
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), f"{query_name.upper()}_SQL", None
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_records(data_dir: str, query: str) -> list[dict]:
    with connect(data_dir) as connection:
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` matches the query's column names, types, column order and rows, ignoring row order."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        dtypes = (str(dtype).lower() for dtype in result.types)
        assert actual.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ]
        assert_same_rows(actual, result.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists contain the same multiset of rows, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, _collect_rows(data)), key=_sort_key)
        for data in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _collect_rows(data):
    return data.collect() if isinstance(data, DataFrame) else data


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
