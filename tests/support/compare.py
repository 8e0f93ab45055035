"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection and register the Parquet tables in ``data_dir``.

    Tables are read through Arrow because DuckDB wrongly infers from Parquet statistics that there are no NaNs.
    """
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.register(path.stem, pq.read_table(path))
    return connection


def fetch_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return all rows."""
    return create_duckdb_connection(data_dir).sql(query).fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    connection = create_duckdb_connection(data_dir)
    expected = connection.sql(query)
    expected_types = [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert actual_df.dtypes == expected_types, f"{actual_df.dtypes} != {expected_types}"
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists contain the same rows in any order, comparing floats to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _to_spark_type(dtype: str) -> str:
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last, so rounding errors do not affect how rows are paired."""
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted
