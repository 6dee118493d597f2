"""DataFrame assertions and helpers for running reference SQL in DuckDB."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from sparklane.sources.tables import SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<int>": "INTEGER[]",
    "array<bigint>": "BIGINT[]",
}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        if table in sql:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
    return connection.execute(sql)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first, breaking ties on float values."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has exactly the expected rows in any order, comparing floats within `tolerance`."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL query result."""
    expected = run_sql(data_dir, sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    expected_schema = [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_rows(df, expected.fetchall())


def assert_quantile(
    value: object, sorted_values: list, quantile: float, error: float
) -> None:
    """Assert that `value` has a rank within `error * n + 1` of `quantile * n` among the n sorted values."""
    ranks = [
        rank for rank, other in enumerate(sorted_values, start=1) if other == value
    ]
    assert any(
        abs(rank - quantile * len(sorted_values)) <= error * len(sorted_values) + 1
        for rank in ranks
    )
