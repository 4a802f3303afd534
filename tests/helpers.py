import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

OBJECT_SCHEMA = "version_id long, bucket_name string, object_key string, last_modified timestamp_ntz, content binary"

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the DataFrame's rows equal the expected rows, ignoring order and within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = connect(data_dir)
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes} != {expected.columns} {expected_types}"
    assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
