"""Helpers for comparing a DataFrame with the result of a reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each input in the source directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, source: str, query: str) -> None:
    """Assert that column names, types and rows match the query's result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(source, query)
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _is_close(left[name], right[name]) for name in right
        ), f"{left} != {right}"


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: dict) -> tuple:
    def key(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 1, 0)
        return (2, float(f"{value:.7g}") if isinstance(value, float) else value)

    return tuple(key(value) for value in row.values())


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
