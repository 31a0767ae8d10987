"""Helpers for comparing job output with a reference SQL query run in DuckDB."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb
from pyspark.sql import DataFrame

from cartilha.sources.schemas import RAW_SCHEMAS
from cartilha.statements import build_standalone_query, statements

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

# Means and products of two-decimal values can produce rounding ties, where either result is valid.
ROUNDING_SENSITIVE_COLUMNS = {
    "media_indicador",
    "media_meta",
    "mean_score",
    "score_spread",
    "shortfall",
}

_STDOUT_LOCK = Lock()


def run_sql(raw_dir: str | Path, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a query against the raw tables in `raw_dir` and the SQL statements built on them."""
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = Path(raw_dir, f"{table}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(table)
    return connection.execute(build_standalone_query(sql))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples and sort them, ignoring small floating-point differences."""
    tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(
    actual_df: DataFrame, expected: DataFrame | Iterable[tuple]
) -> None:
    tolerances = [
        0.010001 if name in ROUNDING_SENSITIVE_COLUMNS else 1e-9
        for name in actual_df.columns
    ]
    actual_rows = to_sorted_tuples(actual_df)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} instead of {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, raw_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    cursor = run_sql(raw_dir, sql)
    expected_dtypes = [
        (name, SPARK_TYPES[str(duckdb_type)])
        for name, duckdb_type, *_ in cursor.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual_df, cursor.fetchall())


def assert_matches_job_sql(
    actual_df: DataFrame, raw_dir: str | Path, job_name: str
) -> None:
    assert_matches_sql(actual_df, raw_dir, statements()[job_name])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 4))
    return (2,) if value is None else (0, value)


def _values_match(value: object, other: object, slack: float) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=slack)
    return value == other
