"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def read_rows_on_disk(folder: Path, columns: str) -> list[tuple]:
    """Read the rows of every Parquet file under a folder, including obsolete files."""
    file_paths = [str(path) for path in folder.rglob("*.parquet")]
    return (
        duckdb.connect()
        .read_parquet(file_paths, union_by_name=True, hive_partitioning=False)
        .select(columns)
        .fetchall()
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(data)
            if isinstance(data, DataFrame)
            else sorted(map(tuple, data), key=_sort_key)
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the DuckDB query result."""
    relation = connection.sql(query)
    schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert schema == list(zip(relation.columns, map(str, relation.types), strict=True))
    assert_same_rows(df, relation.fetchall())


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, (int, float)):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point noise cannot reorder rows that differ in those values."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
