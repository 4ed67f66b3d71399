"""Helpers for order-insensitive result comparison and for querying Parquet tables with DuckDB."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickmere.schemas import TABLE_SCHEMAS
from tickmere.sql_checks import build_check_sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    n_compared = min(actual.num_rows, expected.num_rows)

    mismatches = np.zeros(n_compared, bool)
    for name in actual.column_names:
        left, right = actual[name][:n_compared], expected[name][:n_compared]
        if name in float_columns:
            mismatches |= ~np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-11, equal_nan=True
            )
            mismatches |= left.is_null().to_numpy() != right.is_null().to_numpy()
        elif not left.equals(right):
            mismatches |= np.array(
                [a != b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
            )
    first_mismatch = int(mismatches.argmax()) if mismatches.any() else n_compared
    assert first_mismatch == actual.num_rows == expected.num_rows, (
        f"{actual.num_rows} rows found, {expected.num_rows} expected; first difference:\n"
        f"{actual.slice(first_mismatch, 1).to_pylist()}\n{expected.slice(first_mismatch, 1).to_pylist()}"
    )


def assert_matches_sql(
    spark: SparkSession, job: Callable, data_dir: str, **options
) -> None:
    """Assert that the job's output matches its reference SQL in DuckDB and is non-empty."""
    expected = connect_duckdb(data_dir).sql(build_check_sql(job)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir, **options).toArrow(), expected)
