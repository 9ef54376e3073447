"""Helpers for comparing a query's column names, types and rows against its DuckDB reference SQL."""

import importlib
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Unrounded doubles that depend on summation order. All other columns must match exactly.
APPROX_COLUMNS = {"forecast_rate_pct", "expected_accounts", "survival"}


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for `query`, or None if it has none."""
    try:
        return getattr(
            importlib.import_module(f"{query.__module__}_sql"),
            query.__name__.upper(),
            None,
        )
    except ModuleNotFoundError:
        return None


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run `sql` in DuckDB with the Parquet tables in `folder` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same schema and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- is not ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if not actual.equals(expected):
        for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
            assert all(
                _values_match(name, actual_row[name], expected_row[name])
                for name in actual_row
            ), f"{actual_row} is not {expected_row}"


def _values_match(col_name: str, actual: object, expected: object) -> bool:
    return (
        math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
        if col_name in APPROX_COLUMNS
        else actual == expected
    )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us", "UTC") if getattr(dtype, "tz", None) else dtype
        for dtype in table.schema.types
    ]
    sort_cols = sorted(table.column_names, key=APPROX_COLUMNS.__contains__)
    return table.cast(pa.schema(zip(table.column_names, types))).sort_by(
        [(name, "ascending") for name in sort_cols]
    )
