"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelab.sources import schemas
from quotelab.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        # Parquet statistics exclude NaN, so without can_have_nan DuckDB would assume there are no NaN values.
        scan = f"read_parquet('{table_path(data_dir, name)}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {name} AS FROM {scan}")
    return connection


def load_checkpoints(data_dir: str) -> dict[int, dict[str, np.ndarray]]:
    rows = (
        connect_duckdb(data_dir)
        .sql("FROM policy_checkpoints")
        .to_arrow_table()
        .to_pylist()
    )
    return {
        row["policy_id"]: {name: np.array(value) for name, value in row.items()}
        for row in rows
    }


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> list:
    """Build a sort key with exact-valued columns first, so rounding errors can't reorder rows that differ in them."""
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return [
        exact_values,
        [
            round(value, 6)
            for value in row
            if isinstance(value, float) and not math.isnan(value)
        ],
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that both inputs contain the same rows in any order, comparing doubles within a tolerance."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected_table = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected_table.column_names
    assert_same_rows(actual_table, expected_table)
