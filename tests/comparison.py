"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a small tolerance."""
    conn = connect_duckdb(data_dir)
    actual, expected = conn.from_arrow(df.toArrow()), conn.sql(sql)
    assert _get_schema(actual) == _get_schema(expected)
    double_cols = [
        name for name, data_type in _get_schema(expected) if data_type == "DOUBLE"
    ]
    exact_cols = [name for name in expected.columns if name not in double_cols]
    order_by = ", ".join(f'"{name}"' for name in exact_cols + double_cols)
    actual, expected = (
        actual.order(order_by).to_arrow_table(),
        expected.order(order_by).to_arrow_table(),
    )
    rows_match = actual.num_rows == expected.num_rows and all(
        actual[name] == expected[name] for name in exact_cols
    )
    assert rows_match, _format_diff(
        actual.select(exact_cols), expected.select(exact_cols)
    )
    for name in double_cols:
        assert actual[name].is_null() == expected[name].is_null(), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def _get_schema(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    return list(zip(relation.columns, map(str, relation.types)))


def _format_diff(actual: pa.Table, expected: pa.Table) -> str:
    conn = duckdb.connect()
    left = conn.from_arrow(actual)
    right = conn.from_arrow(expected)
    unexpected = left.except_(right).limit(5).fetchall()
    missing = right.except_(left).limit(5).fetchall()
    return f"{actual.num_rows} rows for {expected.num_rows}; unexpected {unexpected}; missing {missing}"
