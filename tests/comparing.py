"""Helpers for comparing results regardless of row order."""

import json
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# JSON string columns, compared ignoring formatting and key order.
_JSON_COLUMNS = {"payload", "location_json", "forecast_json"}


def run_sql(sql: str, folder: Path) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn, tempfile.NamedTemporaryFile(
        suffix=".parquet"
    ) as result_file:
        for table_path in folder.glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        conn.execute(f"COPY ({sql}) TO '{result_file.name}' (FORMAT parquet)")
        return pq.read_table(result_file.name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, optionally selecting only ``columns``."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in expected.column_names:
        for row_index in np.flatnonzero(~_equality_mask(actual[name], expected[name]))[
            :1
        ]:
            actual_row, expected_row = (
                table.slice(row_index, 1).to_pylist()[0] for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, expected {expected_row}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            pa.chunked_array([map(_normalize_json, column.to_pylist())], pa.string())
            if name in _JSON_COLUMNS
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    # A small, non-round offset moves computed means away from rounding boundaries.
    sort_keys = {
        name: (
            pc.round(pc.add(column, 3.7e-8), 6)
            if pa.types.is_floating(column.type)
            else column
        )
        for name, column in columns.items()
    }
    return pa.table(columns).take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(
            json.loads(text, parse_int=float, parse_float=lambda n: float(n) + 0.0),
            sort_keys=True,
        )
    except (TypeError, ValueError):
        return text


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(expected.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
