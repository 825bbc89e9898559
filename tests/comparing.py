"""Order-insensitive result assertions. Floats match within a tolerance; nulls match exactly."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as select * from '{source}'")
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table, columns: list[str]) -> pa.Table:
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.select(columns).sort_by([(name, "ascending") for name in sort_columns])


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    columns = actual.column_names
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual, columns), _sort_table(expected, columns)
    for name in columns:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            left, right = next(pair for pair in pairs if pair[0][name] != pair[1][name])
            raise AssertionError(f"{name} differs: {left} against {right}")


def assert_rows_equal(
    actual: DataFrame, expected: list[tuple], tolerance: float = TOLERANCE
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    table = actual.toArrow()
    assert all(len(row) == table.num_columns for row in expected)
    records = [dict(zip(table.column_names, row)) for row in expected]
    assert_tables_equal(table, pa.Table.from_pylist(records, table.schema), tolerance)
