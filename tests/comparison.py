"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.expected_sql import with_shared_views


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(statement))


def query(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL statement with access to the views shared by the jobs' reference queries."""
    return run_sql(with_shared_views(statement), data_dir).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, within a tolerance for floating-point columns."""
    left = _normalize_table(actual)
    right = _normalize_table(expected)
    assert left.schema == right.schema
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(),
                right[name].to_numpy(),
                rtol=1e-8,
                atol=1e-9,
                err_msg=name,
            )
        elif not left[name].equals(right[name]):
            for actual_row, expected_row in zip(
                left.to_pylist(), right.to_pylist(), strict=True
            ):
                assert actual_row[name] == expected_row[name], (
                    actual_row,
                    expected_row,
                )


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
