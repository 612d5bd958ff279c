"""Helpers for order-independent result comparison and for running SQL in DuckDB."""

from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from barloom.queries.sql import load_statement
from tests.builders import Row, build_arrow_table


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query against the Parquet tables in ``data_dir``."""
    referenced_paths = (
        path for path in Path(data_dir).glob("*.parquet") if path.stem in query
    )
    return _run(query, {path.stem: pq.read_table(path) for path in referenced_paths})


def run_sql_on_rows(statement_name: str, **tables: list[Row]) -> pa.Table:
    """Run the named SQL statement against input tables given as lists of rows."""
    return _run(
        load_statement(statement_name),
        {name: build_arrow_table(name, rows) for name, rows in tables.items()},
    )


def to_sorted_records(df: DataFrame, *sort_columns: str) -> list[Row]:
    """Collect the rows as dictionaries, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-8, 1e-9, err_msg=name
            )
        else:
            mismatches = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, as in {mismatches[:3]}"


def _run(query: str, tables: Mapping[str, pa.Table]) -> pa.Table:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
