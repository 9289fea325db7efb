"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame


def query_duckdb(sql: str, input_base: Path | str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet file in ``input_base`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(input_base).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        _sort_table(rows if isinstance(rows, pa.Table) else rows.toArrow())
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {next(p for p in zip(actual_col, expected_col) if p[0] != p[1])}"


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = {
        field.name: (
            table[field.name].cast(pa.float32())
            if pa.types.is_floating(field.type)
            else table[field.name]
        )
        for field in fields_floats_last
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return sort_rows((rows.select(*columns) if columns else rows).collect())


def approx_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort expected rows to match ``collect_sorted`` and wrap floats in ``pytest.approx``."""
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(rows)
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return Python rows as sorted tuples with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def plan_of(rows: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()
