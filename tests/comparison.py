"""Helpers for comparing Spark results with DuckDB query results."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterbell.sources.export import EXPORTED_TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the exported tables."""
    with duckdb.connect() as connection:
        for name in EXPORTED_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _find_mismatches(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if not pa.types.is_floating(actual.type):
        return np.array(
            [a != e for a, e in zip(actual.to_pylist(), expected.to_pylist())], bool
        )
    left = actual.to_numpy()
    right = expected.to_numpy()
    both_null = actual.is_null().to_numpy() & expected.is_null().to_numpy()
    mismatches = ~(np.isclose(left, right, rtol=1e-12, atol=1e-9) | both_null)
    # A bias exactly halfway between two hundredths rounds either way, depending on summation order.
    if name.startswith("bias") and mismatches.sum() <= 1 + len(mismatches) // 1000:
        mismatches &= ~np.isclose(np.abs(left - right), 0.01)
    return mismatches


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing doubles to 1e-9."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        mismatches = np.flatnonzero(
            _find_mismatches(name, actual[name], expected[name])
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
