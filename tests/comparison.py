"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

import duckdb
import numpy as np
import pyarrow as pa

from clickmill.schema import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null() == expected_column.is_null(), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_column.equals(expected_column):
            pairs = zip(actual_column.to_pylist(), expected_column.to_pylist())
            assert not [pair for pair in pairs if pair[0] != pair[1]][:3], name


def _type_names(table: pa.Table) -> list[str]:
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
