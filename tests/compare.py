"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.sources.market import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the market tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is NULL in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        return _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), name
        )
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if not pa.types.is_floating(actual.type):
        return np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), name
        )
    rtol = 1e-9 if actual.type == pa.float64() else 2e-7
    return np.testing.assert_allclose(
        actual, expected, rtol=rtol, atol=1e-9, err_msg=name
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within a tolerance for floating-point values."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)
