"""Helpers for comparing results regardless of row order and running SQL on an exported dataset."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    }
    sortable_columns = [
        name for name, column in columns.items() if not pa.types.is_nested(column.type)
    ]
    sort_keys = sorted(
        sortable_columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    values = [column.drop_null().to_numpy() for column in (actual, expected)]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within a floating-point tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"columns are {actual.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])
