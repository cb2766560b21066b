"""Helpers for running reference SQL on DuckDB and comparing results regardless of row order."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from kickstand import plain_sql, schemas


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's reference SQL statement called `name` and return the result."""
    return run_sql(plain_sql.load_statement(name), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order, float rounding and JSON formatting."""
    assert actual.column_names == expected.column_names
    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {actual.column_names}"
    assert len(actual_rows) == len(expected_rows)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        _normalize_column_values(name, table[name]) for name in table.column_names
    ]
    indices_floats_last = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(
        zip(*columns), key=lambda row: [repr(row[i]) for i in indices_floats_last]
    )


def _normalize_column_values(name: str, column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type) and column.type.tz:
        return column.cast(pa.timestamp("us", "UTC")).cast(pa.string()).to_pylist()
    if name == "msg_value":
        return [_canonicalize_json(text) for text in column.to_pylist()]
    return column.to_pylist()


def _canonicalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other and type(one) is type(other)
