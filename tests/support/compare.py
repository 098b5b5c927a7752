"""Helpers for collecting results and tables as Python rows and comparing them."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from liftlog.schemas import INPUT_SCHEMAS

_UTC = pa.timestamp("us", "UTC")


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with all timestamps cast to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = (
        f.with_type(_UTC) if pa.types.is_timestamp(f.type) else f for f in table.schema
    )
    return table.cast(pa.schema(fields)).to_pylist()


def collect_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = collect_rows(result.selectExpr(*columns) if columns else result)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return collect_rows(pq.read_table(Path(folder, f"{name}.parquet")))


def duckdb_rows(folder: str, query: str) -> list[dict]:
    return collect_rows(duckdb_table(folder, query))


def duckdb_table(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[dict]) -> None:
    """Assert that columns and rows match, ignoring order, with a 1e-9 tolerance for doubles."""
    columns, expected = result.schema.names, list(expected)
    assert expected, "the comparison would be vacuous"
    assert set(columns) == set(expected[0])
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (collect_rows(result), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_equal, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)
