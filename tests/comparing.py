"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from triplemill.queries.tables import SCHEMAS


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [_normalize_cell(cell) for cell in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, registering the tables it references as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in statement:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(statement))


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and float rounding errors."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = Counter(actual_rows)
    expected_rows = Counter(map(tuple, expected))
    extra = sorted((actual_rows - expected_rows).elements(), key=_row_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_row_sort_key)
    rows_match = len(extra) == len(missing) and all(
        map(_rows_are_close, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert sorted(actual.columns) == sorted(expected.column_names)
    assert_rows_equal(actual, collect_rows(expected.select(actual.columns)))


def _normalize_cell(cell: Any) -> Any:
    if isinstance(cell, datetime) and cell.tzinfo:
        return cell.astimezone(UTC).replace(tzinfo=None)
    return tuple(cell.values()) if isinstance(cell, dict) else cell


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    """Return a sort key that aligns rows differing only by float rounding errors."""
    non_floats = [cell for cell in row if not isinstance(cell, float)]
    return repr(non_floats), [cell for cell in row if isinstance(cell, float)]


def _rows_are_close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        math.isclose(a, b, abs_tol=1e-12) if type(a) is type(b) is float else a == b
        for a, b in zip(left, right, strict=True)
    )
