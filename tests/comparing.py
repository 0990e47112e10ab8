"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Rows = DataFrame | Iterable[Mapping]


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=_sort_key)


def pick(records: Iterable[Mapping], *field_names: str) -> list[dict]:
    """Select the given fields from each record."""
    return [{name: record[name] for name in field_names} for record in records]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB ``statement`` against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, values)) for values in result.fetchall()]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match on the columns of ``expected``, ignoring order but not duplicates."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame) else list(data)
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: (name in float_columns, name))

    def sort_rows(records: list[Mapping]) -> list[list]:
        return sorted(
            ([row[name] for name in columns] for row in records), key=_sort_key
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{dict(zip(columns, actual_row))} != {dict(zip(columns, expected_row))}"


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, Mapping):
        value = [value[name] for name in sorted(value)]
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    return (1, float(f"{value:.9g}") if isinstance(value, float | Decimal) else value)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, Mapping) and isinstance(theirs, Mapping):
        return ours.keys() == theirs.keys() and all(
            _values_match(ours[k], theirs[k]) for k in ours
        )
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, float(theirs), rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
