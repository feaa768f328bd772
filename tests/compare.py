"""Comparing results with what DuckDB or plain Python computes."""

import math
from numbers import Number
from pathlib import Path

import duckdb


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows of a DuckDB statement over a data folder."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def values(frame, *columns) -> list[tuple]:
    """The rows of a DataFrame as plain tuples, in its order."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, Number):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_sequence(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """The same rows equally often, in any order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    assert_same_sequence(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))


def assert_matches_sql(
    frame, data_dir: str, sql: str, ordered_by: tuple[str, ...] = ()
) -> None:
    columns, expected = run_sql(data_dir, sql)
    actual = values(frame)
    assert frame.columns == columns
    assert_same_rows(actual, expected)
    places = [columns.index(name) for name in ordered_by]
    assert_same_sequence(
        *(
            [tuple(row[place] for place in places) for row in rows]
            for rows in (actual, expected)
        )
    )
