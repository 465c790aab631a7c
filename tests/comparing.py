"""Assertions that compare Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from corate.sources.tables import SCHEMAS
from tests import brute_force


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps in UTC."""
    return _to_tuples(df.toArrow())


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within float tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_top_k_up_to_ties(df: DataFrame, predictions: dict, k: int = 5) -> None:
    """Assert that ``(user, rank, movie, score)`` rows are the top-k predictions, up to ties."""
    rows = sorted(collect_rows(df))
    expected = sorted(brute_force.lists(predictions, k, -math.inf))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert len({(user, movie) for user, _, movie, _ in rows}) == len(rows)
    for (user, _, movie, score), wanted in zip(rows, expected):
        assert _values_match(score, wanted[3]) and _values_match(
            score, predictions[user][movie]
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match those of a DuckDB query over the same tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows_equal(df, _to_tuples(expected))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error cannot reorder otherwise distinct rows."""
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    exact_keys = [
        repr(key) for key, value in zip(normalized, row) if not isinstance(value, float)
    ]
    return exact_keys, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
