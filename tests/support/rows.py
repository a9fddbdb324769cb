"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstrata.feeds import Feed
from shopstrata.operators.relational import create_dataframe
from tests.support.archives import SCHEMAS


def create_raw_df(spark: SparkSession, feed: Feed, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the feed's all-string schema."""
    return create_dataframe(spark, rows, feed.schema.toDDL())


def create_deliveries_df(
    spark: SparkSession, feed: Feed, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame with the feed's all-string schema and a trailing `batch_date` column."""
    return create_dataframe(spark, rows, f"{feed.schema.toDDL()}, batch_date date")


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert the rows are equal as multisets, with a float tolerance for summation order."""
    actual, expected = (
        sorted(to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(archive: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against an archive's tables and return the result."""
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{archive}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(actual: pa.Table, archive: Path | str, statement: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the SQL statement's result."""
    expected = run_sql(archive, statement)
    actual_types, expected_types = (
        {f.name: f.type for f in table.schema} for table in (actual, expected)
    )
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    assert_same_rows(actual, expected.select(actual.column_names))


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected
