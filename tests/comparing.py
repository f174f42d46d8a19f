"""Helpers for comparing Spark results with each other and with reference SQL queries."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.catalog import SOURCES


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(records) -> list[tuple]:
    """Sort rows, rounding floats in the sort key so that floating-point error doesn't affect the order."""

    def sort_key(record: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.8e}") if isinstance(value, float) else value,
            )
            for value in record
        ]

    return sorted(map(tuple, records), key=sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCES:
        path = f"{data_dir}/{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal and in the same order, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns and rows that ``sql`` returns in DuckDB on the same source tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(rows(df), sort_rows(expected.fetchall()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def data_files(folder: Path) -> list[Path]:
    """List Parquet files recursively. Every write generates new names, so an unchanged list means no rewrite."""
    return sorted(folder.rglob("part-*.parquet"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
