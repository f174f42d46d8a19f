"""Infer column types for exports that have no declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.functions.parsing import (
    INTEGER_PATTERN,
    ColumnType,
    matches_pattern_sql,
    parse_sql,
    quoted,
)
from orderlens.operators.profiling import aggregate_per_column
from orderlens.sources.csv_files import read_raw_csv

# Candidate SQL types in order of preference, each mapped to the kind that it is reported as.
# Integers of more than 38 digits remain strings, since a double would lose precision.
SQL_TYPE_KINDS = {
    "bigint": "integer",
    "decimal(38)": "integer",
    "string": "integer",
    "double": "number",
    "timestamp_ntz": "timestamp",
}


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export and cast its columns to their inferred types."""
    raw_df = read_raw_csv(spark, path)
    return cast_to_inferred_types(
        raw_df,
        dict(infer_types({path: raw_df}).select("column_name", "sql_type").collect()),
    )


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each string column, return the first ``sql_type`` that matches all its values, and that type's ``kind``.

    Every row is checked, so a single non-matching value makes a column text. Columns with no values are also text.
    """

    def build_first_match_sql(labels: list[str], default: str) -> str:
        cases = (
            f"WHEN getbit(bit_and({{column}}), {bit}) = 1 THEN '{label}'"
            for bit, label in enumerate(labels)
        )
        return f"CASE {' '.join(cases)} ELSE '{default}' END"

    return aggregate_per_column(
        {
            name: raw_df.selectExpr(*map(_type_bitmask_sql, raw_df.columns))
            for name, raw_df in tables.items()
        },
        position="{position}",
        kind=build_first_match_sql(list(SQL_TYPE_KINDS.values()), "text"),
        value_cnt="count({column})",
        sql_type=build_first_match_sql(list(SQL_TYPE_KINDS), "string"),
    )


def cast_to_inferred_types(
    raw_df: DataFrame, sql_types: Mapping[str, str]
) -> DataFrame:
    """Cast string columns to the types returned by ``infer_types``."""
    return raw_df.withColumns(
        {name: col(quoted(name)).cast(sql_type) for name, sql_type in sql_types.items()}
    )


def _type_bitmask_sql(column: str) -> str:
    """Build SQL that maps a value to a bitmask of the types in ``SQL_TYPE_KINDS`` that it matches."""

    def to_bitmask(*sql_types: str) -> int:
        return sum(1 << list(SQL_TYPE_KINDS).index(sql_type) for sql_type in sql_types)

    column_sql = quoted(column)
    number_sql = parse_sql(column, ColumnType.NUMBER)
    return f"""
        CASE WHEN {column_sql} IS NULL THEN NULL
             WHEN {matches_pattern_sql(column, INTEGER_PATTERN)} THEN {to_bitmask("string")} + CASE
                 WHEN try_cast({column_sql} AS bigint) IS NOT NULL THEN {to_bitmask("bigint", "decimal(38)", "double")}
                 WHEN try_cast({column_sql} AS decimal(38)) IS NOT NULL THEN {to_bitmask("decimal(38)", "double")}
                 ELSE nvl2({number_sql}, {to_bitmask("double")}, 0) END
             WHEN {parse_sql(column, ColumnType.TIME)} IS NOT NULL THEN {to_bitmask("timestamp_ntz")}
             WHEN {number_sql} IS NOT NULL THEN {to_bitmask("double")}
             ELSE 0 END AS {column_sql}"""
