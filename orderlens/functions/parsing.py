"""Parse exported strings into typed values.

Spark's casts are more lenient than the export format (they accept ``2018`` as a timestamp and treat tabs as
padding), so each value must first match its type's pattern. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Format pattern for each type. The cast handles the remaining validation, such as rejecting 30 February or "1.2.3".
INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[-+.\d]++(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN} \d\d:\d\d:\d\d"


class ColumnType(Enum):
    """Logical type of a string column: the pattern its values must match and the SQL type they are cast to."""

    INT = (INTEGER_PATTERN, "int")
    NUMBER = (NUMBER_PATTERN, "double")
    MONEY = (NUMBER_PATTERN, "decimal(18, 2)")
    TIME = (TIMESTAMP_PATTERN, "timestamp_ntz")
    DATE = (DATE_PATTERN, "date")


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, since file headers can contain arbitrary characters."""
    return "`" + column.replace("`", "``") + "`"


def parse(column: str, kind: ColumnType) -> Column:
    """Parse a string column as ``kind``; null, blank and malformed values become null.

    Numbers must be finite as doubles. Money is rounded to the cent as a decimal, then cast to double. Amounts of
    10^16 or more are out of range and become null, since summing their cents would overflow 64 bits.
    """
    return expr(parse_sql(column, kind))


def parse_sql(column: str, kind: ColumnType) -> str:
    """Build the SQL expression for ``parse``."""
    pattern, sql_type = kind.value
    value_sql = f"try_cast({quoted(column)} AS {sql_type})"
    if kind is ColumnType.NUMBER:
        value_sql = f"nullif(nullif({value_sql}, double('inf')), double('-inf'))"
    if kind is ColumnType.MONEY:
        # Short-circuit near-zero values: rounding a decimal such as 1e-999999999 would effectively hang.
        is_near_zero = f"contains({quoted(column)}, '-') AND abs(try_cast({quoted(column)} AS double)) < 0.001"
        value_sql = f"if({is_near_zero}, 0D, cast({value_sql} AS double))"
    return f"if({matches_pattern_sql(column, pattern)}, {value_sql}, NULL)"


def matches_pattern_sql(column: str, pattern: str) -> str:
    """Build a SQL predicate for a full match against the regex ``pattern``, ignoring surrounding spaces."""
    return rf"{quoted(column)} RLIKE r'^ *{pattern} *\z'"


def has_text(column: str) -> Column:
    """Return whether the value contains any non-space character; false for null."""
    return expr(_has_text_sql(column))


def is_malformed(column: str, kind: ColumnType) -> Column:
    """Return whether a non-blank value is invalid for ``kind``. Out-of-range money still counts as well-formed."""
    return is_lost(column, ColumnType.NUMBER if kind is ColumnType.MONEY else kind)


def is_lost(column: str, kind: ColumnType) -> Column:
    """Return whether ``parse`` turns a non-blank value into null because it is malformed or out-of-range money."""
    return expr(f"{parse_sql(column, kind)} IS NULL AND {_has_text_sql(column)}")


def _has_text_sql(column: str) -> str:
    return f"coalesce(trim({quoted(column)}) != '', false)"
