"""Exact arithmetic for monetary amounts and ratios.

Tables store amounts as doubles, but floating-point sums depend on row order. Amounts are therefore
summed as integer cents, which makes totals deterministic on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide


def to_cents(*columns: str) -> Column:
    """Convert amount columns to integer cents and sum them per row; null if any of them is null."""
    return expr(
        " + ".join(f"cast(rint({column} * 100) AS bigint)" for column in columns)
    )


def amount(total_cents: Column | str) -> Column:
    """Convert integer cents to a monetary amount."""
    return try_divide(total_cents, lit(100.0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(row_cents: Column | str) -> Column:
    """Sum integer cents exactly and convert to an amount; 0 if there are no non-null values."""
    return amount(zero_if_null(F.sum(row_cents)))


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """Divide two integers, rounding half up; null if the denominator is 0 or null.

    Uses decimal division because floating-point error can round a tie the wrong way.
    """
    quotient = try_divide(
        _to_column(numerator).cast("decimal(19)"),
        _to_column(denominator).cast("decimal(19)"),
    )
    return F.round(quotient, scale).cast("double")


def percent(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, both integers, rounded half up."""
    return ratio(_to_column(numerator) * 100, denominator, scale)


def average_amount(total_cents: Column | str, count: Column | str) -> Column:
    """Divide integer cents by ``count`` and return an amount rounded half up to the cent."""
    return ratio(total_cents, _to_column(count) * 100)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
