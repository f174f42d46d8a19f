"""Date keys, month labels and durations, all independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide

from orderlens.functions.money import ratio

SECONDS_PER_DAY = 86400


def to_date_key(column: str) -> Column:
    """Convert a date or ``timestamp_ntz`` to an integer ``yyyymmdd`` date key."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def key_to_date(date_key: str) -> Column:
    """Convert a ``yyyymmdd`` date key to a date."""
    return expr(
        f"make_date(int({date_key} div 10000), int({date_key} div 100 % 100), {date_key} % 100)"
    )


def key_to_month(date_key: str) -> Column:
    """Format a ``yyyymmdd`` date key as ``yyyy-MM``, or ``unknown`` for a null key."""
    year = f"lpad({date_key} div 10000, 4, '0')"
    month = f"lpad({date_key} div 100 % 100, 2, '0')"
    return expr(f"coalesce(concat({year}, '-', {month}), 'unknown')")


def to_year_month(column: str) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return expr(f"left(string(date({column})), 7)")


def validate_months(months: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every month is in ``yyyy-MM`` format."""
    if not all(re.fullmatch(r"[0-9]{4}-[0-9]{2}", month) for month in months):
        raise ValueError(f"months must be written yyyy-MM: {months}")


def seconds_between(start: str, end: str) -> Column:
    """Return the signed seconds between two ``timestamp_ntz`` columns, each truncated to whole seconds.

    Avoids ``timestampdiff``, which converts through the session time zone and shifts times that fall
    in a daylight-saving gap.
    """
    return expr(f"unix_timestamp({end}) - unix_timestamp({start})")


def days_between(start: str, end: str) -> Column:
    """Return the signed, fractional days between two ``timestamp_ntz`` columns."""
    return try_divide(seconds_between(start, end), lit(SECONDS_PER_DAY))


def mean_days(seconds: Column) -> Column:
    """Average durations given in seconds and return days, rounded half up to two decimal places."""
    return ratio(F.sum(seconds), count(seconds) * SECONDS_PER_DAY)
