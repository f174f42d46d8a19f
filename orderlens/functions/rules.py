"""Business rules that must be consistent across all tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from orderlens.functions.money import to_cents

# Default labels for missing or unmatched values, and for products without a category.
UNKNOWN = "unknown"
UNCATEGORIZED = "uncategorized"

# Review scores at or below this threshold count as bad.
BAD_SCORE = 2

# An order is settled when its payment total is within this tolerance of its order total.
SETTLEMENT_TOLERANCE_CENTS = 1


def is_delivered() -> Column:
    """Return whether the order was delivered. Only delivered orders count as sales."""
    return expr("order_status = 'delivered'")


def is_invalid() -> Column:
    """Return whether the order is canceled or unavailable; null if the status is null."""
    return expr("order_status IN ('canceled', 'unavailable')")


def is_valid() -> Column:
    """Return whether the order is delivered or still in progress; null if the status is null."""
    return ~is_invalid()


def is_repeat_buyer(order_count: str) -> Column:
    """Return whether the buyer has at least two orders of any status, including same-day orders."""
    return expr(f"{order_count} >= 2")


def on_time_flag(delivered_at: str, promised_at: str) -> Column:
    """Return 1 if delivered at or before the promised time, 0 if late, or null if either timestamp is null."""
    return expr(f"int({delivered_at} <= {promised_at})")


def item_cents() -> Column:
    """Return price plus freight for an item fact row, in cents; null if either is null."""
    return to_cents("item_price", "freight_value")


def gmv_cents() -> Column:
    """Return an item fact row's gross merchandise value (GMV) in cents; null unless delivered."""
    return when(is_delivered(), item_cents())


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return coalesce(condition.cast("int"), lit(0))


def unknown_if_null(column: Column | str) -> Column:
    """Replace a null label with ``unknown``."""
    return coalesce(column, lit(UNKNOWN))
