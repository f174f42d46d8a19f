"""Operators for the order change feed, where each update carries the full post-update order row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from orderlens.frames import latest_per_key
from orderlens.functions.money import amount, to_cents, zero_if_null
from orderlens.keys import filter_by_keys, exclude_keys, prefilter_by_keys
from orderlens.operators.facts import placed_orders
from orderlens.session import materialize

# Sort columns that determine an order's latest update, regardless of arrival order.
UPDATE_RECENCY = ("updated_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order, regardless of duplicates or arrival order."""
    return latest_per_key(updates, ["order_id"], UPDATE_RECENCY)


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update per order into ``orders``. Inputs must both be raw strings or both be typed."""
    unchanged_orders = exclude_keys(
        orders, updates.select("order_id").dropna().distinct()
    )
    return unchanged_orders.unionByName(
        get_latest_updates(updates).select(orders.columns)
    )


def get_updated_orders_for_buyers(
    orders: DataFrame, updates: DataFrame, customers: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Return ``placed_orders`` for the materialized ``buyers`` after applying the updates."""
    accounts = materialize(filter_by_keys(customers, buyers))
    return placed_orders(
        apply_order_updates(
            prefilter_by_keys(orders, accounts.select("customer_id")), updates
        ),
        accounts,
    )


def with_restatement(
    summary: DataFrame, previous: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Add ``<amount_col>_change`` and ``is_restated``, which flags rows that are new or differ from ``previous``."""
    row_struct = struct(*summary.columns)
    return summary.join(
        previous.select(key, row_struct.alias("before")), key, "left"
    ).select(
        *summary.columns,
        amount(
            to_cents(amount_col) - zero_if_null(to_cents(f"before.{amount_col}"))
        ).alias(f"{amount_col}_change"),
        (~row_struct.eqNullSafe(col("before"))).alias("is_restated"),
    )
