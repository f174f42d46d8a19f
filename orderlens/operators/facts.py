"""The four fact tables of the star schema, built from typed source tables.

Fact tables contain rows with a matching order and customer, regardless of order status. Anomalous rows are
flagged rather than dropped, and duplicates are retained, so that the quality gates can detect them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from orderlens.frames import filter_without_pushdown
from orderlens.functions.dates import to_date_key, days_between
from orderlens.functions.parsing import has_text
from orderlens.functions.rules import flag, is_valid, on_time_flag
from orderlens.keys import find_duplicate_candidates, sparse_left_join
from orderlens.operators.history import with_seller_version
from orderlens.session import materialize

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_ts"

# Columns of placed_orders required to build item facts.
PURCHASE_COLUMNS = (
    "order_id",
    PURCHASED,
    "order_status",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_state",
)

# Maps each order duration to its (start, end) timestamp columns.
DURATIONS = {
    "purchase_to_approve": (PURCHASED, APPROVED),
    "approve_to_carrier": (APPROVED, SHIPPED),
    "carrier_to_delivered": (SHIPPED, DELIVERED),
    "purchase_to_delivered": (PURCHASED, DELIVERED),
    "actual_vs_estimated": (PROMISED, DELIVERED),
}


def placed_orders(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers to add the buyer and address. Every fact table takes the result as ``orders``."""
    return raw_orders.join(customers, "customer_id")


def fact_order_item(
    items: DataFrame, orders: DataFrame, dim_seller: DataFrame
) -> DataFrame:
    """Build one row per unit ordered, with its date, buyer, zip prefix and seller version as of the purchase date."""
    order_items = _join_purchase_columns(items, orders).drop("customer_state")
    return with_seller_version(order_items, dim_seller).select(
        *(
            "seller_key" if column == "seller_id" else column
            for column in order_items.columns
        )
    )


def sales_items(
    items: DataFrame, orders: DataFrame, sellers: DataFrame, history_start: date
) -> DataFrame:
    """Build ``fact_order_item`` rows with ``seller_id`` instead of ``seller_key``, plus ``customer_state``.

    A known seller has exactly one valid version on every day of the history, so reports that don't use
    the seller's address can skip the seller dimension.
    """
    return _join_purchase_columns(
        items, filter_since_history_start(orders, history_start)
    ).join(sellers, "seller_id", "left_semi")


def filter_since_history_start(orders: DataFrame, history_start: date) -> DataFrame:
    """Filter to orders purchased on or after the start of the seller history; only these can have item facts."""
    return filter_without_pushdown(
        orders, PURCHASED, f">= TIMESTAMP_NTZ '{history_start}'"
    )


def fact_payment(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per payment, with the order's approval date, buyer and status."""
    approvals = orders.select(
        "order_id",
        to_date_key(APPROVED).alias("date_key"),
        _customer_key(),
        "order_status",
    )
    return payments.join(approvals, "order_id").select(
        "order_id",
        "payment_sequential",
        "date_key",
        "customer_key",
        "payment_type",
        "payment_installments",
        "payment_value",
        "order_status",
        flag(expr("payment_type = 'not_defined'")).alias("is_not_defined_payment"),
    )


def fact_review(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per review-order link, flagging reviews with comments and review IDs shared by multiple orders."""
    order_buyers = orders.select("order_id", _customer_key())
    order_reviews = reviews.select(
        "review_id",
        "order_id",
        to_date_key("review_creation_date").alias("date_key"),
        "review_score",
        flag(has_text("review_comment_message")).alias("has_comment"),
    )
    duplicate_candidates = find_duplicate_candidates(
        reviews.select("review_id", "order_id"), ["review_id"]
    )
    reused_ids = (
        duplicate_candidates.groupBy("review_id")
        .agg(expr("min(order_id) != max(order_id) AS reused"))
        .filter("reused")
    )
    flagged_reviews = sparse_left_join(
        order_reviews, materialize(reused_ids), "review_id"
    )
    return flagged_reviews.join(order_buyers, "order_id").select(
        "review_id",
        "order_id",
        "date_key",
        "customer_key",
        "review_score",
        "has_comment",
        flag(col("reused")).alias("is_review_id_reused"),
    )


def fact_delivery(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one row per order, with milestones, stage durations and on-time, missing-payment and validity flags."""
    paid_orders = (
        payments.select("order_id").distinct().withColumn("is_paid", lit(True))
    )
    return _build_order_milestones(
        orders.join(paid_orders, "order_id", "left"),
        flag(isnull("is_paid")).alias("is_payment_missing"),
        flag(is_valid()).alias("is_valid_order"),
    )


def order_milestones(orders: DataFrame) -> DataFrame:
    """Build the ``fact_delivery`` columns through ``is_on_time``, for reports that don't need payments."""
    return _build_order_milestones(orders)


def _build_order_milestones(orders: DataFrame, *flags: Column) -> DataFrame:
    return orders.withColumnRenamed("order_estimated_delivery_date", PROMISED).select(
        "order_id",
        _customer_key(),
        "order_status",
        to_date_key(PURCHASED).alias("purchase_date_key"),
        to_date_key(SHIPPED).alias("carrier_date_key"),
        to_date_key(DELIVERED).alias("delivered_date_key"),
        PURCHASED,
        APPROVED,
        SHIPPED,
        DELIVERED,
        PROMISED,
        expr(f"date({PROMISED}) AS order_estimated_delivery_date"),
        *(
            days_between(*bounds).alias(f"days_{name}")
            for name, bounds in DURATIONS.items()
        ),
        on_time_flag(DELIVERED, PROMISED).alias("is_on_time"),
        *flags,
    )


def _join_purchase_columns(items: DataFrame, orders: DataFrame) -> DataFrame:
    purchases = orders.select(
        "order_id",
        to_date_key(PURCHASED).alias("date_key"),
        _customer_key(),
        "customer_zip_code_prefix",
        "customer_state",
        "order_status",
        flag(is_valid()).alias("is_valid_order"),
    )
    return items.join(purchases, "order_id").selectExpr(
        "order_id",
        "order_item_id",
        "date_key",
        "customer_key",
        "product_id AS product_key",
        "seller_id",
        "customer_zip_code_prefix AS geo_key",
        "price AS item_price",
        "freight_value",
        "1 AS quantity",
        "order_status",
        "is_valid_order",
        "customer_state",
    )


def _customer_key() -> Column:
    """Use ``customer_unique_id`` as the customer key, since each order gets a new ``customer_id``."""
    return expr("customer_unique_id AS customer_key")
