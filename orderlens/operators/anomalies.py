"""Data quality reports on business rule violations in source rows and on orders missing items or payments.

``balances`` is the output of ``payments.order_balances``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from orderlens.frames import count_by_key, percent_of_total, union_all
from orderlens.functions.money import amount, zero_if_null
from orderlens.operators.payments import is_mismatch

ITEM_RULES = {
    "negative_amount": "price < 0 OR freight_value < 0",
    "zero_price": "price = 0",
}
ORDER_RULES = {
    "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "delivered_after_promise": "order_delivered_customer_date > order_estimated_delivery_date",
}


def rule_violations(
    items: DataFrame, orders: DataFrame, balances: DataFrame
) -> DataFrame:
    """Count the rows that violate each business rule. ``amount_mismatch`` counts orders."""
    counts = [
        items.selectExpr(
            *(
                f"count_if({condition}) AS {rule}"
                for rule, condition in ITEM_RULES.items()
            )
        ),
        orders.selectExpr(
            *(
                f"count_if({condition}) AS {rule}"
                for rule, condition in ORDER_RULES.items()
            )
        ),
        balances.agg(count_if(is_mismatch()).alias("amount_mismatch")),
    ]
    return union_all(df.unpivot([], None, "rule", "violation_cnt") for df in counts)


def incomplete_orders_by_status(orders: DataFrame, balances: DataFrame) -> DataFrame:
    """Count incomplete orders by status and by what is ``missing`` (items or payments).

    Canceled orders without items are expected; delivered ones indicate data loss.
    """
    missing_sql = (
        "array(if(item_cnt > 0, NULL, 'items'), if(pay_cnt > 0, NULL, 'payments'))"
    )
    flagged = orders.join(balances, "order_id", "left").selectExpr(
        f"explode({missing_sql}) AS missing", "order_status"
    )
    counts = count_by_key(
        flagged.filter("missing IS NOT NULL"),
        "missing",
        "order_status",
        name="order_cnt",
    )
    return counts.withColumn("pct", percent_of_total("order_cnt", "missing"))


def unpaid_orders_by_status(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count orders without a payment, by status."""
    return _unmatched_orders_by_status(orders, payments)


def itemless_orders_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count orders without items, by status."""
    return _unmatched_orders_by_status(orders, items)


def itemless_order_payments(orders: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the order count, payment count and amount paid for rows of ``orders`` with payments but no items."""
    itemless = balances.filter("item_cnt = 0").join(orders, "order_id")
    return itemless.agg(
        count("*").alias("itemless_paid_orders"),
        zero_if_null(F.sum("pay_cnt")).alias("itemless_payments"),
        amount(F.sum("paid_cents")).alias("itemless_paid"),
    )


def unpaid_orders_with_items(balances: DataFrame) -> DataFrame:
    """Count orders that have items but no payment, including those missing from the orders table."""
    return balances.selectExpr("count_if(pay_cnt = 0) AS unpaid_orders_with_items")


def translation_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Count product categories, their distinct English translations, and products without a category."""
    categories = count_by_key(products, "product_category_name").join(
        translation, "product_category_name", "left"
    )
    return categories.selectExpr(
        "count(product_category_name) AS categories",
        "count(DISTINCT product_category_name_english) AS translated_names",
        "coalesce(sum(row_cnt) FILTER (WHERE product_category_name IS NULL), 0) AS null_category_products",
    )


def _unmatched_orders_by_status(orders: DataFrame, child_table: DataFrame) -> DataFrame:
    unmatched = orders.join(
        child_table.select("order_id").distinct(), "order_id", "left_anti"
    )
    return count_by_key(unmatched, "order_status", name="order_cnt").withColumn(
        "pct", percent_of_total("order_cnt")
    )
