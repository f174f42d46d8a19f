"""Headline business metrics.

Each metric accepts optional ``by`` grouping columns. Ratios are recomputed from each group's sums, never
averaged. Sums, means and ratios over empty input are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, lit, when

from orderlens.frames import union_all
from orderlens.functions.dates import SECONDS_PER_DAY, mean_days, seconds_between
from orderlens.functions.money import (
    amount,
    average_amount,
    to_cents,
    zero_if_null,
    percent,
    ratio,
)
from orderlens.functions.parsing import has_text
from orderlens.functions.rules import (
    gmv_cents,
    is_delivered,
    is_invalid,
    is_repeat_buyer,
    is_valid,
)
from orderlens.operators.facts import DELIVERED, PURCHASED
from orderlens.operators.measures import Measure, aggregate, compute_measures

GroupByColumns = Sequence[str]

_BUYER_KEY = ("customer_key",)


def _sum_payments(condition: Column) -> Column:
    return amount(F.sum(when(condition, to_cents("payment_value"))))


def _count_delivered_item_orders() -> Column:
    return countDistinct(when(is_delivered(), col("order_id")))


def _count_repeat_buyers() -> Column:
    return count_if(is_repeat_buyer("row_cnt"))


def repurchase_pct(places: int) -> Measure:
    """Build a measure for the percentage of buyers with two or more orders, rounded to ``places`` decimals."""
    return Measure(
        "repurchase_pct",
        "fact_delivery",
        lambda: percent(_count_repeat_buyers(), count("*"), places),
        _BUYER_KEY,
    )


GMV = Measure("gmv", "fact_order_item", lambda: amount(F.sum(gmv_cents())))
DELIVERED_ITEM_ORDERS = Measure(
    "delivered_item_orders", "fact_order_item", _count_delivered_item_orders
)
AOV = Measure(
    "aov",
    "fact_order_item",
    lambda: average_amount(F.sum(gmv_cents()), _count_delivered_item_orders()),
)
AOV_FROM_DAILY = Measure(
    "aov",
    "trade_daily",
    lambda: average_amount(F.sum(to_cents("gmv")), F.sum("delivered_order_cnt")),
)
PAYMENT_FLOW = Measure(
    "payment_flow", "fact_payment", lambda: amount(F.sum(to_cents("payment_value")))
)
INVALID_PAYMENT = Measure(
    "invalid_payment", "fact_payment", lambda: _sum_payments(is_invalid())
)
PLATFORM_INCOME = Measure(
    "platform_income", "fact_payment", lambda: _sum_payments(is_valid())
)
DELIVERED_ORDERS = Measure(
    "delivered_orders", "fact_delivery", lambda: count_if(is_delivered())
)
BUYERS = Measure("buyers", "fact_delivery", "count(customer_key)", _BUYER_KEY)
REPEAT_BUYERS = Measure(
    "repeat_buyers", "fact_delivery", _count_repeat_buyers, _BUYER_KEY
)
REPURCHASE_PCT = repurchase_pct(places=2)
ON_TIME_PCT = Measure(
    "on_time_pct",
    "fact_delivery",
    lambda: percent(F.sum("is_on_time"), count("is_on_time")),
)
AVG_DELIVERY_DAYS = Measure(
    "avg_delivery_days",
    "fact_delivery",
    lambda: mean_days(when(is_delivered(), seconds_between(PURCHASED, DELIVERED))),
)
COMMENT_PCT = Measure(
    "comment_pct", "fact_review", lambda: percent(F.sum("has_comment"), count("*"))
)

HEADLINE_METRICS = (
    GMV,
    DELIVERED_ITEM_ORDERS,
    AOV,
    PAYMENT_FLOW,
    INVALID_PAYMENT,
    PLATFORM_INCOME,
    DELIVERED_ORDERS,
    BUYERS,
    REPEAT_BUYERS,
    REPURCHASE_PCT,
    ON_TIME_PCT,
    AVG_DELIVERY_DAYS,
    COMMENT_PCT,
)


def headline_metrics(
    fact_item: DataFrame,
    fact_payment: DataFrame,
    fact_delivery: DataFrame,
    fact_review: DataFrame,
    by: GroupByColumns = (),
) -> DataFrame:
    """Compute all headline metrics, with one column per metric."""
    facts = {
        "fact_order_item": fact_item,
        "fact_payment": fact_payment,
        "fact_delivery": fact_delivery,
        "fact_review": fact_review,
    }
    return compute_measures(facts, HEADLINE_METRICS, by)


def headline_metrics_from_sources(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    history_start: date,
) -> DataFrame:
    """Compute ``headline_metrics`` without building the fact tables, avoiding a separate join to orders for each.

    ``orders`` is the output of ``order_milestones``, and ``items`` must be filtered to known sellers. Items, payments
    and reviews are unioned, aggregated per order, joined to orders once, and then aggregated per buyer.
    """
    order_details = union_all(
        [
            items.select(
                "order_id",
                lit(1).alias("items"),
                to_cents("price", "freight_value").alias("ordered"),
            ),
            payments.select("order_id", to_cents("payment_value").alias("paid")),
            reviews.select(
                "order_id",
                has_text("review_comment_message").cast("int").alias("comments"),
            ),
        ]
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("items", "ordered", "paid", "comments")
    )
    order_totals = order_details.groupBy("order_id").agg(
        *sum_exprs, count("comments").alias("reviews")
    )
    is_sale = is_delivered() & F.expr(
        f"{PURCHASED} >= TIMESTAMP_NTZ '{history_start}' AND items > 0"
    )
    delivery_seconds = when(is_delivered(), seconds_between(PURCHASED, DELIVERED))
    buyer_aggs = {
        "orders": count("*"),
        "gmv": F.sum(when(is_sale, col("ordered"))),
        "sales": count_if(is_sale),
        "paid": F.sum("paid"),
        "invalid": F.sum(when(is_invalid(), col("paid"))),
        "income": F.sum(when(is_valid(), col("paid"))),
        "delivered": count_if(is_delivered()),
        "on_time": F.sum("is_on_time"),
        "promised": count("is_on_time"),
        "seconds": F.sum(delivery_seconds),
        "timed": count(delivery_seconds),
        "comments": F.sum("comments"),
        "reviews": F.sum("reviews"),
    }
    buyers = orders.join(order_totals, "order_id", "left").groupBy(*_BUYER_KEY)
    repeat_buyer_count = count_if(is_repeat_buyer("orders"))
    metric_exprs = {
        GMV: amount(F.sum("gmv")),
        DELIVERED_ITEM_ORDERS: zero_if_null(F.sum("sales")),
        AOV: average_amount(F.sum("gmv"), F.sum("sales")),
        PAYMENT_FLOW: amount(F.sum("paid")),
        INVALID_PAYMENT: amount(F.sum("invalid")),
        PLATFORM_INCOME: amount(F.sum("income")),
        DELIVERED_ORDERS: zero_if_null(F.sum("delivered")),
        BUYERS: count("*"),
        REPEAT_BUYERS: repeat_buyer_count,
        REPURCHASE_PCT: percent(repeat_buyer_count, count("*")),
        ON_TIME_PCT: percent(F.sum("on_time"), F.sum("promised")),
        AVG_DELIVERY_DAYS: ratio(F.sum("seconds"), F.sum("timed") * SECONDS_PER_DAY),
        COMMENT_PCT: percent(F.sum("comments"), F.sum("reviews")),
    }
    buyers = buyers.agg(*(expr.alias(name) for name, expr in buyer_aggs.items()))
    return buyers.agg(
        *(metric_exprs[measure].alias(measure.name) for measure in HEADLINE_METRICS)
    )


def gmv(fact_item: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Compute gross merchandise value (price plus freight of delivered items), omitting groups with no such items."""
    return aggregate(fact_item.filter(is_delivered()), [GMV], by)


def payment_flow(fact_payment: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Sum all payments, regardless of order status."""
    return aggregate(fact_payment, [PAYMENT_FLOW], by)


def platform_income(fact_payment: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Sum payments for orders that are delivered or in progress."""
    return aggregate(fact_payment, [PLATFORM_INCOME], by)


def invalid_payment(fact_payment: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Sum payments for canceled and unavailable orders, which are due for refund."""
    return aggregate(fact_payment, [INVALID_PAYMENT], by)


def delivered_orders(fact_delivery: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Count delivered orders, including those without items."""
    return aggregate(fact_delivery, [DELIVERED_ORDERS], by)


def average_order_value(trade_daily: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Compute average order value as total GMV divided by total delivered orders."""
    return aggregate(trade_daily, [AOV_FROM_DAILY], by)


def buyer_count(fact_delivery: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Count distinct buyers with an order in any status."""
    return aggregate(fact_delivery, [BUYERS], by)


def repurchase_rate(fact_delivery: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Compute the percentage of buyers with two or more orders."""
    return aggregate(fact_delivery, [REPURCHASE_PCT], by)


def on_time_pct(
    fact_delivery: DataFrame, by: GroupByColumns = (), delivered_only: bool = False
) -> DataFrame:
    """Compute the on-time percentage among orders with both actual and estimated delivery timestamps."""
    return aggregate(
        fact_delivery.filter(is_delivered()) if delivered_only else fact_delivery,
        [ON_TIME_PCT],
        by,
    )


def avg_delivery_days(fact_delivery: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Compute the mean days from purchase to delivery for delivered orders."""
    return aggregate(fact_delivery, [AVG_DELIVERY_DAYS], by)


def comment_rate(fact_review: DataFrame, by: GroupByColumns = ()) -> DataFrame:
    """Compute the percentage of reviews that include a comment."""
    return aggregate(fact_review, [COMMENT_PCT], by)
