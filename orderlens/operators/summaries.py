"""Additive summaries of the fact tables by purchase day, approval day, buyer and product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    expr,
    lit,
    when,
)

from orderlens.frames import skew_safe_join, union_all
from orderlens.functions.dates import key_to_date
from orderlens.functions.money import amount, to_cents, zero_if_null, ratio, total
from orderlens.functions.rules import (
    flag,
    gmv_cents,
    is_delivered,
    is_invalid,
    is_repeat_buyer,
    is_valid,
)


def trade_daily(fact_item: DataFrame) -> DataFrame:
    """Return order and item counts across all statuses, plus delivered orders and amounts, per purchase day."""
    return aggregate_daily_trade(order_totals(fact_item))


def order_totals(fact_item: DataFrame) -> DataFrame:
    """Return the item count and delivered amounts in cents for each order."""
    return fact_item.groupBy(
        "date_key", "order_id", is_delivered().alias("delivered")
    ).agg(count("*").alias("item_cnt"), *_delivered_cents_aggs())


def aggregate_daily_trade(orders: DataFrame) -> DataFrame:
    """Aggregate ``order_totals`` by day. Pre-aggregating by order avoids two distinct counts."""
    daily_totals = orders.groupBy("date_key").agg(
        count("*").alias("order_cnt"),
        count_if("delivered").alias("delivered_order_cnt"),
        F.sum("item_cnt").alias("item_cnt"),
        total("gmv_cents").alias("gmv"),
        total("price_cents").alias("item_amt"),
        total("freight_cents").alias("freight_amt"),
    )
    return _with_full_date(daily_totals)


def payment_daily(fact_payment: DataFrame) -> DataFrame:
    """Return total payments, platform income and payments for invalid orders per approval day.

    Payments for orders that were never approved are grouped under a null date.
    """
    paid_cents = to_cents("payment_value")
    daily_totals = fact_payment.groupBy("date_key").agg(
        countDistinct("order_id").alias("paid_order_cnt"),
        count("*").alias("payment_cnt"),
        total(paid_cents).alias("payment_flow"),
        total(when(is_valid(), paid_cents)).alias("platform_income"),
        total(when(is_invalid(), paid_cents)).alias("invalid_payment"),
    )
    return _with_full_date(daily_totals)


def user_summary(
    fact_delivery: DataFrame, fact_item: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each buyer's order count (all statuses), first and last order dates, recency and delivered spend."""
    orders = fact_delivery.selectExpr(
        "customer_key", "purchase_date_key", "true AS is_order"
    )
    spend = fact_item.filter(is_delivered()).select(
        "customer_key", gmv_cents().alias("gmv_cents")
    )
    buyers = (
        union_all([orders, spend])
        .groupBy("customer_key")
        .agg(
            count("is_order").alias("order_cnt"),
            F.min("purchase_date_key").alias("first_key"),
            F.max("purchase_date_key").alias("last_key"),
            total("gmv_cents").alias("monetary"),
        )
    )
    return buyers.filter("order_cnt > 0").select(
        expr("customer_key AS customer_unique_id"),
        "order_cnt",
        key_to_date("first_key").alias("first_order_date"),
        key_to_date("last_key").alias("last_order_date"),
        datediff(lit(as_of_date), key_to_date("last_key"))
        .cast("bigint")
        .alias("recency_days"),
        "monetary",
        flag(is_repeat_buyer("order_cnt")).alias("is_repurchase"),
    )


def product_summary(
    dim_product: DataFrame, fact_item: DataFrame, fact_review: DataFrame
) -> DataFrame:
    """Return delivered sales and order reviews (counted once per unit) for each product, including unsold ones."""
    items_with_reviews = skew_safe_join(
        fact_item, aggregate_reviews_by_order(fact_review), "order_id", "left"
    )
    products = _aggregate_by_product(
        dim_product, items_with_reviews, "review_cnt", "score_sum", "score_cnt"
    )
    metrics = {
        "review_cnt": zero_if_null("review_cnt"),
        "avg_score": ratio(col("score_sum"), col("score_cnt"), 4),
    }
    return products.withColumns(metrics).drop("score_sum", "score_cnt")


def product_sales(dim_product: DataFrame, fact_item: DataFrame) -> DataFrame:
    """Return the rows of ``product_summary`` without the review columns."""
    return _aggregate_by_product(dim_product, fact_item)


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews to one row per order to avoid join fan-out."""
    return reviews.groupBy("order_id").agg(
        count("*").alias("review_cnt"),
        count("review_score").alias("score_cnt"),
        F.sum("review_score").alias("score_sum"),
    )


def _aggregate_by_product(
    dim_product: DataFrame, fact_item: DataFrame, *extra_columns: str
) -> DataFrame:
    """Sum sales and ``extra_columns`` per product. Grouping by order first reuses an ``order_id`` join's shuffle."""
    order_products = fact_item.groupBy("order_id", "product_key").agg(
        count_if(is_delivered()).alias("sold_item_cnt"),
        *_delivered_cents_aggs(),
        *(F.sum(name).alias(name) for name in extra_columns),
    )
    product_totals = order_products.groupBy(expr("product_key AS product_id")).agg(
        count(when(col("sold_item_cnt") > 0, col("order_id"))).alias("sold_order_cnt"),
        *(F.sum(name).alias(name) for name in order_products.columns[2:]),
    )
    return dim_product.join(product_totals, "product_id", "left").select(
        "product_id",
        expr("product_category_name_english AS category_en"),
        expr("product_category_name AS category_pt"),
        zero_if_null("sold_item_cnt").alias("sold_item_cnt"),
        zero_if_null("sold_order_cnt").alias("sold_order_cnt"),
        amount(zero_if_null("gmv_cents")).alias("product_gmv"),
        amount(zero_if_null("price_cents")).alias("product_amt"),
        amount(zero_if_null("freight_cents")).alias("product_freight"),
        *extra_columns,
    )


def _delivered_cents_aggs() -> list[Column]:
    return [
        F.sum(gmv_cents()).alias("gmv_cents"),
        F.sum(when(is_delivered(), to_cents("item_price"))).alias("price_cents"),
        F.sum(when(is_delivered(), to_cents("freight_value"))).alias("freight_cents"),
    ]


def _with_full_date(df: DataFrame) -> DataFrame:
    return df.select(
        "date_key", key_to_date("date_key").alias("full_date"), *df.columns[1:]
    )
