"""Business metrics for the full period and by month.

Sales are grouped by purchase month, payments by approval month and reviews by creation month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.dates import key_to_month
from orderlens.operators import metrics
from orderlens.queries.inputs import load_marketplace


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics for the full period in a single row."""
    market = load_marketplace(spark, data_dir)
    items = market.items.join(market.sellers, "seller_id", "left_semi")
    start = market.period.history_start
    return metrics.headline_metrics_from_sources(
        market.order_milestones, items, market.payments, market.reviews, start
    )


def gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the price and freight of delivered items per month."""
    return _compute_monthly_metric(
        metrics.gmv, load_marketplace(spark, data_dir).sales_items
    )


def payment_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all payments per month."""
    return _compute_monthly_metric(
        metrics.payment_flow, load_marketplace(spark, data_dir).fact_payment
    )


def platform_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments for delivered and in-progress orders per month."""
    return _compute_monthly_metric(
        metrics.platform_income, load_marketplace(spark, data_dir).fact_payment
    )


def invalid_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments for canceled and unavailable orders per month."""
    return _compute_monthly_metric(
        metrics.invalid_payment, load_marketplace(spark, data_dir).fact_payment
    )


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders per month."""
    return _compute_monthly_metric(
        metrics.delivered_orders, _load_orders(spark, data_dir)
    )


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV per delivered order for each month."""
    return _compute_monthly_metric(
        metrics.average_order_value, load_marketplace(spark, data_dir).trade_daily
    )


def buyer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per month."""
    return _compute_monthly_metric(metrics.buyer_count, _load_orders(spark, data_dir))


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each month's buyers who ordered more than once that month."""
    return _compute_monthly_metric(
        metrics.repurchase_rate, _load_orders(spark, data_dir)
    )


def avg_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days from purchase to delivery per month."""
    return _compute_monthly_metric(
        metrics.avg_delivery_days, _load_orders(spark, data_dir)
    )


def comment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of reviews with text per month."""
    return _compute_monthly_metric(
        metrics.comment_rate, load_marketplace(spark, data_dir).fact_review
    )


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_marketplace(spark, data_dir).order_milestones.withColumnRenamed(
        "purchase_date_key", "date_key"
    )


def _compute_monthly_metric(
    metric_fn: Callable[..., DataFrame], df: DataFrame
) -> DataFrame:
    return metric_fn(df.withColumn("month", key_to_month("date_key")), by=["month"])
