"""Reports on sales, fulfilment, payments and buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    buyers,
    facts,
    fulfilment,
    marts,
    payments,
    sales,
    summaries,
)
from orderlens.queries.inputs import load_marketplace


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average of daily GMV over seven calendar days."""
    return marts.calendar_moving_average(load_marketplace(spark, data_dir).trade_daily)


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, buyers and order value by month, quarter, year and overall."""
    return sales.sales_calendar_rollup(load_marketplace(spark, data_dir).sales_items)


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered sales by the state and city of the delivery zip code."""
    market = load_marketplace(spark, data_dir)
    return sales.sales_by_geography(market.sales_items, market.dim_geolocation)


def sales_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered sales by the seller's state at purchase time and current state."""
    market = load_marketplace(spark, data_dir)
    return sales.sales_by_seller_state(market.sales_items, market.seller_history)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, cancellations, on-time performance and review score per seller."""
    market = load_marketplace(spark, data_dir)
    orders = facts.order_milestones(
        facts.filter_since_history_start(
            market.placed_orders, market.period.history_start
        )
    )
    items = market.items.withColumnRenamed("price", "item_price")
    return sales.seller_scorecard(market.sellers, items, orders, market.reviews)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller with the most item rows."""
    return sales.top_sellers(load_marketplace(spark, data_dir).items)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by GMV, excluding placeholder categories."""
    market = load_marketplace(spark, data_dir)
    return sales.top_categories(
        summaries.product_sales(market.dim_product, market.sales_items)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category, excluding placeholder categories."""
    return sales.top_products_per_category(
        load_marketplace(spark, data_dir).product_summary
    )


def amount_by_status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum item amounts by status class: delivered, canceled or in progress."""
    return sales.amount_by_status_class(load_marketplace(spark, data_dir).sales_items)


def item_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order, status, price and freight of each item."""
    return sales.item_amounts(load_marketplace(spark, data_dir).sales_items)


def delivered_orders_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders at both item grain and order grain."""
    market = load_marketplace(spark, data_dir)
    return sales.delivered_orders_by_grain(market.sales_items, market.order_milestones)


def delivered_amount_via_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GMV using the status from the order fact table."""
    market = load_marketplace(spark, data_dir)
    return sales.delivered_amount_via_join(market.sales_items, market.order_milestones)


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders delivered by the promised time, per purchase month and overall."""
    return fulfilment.on_time_rate(load_marketplace(spark, data_dir).order_milestones)


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders placed, approved, shipped and delivered, per purchase month and overall."""
    return fulfilment.fulfilment_funnel(
        load_marketplace(spark, data_dir).order_milestones
    )


def delivery_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median delivery time and the mean duration of each stage, per purchase month and overall."""
    return fulfilment.delivery_time_stats(
        load_marketplace(spark, data_dir).order_milestones
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review score distribution and the share of reviews with text, per review month and overall."""
    return fulfilment.score_distribution(load_marketplace(spark, data_dir).fact_review)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by delivery delay relative to the promised date."""
    market = load_marketplace(spark, data_dir)
    return fulfilment.review_score_by_delay(market.reviews, market.order_milestones)


def cancellation_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invalid orders and their paid amounts by the last fulfilment stage reached."""
    market = load_marketplace(spark, data_dir)
    return fulfilment.cancellation_stages(
        market.order_milestones, market.order_balances
    )


def customer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid order count and total amount paid per buyer."""
    return payments.customer_payments(load_marketplace(spark, data_dir).fact_payment)


def paid_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with at least one payment."""
    market = load_marketplace(spark, data_dir)
    return payments.paid_order_count(market.order_milestones, market.payments)


def gmv_to_payment_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the differences between GMV, platform income and payment flow per purchase month."""
    market = load_marketplace(spark, data_dir)
    return payments.gmv_to_payment_bridge(
        market.order_milestones, market.sales_items, market.payments
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count, share of buyers and GMV per RFM segment."""
    return buyers.rfm_segment_summary(load_marketplace(spark, data_dir).rfm_segment)


def rfm_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer transitions between RFM segments over the last 90 days."""
    market = load_marketplace(spark, data_dir)
    return buyers.rfm_migration(
        market.order_milestones, market.sales_items, market.period.anchor
    )


def linked_buyer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of buyers connected by shared review ids."""
    return buyers.linked_buyer_groups(load_marketplace(spark, data_dir).fact_review)
