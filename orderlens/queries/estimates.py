"""Queries based on sketches and ML models, whose results are bounded approximations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.frames import union_all
from orderlens.operators import clustering, models, sketches
from orderlens.queries.inputs import load_marketplace
from orderlens.sources.catalog import Sources

# Join keys where a single value can account for a large share of the rows.
SKEW_PRONE_KEYS = {
    "raw_order_items": ["seller_id", "product_id"],
    "raw_customers": ["customer_unique_id"],
    "raw_geolocation": ["geolocation_zip_code_prefix"],
}

FORECAST_CUTOFF = date(2018, 6, 1)


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing 30 and 90 days."""
    return sketches.approx_active_buyers(
        load_marketplace(spark, data_dir).order_milestones
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery time per customer state."""
    return sketches.approx_delivery_percentiles(
        load_marketplace(spark, data_dir).placed_orders
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each source column."""
    return sketches.approx_column_cardinality(
        Sources.from_parquet(spark, data_dir).daily_text()
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers, products, buyers and zip prefixes that account for at least 1% of their table's rows."""
    sources = Sources.from_parquet(spark, data_dir)
    return union_all(
        sketches.hot_keys(sources.text(name), keys)
        for name, keys in SKEW_PRONE_KEYS.items()
    )


def buyer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight buyer clusters on recency, frequency and spend, and return them with the rule-based segments."""
    return clustering.buyer_clusters(load_marketplace(spark, data_dir).rfm_segment)


def bad_review_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of lateness, delivery time, basket size and listing photos on the odds of a bad review."""
    market = load_marketplace(spark, data_dir)
    return models.bad_review_drivers(
        market.reviews, market.order_milestones, market.items, market.products
    )


def delivery_days_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return predicted and actual delivery days for orders placed since ``cutoff``, training on earlier orders."""
    return models.delivery_days_forecast(
        load_marketplace(spark, data_dir).placed_orders, cutoff
    )


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an item's marginal freight cost per kilogram, per litre and for interstate shipping."""
    market = load_marketplace(spark, data_dir)
    return models.freight_cost_model(
        market.sales_items, market.seller_history, market.products
    )
