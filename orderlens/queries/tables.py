"""Warehouse dimensions, facts, summaries and marts, each computed directly from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import marts, ranking, summaries
from orderlens.queries.inputs import load_marketplace


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension shared by all fact tables."""
    return load_marketplace(spark, data_dir).dim_date


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's address history (SCD Type 2), with dense, deterministic surrogate keys."""
    return load_marketplace(spark, data_dir).dim_seller


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with the address from their latest order."""
    return load_marketplace(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its English category name and typed measurements."""
    return load_marketplace(spark, data_dir).dim_product


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location per zip code prefix."""
    return load_marketplace(spark, data_dir).dim_geolocation


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each 32-character product ID to a dense integer surrogate key, assigned in ID order."""
    products = load_marketplace(spark, data_dir).products
    return ranking.surrogate_keys(products.select("product_id"), ["product_id"])


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit ordered, with its date, customer, zip and the seller version valid at purchase."""
    return load_marketplace(spark, data_dir).fact_order_item


def fact_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment, dated by order approval."""
    return load_marketplace(spark, data_dir).fact_payment


def fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review-order pair."""
    return load_marketplace(spark, data_dir).fact_review


def fact_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its milestones, durations and flags."""
    return load_marketplace(spark, data_dir).fact_delivery


def trade_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, item counts and delivered GMV per purchase date."""
    return load_marketplace(spark, data_dir).trade_daily


def payment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment volume, platform income and invalid payments per approval date."""
    return summaries.payment_daily(load_marketplace(spark, data_dir).fact_payment)


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, recency and spend on delivered orders per customer."""
    return load_marketplace(spark, data_dir).user_summary


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered sales and review metrics per product."""
    return load_marketplace(spark, data_dir).product_summary


def trade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with average order value and seven-row moving averages."""
    return marts.trade_trend(load_marketplace(spark, data_dir).trade_daily)


def repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repurchase rate over the whole period and over rolling 90-day windows."""
    marketplace = load_marketplace(spark, data_dir)
    return marts.repurchase(marketplace.order_milestones, marketplace.period)


def repurchase_all_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all customers who have ordered more than once."""
    marketplace = load_marketplace(spark, data_dir)
    return marts.repurchase_all_period(marketplace.order_milestones, marketplace.period)


def repurchase_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers who ordered more than once in the 90 days up to each month end."""
    marketplace = load_marketplace(spark, data_dir)
    return marts.repurchase_rolling(marketplace.order_milestones, marketplace.period)


def retention_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-7, day-30 and day-90 retention for each first-order cohort."""
    marketplace = load_marketplace(spark, data_dir)
    return marts.retention_cohort(marketplace.order_milestones, marketplace.period)


def rfm_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores and the resulting segment."""
    return load_marketplace(spark, data_dir).rfm_segment
