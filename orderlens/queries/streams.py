"""Run each streaming job until it has processed all available source data, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.queries.inputs import load_marketplace
from orderlens.session import scratch_dir
from orderlens.streaming.order_feed import OrderState, StatusWindows, UpdateLanding
from orderlens.streaming.runner import read_stream
from orderlens.streaming.sales import LiveTradeDaily, PaymentMatching


def stream_land_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order update's destination (landed or quarantined) and its first malformed column, if any."""
    job = UpdateLanding(spark, scratch_dir(spark, "update_landing"))
    job.start(read_stream(spark, data_dir, "order_updates")).awaitTermination()
    return job.read().select("update_id", "order_id", "dt", "destination", "bad_column")


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and delivery timeliness of every order in the feed."""
    job = OrderState(spark, scratch_dir(spark, "order_state"))
    job.start(read_stream(spark, data_dir, "order_updates")).awaitTermination()
    return job.read()


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders reaching each status in hourly event-time windows."""
    job = StatusWindows(spark, scratch_dir(spark, "status_windows"))
    job.start(read_stream(spark, data_dir, "order_updates")).awaitTermination()
    return job.read()


def stream_trade_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales summary, maintained from a stream of order items."""
    job = LiveTradeDaily(
        spark, scratch_dir(spark, "live_trade_daily"), load_marketplace(spark, data_dir)
    )
    job.start(read_stream(spark, data_dir, "raw_order_items")).awaitTermination()
    return job.read()


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose streamed items and payments do not reconcile."""
    job = PaymentMatching(spark, scratch_dir(spark, "payment_matching"))
    items = read_stream(spark, data_dir, "raw_order_items")
    payments = read_stream(spark, data_dir, "raw_payments")
    job.start(items, payments).awaitTermination()
    return job.read()
