"""Build tables from the daily export, apply incremental updates from a change feed, and return the stored results."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

from orderlens.operators.updates import with_restatement
from orderlens.plans import inventory, layers
from orderlens.plans.incremental import (
    CustomerDimension,
    DeliveryFact,
    SellerDimension,
    TradeDaily,
    UserSummary,
)
from orderlens.plans.live import LiveWarehouse
from orderlens.plans.marketplace import Marketplace
from orderlens.queries.inputs import load_marketplace
from orderlens.session import map_concurrently, materialize, scratch_dir
from orderlens.sources.warehouse import MODELLED_TABLES, Warehouse

FIRST_MERGED_DAY = date(2018, 1, 1)


def dim_seller_merge(
    spark: SparkSession, data_dir: str, since: date = FIRST_MERGED_DAY
) -> DataFrame:
    """Build the seller history from address changes recorded before ``since``, then merge the rest by quarter."""
    market = load_marketplace(spark, data_dir)
    dimension = SellerDimension(spark, scratch_dir(spark, "dim_seller"), market)
    in_initial_load = expr("date(recorded_at)") < since
    dimension.build(market.seller_moves.filter(in_initial_load))
    for batch in _batches(
        market.seller_moves.filter(~in_initial_load), "recorded_at", "quarter"
    ):
        dimension.merge(batch)
    return dimension.read()


def item_fact_rekey(
    spark: SparkSession, data_dir: str, since: date = FIRST_MERGED_DAY
) -> DataFrame:
    """Return each stored item's seller key before and after merging address changes recorded on or after ``since``."""
    market = load_marketplace(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    in_initial_load = expr("date(recorded_at)") < since
    initial_sources = market.sources.replacing(
        seller_moves=market.sources.text("seller_moves").filter(in_initial_load)
    )
    dt = market.period.anchor
    layers.store_detail_tables(
        Marketplace(initial_sources, market.period),
        warehouse.detail,
        dt,
        ["fact_order_item"],
    )

    def read_items_with_sellers() -> DataFrame:
        return warehouse.read("fact_order_item").join(
            warehouse.read("dim_seller"), "seller_key"
        )

    old_keys = (
        read_items_with_sellers()
        .selectExpr("seller_id", "date_key", "seller_key AS old_seller_key")
        .distinct()
    )
    old_keys = materialize(old_keys)
    live_warehouse = LiveWarehouse(warehouse, initial_sources)
    for batch in _batches(
        market.seller_moves.filter(~in_initial_load), "recorded_at", "quarter"
    ):
        live_warehouse.merge_seller_moves(batch)
    live_warehouse.rekey_items()
    joined = read_items_with_sellers().join(old_keys, ["seller_id", "date_key"])
    return joined.selectExpr(
        "order_id",
        "order_item_id",
        "date_key",
        "old_seller_key",
        "seller_key",
        "seller_id",
        "effective_start_date",
        "seller_state",
        "seller_key != old_seller_key AS is_rekeyed",
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after upserting new buyers and updated addresses from the order feed."""
    market = load_marketplace(spark, data_dir)
    dimension = CustomerDimension(spark, scratch_dir(spark, "dim_customer"), market)
    dimension.build()
    return dimension.merge(market.order_updates)


def fact_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after merging the order feed into it."""
    market = load_marketplace(spark, data_dir)
    fact = DeliveryFact(spark, scratch_dir(spark, "fact_delivery"), market)
    fact.build()
    fact.merge(market.order_updates)
    return fact.read()


def trade_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales after restating the days affected by the order feed."""
    market = load_marketplace(spark, data_dir)
    summary = TradeDaily(spark, scratch_dir(spark, "trade_daily"), market)
    summary.build()
    return summary.merge(market.order_updates)


def user_summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer summary after restating the buyers affected by the order feed, in monthly batches."""
    market = load_marketplace(spark, data_dir)
    summary = UserSummary(spark, scratch_dir(spark, "user_summary"), market)
    summary.build()
    initial_summary = materialize(summary.read())
    for batch in _batches(market.order_updates, "received_at", "month"):
        summary.merge(batch)
    return with_restatement(
        summary.read(), initial_summary, "customer_unique_id", "monetary"
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order feed in monthly batches and report additions and removals for each of the 17 modelled tables."""
    market = load_marketplace(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layers.store_modelled_tables(market, warehouse, market.period.anchor)
    initial_tables = map_concurrently(
        spark, lambda name: materialize(warehouse.read(name)), MODELLED_TABLES
    )
    initial_files = {
        name: warehouse.layer_of(name).own_files(name) for name in MODELLED_TABLES
    }
    live_warehouse = LiveWarehouse(warehouse, market.sources)
    for batch in _batches(market.order_updates, "received_at", "month"):
        live_warehouse.apply_order_updates(batch)
    return inventory.change_inventory(warehouse, initial_tables, initial_files)


def _batches(feed: DataFrame, arrival_col: str, unit: str) -> Iterator[DataFrame]:
    """Split a feed into batches by calendar month or quarter of arrival, in chronological order."""
    period = trunc(expr(f"date({arrival_col})"), unit)
    for (period_start,) in sorted(feed.select(period).distinct().collect()):
        yield feed.filter(period == period_start)
