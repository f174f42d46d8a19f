"""Data quality gates, health checks and comparisons for the modelled tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.frames import union_with_labels, union_all
from orderlens.operators import fulfilment
from orderlens.operators.measures import aggregate, group_measures_by_scan
from orderlens.operators.summaries import trade_daily
from orderlens.operators.updates import apply_order_updates
from orderlens.plans import layers
from orderlens.plans.marketplace import Marketplace
from orderlens.quality import compare, detail, history, landing, rewrites, rollups
from orderlens.quality.checks import Check, compute_baseline, run_checks
from orderlens.queries.inputs import load_marketplace
from orderlens.session import map_concurrently, materialize
from orderlens.sources.catalog import DAILY_SOURCES, Sources
from orderlens.sources.warehouse import Warehouse


def reconcile_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and run its 44 checks against a baseline computed from the sources."""
    market = load_marketplace(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layers.store_detail_tables(market, warehouse.detail, market.period.anchor)
    checks = detail.detail_checks()
    return run_checks(
        spark, warehouse.read, checks, compute_baseline(spark, market.unkeyed, checks)
    )


def reconcile_summaries_and_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts, summaries and marts, and run the 27 checks that reconcile them with the sources."""
    market = load_marketplace(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dt = market.period.anchor
    layers.store_detail_tables(market, warehouse.detail, dt, layers.SUMMARY_INPUTS)
    layers.build_summary_layer(warehouse.detail, warehouse.summary, dt, market.period)
    layers.build_mart_layer(
        warehouse.detail, warehouse.summary, warehouse.mart, dt, market.period
    )
    checks = rollups.rollup_checks(market.period)
    report = run_checks(
        spark, warehouse.read, checks, compute_baseline(spark, market.unkeyed, checks)
    )
    return report.selectExpr("check_name AS check_id", "actual", "expected", "passed")


def detail_structure_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, null foreign keys, seller versions and calendar bounds in the star schema."""
    market = load_marketplace(spark, data_dir)
    market.share_orders()
    # The checks scan the item fact several times, so materialize it to avoid recomputing its joins.
    market.fact_order_item = materialize(
        market.fact_order_item.select(*detail.ITEM_KEY, *detail.ITEM_FOREIGN_KEYS)
    )
    return _compute_check_actuals(market, detail.structure_checks())


def detail_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged rows for each quality flag in the fact tables."""
    return _compute_check_actuals(
        load_marketplace(spark, data_dir), detail.check_flag_counts()
    )


def seller_history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the externally loaded seller history for overlaps, gaps, invalid ranges and incorrect current flags."""
    return history.seller_history_checks(
        Sources.from_parquet(spark, data_dir).text("seller_history")
    )


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals (rows, distinct keys, amounts) per source table, for a producer to send with an export."""
    sources = Sources.from_parquet(spark, data_dir)
    fingerprints = {}
    for name, source in DAILY_SOURCES.items():
        fingerprint = landing.table_fingerprint(
            sources.text(name), source.key, source.amounts
        )
        fingerprints[name] = fingerprint.unpivot([], None, "measure", "value")
    return union_with_labels(fingerprints, "table_name")


def daily_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing payments and incomplete deliveries per day."""
    market = load_marketplace(spark, data_dir)
    return fulfilment.daily_quality_monitor(
        market.order_milestones, market.order_balances
    )


def compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers whose summary changes after the order updates are applied."""
    before = load_marketplace(spark, data_dir)
    orders = apply_order_updates(
        before.sources.text("raw_orders"), before.sources.text("order_updates")
    )
    after = Marketplace(before.sources.replacing(raw_orders=orders), before.period)
    differences = compare.compare_results(
        before.user_summary, after.user_summary, ["customer_unique_id"]
    )
    return differences.selectExpr(
        "customer_unique_id",
        "difference",
        "changed_columns",
        "a.monetary AS monetary_a",
        "b.monetary AS monetary_b",
    )


def rewrite_equivalence_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the naive and optimized versions of seven standard queries return the same results."""
    market = load_marketplace(spark, data_dir)
    market.share_orders()
    fact_tables = ["fact_order_item", "fact_payment"]
    items, payments = map_concurrently(
        spark, lambda name: materialize(getattr(market, name)), fact_tables
    ).values()
    return rewrites.equivalence_gate(
        rewrites.standard_rewrites(
            items, payments, market.order_milestones, materialize(trade_daily(items))
        )
    )


def _compute_check_actuals(market: Marketplace, checks: Sequence[Check]) -> DataFrame:
    scan_groups = group_measures_by_scan(check.actual for check in checks)
    aggregates = (
        aggregate(getattr(market, group[0].table), group) for group in scan_groups
    )
    return union_all(df.unpivot([], None, "check_name", "actual") for df in aggregates)
