"""Reconcile every warehouse layer against a saved baseline computed only from the sources.

Data lost early in a build is missing from all downstream layers, so cross-layer comparisons cannot detect it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from orderlens import files
from orderlens.frames import union_with_labels
from orderlens.period import Period
from orderlens.plans.marketplace import Marketplace
from orderlens.quality.checks import Check, compute_baseline, run_checks
from orderlens.quality.detail import detail_checks
from orderlens.quality.landing import reconcile_landing
from orderlens.quality.rollups import check_rollup_rows, rollup_checks
from orderlens.session import map_concurrently, run_concurrently
from orderlens.sources.catalog import DAILY_SOURCES, Sources
from orderlens.sources.drop import SourceDrop
from orderlens.sources.warehouse import Warehouse


def save_baseline(
    spark: SparkSession, sources: Sources, path: str, period: Period | None = None
) -> None:
    """Save the three quality gates' expected metrics, the expected row counts and the period as JSON.

    No build output is read. ``refresh --baseline`` accepts the same file.
    """
    market = Marketplace(sources, period)
    market.share_orders()
    metrics = compute_baseline(
        spark,
        market.unkeyed,
        [*detail_checks(), *_summary_and_mart_checks(market.period)],
    )
    row_counts = map_concurrently(
        spark, lambda name: sources.text(name).count(), DAILY_SOURCES
    )
    baseline = {
        **metrics,
        **{f"{name}.rows": row_counts[name] for name in row_counts},
        "period": market.period.to_dict(),
    }
    files.write_text(spark, path, json.dumps(baseline, indent=2, sort_keys=True))


def audit_warehouse(
    drop: SourceDrop, warehouse: Warehouse, baseline_path: str
) -> DataFrame:
    """Run all three quality gates and check the row counts of all 26 tables, without modifying any.

    Returns ``gate``, ``check_name``, ``actual``, ``expected`` and ``passed``. Gates run independently. A missing
    baseline metric or an unreadable table fails the checks that depend on it.
    """
    spark = drop.spark
    if not files.exists(spark, baseline_path):
        raise FileNotFoundError(f"no baseline has been frozen at {baseline_path}")
    baseline = json.loads(files.read_text(spark, baseline_path))
    expected_counts = {name: baseline.get(f"{name}.rows") for name in DAILY_SOURCES}
    landing, detail, summary_mart = run_concurrently(
        spark,
        lambda: reconcile_landing(drop, warehouse.landing.read, expected_counts),
        lambda: run_checks(spark, warehouse.read, detail_checks(), baseline),
        lambda: run_checks(
            spark,
            warehouse.read,
            _summary_and_mart_checks(Period.from_dict(baseline["period"])),
            baseline,
        ),
    )
    landing = landing.selectExpr(
        "concat(table_name, '.', measure) AS check_name",
        "landed_value AS actual",
        "if(measure = 'rows', expected_value, source_value) AS expected",
        "passed",
    )
    return union_with_labels(
        {"landing": landing, "detail": detail, "summary_mart": summary_mart}, "gate"
    ).drop("allowed_gap")


def _summary_and_mart_checks(period: Period) -> list[Check]:
    return [*rollup_checks(period), *check_rollup_rows(period)]
