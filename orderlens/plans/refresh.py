"""Daily refresh pipeline from the CSV drop to the marts, with three quality gates that stop it on bad data."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession

from orderlens.frames import create_small_df
from orderlens.period import Period
from orderlens.plans import layers
from orderlens.plans.marketplace import Marketplace
from orderlens.quality.checks import (
    MetricValues,
    summarize_error,
    compute_baseline,
    run_checks,
)
from orderlens.quality.detail import detail_checks
from orderlens.quality.landing import reconcile_landing
from orderlens.quality.rollups import rollup_checks
from orderlens.session import apply_defaults
from orderlens.sources.drop import SourceDrop
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = (
    "land_sources",
    "reconcile_landing",
    "build_detail_layer",
    "reconcile_detail_layer",
    "build_summary_layer",
    "build_mart_layer",
    "reconcile_summaries_and_marts",
)


class RefreshError(RuntimeError):
    """A step of the refresh raised an error or failed a check."""


@dataclass(frozen=True)
class StepResult:
    """The outcome of one step: row counts from a build, check results from a quality gate, or an error."""

    step: str
    status: Literal["ok", "failed", "skipped"]
    rows: Mapping[str, int] | None = None
    checks: Sequence[Row] | None = None
    error: str | None = None

    @property
    def failed_checks(self) -> list[Row]:
        """The failed checks in the quality gate's report."""
        return [check for check in self.checks or () if not check.passed]


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of every step, in order."""

    steps: Sequence[StepResult]

    def raise_on_failure(self) -> None:
        """Raise ``RefreshError`` with the step's name if any step failed."""
        for result in self.steps:
            if result.status == "failed":
                reason = (
                    result.error
                    or f"{len(result.failed_checks)} of {len(result.checks)} checks did not pass"
                )
                raise RefreshError(f"step {result.step} failed: {reason}")

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per step with its status and the number of rows written, checks run and checks failed."""
        rows = [
            (
                STEPS.index(result.step) + 1,
                result.step,
                result.status,
                None if result.rows is None else sum(result.rows.values()),
                None if result.checks is None else len(result.checks),
                None if result.checks is None else len(result.failed_checks),
            )
            for result in self.steps
        ]
        schema = "step_no int, step string, status string, rows_written bigint, check_cnt bigint, failed_cnt bigint"
        return create_small_df(spark, rows, schema)

    def tables(self, spark: SparkSession) -> DataFrame:
        """Return one row per table written, with its step and row count."""
        rows = [
            (result.step, *table)
            for result in self.steps
            for table in (result.rows or {}).items()
        ]
        return create_small_df(
            spark, rows, "step string, table_name string, row_cnt bigint"
        )


def refresh_warehouse(
    drop: SourceDrop,
    warehouse: Warehouse,
    dt: date,
    period: Period | None = None,
    expected_rows: Mapping[str, int] | None = None,
    baseline: MetricValues | None = None,
    steps: Sequence[str] = STEPS,
) -> RefreshResult:
    """Run ``steps`` in pipeline order, skipping the remaining steps after a failure.

    Each step reads the stored output of earlier steps and overwrites its own tables, so the refresh is
    idempotent, even after a killed run.

    Args:
        period: defaults to the date range of the purchases, so that none is excluded.
        expected_rows: the sender's row count for each of the nine tables, used by the landing gate.
        baseline: expected metric values for the downstream gates. By default they are recomputed from the
            landing layer, which reuses the build's code but none of its output.
    """
    unknown = set(steps) - set(STEPS)
    if unknown:
        raise ValueError(f"unknown steps: {', '.join(sorted(unknown))}")
    run = _RefreshRun(
        apply_defaults(drop.spark), drop, warehouse, dt, period, expected_rows, baseline
    )
    results: list[StepResult] = []
    for step in (step for step in STEPS if step in steps):
        upstream_failed = any(result.status == "failed" for result in results)
        results.append(
            StepResult(step, "skipped") if upstream_failed else _run_step(run, step)
        )
        log.info("%s: %s", step, results[-1].status)
    return RefreshResult(results)


def compute_source_baseline(spark: SparkSession, market: Marketplace) -> MetricValues:
    """Compute the expected metrics for the detail and rollup gates from the sources, without reading built tables."""
    baseline_market = Marketplace(market.sources, market.period)
    baseline_market.share_orders()
    return compute_baseline(
        spark,
        baseline_market.unkeyed,
        [*detail_checks(), *rollup_checks(baseline_market.period)],
    )


def _run_step(run: _RefreshRun, step: str) -> StepResult:
    try:
        output = getattr(run, step)()
        if not isinstance(output, DataFrame):
            return StepResult(step, "ok", rows=output)
        checks = output.collect()
    except Exception as error:
        log.exception("%s raised an error", step)
        return StepResult(step, "failed", error=summarize_error(error))
    for check in checks:
        log.log(
            logging.INFO if check.passed else logging.ERROR,
            "%s: %s",
            step,
            check.asDict(),
        )
    return StepResult(
        step, "ok" if all(check.passed for check in checks) else "failed", checks=checks
    )


@dataclass(frozen=True)
class _RefreshRun:
    """One refresh run, with a method per step. Build steps return row counts and quality gates return a report."""

    spark: SparkSession
    drop: SourceDrop
    warehouse: Warehouse
    dt: date
    period: Period | None
    expected_rows: Mapping[str, int] | None
    given_baseline: MetricValues | None

    @cached_property
    def landed(self) -> Marketplace:
        return layers.load_marketplace_from_landing(
            self.warehouse.landing, self.drop.seller_moves(), self.period
        )

    @cached_property
    def baseline(self) -> MetricValues:
        return (
            compute_source_baseline(self.spark, self.landed)
            if self.given_baseline is None
            else self.given_baseline
        )

    def land_sources(self) -> dict[str, int]:
        return layers.land_sources(self.drop, self.warehouse.landing, self.dt)

    def reconcile_landing(self) -> DataFrame:
        return reconcile_landing(
            self.drop, self.warehouse.landing.read, self.expected_rows
        )

    def build_detail_layer(self) -> dict[str, int]:
        row_counts = layers.build_detail_layer(
            self.landed, self.warehouse.detail, self.dt
        )
        if self.period and (
            out_of_range_count := self.period.purchases_outside(
                self.landed.placed_orders
            )
        ):
            log.warning(
                "%d purchases lie outside %s to %s",
                out_of_range_count,
                self.period.history_start,
                self.period.last_day,
            )
        return row_counts

    def reconcile_detail_layer(self) -> DataFrame:
        return run_checks(
            self.spark, self.warehouse.read, detail_checks(), self.baseline
        )

    def build_summary_layer(self) -> dict[str, int]:
        return layers.build_summary_layer(
            self.warehouse.detail, self.warehouse.summary, self.dt, self.period
        )

    def build_mart_layer(self) -> dict[str, int]:
        warehouse = self.warehouse
        return layers.build_mart_layer(
            warehouse.detail, warehouse.summary, warehouse.mart, self.dt, self.period
        )

    def reconcile_summaries_and_marts(self) -> DataFrame:
        checks = rollup_checks(self.period or layers.load_period(self.warehouse.detail))
        return run_checks(self.spark, self.warehouse.read, checks, self.baseline)
