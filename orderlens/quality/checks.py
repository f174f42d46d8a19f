"""Data quality checks that compare a metric on stored tables with a constant or a baseline.

A quality gate is a list of checks. All checks are always evaluated, and the gate fails if any check fails.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from orderlens.frames import create_small_df
from orderlens.operators.measures import Measure, aggregate, group_measures_by_scan
from orderlens.session import map_concurrently

log = logging.getLogger(__name__)

ONE_CENT = 0.01

# Exceptions raised when reading a missing, corrupt or malformed table.
READ_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)

MetricValues = Mapping[str, float | None]
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A measure and its expected value, either a constant or a baseline metric. The check takes the measure's name.

    If ``against_stored`` is set, the expected metric is also computed from the stored tables.
    """

    actual: Measure
    expected: float | Measure
    allowed_gap: float = 0.0
    against_stored: bool = False

    def expected_value(
        self, baseline: MetricValues, stored_metrics: MetricValues
    ) -> float | None:
        """Return the expected value, or None if it is unavailable."""
        if not isinstance(self.expected, Measure):
            return self.expected
        return (stored_metrics if self.against_stored else baseline).get(
            self.expected.name
        )


def run_checks(
    spark: SparkSession,
    read_table: TableReader,
    checks: Sequence[Check],
    baseline: MetricValues,
) -> DataFrame:
    """Run the checks and report ``check_name``, ``actual``, ``expected``, ``allowed_gap`` and ``passed``."""
    reference_measures = [check.expected for check in checks if check.against_stored]
    actuals = compute_metric_values(
        spark,
        read_table,
        dict.fromkeys([*(check.actual for check in checks), *reference_measures]),
    )
    expectations = [
        (check.actual.name, check.expected_value(baseline, actuals), check.allowed_gap)
        for check in checks
    ]
    return evaluate_checks(
        create_small_df(spark, actuals.items(), "check_name string, actual double"),
        create_small_df(
            spark,
            expectations,
            "check_name string, expected double, allowed_gap double",
        ),
    )


def compute_baseline(
    spark: SparkSession, read_table: TableReader, checks: Iterable[Check]
) -> MetricValues:
    """Compute the baseline metrics required by the checks from trusted tables."""
    expected = (check.expected for check in checks if not check.against_stored)
    required_measures = {
        measure.name: measure for measure in expected if isinstance(measure, Measure)
    }
    return compute_metric_values(spark, read_table, required_measures.values())


def evaluate_checks(actuals: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare expected and actual values, joined on ``check_name``. A missing or null value fails the check."""
    passed = is_within_tolerance("actual", "expected", "allowed_gap")
    return expected.join(actuals, "check_name", "left").select(
        "check_name", "actual", "expected", "allowed_gap", passed.alias("passed")
    )


def is_within_tolerance(left: str, right: str, tolerance: str | float) -> Column:
    """Return whether two numbers differ by at most ``tolerance``; false if either is null.

    Values are compared as decimals so that floating-point error cannot push a one-cent difference over one cent.
    """
    left_value, right_value, max_diff = (
        f"try_cast({value} AS decimal(38, 12))" for value in (left, right, tolerance)
    )
    return expr(
        f"coalesce({left} = {right} OR abs({left_value} - {right_value}) <= {max_diff}, false)"
    )


def compute_metric_values(
    spark: SparkSession, read_table: TableReader, measures: Iterable[Measure]
) -> MetricValues:
    """Compute measures in as few table scans as possible, omitting those whose table is unreadable."""

    def compute_group(group: tuple[Measure, ...]) -> MetricValues:
        return try_collect_metric_values(
            group[0].table,
            lambda: aggregate(read_table(group[0].table), group).collect()[0],
        )

    scan_results = map_concurrently(
        spark, compute_group, group_measures_by_scan(measures)
    )
    return {
        name: value
        for metrics in scan_results.values()
        for name, value in metrics.items()
    }


def try_collect_metric_values(
    table: str, collect_row: Callable[[], Row]
) -> MetricValues:
    """Return metric values by column name. If the table is unreadable, log a warning and return an empty dict."""
    try:
        row = collect_row()
    except READ_ERRORS as error:
        log.warning("cannot read %s: %s", table, summarize_error(error))
        return {}
    return {
        name: None if value is None else float(value)
        for name, value in row.asDict().items()
    }


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace that Spark includes."""
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
