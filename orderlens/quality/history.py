"""Detect SCD2 integrity issues that row counts cannot reveal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lag, lead, least, lit

from orderlens.frames import union_all

_HAS_INVALID_DATE_RANGE = "effective_start_date IS NULL OR coalesce(effective_end_date <= effective_start_date, false)"


def seller_history_checks(versions: DataFrame) -> DataFrame:
    """Return one row per seller dimension issue: ``seller_id``, ``issue``, ``from_date``, ``to_date``, ``version_cnt``.

    - ``overlap`` and ``gap``: a maximal date range covered by multiple versions, or left uncovered between versions.
      ``to_date`` is exclusive, and null if the range is open-ended.
    - ``current_count``: the seller doesn't have exactly one current version.
    - ``bad_range``: the seller has versions with a null start date or an end date on or before the start.
      These are excluded from gap and overlap detection.
    """
    counts = versions.groupBy("seller_id").agg(
        count_if("is_current").alias("current"),
        expr(f"count_if({_HAS_INVALID_DATE_RANGE}) AS bad"),
    )
    issues_expr = "stack(2, 'current_count', nullif(current, 1), 'bad_range', nullif(bad, 0)) AS (issue, version_cnt)"
    count_issues = counts.selectExpr("seller_id", issues_expr).filter(
        "version_cnt IS NOT NULL"
    )
    return union_all(
        [
            _find_gaps_and_overlaps(
                versions.filter(f"NOT ({_HAS_INVALID_DATE_RANGE})")
            ),
            count_issues,
        ]
    )


def _find_gaps_and_overlaps(versions: DataFrame) -> DataFrame:
    """Run a sweep line over version start and end dates, pre-aggregated so each window has one row per date."""
    deltas_expr = (
        "stack(2, effective_start_date, 1, effective_end_date, -1) AS (day, step)"
    )
    boundaries = versions.selectExpr("seller_id", deltas_expr)
    daily_deltas = (
        boundaries.filter("day IS NOT NULL")
        .groupBy("seller_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day")
    intervals = (
        daily_deltas.withColumn(
            "cover", least(F.sum("step").over(seller_window), lit(2))
        )
        .withColumn("before", lag("cover", default=0).over(seller_window))
        .filter("cover != before")
        .withColumn("to_date", lead("day").over(seller_window))
    )
    gaps_and_overlaps = intervals.filter(
        "cover = 2 OR cover = 0 AND to_date IS NOT NULL"
    )
    return gaps_and_overlaps.selectExpr(
        "seller_id",
        "if(cover = 0, 'gap', 'overlap') AS issue",
        "day AS from_date",
        "to_date",
    )
