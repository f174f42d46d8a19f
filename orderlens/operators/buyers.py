"""Buyer reports: RFM segments, segment migration and linked accounts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from orderlens.frames import skew_safe_join, count_by_key, percent_of_total
from orderlens.functions.money import to_cents, zero_if_null, total
from orderlens.operators.components import connected_members
from orderlens.operators.marts import rfm_segment
from orderlens.operators.summaries import user_summary
from orderlens.session import map_concurrently


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Return the buyer count, percentage of buyers and GMV for each RFM segment."""
    segments = rfm.groupBy("rfm_segment").agg(
        count("*").alias("user_cnt"), total(to_cents("monetary")).alias("gmv")
    )
    return segments.select(
        "rfm_segment", "user_cnt", percent_of_total("user_cnt").alias("user_pct"), "gmv"
    )


def rfm_migration(
    fact_delivery: DataFrame, fact_item: DataFrame, as_of_date: date, days: int = 90
) -> DataFrame:
    """Report buyers' RFM segment transitions and spend over the ``days`` before ``as_of_date``.

    Starting segments are scored only among the buyers who existed at that time; all others start as ``new``.
    """
    start_date = as_of_date - timedelta(days=days)
    summaries = {
        "to": user_summary(fact_delivery, fact_item, as_of_date),
        "from": user_summary(
            fact_delivery.filter(f"purchase_date_key < {start_date:%Y%m%d}"),
            fact_item.filter(f"date_key < {start_date:%Y%m%d}"),
            start_date,
        ),
    }

    def score_segments(snapshot: str) -> DataFrame:
        return rfm_segment(summaries[snapshot]).select(
            "customer_unique_id",
            expr(f"rfm_segment AS {snapshot}_segment"),
            to_cents("monetary").alias(f"{snapshot}_cents"),
        )

    scored = map_concurrently(fact_delivery.sparkSession, score_segments, summaries)
    transitions = (
        scored["to"]
        .join(scored["from"], "customer_unique_id", "left")
        .groupBy(expr("coalesce(from_segment, 'new') AS from_segment"), "to_segment")
        .agg(
            count("*").alias("user_cnt"),
            total(col("to_cents") - zero_if_null("from_cents")).alias("added_gmv"),
        )
    )
    return transitions.select(
        "from_segment",
        "to_segment",
        "user_cnt",
        percent_of_total("user_cnt", "from_segment").alias("pct"),
        "added_gmv",
    )


def linked_buyer_groups(fact_review: DataFrame) -> DataFrame:
    """Find groups of buyers linked by shared review ids, which suggest duplicate accounts or review rings."""
    linked = connected_members(fact_review, group="review_id", member="customer_key")
    sizes = count_by_key(linked, "root", name="group_size")
    return skew_safe_join(linked, sizes, "root").selectExpr(
        "node AS customer_unique_id", "root AS group_id", "group_size"
    )
