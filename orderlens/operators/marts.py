"""Reporting marts: sales trend, repurchase, retention and RFM segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    desc_nulls_last,
    explode,
    expr,
    lit,
    unix_date,
    when,
    year,
)

from orderlens.frames import count_by_key
from orderlens.functions.money import amount, average_amount, to_cents, percent, ratio
from orderlens.functions.rules import is_repeat_buyer
from orderlens.operators.facts import PURCHASED
from orderlens.operators.ranking import with_ntile
from orderlens.period import ROLLING_WINDOW_DAYS, Period
from orderlens.session import materialize

RETENTION_OFFSETS = (7, 30, 90)
SHORTEST_MONTH = 28

# RFM scores range from 1 to 5; scores at or above this threshold count as high.
HIGH_SCORE = 4

# Maps (recency, frequency, monetary) high-score flags to a segment label.
RFM_SEGMENTS = {
    (True, True, True): "key_value",
    (True, True, False): "general_value",
    (True, False, True): "key_develop",
    (True, False, False): "general_develop",
    (False, True, True): "key_keep",
    (False, True, False): "general_keep",
    (False, False, True): "key_win_back",
    (False, False, False): "general_win_back",
}


def trade_trend(trade_daily: DataFrame, window_size: int = 7) -> DataFrame:
    """Return daily sales with average order value and moving averages over the last ``window_size`` days with orders.

    The unpartitioned window is safe because the input has only one row per day.
    """
    window = Window.orderBy("date_key").rowsBetween(1 - window_size, 0)
    day_count = count("*").over(window)
    return trade_daily.select(
        "date_key",
        "full_date",
        "order_cnt",
        "delivered_order_cnt",
        "gmv",
        average_amount(to_cents("gmv"), "delivered_order_cnt").alias("aov"),
        average_amount(F.sum(to_cents("gmv")).over(window), day_count).alias(
            f"gmv_ma{window_size}"
        ),
        ratio(F.sum("order_cnt").over(window), day_count).alias(
            f"order_cnt_ma{window_size}"
        ),
    )


def calendar_moving_average(trade_daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Average daily GMV over the last ``window_days`` calendar days. Days without orders are skipped, not zero-filled."""
    window = Window.orderBy(unix_date("full_date")).rangeBetween(1 - window_days, 0)
    moving_avg = amount(F.sum(to_cents("gmv")).over(window)) / count("*").over(window)
    return trade_daily.select(
        "full_date", "gmv", moving_avg.alias(f"gmv_ma{window_days}")
    )


def repurchase(
    fact_delivery: DataFrame, period: Period, window_days: int = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Compute the repurchase rate for the whole period and for a rolling window at each month end."""
    return repurchase_all_period(fact_delivery, period).unionByName(
        repurchase_rolling(fact_delivery, period, window_days)
    )


def repurchase_all_period(fact_delivery: DataFrame, period: Period) -> DataFrame:
    """Compute the percentage of all buyers with multiple orders, using the period's last day as the snapshot date."""
    metrics = count_by_key(fact_delivery, "customer_key", name="order_cnt").agg(
        *_repurchase_metrics()
    )
    return metrics.select(
        lit("all_period").alias("window_type"),
        lit(period.last_day).alias("snapshot_date"),
        "*",
    )


def repurchase_rolling(
    fact_delivery: DataFrame, period: Period, window_days: int = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Compute the repurchase rate over the trailing ``window_days`` at the end of each complete month with orders.

    Each order is exploded into the few month ends whose window contains it, avoiding a range join to the calendar.
    Monthly counts are packed into one row per buyer and year, so the buyer ID is not shuffled once per window.
    """
    month_ends = [
        f"last_day(add_months(day, {offset}))"
        for offset in range(window_days // SHORTEST_MONTH + 1)
    ]
    snapshot_dates_sql = ", ".join(
        f"if(datediff({end}, day) < {window_days}, {end}, NULL)" for end in month_ends
    )
    order_snapshots = (
        _order_days(fact_delivery)
        .selectExpr("*", f"explode(array({snapshot_dates_sql})) AS snapshot_date")
        .filter(col("snapshot_date").between(period.first_snapshot, period.last_day))
    )
    buyer_years = order_snapshots.groupBy(
        "customer_key", year("snapshot_date").alias("year")
    ).agg(
        array(
            *(count_if(F.month("snapshot_date") == month) for month in range(1, 13))
        ).alias("order_cnts"),
        expr(
            "bit_or(shiftleft(int(last_day(day) = snapshot_date), month(snapshot_date) - 1)) AS order_months"
        ),
    )
    buyer_months = buyer_years.selectExpr(
        "*", "posexplode(order_cnts) AS (month, order_cnt)"
    ).filter("order_cnt > 0")
    snapshot_metrics = buyer_months.groupBy(
        expr("last_day(make_date(year, month + 1, 1)) AS snapshot_date")
    ).agg(
        *_repurchase_metrics(),
        expr("any(bit_get(order_months, month) = 1) AS has_order"),
    )
    active_months = snapshot_metrics.filter("has_order").drop("has_order")
    return active_months.select(
        lit(f"rolling_{window_days}d").alias("window_type"), "*"
    )


def retention_cohort(
    fact_delivery: DataFrame, period: Period, offsets: Sequence[int] = RETENTION_OFFSETS
) -> DataFrame:
    """Compute day-N retention by first-order date, counting buyers who order again exactly ``n`` days later.

    Cohort/offset pairs whose day ``n`` falls after the period are excluded, as they would falsely report zero retention.
    """
    # collect_set is bounded by the number of calendar days, regardless of a buyer's order count.
    buyers = (
        _order_days(fact_delivery)
        .groupBy("customer_key")
        .agg(collect_set("day").alias("days"))
        .select(
            "days",
            array_min("days").alias("cohort_date"),
            explode(lit(list(offsets))).alias("n"),
        )
    )
    day_n = date_add("cohort_date", "n")
    cohorts = buyers.groupBy("cohort_date", "n").agg(
        count("*").alias("cohort_size"),
        count_if(array_contains("days", day_n)).alias("retained_cnt"),
    )
    return cohorts.filter(day_n <= period.last_day).withColumn(
        "retention_pct", percent("retained_cnt", "cohort_size", 4)
    )


def rfm_segment(
    user_summary: DataFrame,
    labels: Mapping[tuple[bool, bool, bool], str] = RFM_SEGMENTS,
) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value, and assign the matching RFM segment.

    Recency and monetary scores are exact quintiles, with ties broken by buyer ID for deterministic results.
    Frequency uses fixed thresholds because most buyers order only once, making quintiles uninformative.
    """
    frequency_score = expr(
        "CASE WHEN order_cnt >= 3 THEN 5 WHEN order_cnt = 2 THEN 4 ELSE 2 END"
    )
    # Ranking samples its input before the full scan, so materialize the summary to avoid computing it twice.
    buyers = materialize(
        user_summary.select(
            "customer_unique_id", "recency_days", "order_cnt", "monetary"
        )
    )
    buyers = with_ntile(
        buyers, [desc_nulls_last("recency_days"), "customer_unique_id"], 5, "r_score"
    )
    buyers = with_ntile(
        buyers.withColumn("f_score", frequency_score),
        ["monetary", "customer_unique_id"],
        5,
        "m_score",
    )

    segment = lit(None)
    for flags, label in labels.items():
        conditions = (
            f"({prefix}_score >= {HIGH_SCORE}) = {is_high}"
            for prefix, is_high in zip("rfm", flags, strict=True)
        )
        segment = when(expr(" AND ".join(conditions)), label).otherwise(segment)
    return buyers.withColumn("rfm_segment", segment)


def _order_days(fact_delivery: DataFrame) -> DataFrame:
    return fact_delivery.selectExpr("customer_key", f"date({PURCHASED}) AS day")


def _repurchase_metrics() -> list[Column]:
    buyer_count = count("*")
    repeat_buyer_count = count_if(is_repeat_buyer("order_cnt"))
    return [
        buyer_count.alias("user_cnt"),
        repeat_buyer_count.alias("repurchase_user_cnt"),
        percent(repeat_buyer_count, buyer_count, 4).alias("repurchase_pct"),
    ]
