"""Final quality gate: 27 checks that reconcile the facts, summaries and marts against the same baseline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, last_day, when

from orderlens.functions.dates import key_to_date
from orderlens.functions.money import amount, to_cents
from orderlens.operators import metrics
from orderlens.operators.marts import RETENTION_OFFSETS, RFM_SEGMENTS
from orderlens.operators.measures import Measure
from orderlens.period import Period
from orderlens.quality.checks import ONE_CENT, Check
from orderlens.quality.detail import row_count

_PRECISE_REPURCHASE_PCT = metrics.repurchase_pct(places=4).named(
    "precise_repurchase_pct"
)


def rollup_checks(period: Period) -> list[Check]:
    """Return all checks in the gate. Names start with A for facts, B for summaries and C for marts."""
    return [
        *check_detail_baseline(),
        *check_summary_totals(),
        *check_additive_identities(),
        *check_marts(period),
    ]


def check_detail_baseline() -> list[Check]:
    """Return checks that the facts still match the baseline, to rule them out as a cause of downstream mismatches."""
    measures = [
        metrics.GMV,
        metrics.DELIVERED_ORDERS,
        metrics.BUYERS,
        metrics.PAYMENT_FLOW,
        metrics.PLATFORM_INCOME,
    ]
    return [
        Check(measure.named(f"A{index}"), measure, ONE_CENT)
        for index, measure in enumerate(measures, start=1)
    ]


def check_summary_totals() -> list[Check]:
    """Return checks on GMV by day, buyer and product, on payment totals, and on order, buyer and product counts."""
    return [
        _money_check("B1", "trade_daily", ["gmv"], metrics.GMV),
        Check(
            Measure("B2", "trade_daily", "sum(delivered_order_cnt)"),
            metrics.DELIVERED_ITEM_ORDERS,
        ),
        _money_check("B4", "payment_daily", ["payment_flow"], metrics.PAYMENT_FLOW),
        _money_check(
            "B5", "payment_daily", ["platform_income"], metrics.PLATFORM_INCOME
        ),
        Check(Measure("B7", "user_summary", "count(*)"), metrics.BUYERS),
        _money_check("B8", "user_summary", ["monetary"], metrics.GMV),
        Check(
            Measure("B9", "user_summary", "sum(is_repurchase)"), metrics.REPEAT_BUYERS
        ),
        Check(Measure("B10", "product_summary", "count(*)"), row_count("dim_product")),
        _money_check("B11", "product_summary", ["product_gmv"], metrics.GMV),
    ]


def check_additive_identities() -> list[Check]:
    """Return checks that price plus freight equals GMV, and income plus invalid payments equals payment flow."""
    return [
        _money_check("B3", "trade_daily", ["item_amt", "freight_amt", "-gmv"], 0),
        _money_check(
            "B6",
            "payment_daily",
            ["payment_flow", "-platform_income", "-invalid_payment"],
            0,
        ),
    ]


def check_marts(period: Period) -> list[Check]:
    """Return checks that marts cover all days and buyers, match the headline ratios and exclude incomplete cohorts."""

    def sum_all_period(name: str, column: str) -> Measure:
        return Measure(
            name,
            "repurchase",
            f"sum({column}) FILTER (WHERE window_type = 'all_period')",
        )

    incomplete_cohorts_expr = (
        f"count_if(date_add(cohort_date, n) > DATE '{period.last_day}')"
    )
    return [
        Check(
            Measure("C1", "trade_trend", "count(*)"),
            row_count("trade_daily"),
            against_stored=True,
        ),
        Check(
            Measure("C2", "trade_trend", metrics.AOV_FROM_DAILY.value),
            metrics.AOV,
            ONE_CENT,
        ),
        Check(sum_all_period("C3", "user_cnt"), metrics.BUYERS),
        Check(sum_all_period("C4", "repurchase_user_cnt"), metrics.REPEAT_BUYERS),
        Check(sum_all_period("C5", "repurchase_pct"), _PRECISE_REPURCHASE_PCT, 0.001),
        Check(
            Measure("C6", "repurchase", "count_if(window_type != 'all_period')"),
            Measure(
                "snapshot_months", "fact_delivery", lambda: _snapshot_months(period)
            ),
        ),
        Check(Measure("C7", "rfm_segment", "count(*)"), metrics.BUYERS),
        _money_check("C8", "rfm_segment", ["monetary"], metrics.GMV),
        Check(
            Measure("C9", "rfm_segment", "count(DISTINCT rfm_segment)"),
            len(RFM_SEGMENTS),
        ),
        Check(
            Measure("C10", "retention_cohort", "count(DISTINCT n)"),
            len(RETENTION_OFFSETS),
        ),
        Check(Measure("C11", "retention_cohort", incomplete_cohorts_expr), 0),
    ]


def check_rollup_rows(period: Period) -> list[Check]:
    """Return checks that each summary and mart has exactly the row count expected from the baseline facts."""
    sales_days = Measure("sales_days", "fact_order_item", "count(*)", per=("date_key",))
    expected_counts = {
        "trade_daily": sales_days,
        "payment_daily": Measure(
            "approval_days", "fact_payment", "count(*)", per=("date_key",)
        ),
        "user_summary": metrics.BUYERS,
        "product_summary": row_count("dim_product"),
        "trade_trend": sales_days,
        "repurchase": Measure(
            "repurchase_windows", "fact_delivery", lambda: _snapshot_months(period) + 1
        ),
        "retention_cohort": row_count("retention_cohort"),
        "rfm_segment": metrics.BUYERS,
    }
    return [
        Check(row_count(table), expected) for table, expected in expected_counts.items()
    ]


def _snapshot_months(period: Period) -> Column:
    month_end = last_day(key_to_date("purchase_date_key"))
    return countDistinct(
        when(month_end.between(period.first_snapshot, period.last_day), month_end)
    )


def _money_check(
    name: str, table: str, terms: list[str], expected: float | Measure
) -> Check:
    return Check(
        Measure(name, table, lambda: amount(F.sum(to_cents(*terms)))),
        expected,
        ONE_CENT,
    )
