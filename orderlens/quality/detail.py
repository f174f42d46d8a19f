"""Quality gate for the detail layer: 44 checks of row counts, metrics, structure and flags."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from orderlens.operators import metrics
from orderlens.operators.measures import Measure
from orderlens.quality.checks import ONE_CENT, Check
from orderlens.sources.warehouse import DETAIL_SCHEMAS

REVIEW_SCORES = range(1, 6)

ITEM_KEY = ("order_id", "order_item_id")
ITEM_FOREIGN_KEYS = ("date_key", "customer_key", "seller_key")


def detail_checks() -> list[Check]:
    """Return all checks for the detail layer."""
    return [
        *check_row_counts(DETAIL_SCHEMAS),
        *check_metrics(),
        *structure_checks(),
        *check_flag_counts(),
    ]


def structure_checks() -> list[Check]:
    """Return checks for duplicate keys, null foreign keys, seller versions and date dimension bounds."""
    return [
        check_unique_key("item", "fact_order_item", ITEM_KEY),
        check_unique_key("payment", "fact_payment", ["order_id", "payment_sequential"]),
        check_unique_key("delivery", "fact_delivery", ["order_id"]),
        *check_not_null("item", "fact_order_item", ITEM_FOREIGN_KEYS),
        *check_not_null("review", "fact_review", ["date_key"]),
        *check_not_null("delivery", "fact_delivery", ["customer_key"]),
        *check_scd2("seller", "dim_seller", "seller_id"),
        *check_calendar_bounds(),
    ]


def row_count(table: str) -> Measure:
    """Return the row count measure for a table."""
    return Measure(f"rows_{table}", table, "count(*)")


def check_row_counts(tables: Iterable[str]) -> list[Check]:
    """Return checks that each table's row count matches the baseline."""
    return _build_baseline_checks(*map(row_count, tables))


def check_metrics() -> list[Check]:
    """Return checks that the KPIs (within one cent) and review counts per score match the baseline."""
    tolerance_checks = _build_baseline_checks(
        metrics.GMV,
        metrics.PAYMENT_FLOW,
        metrics.PLATFORM_INCOME,
        metrics.INVALID_PAYMENT,
        metrics.COMMENT_PCT,
        metrics.ON_TIME_PCT,
        metrics.AVG_DELIVERY_DAYS,
        metrics.REPURCHASE_PCT,
        allowed_gap=ONE_CENT,
    )
    score_counts = (
        Measure(f"score_{score}", "fact_review", f"count_if(review_score = {score})")
        for score in REVIEW_SCORES
    )
    return [
        *tolerance_checks,
        *_build_baseline_checks(metrics.DELIVERED_ORDERS, *score_counts),
    ]


def check_unique_key(label: str, table: str, key: Sequence[str]) -> Check:
    """Return a check that the key has no duplicates, treating nulls as equal."""
    return Check(
        Measure(
            f"dup_{label}_keys",
            table,
            "count_if(row_cnt > 1)",
            per=tuple(key),
            of_repeats=True,
        ),
        0,
    )


def check_not_null(label: str, table: str, columns: Sequence[str]) -> list[Check]:
    """Return a not-null check for each column."""
    return [
        Check(
            Measure(f"null_{label}_{column}", table, f"count_if({column} IS NULL)"), 0
        )
        for column in columns
    ]


def check_scd2(label: str, table: str, natural_key: str) -> list[Check]:
    """Return checks that an SCD2 dimension's version, current version and natural key counts match the baseline."""
    return _build_baseline_checks(
        Measure(f"{label}_versions", table, "count(*)"),
        Measure(f"{label}_current", table, "count_if(is_current)"),
        Measure(f"{label}_ids", table, f"count(DISTINCT {natural_key})"),
    )


def check_calendar_bounds() -> list[Check]:
    """Return checks that the date dimension's first and last dates match the baseline."""
    return _build_baseline_checks(
        Measure("calendar_first", "dim_date", "min(date_key)"),
        Measure("calendar_last", "dim_date", "max(date_key)"),
    )


def check_flag_counts() -> list[Check]:
    """Return checks that anomaly flag counts match the baseline."""
    return _build_baseline_checks(
        Measure("late_orders", "fact_delivery", "count_if(is_on_time = 0)"),
        Measure("on_time_orders", "fact_delivery", "count_if(is_on_time = 1)"),
        Measure("on_time_unknown", "fact_delivery", "count_if(is_on_time IS NULL)"),
        Measure(
            "delivered_unknown",
            "fact_delivery",
            "count_if(is_on_time IS NULL AND order_status = 'delivered')",
        ),
        Measure("payment_missing", "fact_delivery", "count_if(is_payment_missing = 1)"),
        Measure(
            "undefined_payments", "fact_payment", "count_if(is_not_defined_payment = 1)"
        ),
        Measure(
            "reused_review_rows", "fact_review", "count_if(is_review_id_reused = 1)"
        ),
        Measure(
            "surplus_review_rows",
            "fact_review",
            "coalesce(sum(row_cnt - 1), 0)",
            per=("review_id",),
        ),
    )


def _build_baseline_checks(*measures: Measure, allowed_gap: float = 0.0) -> list[Check]:
    return [Check(measure, measure, allowed_gap) for measure in measures]
