"""Tests for summaries, marts and reports against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from orderlens.frames import create_small_df
from orderlens.operators import (
    fulfilment,
    marts,
    metrics,
    payments,
    profiling,
    summaries,
)
from orderlens.operators.profiling import Relation
from orderlens.queries.inputs import PUBLISHED_PERIOD
from tests.comparing import rows


def test_aov_is_null_for_day_with_only_canceled_orders(spark, shop):
    shop.order("o1", status="canceled").item("o1").item("o1").order("no_items")
    daily_df = shop.market(spark).trade_daily
    assert rows(daily_df) == [(20180101, date(2018, 1, 1), 1, 0, 2, 0.0, 0.0, 0.0)]
    assert rows(marts.trade_trend(daily_df), "aov") == [(None,)]


def test_gmv_excludes_items_with_null_price_or_freight(spark, shop):
    shop.order("o1").item("o1", "10.10", "1.01").item("o1", "5.00", None).item(
        "o1", "-0.10", "0"
    )
    assert rows(shop.market(spark).trade_daily, "gmv", "item_amt", "freight_amt") == [
        (11.01, 15.0, 1.01)
    ]


def test_payment_flow_includes_unapproved_and_null_status_orders(spark, shop):
    shop.order("o1", status=None).payment("o1", "10").order(
        "o2", status="unavailable"
    ).payment("o2", "3")
    assert rows(summaries.payment_daily(shop.market(spark).fact_payment)) == [
        (None, None, 2, 2, 13.0, 0.0, 3.0)
    ]


def test_product_summary_counts_review_once_per_order_item(spark, shop):
    shop.product("unsold").order("o1").item("o1").item("o1").review("r1", "o1", "5")
    shop.order("o2", status="shipped").item("o2").review("r2", "o2", "2")
    columns = [
        "product_id",
        "sold_item_cnt",
        "sold_order_cnt",
        "review_cnt",
        "avg_score",
    ]
    assert rows(shop.market(spark).product_summary, *columns) == [
        ("p1", 2, 1, 3, 4.0),
        ("unsold", 0, 0, 0, None),
    ]


def test_row_and_calendar_moving_averages_differ_across_date_gaps(spark, shop):
    for day, price in {1: "1", 7: "3", 8: "5"}.items():
        shop.order(f"o{day}", purchased=f"2018-01-0{day}").item(f"o{day}", price)
    daily_df = shop.market(spark).trade_daily
    assert rows(marts.trade_trend(daily_df), "gmv_ma7") == [(1.0,), (2.0,), (3.0,)]
    assert rows(marts.calendar_moving_average(daily_df), "gmv_ma7") == [
        (1.0,),
        (2.0,),
        (4.0,),
    ]


@pytest.mark.parametrize("days", [30, 90, 365])
def test_rolling_window_covers_n_days_including_snapshot_date(spark, shop, days):
    month_end = date(2018, 3, 31)
    for buyer, days_before in {"inside": days - 1, "outside": days}.items():
        shop.order(f"{buyer}1", buyer, str(month_end - timedelta(days=days_before)))
        shop.order(f"{buyer}2", buyer, str(month_end))
    repurchase_df = marts.repurchase_rolling(
        shop.market(spark).order_milestones, PUBLISHED_PERIOD, days
    )
    assert rows(repurchase_df)[-1] == (f"rolling_{days}d", month_end, 2, 1, 50.0)


def test_snapshots_cover_only_complete_months_with_orders(spark, shop):
    for day in ["2016-11-30", "2018-01-15", "2018-03-15", "2018-10-01"]:
        shop.order(day, purchased=day)
    repurchase_df = marts.repurchase_rolling(
        shop.market(spark).order_milestones, PUBLISHED_PERIOD
    )
    assert rows(repurchase_df, "snapshot_date") == [
        (date(2018, 1, 31),),
        (date(2018, 3, 31),),
    ]


def test_retention_counts_exact_day_n_for_mature_cohorts_only(spark, shop):
    for buyer, return_day in {"early": 16, "exact": 17, "late": 18}.items():
        shop.order(f"{buyer}1", buyer, "2018-10-10").order(
            f"{buyer}2", buyer, f"2018-10-{return_day}"
        )
    shop.order("unfinished", "newcomer", "2018-10-11")
    cohorts_df = marts.retention_cohort(
        shop.market(spark).order_milestones, PUBLISHED_PERIOD
    )
    assert rows(cohorts_df) == [(date(2018, 10, 10), 7, 3, 1, 33.3333)]


def test_rfm_breaks_ties_by_buyer_id_and_accepts_custom_labels(spark, shop):
    for buyer in "abcdefg":
        shop.order(buyer, buyer)
    shop.order("again", "g")
    labels = {
        flags: "".join("+" if is_high else "-" for is_high in flags)
        for flags in marts.RFM_SEGMENTS
    }
    rfm_rows = rows(
        marts.rfm_segment(shop.market(spark).user_summary, labels),
        "customer_unique_id",
        "m_score",
        "rfm_segment",
    )
    assert [score for _, score, _ in rfm_rows] == [1, 1, 2, 2, 3, 4, 5]
    assert [label for *_, label in rfm_rows[-3:]] == ["---", "+-+", "+++"]


def test_on_time_pct_with_and_without_undelivered_orders(spark, shop):
    shop.order("o1", promised="2018-01-10", delivered="2018-01-09").order("untimed")
    shop.order("o2", promised="2018-01-10", delivered="2018-01-11", status="canceled")
    orders_df = shop.market(spark).order_milestones
    assert rows(metrics.on_time_pct(orders_df)) == [(50.0,)]
    assert rows(metrics.on_time_pct(orders_df, delivered_only=True)) == [(100.0,)]


def test_headline_metrics_can_be_grouped_by_shared_column(spark, shop):
    shop.order("o1", "a").item("o1", "10").payment("o1", "11").order("o2", "a").order(
        "o3", "b"
    )
    shop.review("r", "o3", comment="hi")
    market = shop.market(spark)
    facts = (
        market.sales_items,
        market.fact_payment,
        market.fact_delivery,
        market.fact_review,
    )
    metrics_df = metrics.headline_metrics(*facts, by=["customer_key"])
    assert rows(
        metrics_df,
        "customer_key",
        "gmv",
        "payment_flow",
        "repeat_buyers",
        "comment_pct",
    ) == [
        ("a", 10.0, 11.0, 1, None),
        ("b", None, None, 0, 100.0),
    ]


def test_median_is_interpolated_for_even_row_count(spark, shop):
    for days in (1, 2, 5, 20):
        shop.order(f"o{days}", delivered=f"2018-01-{1 + days:02}")
    shop.order("untimed", purchased=None)
    stats_df = fulfilment.delivery_time_stats(shop.market(spark).order_milestones)
    assert rows(stats_df, "period", "order_cnt", "avg_days", "median_days") == [
        ("2018-01", 4, 7.0, 3.5),
        ("all", 5, 7.0, 3.5),
        ("unknown", 1, None, None),
    ]


def test_reconciliation_tolerates_split_payments_and_one_cent_difference(spark, shop):
    shop.item("split").item("split").payment("split", "5").payment("split", "15")
    shop.item("cent", "100.00").payment("cent", "100.01").item(
        "two_cents", "100.00"
    ).payment("two_cents", "99.98")
    market = shop.market(spark)
    assert rows(payments.amount_reconciliation(market.order_balances)) == [
        (3, 1, 33.33, 0.01)
    ]


@pytest.mark.parametrize(
    ("ordered", "paid", "bucket"),
    [
        ("100", "104.99", "1_under_5pct"),
        ("100", "105", "2_under_20pct"),
        ("100", "80", "3_larger"),
        ("0", "0.01", "0_equal"),
        ("0", "1", "3_larger"),
        ("-10", "50", "1_under_5pct"),
        ("100", None, "3_larger"),
    ],
)
def test_amount_gap_bucket_boundaries(spark, shop, ordered, paid, bucket):
    market = shop.item("o1", ordered).payment("o1", paid).market(spark)
    assert rows(payments.amount_gap_buckets(market.order_balances), "diff_bucket") == [
        (bucket,)
    ]


def test_join_loss_distinguishes_unmatched_rows_from_fan_out(spark):
    left_df = create_small_df(spark, [(1,), (2,), (None,)], "id int")
    right_df = create_small_df(spark, [(1,), (1,), (1,), (3,), (None,)], "id int")
    assert rows(profiling.join_loss({"it's": Relation(left_df, right_df, "id")})) == [
        ("it's", 3, 3, 2, 2, 3)
    ]


def test_null_counts_for_selected_columns(spark):
    df = create_small_df(spark, [(None, 1), (None, None)], "`a {b}'s` int, c int")
    assert rows(profiling.null_counts({"t": df}, {"t": ["a {b}'s"]})) == [
        ("t", "a {b}'s", 2, 2)
    ]
