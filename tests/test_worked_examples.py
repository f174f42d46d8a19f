"""Tests for named queries against hand-calculated results, covering nulls, ties and boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from orderlens.operators import metrics
from orderlens.queries import named_queries
from orderlens.queries.inputs import load_marketplace
from tests.comparing import rows


@pytest.fixture
def answer(spark, shop, tmp_path):
    return lambda query_name: rows(
        named_queries()[query_name](spark, shop.write_parquet(tmp_path))
    )


def test_gmv_to_payment_bridge(shop, answer):
    shop.order("over").item("over", "10", "2").payment("over", "12.01").order(
        "even"
    ).item("even").payment("even")
    shop.order("under", purchased="2018-01-31 23:59:59").item("under", "20").item(
        "under", "99", None
    )
    shop.payment("under", "15")
    shop.order("open", status="shipped").item("open").payment("open", "7")
    shop.order("off", status="canceled").payment("off", "3")
    shop.order("blank", status=None).payment("blank", "1").payment("blank", None)
    shop.order("undated", purchased=None).item("undated").payment("undated", "4")
    assert answer("gmv_to_payment_bridge") == [
        ("2018-01", 42.0, 0.01, 5.0, 7.0, 44.01, 3.0, 1.0, 48.01),
        ("unknown", 0.0, 4.0, 0.0, 0.0, 4.0, 0.0, 0.0, 4.0),
    ]


def test_rfm_migration(shop, answer):
    # Five buyers tie on all RFM metrics, so they rank by ID. Buyer "a" orders again exactly on the earlier anchor date.
    for buyer in "abcde":
        shop.order(buyer, buyer, "2018-07-19 23:59:59").item(buyer)
    shop.order("again", "a", "2018-07-20").item("again", "5").order(
        "undated", "f", None
    ).item("undated")
    assert answer("rfm_migration") == [
        ("general_win_back", "general_win_back", 2, 66.67, 0.0),
        ("general_win_back", "key_value", 1, 33.33, 5.0),
        ("key_develop", "general_win_back", 1, 50.0, 0.0),
        ("key_develop", "key_win_back", 1, 50.0, 0.0),
        ("new", "general_develop", 1, 100.0, 0.0),
    ]


def test_sales_calendar_rollup(shop, answer):
    shop.order("o1", "b1", "2017-03-31 23:59:59").item("o1", "0.01").order(
        "o2", "b2", "2017-03-01"
    ).item("o2", None)
    shop.order("o3", "b1", "2017-04-01").item("o3", "1").item("o3", "1").order(
        "o4", status="canceled"
    ).item("o4")
    assert answer("sales_calendar_rollup") == [
        ("all", "all", 3, 2, 4, 2.01, 0.67, 1.01),
        ("month", "2017-03", 2, 2, 2, 0.01, 0.01, 0.01),
        ("month", "2017-04", 1, 1, 2, 2.0, 2.0, 2.0),
        ("quarter", "2017-Q1", 2, 2, 2, 0.01, 0.01, 0.01),
        ("quarter", "2017-Q2", 1, 1, 2, 2.0, 2.0, 2.0),
        ("year", "2017", 3, 2, 4, 2.01, 0.67, 1.01),
    ]


def test_sales_by_seller_state(shop, answer):
    shop.seller("s2", state=None).move(2, "s1", "2018-01-02", state="BB").move(
        1, "s1", "2018-01-02", state="XX"
    )
    shop.order("eve", purchased="2018-01-01 23:59:59").item("eve", "1").item(
        "eve", None, seller="s2"
    )
    shop.order("day", purchased="2018-01-02").item("day", "2").item("day", "2")
    assert answer("sales_by_seller_state") == [
        ("AA", "BB", 1, 1, 1.0),
        ("BB", "BB", 1, 2, 4.0),
        ("unknown", "unknown", 1, 1, 0.0),
    ]


def test_cancellation_stages(shop, answer):
    shop.order("o1", status="canceled", delivered="2018-01-09").item(
        "o1", seller="gone"
    ).payment("o1").payment("o1")
    shop.order(
        "o2", status="canceled", approved="2018-01-02", shipped="2018-01-02"
    ).payment("o2", None)
    shop.order("o3", status="unavailable").order(
        "o4", status="unavailable", approved="soon"
    ).payment("o4", "0.01")
    shop.order("o5", status=None).order("o6", None, status="canceled")
    assert answer("cancellation_stages") == [
        ("canceled", "delivered", 1, 0, 20.0),
        ("canceled", "shipped", 1, 1, 0.0),
        ("unavailable", "placed", 2, 2, 0.01),
    ]


def test_daily_quality_monitor(shop, answer):
    shop.order("o1").order("o2", delivered="2018-01-05").item("o2").payment(
        "o2", None
    ).order("o3", status=None)
    shop.order("o4", purchased="2018-01-08", status="shipped").payment("o4").payment(
        "o4"
    )
    shop.order("o5", purchased="2018-01-09").item("o5").order("o6", purchased=None)
    assert answer("daily_quality_monitor") == [
        (date(2018, 1, 1), 3, 2, 1, 1, 66.67, None),
        (date(2018, 1, 8), 1, 0, 0, 0, 0.0, 66.67),
        (date(2018, 1, 9), 1, 1, 0, 1, 100.0, 0.0),
    ]


def test_fulfilment_funnel(shop, answer):
    shop.order("o1", status="canceled", delivered="2018-01-01").order(
        "o3", purchased=None, approved="2018-01-01"
    )
    shop.order(
        "o2",
        purchased="2018-01-31 23:59:59",
        shipped="2018-02-02",
        delivered="2018-02-02",
    )
    expected = {
        "2018-01": [(2, 100.0), (0, 0.0), (1, 50.0), (2, 100.0)],
        "all": [(3, 100.0), (1, 33.33), (1, 33.33), (2, 66.67)],
        "unknown": [(1, 100.0), (1, 100.0), (0, 0.0), (0, 0.0)],
    }
    stages = list(enumerate(["placed", "approved", "shipped", "delivered"], start=1))
    assert answer("fulfilment_funnel") == [
        (period, *stage, *stats)
        for period in expected
        for stage, stats in zip(stages, expected[period])
    ]


def test_score_distribution(shop, answer):
    shop.order("o1").review("r1", "o1", "5", "\t").review("r1", "o1", "5", "  ")
    shop.review("r2", "o1", None, "", "2018-02-28")
    shop.review("r3", "o1", "5", "ok", None).review("r4", "gone", "1")
    assert answer("score_distribution") == [
        ("2018-02", None, 1, 33.33, 0, 0.0),
        ("2018-02", 5, 2, 66.67, 1, 50.0),
        ("all", None, 1, 25.0, 0, 0.0),
        ("all", 5, 3, 75.0, 2, 66.67),
        ("unknown", 5, 1, 100.0, 1, 100.0),
    ]


def test_review_score_by_delay(shop, answer):
    deliveries = {
        "exact": "2018-01-10",
        "early": "2018-01-09 00:00:01",
        "late": "2018-01-10 00:00:01",
        "lost": None,
    }
    for order_id, delivered in deliveries.items():
        shop.order(order_id, delivered=delivered, promised="2018-01-10")
    shop.review("r1", "exact", "2").review("r2", "early", "3").review(
        "r2", "early", "3"
    )
    shop.review("r3", "late", "1").review("r4", "late", None).review("r5", "lost", "4")
    assert answer("review_score_by_delay") == [
        (None, 1, 0, 0.0, 4.0),
        (0, 3, 1, 33.33, 2.6667),
        (1, 1, 1, 100.0, 1.0),
    ]


def test_top_categories(shop, answer):
    for name in "abcdefghijZ":
        shop.translation(f"local {name}", name).product(name, f"local {name}")
    shop.translation("other j", "j").product("j2", "other j").product(
        "bare", None
    ).order("o1")
    for product, price in [
        ("j", "1"),
        ("j2", "2"),
        ("a", "3"),
        ("b", None),
        ("p1", "9"),
        ("bare", "9"),
        ("gone", "9"),
    ]:
        shop.item("o1", price, product=product)
    assert answer("top_categories") == [
        (1, "a", 1, 1, 3.0),
        (2, "j", 2, 2, 3.0),
        (3, "Z", 1, 0, 0.0),
        (4, "b", 1, 1, 0.0),
        *((rank, name, 1, 0, 0.0) for rank, name in enumerate("cdefgh", start=5)),
    ]


def test_top_amount_mismatches(shop, answer):
    shop.item("b").payment("b", "5", "voucher").payment("b", "10", "boleto").payment(
        "b", None, "voucher"
    )
    shop.item("a").payment("a", "5", None).item("cent").payment("cent", "10.01").item(
        "two"
    ).payment("two", "9.98")
    shop.item("blank", None).payment("blank", "500")
    assert answer("top_amount_mismatches") == [
        (1, "a", 10.0, 5.0, -5.0, 1, None),
        (2, "b", 10.0, 15.0, 5.0, 3, "boleto+voucher"),
        (3, "two", 10.0, 9.98, -0.02, 1, "credit_card"),
    ]


def test_rule_violations(shop, answer):
    shop.item("x", "-1", "-1").item("x", None, "-0.01").item("x", "0.004", None).item(
        "x", "0.005"
    )
    shop.order("same", delivered="2018-01-01", promised="2018-01-01").order(
        "open", promised="2017-01-01"
    )
    shop.order("early", None, delivered="2017-12-31 23:59:59")
    shop.order(
        "late",
        status="canceled",
        delivered="2018-01-02 00:00:01",
        promised="2018-01-02",
    )
    shop.item("cent").payment("cent", "9.99").item("two").payment("two", "10.02")
    assert answer("rule_violations") == [
        ("amount_mismatch", 1),
        ("delivered_after_promise", 1),
        ("delivered_before_purchase", 1),
        ("negative_amount", 2),
        ("zero_price", 1),
    ]


def test_orphan_counts(shop, answer):
    shop.order("o1").order("o2", None).item("o1").item(
        "O1", product="p1 ", seller="gone"
    ).item("O1").payment("o2")
    shop.translation("casa", "home").translation("half", None)
    shop.product("none", None).product("blank", " ").product("half", "half").product(
        "upper", "CASA"
    )
    assert answer("orphan_counts") == [
        ("items_orders", 2),
        ("items_products", 1),
        ("items_sellers", 1),
        ("orders_customers", 1),
        ("payments_orders", 0),
        ("products_translation", 3),
    ]


def test_star_schema_slice(shop, answer):
    # The buyer's two latest orders have the same timestamp, so the state comes from the higher customer ID.
    shop.translation("casa", "home")
    shop.order("friday", purchased="2017-06-30 23:59:59").item("friday", "1").item(
        "friday", "2"
    )
    shop.order("x", purchased="2017-07-01", address=("1", "city", "XX")).item("x", None)
    shop.order("y", purchased="2017-07-01", address=("1", "city", "YY")).item(
        "y", "4", product="gone"
    )
    shop.order("z", "b2", "2017-07-02", address=("1", "city", None)).item("z", "8")
    assert answer("star_schema_slice") == [
        (2017, 2, False, "home", "YY", 2, 1, 3.0),
        (2017, 3, True, "home", "YY", 1, 1, 0.0),
        (2017, 3, True, "home", "unknown", 1, 1, 8.0),
        (2017, 3, True, "unknown", "YY", 1, 1, 4.0),
    ]


def test_customer_payments(shop, answer):
    shop.order("o1").payment("o1", "0.10").payment("o1", "0.10").order(
        "o2", status="canceled"
    ).payment("o2", "0.095")
    shop.order("o3", "b2").payment("o3", None).order("o4", "b3").order(
        "o5", None
    ).payment("o5")
    assert answer("customer_payments") == [("b1", 2, 0.3), ("b2", 1, None)]


def test_amount_by_status_class(shop, answer):
    for status, price in [
        ("Delivered", "2"),
        ("shipped", "2"),
        ("canceled", None),
        ("unavailable", "8"),
        (None, "16"),
    ]:
        shop.order(str(status), status=status).item(str(status), price)
    shop.order("first", purchased="2016-09-01").item("first", "1", "0.50")
    shop.order("before", purchased="2016-08-31 23:59:59").item("before", "32")
    assert answer("amount_by_status_class") == [(1.5, None, 4.0)]


def test_seller_history_checks(shop, answer):
    shop.version("sound", 1, 5).version("sound", 5, current=True)
    shop.version("relay", 1, 9).version("relay", 3, 6).version("relay", 6, 12).version(
        "relay", 15, current=True
    )
    shop.version("twice", 2, current=True).version("twice", 2, current=True)
    shop.version("void", None, current=None).version("void", 4, 4).version("void", 6, 2)
    assert answer("seller_history_checks") == [
        ("relay", "gap", date(2018, 1, 12), date(2018, 1, 15), None),
        ("relay", "overlap", date(2018, 1, 3), date(2018, 1, 9), None),
        ("twice", "current_count", None, None, 2),
        ("twice", "overlap", date(2018, 1, 2), None, None),
        ("void", "bad_range", None, None, 3),
        ("void", "current_count", None, None, 0),
    ]


def test_headline_metrics_from_sources_and_facts_match(spark, awkward_dir):
    market = load_marketplace(spark, awkward_dir)
    facts = (
        market.sales_items,
        market.fact_payment,
        market.fact_delivery,
        market.fact_review,
    )
    fact_metrics_df = metrics.headline_metrics(*facts)
    source_metrics_df = named_queries()["headline_metrics"](spark, awkward_dir)
    assert (source_metrics_df.dtypes, rows(source_metrics_df)) == (
        fact_metrics_df.dtypes,
        rows(fact_metrics_df),
    )
