"""Tests for dimension and fact tables against hand-calculated results."""

from __future__ import annotations

from datetime import date

from orderlens.operators.dimensions import dim_date_between
from tests.comparing import rows
from tests.shop import ShopBuilder

START_DATE = date(2016, 9, 1)


def test_dim_date_uses_iso_week_with_calendar_year(spark):
    new_year = date(2017, 1, 1)
    assert rows(dim_date_between(spark, new_year, new_year)) == [
        (20170101, new_year, 2017, 1, 1, "2017-01", 1, 52, 7, "Sunday", True)
    ]


def test_dim_date_spans_first_month_to_end_of_last_year(spark, shop):
    shop.order("o1", purchased="2016-09-04").order("o2", purchased="2018-10-17").order(
        "o3", purchased="1999"
    )
    dates = rows(shop.market(spark).dim_date, "full_date")
    assert (len(dates), dates[0], dates[-1]) == (
        852,
        (START_DATE,),
        (date(2018, 12, 31),),
    )


def test_dim_seller_scd2_versions_and_surrogate_keys(spark):
    shop = ShopBuilder().seller("b").seller("a").seller("B")
    shop.move(1, "b", "2017-05-01", "wrong").move(2, "b", "2017-05-01", "right").move(
        2, "b", "2017-05-01", "right"
    )
    shop.move(3, "a", "2018-01-01", None).move(4, "b", "2017-01-01", "backdated")
    shop.move(5, "stranger", "2017-01-01").move(6, "a", "2016-09-01").move(
        7, "a", "soon"
    ).move(8, "a", None)
    assert rows(shop.market(spark).dim_seller.drop("seller_state")) == [
        (1, "B", "home", START_DATE, None, True),
        (2, "a", "home", START_DATE, date(2018, 1, 1), False),
        (3, "b", "home", START_DATE, date(2017, 1, 1), False),
        (4, "b", "backdated", date(2017, 1, 1), date(2017, 5, 1), False),
        (5, "b", "right", date(2017, 5, 1), None, True),
        (6, "a", None, date(2018, 1, 1), None, True),
    ]


def test_order_item_joins_seller_version_as_of_purchase_date(spark, shop):
    shop.move(1, "s1", "2018-01-10")
    purchase_times = {
        "before": "2018-01-09 23:59:59",
        "on": "2018-01-10",
        "too_early": "2016-08-31 23:59:59",
        "untimed": None,
    }
    for order_id, timestamp in purchase_times.items():
        shop.order(order_id, purchased=timestamp).item(order_id, product="not_listed")
    shop.item("on", seller="stranger").item("no_such_order").order(
        "no_customer", buyer=None
    ).item("no_customer")
    market = shop.market(spark)
    assert rows(market.fact_order_item, "order_id", "seller_key") == [
        ("before", 1),
        ("on", 2),
    ]
    assert rows(market.sales_items, "order_id") == [("before",), ("on",)]


def test_dim_customer_uses_full_address_from_latest_order(spark, shop):
    shop.order("1", "tied", address=("1", "first", "AA")).order(
        "2", "tied", address=("02", None, "BB")
    )
    shop.order("3", "timed", address=("3", "dated", "AA")).order(
        "4", "timed", None, address=("4", "undated", "AA")
    )
    shop.customer("c-none", "never_ordered")
    assert rows(shop.market(spark).dim_customer) == [
        ("tied", 2, None, "BB"),
        ("timed", 3, "dated", "AA"),
    ]


def test_dim_product_uses_defaults_for_missing_or_untranslated_categories(spark):
    shop = ShopBuilder().translation("casa", "home").translation("vazio", None)
    for index, category in enumerate([None, "  ", "casa", "casa ", "CASA", "vazio"]):
        shop.product(f"p{index}", category)
    names = [
        name
        for _, name in rows(
            shop.market(spark).dim_product,
            "product_id",
            "product_category_name_english",
        )
    ]
    assert names == [
        "uncategorized",
        "uncategorized",
        "home",
        "unknown",
        "unknown",
        "unknown",
    ]


def test_dim_geolocation_uses_mean_coordinates_and_min_names_per_zip(spark, shop):
    shop.location("01037", "1", None, "a", "Z").location("01037", "1", None, "a", "Z")
    shop.location("1037", "4", "8", "b", "Y")
    shop.location("n/a", "far", None, None, None)
    assert rows(shop.market(spark).dim_geolocation) == [
        (None,) * 5,
        (1037, 2.0, 8.0, "a", "Y"),
    ]


def test_payment_date_key_uses_approval_date(spark, shop):
    shop.order("approved", approved="2018-01-02 03:00:00").payment(
        "approved", kind=None
    )
    shop.order("waiting").payment("waiting", kind="not_defined")
    assert rows(
        shop.market(spark).fact_payment,
        "order_id",
        "date_key",
        "is_not_defined_payment",
    ) == [
        ("approved", 20180102, 0),
        ("waiting", None, 1),
    ]


def test_review_id_is_flagged_as_reused_only_across_orders(spark, shop):
    shop.order("o1").order("o2").review("across", "o1", comment="\t").review(
        "across", "o2", comment="  "
    )
    shop.review("repeated", "o1").review("repeated", "o1").review("with_dropped", "o1")
    shop.review("with_dropped", "unknown")
    assert rows(
        shop.market(spark).fact_review,
        "review_id",
        "has_comment",
        "is_review_id_reused",
    ) == [
        ("across", 0, 1),
        ("across", 1, 1),
        ("repeated", 0, 0),
        ("repeated", 0, 0),
        ("with_dropped", 0, 1),
    ]


def test_on_time_flag_compares_full_timestamps(spark, shop):
    shop.order("1", promised="2018-01-10", delivered="2018-01-10").payment("1", None)
    shop.order(
        "2", promised="2018-01-10", delivered="2018-01-10 12:00:00", status="canceled"
    )
    shop.order("3", promised="2018-01-10", status=None)
    columns = [
        "order_id",
        "is_on_time",
        "days_actual_vs_estimated",
        "is_payment_missing",
        "is_valid_order",
    ]
    assert rows(shop.market(spark).fact_delivery, *columns) == [
        ("1", 1, 0.0, 0, 1),
        ("2", 0, 0.5, 1, 0),
        ("3", None, None, 1, 0),
    ]
