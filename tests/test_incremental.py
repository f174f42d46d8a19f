"""Test that tables updated incrementally from change feeds match a full rebuild."""

from __future__ import annotations

from datetime import date

import pytest

from orderlens.plans.incremental import (
    CustomerDimension,
    DeliveryFact,
    ItemFact,
    SellerDimension,
    TradeDaily,
    UserSummary,
)
from orderlens.queries.incremental import dim_seller_merge
from orderlens.queries.inputs import load_marketplace
from orderlens.sources.partitioned import PartitionedTable
from tests.comparing import data_files, get_physical_plan, rows, settings


def test_quarterly_seller_merges_match_full_rebuild(spark, awkward_dir):
    merged_df = dim_seller_merge(spark, awkward_dir)
    rebuilt_df = load_marketplace(spark, awkward_dir).dim_seller
    assert merged_df.dtypes == rebuilt_df.dtypes
    assert rows(merged_df.drop("seller_key")) == rows(rebuilt_df.drop("seller_key"))
    assert rows(merged_df, "seller_key") == rows(rebuilt_df, "seller_key")


def test_surrogate_keys_are_stable_after_corrections_and_backdated_moves(
    spark, shop, tmp_path
):
    shop.move(5, "s1", "2018-03-01", "typo").move(6, "s1", "2018-06-01", "kept")
    shop.move(7, "s1", "2018-03-01", "corrected").move(
        8, "s1", "2017-01-01", "backdated"
    )
    shop.move(1, "s1", "2018-06-01", "stale")
    market = shop.move(9, "stranger", "2018-01-01").market(spark)
    dimension = SellerDimension(spark, str(tmp_path), market)
    dimension.build(market.seller_moves.filter("move_id IN (5, 6)"))
    for batch_filter in ("move_id NOT IN (5, 6)", "true", "false"):
        dimension.merge(market.seller_moves.filter(batch_filter))
        assert rows(
            dimension.read(), "seller_key", "seller_city", "effective_end_date"
        ) == [
            (1, "home", date(2017, 1, 1)),
            (2, "corrected", date(2018, 6, 1)),
            (3, "kept", None),
            (4, "backdated", date(2018, 3, 1)),
        ]


def test_update_to_older_order_keeps_latest_address(spark, shop, tmp_path):
    shop.order("old", "stays", "2017-01-01", address=("1", "before")).order(
        "new", "stays", address=("2", "now")
    )
    shop.order("first", "moves", address=("3", "before")).customer(
        "c-second", "moves", "4", None
    )
    shop.customer("c-third", "joins")
    shop.update(1, "old", "2018-10-01", purchased="2017-01-01")
    shop.update(2, "second", "2018-10-01", purchased="2018-10-01")
    market = shop.update(3, "third", "2018-10-01", purchased=None).market(spark)
    dimension = CustomerDimension(spark, str(tmp_path), market)
    dimension.build()
    columns = ["customer_unique_id", "customer_city", "change"]
    assert rows(dimension.merge(market.order_updates), *columns) == [
        ("joins", "city", "inserted"),
        ("moves", None, "updated"),
        ("stays", "now", "unchanged"),
    ]
    files_before = data_files(tmp_path)
    assert rows(dimension.merge(market.order_updates), "change") == [("unchanged",)] * 3
    assert data_files(tmp_path) == files_before


def test_stale_update_does_not_overwrite_newer_update(spark, shop, tmp_path):
    shop.order("settled", purchased="2017-01-01").order(
        "moved", status="shipped"
    ).order("withdrawn")
    shop.update(1, "moved", "2018-10-01", status="invoiced").update(
        2, "withdrawn", "2018-10-01"
    )
    shop.update(3, "moved", "2018-10-01", purchased="2018-02-02")
    shop.update(4, "withdrawn", "2018-10-02", customer="unknown")
    market = shop.market(spark)
    fact = DeliveryFact(spark, str(tmp_path), market)
    fact.build()
    unaffected_files = data_files(tmp_path / "purchase_month=2017-01")
    for batch_filter in ("update_id > 2", "update_id <= 2", "true"):
        fact.merge(market.order_updates.filter(batch_filter))
        assert rows(
            fact.read(),
            "order_id",
            "order_status",
            "purchase_date_key",
            "last_update_id",
        ) == [
            ("moved", "delivered", 20180202, 3),
            ("settled", "delivered", 20170101, None),
        ]
    assert data_files(tmp_path / "purchase_month=2017-01") == unaffected_files


def test_restatement_inserts_updates_and_deletes_daily_rows(spark, shop, tmp_path):
    order_dates = {
        "quiet": "2016-10-01",
        "moved": "2017-01-01",
        "canceled": "2018-01-01",
        "touched": "2018-02-01",
    }
    for order_id, order_date in order_dates.items():
        shop.order(order_id, purchased=order_date).item(order_id)
    shop.update(1, "moved", "2018-10-01", purchased="2018-03-01").update(
        2, "canceled", "2018-10-01", status="canceled"
    )
    shop.update(3, "touched", "2018-10-01", purchased="2018-02-01")
    shop.item("waiting", "5").customer("c-waiting", "b2").update(
        4, "waiting", "2018-10-01", purchased="2018-03-01"
    )
    market = shop.market(spark)
    summary = TradeDaily(spark, str(tmp_path), market)
    summary.build()
    assert rows(
        summary.merge(market.order_updates),
        "date_key",
        "gmv",
        "gmv_change",
        "is_restated",
    ) == [
        (20161001, 10.0, 0.0, False),
        (20180101, 0.0, -10.0, True),
        (20180201, 10.0, 0.0, False),
        (20180301, 15.0, 15.0, True),
    ]
    files_before = data_files(tmp_path)
    assert rows(summary.merge(market.order_updates), "is_restated") == [(False,)] * 4
    assert data_files(tmp_path) == files_before


def test_restatements_accumulate_across_batches(spark, shop, tmp_path):
    shop.order("o1").item("o1").order("o2").item("o2").update(0, "o1", "2018-09-30")
    shop.update(1, "o1", "2018-10-01", status="canceled").update(
        2, "o2", "2018-10-02", status="canceled"
    )
    market = shop.market(spark)
    summary = TradeDaily(spark, str(tmp_path), market)
    summary.build()
    for update_id, gmv in [(1, 10.0), (2, 0.0), (0, 0.0)]:
        assert rows(
            summary.merge(market.order_updates.filter(f"update_id = {update_id}")),
            "gmv",
        ) == [(gmv,)]


def test_reassigned_order_updates_previous_and_current_buyers(spark, shop, tmp_path):
    shop.order("o1", "first").item("o1").order("o2", "other").customer(
        "c2", "second"
    ).customer("c3", "third")
    shop.update(1, "o1", "2018-10-01", customer="c2").update(
        2, "o1", "2018-10-02", customer="c3"
    )
    market = shop.market(spark)
    summary = UserSummary(spark, str(tmp_path), market)
    summary.build()
    for update_id, expected_buyer in [(1, "second"), (2, "third"), (1, "third")]:
        summary.merge(market.order_updates.filter(f"update_id = {update_id}"))
        assert rows(summary.read(), "customer_unique_id", "monetary") == [
            ("other", 0.0),
            (expected_buyer, 10.0),
        ]


def test_merge_requires_existing_table(spark, shop, tmp_path):
    market = shop.update(1, "o1", "2018-10-01").market(spark)
    with pytest.raises(FileNotFoundError):
        DeliveryFact(spark, str(tmp_path / "mistyped"), market).merge(
            market.order_updates
        )


def test_backfill_overwrites_only_requested_partitions(spark, shop, tmp_path):
    for month in ("2018-01", "2018-02", "2018-03"):
        shop.order(month, purchased=f" {month}-15 00:00:00").item(month)
    fact = ItemFact(spark, str(tmp_path), shop.market(spark))
    fact.backfill(fact.months())
    january_files = data_files(tmp_path / "purchase_month=2018-01")

    shop.rows["raw_order_items"].pop()
    corrected_fact = ItemFact(spark, str(tmp_path), shop.item("2018-02").market(spark))
    for _ in range(2):
        corrected_fact.backfill(["2018-02", "2018-03"])
        assert rows(corrected_fact.inventory(), "purchase_month", "row_cnt") == [
            ("2018-01", 1),
            ("2018-02", 2),
        ]
    assert rows(corrected_fact.read()) == rows(corrected_fact.market.fact_order_item)
    assert data_files(tmp_path / "purchase_month=2018-01") == january_files


def test_backfill_pushes_down_purchase_date_filter(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        PartitionedTable,
        "replace_partitions",
        lambda _, df, __: plans.append(get_physical_plan(df)),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        ItemFact(spark, str(tmp_path), load_marketplace(spark, awkward_dir)).backfill(
            ["2018-01"]
        )
    assert "GreaterThanOrEqual(order_purchase_timestamp,2018-01)" in plans[0]


def test_backfill_uses_supplied_dimension_keys_and_rejects_invalid_months(
    spark, shop, tmp_path
):
    market = shop.order("o1").item("o1").market(spark)
    fact = ItemFact(
        spark, str(tmp_path), market, market.dim_seller.replace(1, 77, "seller_key")
    )
    fact.backfill(["2018-01"])
    assert rows(fact.read(), "seller_key") == [(77,)]
    with pytest.raises(ValueError, match="yyyy-MM"):
        fact.backfill(["2018-01/.."])
