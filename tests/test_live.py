"""Test that a warehouse updated from change feeds matches a full rebuild."""

from __future__ import annotations

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from orderlens import cli
from orderlens.operators.updates import apply_order_updates
from orderlens.period import Period
from orderlens.plans import layers
from orderlens.plans.incremental import DeliveryFact
from orderlens.plans.inventory import change_inventory
from orderlens.plans.live import LiveWarehouse
from orderlens.plans.marketplace import Marketplace
from orderlens.queries.incremental import item_fact_rekey
from orderlens.queries.inputs import load_marketplace
from orderlens.session import map_concurrently
from orderlens.sources.warehouse import MODELLED_TABLES, Warehouse
from tests.comparing import assert_same_rows, data_files, rows
from tests.shop import ShopBuilder

TODAY = date(2018, 10, 18)


def collect_modelled_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return map_concurrently(
        warehouse.detail.spark, lambda name: rows(warehouse.read(name)), MODELLED_TABLES
    )


def test_out_of_order_batches_match_full_rebuild_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    market = load_marketplace(spark, awkward_dir)
    warehouse = Warehouse.at(spark, str(tmp_path))
    rebuilt_warehouse = Warehouse.scratch(spark)
    layers.store_modelled_tables(market, warehouse, TODAY)
    initial_rows = collect_modelled_tables(warehouse)
    live_warehouse = LiveWarehouse(warehouse, market.sources)
    unaffected_paths = [
        tmp_path / "detail" / name
        for name in ("dim_seller", "dim_product", "dim_geolocation")
    ]
    unaffected_paths.append(tmp_path / "detail" / "fact_order_item" / f"dt={TODAY}")
    unaffected_files = list(map(data_files, unaffected_paths))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LiveWarehouse, "_restate_summaries", lambda *_: 1 / 0)
        live_warehouse.apply_order_updates(
            market.order_updates.filter("update_id % 3 = 0")
        )
    for batch_filter in ("update_id % 3 = 1", "update_id % 3 > 0"):
        live_warehouse.apply_order_updates(market.order_updates.filter(batch_filter))
    files_before_replay = data_files(tmp_path)
    live_warehouse.apply_order_updates(market.order_updates)
    assert (
        data_files(tmp_path) == files_before_replay
        and list(map(data_files, unaffected_paths)) == unaffected_files
    )

    read_raw = market.sources.text
    sources = market.sources.replacing(
        raw_orders=apply_order_updates(
            read_raw("raw_orders"), read_raw("order_updates")
        )
    )
    period = replace(
        market.period, last_day=Period.covering(sources.typed("raw_orders")).last_day
    )
    layers.store_modelled_tables(Marketplace(sources, period), rebuilt_warehouse, TODAY)
    final_rows = collect_modelled_tables(warehouse)
    for name, expected in collect_modelled_tables(rebuilt_warehouse).items():
        assert_same_rows(final_rows[name], expected)

    totals = {
        "fact_review": None,
        "trade_daily": round(sum(row[5] for row in final_rows["trade_daily"]), 2),
    }
    snapshots = {
        name: spark.createDataFrame(initial_rows[name], warehouse.read(name).schema)
        for name in totals
    }
    assert rows(change_inventory(warehouse, snapshots)) == [
        (
            name,
            after.total(),
            (after - before).total(),
            (before - after).total(),
            totals[name],
        )
        for name, after, before in (
            (name, Counter(final_rows[name]), Counter(initial_rows[name]))
            for name in snapshots
        )
    ]


def test_rekeyed_items_reference_same_seller_versions_as_full_rebuild(
    spark, awkward_dir
):
    market = load_marketplace(spark, awkward_dir)
    rekeyed_df = item_fact_rekey(spark, awkward_dir)
    initial_moves = market.sources.text("seller_moves").filter(
        "year(recorded_at) < 2018"
    )
    initial_df = Marketplace(
        market.sources.replacing(seller_moves=initial_moves), market.period
    ).fact_order_item
    item_cols = ["order_id", "order_item_id", "date_key"]
    scd_cols = ["seller_id", "effective_start_date", "seller_state"]
    rebuilt_df = market.fact_order_item.join(market.dim_seller, "seller_key")
    assert rows(rekeyed_df, *item_cols, *scd_cols) == rows(
        rebuilt_df, *item_cols, *scd_cols
    )
    assert rows(rekeyed_df, *item_cols, "old_seller_key") == rows(
        initial_df, *item_cols, "seller_key"
    )
    assert min(rows(rekeyed_df.filter("is_rekeyed"), "seller_key")) > max(
        rows(initial_df, "seller_key")
    )


def make_small_shop() -> ShopBuilder:
    shop = ShopBuilder().seller("s1").product("p1").move(5, "s1", "2018-03-01", "kept")
    return shop.order("o1").item("o1").order("o2", purchased="2018-02-10").item("o2")


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    drop = make_small_shop().write_drop(spark, tmp_path_factory.mktemp("drop"))
    steps = [
        "land_sources",
        "build_detail_layer",
        "build_summary_layer",
        "build_mart_layer",
    ]
    refresh_args = ["--drop", drop.folder, "--warehouse", str(root), "--dt", str(TODAY)]
    assert (
        cli.main(["refresh", *refresh_args, *(f"--step={step}" for step in steps)]) == 0
    )
    return root


@pytest.fixture
def run(spark, refreshed, tmp_path):
    """Return a helper that runs CLI commands on a copy of the refreshed warehouse, then queries it."""
    warehouse_args = [
        "--warehouse",
        str(shutil.copytree(refreshed, tmp_path / "warehouse")),
    ]

    def run_and_query(
        shop: ShopBuilder, commands: list[list[str]], query: str
    ) -> list[tuple]:
        for command in commands:
            assert (
                cli.main(
                    [
                        *command,
                        *warehouse_args,
                        "--data",
                        shop.write_parquet(tmp_path / "sources"),
                    ]
                )
                == 0
            )
        assert (
            cli.main(["sql", *warehouse_args, "--out", str(tmp_path / "out"), query])
            == 0
        )
        return rows(spark.read.parquet(str(tmp_path / "out" / "result")))

    return run_and_query


def test_merged_updates_are_visible_in_sql_after_backfill(run):
    shop = (
        make_small_shop()
        .item("o1", "5")
        .update(1, "o2", "2018-10-01", status="canceled", purchased="2018-02-10")
    )
    query = """
        SELECT order_id, order_status, gmv, monetary FROM fact_delivery
        JOIN trade_daily ON date_key = purchase_date_key JOIN rfm_segment ON customer_unique_id = customer_key
        JOIN dim_customer USING (customer_unique_id)"""
    assert run(
        shop, [["merge", "fact_delivery"], ["backfill", "2018-01", "2018-02"]], query
    ) == [
        ("o1", "delivered", 15.0, 15.0),
        ("o2", "canceled", 0.0, 15.0),
    ]


def test_merged_seller_moves_are_visible_to_sql_and_parquet_readers(
    spark, run, tmp_path
):
    feed = (
        ShopBuilder()
        .move(6, "s1", "2018-02-01", "backdated")
        .move(1, "s1", "2018-03-01", "stale")
    )
    query = "SELECT seller_key, seller_city, order_id FROM dim_seller LEFT JOIN fact_order_item USING (seller_key)"
    assert run(feed, [["merge", "dim_seller", "--compact"]], query) == [
        (1, "home", "o1"),
        (2, "kept", None),
        (3, "backdated", "o2"),
    ]
    table_path = str(tmp_path / "warehouse" / "detail" / "dim_seller")
    assert (
        spark.read.parquet(table_path).count() == 3
        and cli.main(["check-history", "--path", table_path]) == 0
    )


def test_standalone_merge_rejects_warehouse_table(spark, refreshed):
    market = make_small_shop().update(1, "o1", "2018-10-01").market(spark)
    files_before = data_files(refreshed)
    with pytest.raises(ValueError, match="not partitioned by purchase_month"):
        DeliveryFact(spark, str(refreshed / "detail" / "fact_delivery"), market).merge(
            market.order_updates
        )
    assert data_files(refreshed) == files_before
