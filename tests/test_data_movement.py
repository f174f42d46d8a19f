"""Test how much data the jobs shuffle and write when no table is small enough to broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from orderlens import files, keys
from orderlens.operators import facts, history, marts, summaries
from orderlens.operators.measures import aggregate
from orderlens.plans import inventory, layers
from orderlens.plans.incremental import UserSummary
from orderlens.plans.live import LiveWarehouse
from orderlens.quality.detail import check_unique_key
from orderlens.quality.landing import table_fingerprint
from orderlens.queries import quality
from orderlens.queries.inputs import load_marketplace
from orderlens.session import materialize
from orderlens.sources.warehouse import Warehouse
from tests.comparing import data_files, get_physical_plan, rows, settings
from tests.shop import ShopBuilder

TODAY = date(2018, 10, 18)
ORDER_COUNT = 300
SMALL_SHUFFLE_MAX_ROWS = 20


@dataclass(frozen=True)
class ShuffleStats:
    types: list[str]
    rows: int


@dataclass
class CapturedWrites:
    """Shuffle statistics and physical plans captured from Parquet writes."""

    shuffles: list[ShuffleStats] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)


def collect_shuffles(df: DataFrame) -> list[ShuffleStats]:
    """Execute the DataFrame and return statistics for each shuffle in its plan."""

    def find_shuffles(node) -> Iterator[ShuffleStats]:
        node_name = node.nodeName()
        if node_name == "Exchange":
            column_types = [
                column.dataType().simpleString() for column in node.schema().fields()
            ]
            yield ShuffleStats(
                column_types, node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node_name == "AdaptiveSparkPlan":
            yield from find_shuffles(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            yield from find_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from find_shuffles(node.children().apply(i))

    df.collect()
    return list(find_shuffles(df._jdf.queryExecution().executedPlan()))


def count_large_text_shuffles(shuffles: list[ShuffleStats], columns: int = 1) -> int:
    """Count shuffles with at least ``SMALL_SHUFFLE_MAX_ROWS`` rows and at least ``columns`` string columns."""
    return sum(
        shuffle.rows >= SMALL_SHUFFLE_MAX_ROWS
        and str(shuffle.types).count("string") >= columns
        for shuffle in shuffles
    )


def make_key_collision_df(spark) -> DataFrame:
    """Build a DataFrame of unique keys, plus one duplicate key and two distinct keys whose hashes collide."""
    edge_cases_df = spark.sql(
        "VALUES ('twice', '1', '1.00'), ('twice', '1', '1.00'), ('a', NULL, '1.00'), (NULL, 'a', '1.00')"
    )
    return (
        spark.range(ORDER_COUNT)
        .selectExpr("string(id) AS id", "'1' AS position", "'1.00' AS price")
        .union(edge_cases_df)
    )


def capture_writes(monkeypatch) -> CapturedWrites:
    captured = CapturedWrites()
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        captured.plans.append(get_physical_plan(writer._df))
        captured.shuffles.extend(collect_shuffles(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


def make_simple_shop() -> ShopBuilder:
    """Build orders with one buyer and product each. The first two share a review ID; an update cancels and redates the first."""
    shop = (
        ShopBuilder()
        .seller("s1")
        .update(1, "o0", "2018-11-01", status="canceled", purchased="2018-10-30")
    )
    for i in range(ORDER_COUNT):
        order_id = f"o{i}"
        product_id = f"p{i}"
        purchase_date = "2018-05-15" if i else "2018-02-01"
        shop.order(order_id, f"b{i}", purchase_date, approved=purchase_date).product(
            product_id
        ).item(order_id, product=product_id)
        shop.payment(order_id).review(f"r{i or 1}", order_id)
    return shop


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory) -> str:
    return make_simple_shop().write_parquet(tmp_path_factory.mktemp("plain"))


@pytest.fixture
def market(spark, plain_dir):
    return load_marketplace(spark, plain_dir)


@pytest.mark.parametrize("words", [1, keys.FILTER_WORDS])
def test_key_filtering_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(keys, "FILTER_WORDS", words)
    df = spark.range(400).selectExpr("nullif(id % 200, 0) AS key")
    keys_df = materialize(
        spark.range(0, 300, 3).selectExpr("int(nullif(id, 0)) AS key")
    )
    assert rows(keys.filter_by_keys(df, keys_df)) == rows(
        df.filter("key IS NULL OR key % 3 = 0")
    )
    assert rows(keys.exclude_keys(df, keys_df)) == rows(df.filter("key % 3 > 0"))


def test_update_batch_and_change_inventory_shuffle_only_affected_rows(
    spark, market, monkeypatch
):
    warehouse = Warehouse.scratch(spark)
    table_names = ["fact_order_item", "user_summary"]
    monkeypatch.setattr(layers, "build_mart_layer", lambda *_: None)
    layers.store_modelled_tables(market, warehouse, TODAY)
    baseline_dfs = {name: materialize(warehouse.read(name)) for name in table_names}
    baseline_files = {
        name: warehouse.layer_of(name).own_files(name) for name in table_names
    }

    writes = capture_writes(monkeypatch)
    LiveWarehouse(warehouse, market.sources).apply_order_updates(market.order_updates)
    item_changes_df, buyer_changes_df = (
        inventory.change_inventory(
            warehouse, {name: baseline_dfs[name]}, baseline_files
        )
        for name in table_names
    )
    assert (
        max(shuffle.rows for shuffle in collect_shuffles(item_changes_df))
        < SMALL_SHUFFLE_MAX_ROWS
    )
    assert (
        sum(shuffle.rows >= SMALL_SHUFFLE_MAX_ROWS for shuffle in writes.shuffles) == 1
    ), "only the new recency of all buyers"
    assert rows(item_changes_df) == [("fact_order_item", ORDER_COUNT, 1, 1, None)]
    assert rows(buyer_changes_df) == [
        (
            "user_summary",
            ORDER_COUNT,
            ORDER_COUNT,
            ORDER_COUNT,
            1 + 169.0 * (ORDER_COUNT - 1),
        )
    ]
    assert rows(
        warehouse.read("fact_review").filter("is_review_id_reused = 1"), "order_id"
    ) == [("o0",), ("o1",)]


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_compression_defaults_to_zstd_unless_session_overrides_it(
    spark, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    sellers_df = session.sql(
        "SELECT 's1' AS seller_id, 'home' AS seller_city, 'AA' AS seller_state"
    )
    Warehouse.at(session, str(tmp_path)).write({"raw_sellers": sellers_df}, TODAY)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in data_files(tmp_path)
    } == {used}


@pytest.mark.parametrize("can_move", [True, False])
def test_landing_writes_each_row_once_when_files_can_be_moved(
    spark, tmp_path, monkeypatch, can_move
):
    drop = make_simple_shop().write_drop(spark, tmp_path)
    landing = Warehouse.scratch(spark).landing
    landing.write("raw_orders", drop.read("raw_orders").limit(1), date(2018, 1, 1))
    row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        row_counts.append("order_status" in writer._df.columns and writer._df.count())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    if not can_move:
        monkeypatch.setattr(files, "move", lambda *_: False)
    assert layers.land_sources(drop, landing, TODAY)["raw_orders"] == ORDER_COUNT
    assert rows(landing.snapshot("raw_orders").groupBy("dt").count()) == [
        (TODAY, ORDER_COUNT)
    ]
    assert sum(row_counts) == (ORDER_COUNT if can_move else 2 * ORDER_COUNT)


def test_fingerprint_is_exact_without_shuffling_all_keys(spark, monkeypatch):
    writes = capture_writes(monkeypatch)
    fingerprint_df = table_fingerprint(
        make_key_collision_df(spark), ["id", "position"], ["price"]
    )
    assert (
        count_large_text_shuffles(writes.shuffles + collect_shuffles(fingerprint_df))
        == 0
    )
    assert rows(fingerprint_df) == [
        (ORDER_COUNT + 4, ORDER_COUNT + 3, ORDER_COUNT + 4.0)
    ]


def test_seller_version_lookup_shuffles_items_once(market):
    result_df = history.with_seller_version(
        materialize(market.sales_items), market.seller_history
    )
    assert count_large_text_shuffles(collect_shuffles(result_df)) == 1
    assert result_df.count() == ORDER_COUNT


def test_structure_checks_join_orders_and_items_once(spark, plain_dir, monkeypatch):
    writes = capture_writes(monkeypatch)
    plans = get_physical_plan(
        quality.detail_structure_checks(spark, plain_dir)
    ) + "".join(writes.plans)
    assert (
        plans.count("raw_customers.parquet"),
        plans.count("raw_order_items.parquet"),
    ) == (1, 1)


def test_duplicate_count_is_exact_without_shuffling_all_keys(spark, monkeypatch):
    writes = capture_writes(monkeypatch)
    duplicate_count_df = aggregate(
        make_key_collision_df(spark),
        [check_unique_key("item", "items", ["id", "position"]).actual],
    )
    assert (
        count_large_text_shuffles(
            writes.shuffles + collect_shuffles(duplicate_count_df)
        )
        == 0
    )
    assert rows(duplicate_count_df) == [(1,)]


def test_rolling_repurchase_shuffles_each_buyer_once_for_a_year_of_windows(market):
    repurchase_df = marts.repurchase_rolling(
        materialize(market.order_milestones), market.period
    )
    assert (
        max(shuffle.rows for shuffle in collect_shuffles(repurchase_df)) == ORDER_COUNT
    )
    assert rows(repurchase_df, "snapshot_date", "user_cnt") == [
        (date(2018, 2, 28), 1),
        (date(2018, 5, 31), ORDER_COUNT - 1),
    ]


def test_user_summary_merge_shuffles_only_affected_buyers(
    spark, market, tmp_path, monkeypatch
):
    summary = UserSummary(spark, str(tmp_path / "user summary"), market)
    summary.build()
    writes = capture_writes(monkeypatch)
    summary.merge(market.order_updates)
    assert (
        max(
            shuffle.rows
            for shuffle in writes.shuffles + collect_shuffles(summary.read())
        )
        < SMALL_SHUFFLE_MAX_ROWS
    )
    assert rows(summary.read().groupBy("monetary").count()) == [
        (0.0, 1),
        (10.0, ORDER_COUNT - 1),
    ]


def test_equivalence_gate_joins_orders_to_customers_once(spark, plain_dir, monkeypatch):
    writes = capture_writes(monkeypatch)
    assert (
        rows(quality.rewrite_equivalence_gate(spark, plain_dir), "passed")
        == [(True,)] * 7
    )
    assert "".join(writes.plans).count("raw_customers.parquet") == 1


def test_product_summary_shuffles_order_product_pairs_once(market):
    products_df = materialize(market.dim_product)
    items_df = materialize(market.sales_items)
    summary_df = summaries.product_summary(products_df, items_df, market.reviews).drop(
        "category_en", "category_pt"
    )
    assert count_large_text_shuffles(collect_shuffles(summary_df), columns=2) == 1
    assert set(rows(summary_df, "sold_order_cnt", "review_cnt", "avg_score")) == {
        (1, 1, 5.0)
    }


def test_only_reviews_with_duplicate_ids_are_shuffled_by_review_id(market, monkeypatch):
    placed_orders_df = materialize(market.placed_orders)
    writes = capture_writes(monkeypatch)
    fact_df = facts.fact_review(market.reviews, placed_orders_df)
    assert (
        count_large_text_shuffles(writes.shuffles + collect_shuffles(fact_df)) == 2
    ), "the two sides of the join on the order"
    assert rows(fact_df.filter("is_review_id_reused = 1"), "order_id") == [
        ("o0",),
        ("o1",),
    ]
