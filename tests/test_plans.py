"""Test the physical plan properties that queries need to scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from orderlens import session
from orderlens.operators import history, sales, summaries
from orderlens.plans.marketplace import Marketplace
from orderlens.queries import named_queries
from orderlens.queries.inputs import PUBLISHED_PERIOD
from orderlens.sources.catalog import SOURCES, Sources
from tests.comparing import get_physical_plan, settings

# Simulate a large table with 60,000 rows: disable automatic broadcast joins and lower the AQE skew thresholds.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def query_plan(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(
            named_queries()[name](spark, f"{data_root}/sf0.001")
        )


def test_trade_daily_prunes_columns_and_parses_each_once(query_plan):
    plan = query_plan("trade_daily")
    assert (
        "ReadSchema: struct<order_id:string,seller_id:string,price:string,freight_value:string>"
        in plan
    )
    assert "ReadSchema: struct<customer_id:string>" in plan
    assert sorted(re.findall(r"RLIKE\((\w+)#", plan)) == [
        "freight_value",
        "order_purchase_timestamp",
        "price",
    ]


@pytest.mark.parametrize("name", ["sales_by_geography", "gmv"])
def test_status_filter_is_pushed_down(query_plan, name):
    assert "EqualTo(order_status,delivered)" in query_plan(name)


@pytest.mark.parametrize(
    "name", ["headline_metrics", "delivery_time_stats", "seller_scorecard"]
)
def test_orders_are_scanned_once(query_plan, monkeypatch, name):
    plans, write = [], session._written
    monkeypatch.setattr(
        session,
        "_written",
        lambda df, *args: plans.append(get_physical_plan(df)) or write(df, *args),
    )
    assert "".join([query_plan(name), *plans]).count("raw_orders.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "rfm_segment",
        "dim_seller",
        "fact_order_item",
        "fact_review",
        "user_summary",
        "seller_scorecard",
    ],
)
def test_large_results_avoid_single_partition_shuffle(query_plan, name):
    assert "SinglePartition" not in query_plan(name)


def test_top_products_applies_group_limit_before_shuffle(query_plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", query_plan("top_products_per_category")
    )


def generate_skewed_marketplace(spark, hot_column: str) -> Marketplace:
    """Generate a marketplace where a third of the items and reviews share one value of ``hot_column``."""

    def generate_table(name: str) -> DataFrame:
        def build_column_expr(column: str) -> str:
            if column == hot_column and name in ("raw_order_items", "raw_reviews"):
                return "md5(string(if(id % 3 = 0, 0, id)))"
            constants = {
                "order_purchase_timestamp": "'2018-01-01 00:00:00'",
                "order_status": "'delivered'",
            }
            return (
                "md5(string(id))"
                if column.endswith("_id")
                else constants.get(column, "string(id)")
            )

        columns = [
            f"{build_column_expr(column)} AS {column}"
            for column in SOURCES[name].columns
        ]
        return spark.range(0, 60_000, 1, 8).selectExpr(
            *columns, *(["id AS move_id"] if name == "seller_moves" else [])
        )

    return Marketplace(Sources(generate_table), PUBLISHED_PERIOD)


@pytest.mark.parametrize(
    ("hot_column", "operator"),
    [
        ("seller_id", lambda market: market.fact_order_item),
        (
            "seller_id",
            lambda market: history.with_seller_version(
                market.sales_items, market.seller_history
            ),
        ),
        ("review_id", lambda market: market.fact_review),
        ("order_id", lambda market: summaries.order_totals(market.sales_items)),
        ("order_id", lambda market: market.product_summary),
        (
            "order_id",
            lambda market: sales.seller_scorecard(
                market.sellers,
                market.sales_items,
                market.order_milestones,
                market.reviews,
            ),
        ),
    ],
    ids=[
        "item_fact",
        "seller_version",
        "review_fact",
        "order_totals",
        "product_summary",
        "seller_scorecard",
    ],
)
def test_hot_key_triggers_aqe_skew_join(spark, hot_column, operator):
    with settings(spark, LARGE_TABLE_CONF):
        result = operator(generate_skewed_marketplace(spark, hot_column)).selectExpr(
            "max(hash(*))"
        )
        result.collect()
    assert re.search(rf"Join\(skew=true\) \[{hot_column}#", get_physical_plan(result))
