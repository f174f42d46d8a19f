"""Build warehouse layers from the sources, then summarize or query the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import inventory, layers
from orderlens.queries.inputs import load_marketplace
from orderlens.sources.warehouse import Warehouse

SALES_SLICE = """
    SELECT day.year, day.quarter, day.is_weekend,
           coalesce(product.product_category_name_english, 'unknown') AS category,
           coalesce(buyer.customer_state, 'unknown') AS customer_state,
           count(*) AS item_cnt,
           count(DISTINCT item.order_id) AS order_cnt,
           coalesce(sum(bigint(rint(item.item_price * 100) + rint(item.freight_value * 100))), 0) / 100D AS gmv
    FROM fact_order_item item
    JOIN dim_date day ON day.date_key = item.date_key
    LEFT JOIN dim_product product ON product.product_id = item.product_key
    LEFT JOIN dim_customer buyer ON buyer.customer_unique_id = item.customer_key
    WHERE item.order_status = 'delivered'
    GROUP BY ALL
"""


def build_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed star schema in strict mode and report row, key and null counts for its nine tables."""
    market = load_marketplace(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layers.build_detail_layer(market, warehouse.detail, market.period.anchor)
    return inventory.detail_inventory(warehouse.detail)


def build_summary_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact tables, build the four summaries from them, and report the summary totals."""
    market = load_marketplace(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layers.store_detail_tables(
        market, warehouse.detail, market.period.anchor, layers.SUMMARY_INPUTS
    )
    layers.build_summary_layer(
        warehouse.detail, warehouse.summary, market.period.anchor, market.period
    )
    return inventory.summary_inventory(warehouse.summary)


def build_mart_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact table and two summaries, build the four marts from them, and report the mart totals."""
    market = load_marketplace(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dt = market.period.anchor
    warehouse.write({name: getattr(market, name) for name in layers.MART_INPUTS}, dt)
    layers.build_mart_layer(
        warehouse.detail, warehouse.summary, warehouse.mart, dt, market.period
    )
    return inventory.mart_inventory(warehouse.mart)


def star_schema_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register stored detail tables in Spark SQL and slice sales by calendar, category and current buyer state."""
    market = load_marketplace(spark, data_dir)
    detail = Warehouse.scratch(spark).detail
    tables = ["fact_order_item", "dim_date", "dim_product", "dim_customer"]
    layers.store_detail_tables(market, detail, market.period.anchor, tables)
    detail.register(tables)
    return spark.sql(SALES_SLICE)
