"""The warehouse layout: 26 snapshot tables in four layers, and their schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import (
    WAREHOUSE_DEFAULTS,
    apply_defaults,
    map_concurrently,
    scratch_dir,
)
from orderlens.sources.catalog import DAILY_SOURCES
from orderlens.sources.snapshots import Layer

LANDING_SCHEMAS = {name: source.schema for name, source in DAILY_SOURCES.items()}

DETAIL_SCHEMAS = {
    "dim_date": """
        date_key int, full_date date, year int, quarter int, month int, year_month string, day int,
        week_of_year int, day_of_week int, day_name string, is_weekend boolean""",
    "dim_seller": """
        seller_key int, seller_id string, seller_city string, seller_state string,
        effective_start_date date, effective_end_date date, is_current boolean""",
    "dim_customer": """
        customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string""",
    "dim_product": """
        product_id string, product_category_name string, product_category_name_english string,
        product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double,
        product_photos_qty int""",
    "dim_geolocation": """
        zip_code_prefix int, lat double, lng double, city string, state string""",
    "fact_order_item": """
        order_id string, order_item_id int, date_key int, customer_key string, product_key string, seller_key int,
        geo_key int, item_price double, freight_value double, quantity int, order_status string,
        is_valid_order int""",
    "fact_payment": """
        order_id string, payment_sequential int, date_key int, customer_key string, payment_type string,
        payment_installments int, payment_value double, order_status string, is_not_defined_payment int""",
    "fact_review": """
        review_id string, order_id string, date_key int, customer_key string, review_score int, has_comment int,
        is_review_id_reused int""",
    "fact_delivery": """
        order_id string, customer_key string, order_status string,
        purchase_date_key int, carrier_date_key int, delivered_date_key int,
        order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
        order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
        order_estimated_delivery_ts timestamp_ntz, order_estimated_delivery_date date,
        days_purchase_to_approve double, days_approve_to_carrier double, days_carrier_to_delivered double,
        days_purchase_to_delivered double, days_actual_vs_estimated double,
        is_on_time int, is_payment_missing int, is_valid_order int""",
}

SUMMARY_SCHEMAS = {
    "trade_daily": """
        date_key int, full_date date, order_cnt bigint, delivered_order_cnt bigint, item_cnt bigint,
        gmv double, item_amt double, freight_amt double""",
    "payment_daily": """
        date_key int, full_date date, paid_order_cnt bigint, payment_cnt bigint,
        payment_flow double, platform_income double, invalid_payment double""",
    "user_summary": """
        customer_unique_id string, order_cnt bigint, first_order_date date, last_order_date date,
        recency_days bigint, monetary double, is_repurchase int""",
    "product_summary": """
        product_id string, category_en string, category_pt string, sold_item_cnt bigint, sold_order_cnt bigint,
        product_gmv double, product_amt double, product_freight double, review_cnt bigint, avg_score double""",
}

MART_SCHEMAS = {
    "trade_trend": """
        date_key int, full_date date, order_cnt bigint, delivered_order_cnt bigint,
        gmv double, aov double, gmv_ma7 double, order_cnt_ma7 double""",
    "repurchase": """
        window_type string, snapshot_date date, user_cnt bigint, repurchase_user_cnt bigint,
        repurchase_pct double""",
    "retention_cohort": """
        cohort_date date, n int, cohort_size bigint, retained_cnt bigint, retention_pct double""",
    "rfm_segment": """
        customer_unique_id string, recency_days bigint, order_cnt bigint, monetary double,
        r_score int, f_score int, m_score int, rfm_segment string""",
}

MODELLED_TABLES = (*DETAIL_SCHEMAS, *SUMMARY_SCHEMAS, *MART_SCHEMAS)

LAYER_SCHEMAS = {
    "landing": LANDING_SCHEMAS,
    "detail": DETAIL_SCHEMAS,
    "summary": SUMMARY_SCHEMAS,
    "mart": MART_SCHEMAS,
}


@dataclass(frozen=True)
class Warehouse:
    """The four warehouse layers, each built from its upstream layers."""

    landing: Layer
    detail: Layer
    summary: Layer
    mart: Layer

    @classmethod
    def at(cls, spark: SparkSession, root: str, **layer_roots: str) -> Warehouse:
        """Open a warehouse with each layer at ``<root>/<layer>``, unless overridden in ``layer_roots``."""
        apply_defaults(spark, WAREHOUSE_DEFAULTS)
        roots = {name: f"{root}/{name}" for name in LAYER_SCHEMAS} | layer_roots
        return cls(
            **{
                name: Layer(spark, path, LAYER_SCHEMAS[name])
                for name, path in roots.items()
            }
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls.at(spark, scratch_dir(spark, "warehouse"))

    @property
    def layers(self) -> dict[str, Layer]:
        """The layers by name, in build order."""
        return {name: getattr(self, name) for name in LAYER_SCHEMAS}

    def read(self, table: str) -> DataFrame:
        """Read a table from the layer that contains it."""
        return self.layer_of(table).read(table)

    def write(self, tables: Mapping[str, DataFrame], dt: date) -> dict[str, int]:
        """Overwrite tables in any layer concurrently, and return their row counts."""
        spark = self.detail.spark
        return map_concurrently(
            spark,
            lambda name: self.layer_of(name).write(name, tables[name], dt),
            tables,
        )

    def layer_of(self, table: str) -> Layer:
        """Return the layer that contains the table."""
        return {
            name: layer for layer in self.layers.values() for name in layer.schemas
        }[table]
