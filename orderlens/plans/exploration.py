"""Exploratory analysis of a new source drop: data profiling, anomaly investigation and type inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderlens.frames import (
    union_with_labels,
    outer_join_aggregates,
    create_small_df,
    union_all,
)
from orderlens.functions.dates import to_date_key
from orderlens.operators import anomalies, payments, profiling
from orderlens.operators.profiling import Relation
from orderlens.plans.marketplace import Marketplace
from orderlens.session import map_concurrently, materialize
from orderlens.sources.catalog import DAILY_SOURCES
from orderlens.sources.drop import SourceDrop
from orderlens.sources.inference import infer_types, cast_to_inferred_types

# Presumed primary key of each table; profiling checks whether it is actually unique.
CANDIDATE_KEYS = {
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_id", "order_item_id"],
    "raw_payments": ["order_id", "payment_sequential"],
    "raw_reviews": ["review_id"],
    "raw_customers": ["customer_id"],
    "raw_products": ["product_id"],
    "raw_sellers": ["seller_id"],
}


def profile_reports(market: Marketplace) -> dict[str, DataFrame]:
    """Return the initial profiling reports for a source drop, keyed by name."""
    return {
        "profile_sources": source_overview(market),
        "items_per_order": items_per_order(market),
        "orphan_counts": profiling.orphan_counts(parent_relations(market)),
        "rule_violations": anomalies.rule_violations(
            market.items, market.orders, market.order_balances
        ),
        "payment_mix": payments.payment_mix(market.payments),
        "review_scores": profiling.value_distribution(
            market.reviews, "review_score", "review_cnt"
        ),
    }


def anomaly_reports(market: Marketplace) -> dict[str, DataFrame]:
    """Return follow-up reports on anomalies commonly found during profiling, keyed by name."""
    balances = materialize(market.order_balances)
    return {
        "investigate_anomalies": anomaly_overview(market, balances),
        "amount_reconciliation": payments.amount_reconciliation(balances),
        "top_amount_mismatches": payments.top_amount_mismatches(
            balances, market.payments
        ),
        "amount_gap_buckets": payments.amount_gap_buckets(balances),
        "repeated_review_ids": repeated_review_ids(market),
        "incomplete_orders_by_status": anomalies.incomplete_orders_by_status(
            market.orders, balances
        ),
    }


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report as Parquet to a new ``<folder>/<name>``, and return the written reports."""
    spark = next(iter(reports.values())).sparkSession

    def write_report(name: str) -> DataFrame:
        reports[name].hint("rebalance").write.parquet(f"{folder}/{name}")
        return spark.read.schema(reports[name].schema).parquet(f"{folder}/{name}")

    return map_concurrently(spark, write_report, reports)


def source_overview(market: Marketplace) -> DataFrame:
    """Profile row counts, key uniqueness, nulls, buyer and zip fan-out, and date range as (subject, measure, value)."""
    tables = market.sources.daily_text()
    column_stats = profiling.aggregate_per_column(
        tables,
        position="{position}",
        rows="count(*)",
        nulls="count_if({column} IS NULL)",
    )
    row_and_null_counts = column_stats.selectExpr(
        "stack(2, if(position = 1, table_name, NULL), 'rows', double(rows),"
        " concat(table_name, '.', column_name), 'nulls', double(nulls)) AS (subject, measure, value)"
    ).filter("subject IS NOT NULL")
    key_counts = profiling.key_uniqueness(tables, CANDIDATE_KEYS).selectExpr(
        "table_name AS subject",
        "'distinct_keys' AS measure",
        "double(distinct_keys) AS value",
    )
    buyer_fanout = profiling.join_fanout(
        market.customers, "customer_unique_id", places=4
    )
    zip_fanout = profiling.join_fanout(
        market.geolocation, "geolocation_zip_code_prefix"
    )
    date_range = profiling.date_span(market.orders, "order_purchase_timestamp")
    subject_stats = {
        "buyers": buyer_fanout.selectExpr("distinct_keys AS `distinct`", "mean_rows"),
        "zips": zip_fanout.selectExpr(
            "distinct_keys AS `distinct`", "mean_rows", "max_rows"
        ),
        "purchase_days": date_range.select(
            expr("active_days AS `distinct`"),
            to_date_key("first_day").alias("first"),
            to_date_key("last_day").alias("last"),
        ),
    }
    unpivoted_stats = {
        subject: df.unpivot([], None, "measure", "value")
        for subject, df in subject_stats.items()
    }
    return union_all(
        [row_and_null_counts, key_counts, union_with_labels(unpivoted_stats, "subject")]
    )


def anomaly_overview(market: Marketplace, balances: DataFrame) -> DataFrame:
    """Summarize zip and category coverage, payments without items, and unpaid orders with items in one row."""
    zip_coverage = profiling.key_coverage({"zips": zip_relation(market)}).selectExpr(
        "left_keys AS customer_zips",
        "right_keys AS location_zips",
        "shared_keys AS shared_zips",
        "coverage_pct AS zip_coverage_pct",
    )
    return outer_join_aggregates(
        [
            zip_coverage,
            anomalies.translation_coverage(market.products, market.translation),
            anomalies.itemless_order_payments(market.orders, balances),
            anomalies.unpaid_orders_with_items(balances),
        ]
    )


def items_per_order(market: Marketplace) -> DataFrame:
    """Return a histogram of item counts per order."""
    return profiling.group_size_histogram(
        market.items, "order_id", size="items_per_order", count="order_cnt"
    )


def repeated_review_ids(market: Marketplace, k: int = 10) -> DataFrame:
    """Return all rows for the top ``k`` repeated review ids, to tell true duplicates from multi-order reviews."""
    return profiling.duplicate_key_rows(
        market.reviews.drop("review_comment_message"), "review_id", k
    )


def parent_relations(market: Marketplace) -> dict[str, Relation]:
    """Return the expected foreign key relations from child tables to their parents."""
    return {
        "items_orders": Relation(market.items, market.orders, "order_id"),
        "items_products": Relation(market.items, market.products, "product_id"),
        "items_sellers": Relation(market.items, market.sellers, "seller_id"),
        "payments_orders": Relation(market.payments, market.orders, "order_id"),
        "orders_customers": Relation(market.orders, market.customers, "customer_id"),
        "products_translation": Relation(
            market.products.filter("product_category_name IS NOT NULL"),
            market.translation.filter("product_category_name_english IS NOT NULL"),
            "product_category_name",
        ),
    }


def analysis_relations(market: Marketplace) -> dict[str, Relation]:
    """Return the source table joins that analysts are most likely to use."""
    return {
        "orders_items": Relation(market.orders, market.items, "order_id"),
        "orders_payments": Relation(market.orders, market.payments, "order_id"),
        "orders_reviews": Relation(market.orders, market.reviews, "order_id"),
        "orders_customers": Relation(market.orders, market.customers, "customer_id"),
        "customers_geolocation": zip_relation(market),
    }


def zip_relation(market: Marketplace) -> Relation:
    """Return the relation between customers and geolocation samples on zip code prefix."""
    return Relation(
        market.customers,
        market.geolocation,
        "customer_zip_code_prefix",
        "geolocation_zip_code_prefix",
    )


def register_inferred_sources(drop: SourceDrop, prefix: str = "inferred_") -> DataFrame:
    """Register each export as the temp view ``<prefix><table>`` with inferred types, and return those types."""
    tables = map_concurrently(drop.spark, drop.read, DAILY_SOURCES)
    inferred_types = infer_types(tables)
    type_rows = inferred_types.collect()
    for name, raw_df in tables.items():
        sql_types = {
            row.column_name: row.sql_type for row in type_rows if row.table_name == name
        }
        cast_to_inferred_types(raw_df, sql_types).createOrReplaceTempView(prefix + name)
    return create_small_df(
        drop.spark, type_rows, inferred_types.schema.simpleString()
    ).drop("sql_type")
