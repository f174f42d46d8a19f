"""Data profiling and anomaly detection queries for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import anomalies, payments, profiling
from orderlens.plans import exploration
from orderlens.queries.inputs import load_marketplace
from orderlens.session import scratch_dir
from orderlens.sources.catalog import SOURCES, Sources


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profiling reports for an export and return their overview of sizes, keys, nulls and ranges."""
    reports = exploration.profile_reports(load_marketplace(spark, data_dir))
    return exploration.write_reports(reports, scratch_dir(spark, "profile"))[
        "profile_sources"
    ]


def investigate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomaly reports for an export and return their overview of coverage and unreconciled amounts."""
    reports = exploration.anomaly_reports(load_marketplace(spark, data_dir))
    return exploration.write_reports(reports, scratch_dir(spark, "anomalies"))[
        "investigate_anomalies"
    ]


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values in the tables and feeds that would fail type casting in a strict build."""
    sources = Sources.from_parquet(spark, data_dir)
    column_types = {
        name: source.kinds for name, source in SOURCES.items() if source.kinds
    }
    return profiling.malformed_values(
        {name: sources.text(name) for name in column_types}, column_types
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source table, largest first."""
    return profiling.row_counts(Sources.from_parquet(spark, data_dir).daily_text())


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source table's candidate key is unique."""
    return profiling.key_uniqueness(
        Sources.from_parquet(spark, data_dir).daily_text(), exploration.CANDIDATE_KEYS
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each source column."""
    return profiling.null_counts(Sources.from_parquet(spark, data_dir).daily_text())


def identity_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of customer ids with the number of unique buyers."""
    return profiling.identity_cardinality(load_marketplace(spark, data_dir).customers)


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out of a join to the raw geolocation table."""
    return profiling.join_fanout(
        load_marketplace(spark, data_dir).geolocation, "geolocation_zip_code_prefix"
    )


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last purchase dates and the number of days with purchases."""
    return profiling.date_span(
        load_marketplace(spark, data_dir).orders, "order_purchase_timestamp"
    )


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by item count."""
    return exploration.items_per_order(load_marketplace(spark, data_dir))


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders per status."""
    return profiling.value_distribution(
        load_marketplace(spark, data_dir).orders, "order_status", "order_cnt"
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows for six foreign key relationships between the sources."""
    return profiling.orphan_counts(
        exploration.parent_relations(load_marketplace(spark, data_dir))
    )


def join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rows that five common inner joins would silently drop or duplicate."""
    return profiling.join_loss(
        exploration.analysis_relations(load_marketplace(spark, data_dir))
    )


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the left table's distinct keys that have a match in the right table, for five common joins."""
    return profiling.key_coverage(
        exploration.analysis_relations(load_marketplace(spark, data_dir))
    )


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on product categories, their matching English translations and uncategorized products."""
    market = load_marketplace(spark, data_dir)
    return anomalies.translation_coverage(market.products, market.translation)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid prices, impossible or late deliveries, and payment mismatches."""
    market = load_marketplace(spark, data_dir)
    return anomalies.rule_violations(market.items, market.orders, market.order_balances)


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of mismatches between ordered and paid amounts."""
    return payments.amount_reconciliation(
        load_marketplace(spark, data_dir).order_balances
    )


def top_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen orders with the largest difference between ordered and paid amounts."""
    market = load_marketplace(spark, data_dir)
    return payments.top_amount_mismatches(market.order_balances, market.payments)


def amount_gap_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders by the relative difference between ordered and paid amounts, and report their instalments."""
    return payments.amount_gap_buckets(load_marketplace(spark, data_dir).order_balances)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, mean instalments and total value per payment type."""
    return payments.payment_mix(load_marketplace(spark, data_dir).payments)


def top_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated review ids."""
    return profiling.top_duplicate_keys(
        load_marketplace(spark, data_dir).reviews, "review_id"
    )


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for the ten most duplicated review ids."""
    return exploration.repeated_review_ids(load_marketplace(spark, data_dir))


def incomplete_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders without items and orders without payments, per status."""
    market = load_marketplace(spark, data_dir)
    return anomalies.incomplete_orders_by_status(market.orders, market.order_balances)


def unpaid_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders without a payment, per status."""
    market = load_marketplace(spark, data_dir)
    return anomalies.unpaid_orders_by_status(market.orders, market.payments)


def itemless_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders without items, per status."""
    market = load_marketplace(spark, data_dir)
    return anomalies.itemless_orders_by_status(market.orders, market.items)


def itemless_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount paid for orders that have no items."""
    market = load_marketplace(spark, data_dir)
    return anomalies.itemless_order_payments(market.orders, market.order_balances)


def unpaid_orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that have items but no payment."""
    return anomalies.unpaid_orders_with_items(
        load_marketplace(spark, data_dir).order_balances
    )
