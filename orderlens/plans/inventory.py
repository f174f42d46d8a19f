"""Statistics computed from the stored warehouse tables, reporting the output of each layer build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from orderlens.frames import union_with_labels, outer_join_aggregates, union_all
from orderlens.functions.money import amount, to_cents, zero_if_null, total
from orderlens.keys import prefilter_by_keys
from orderlens.operators.profiling import aggregate_per_column
from orderlens.session import map_concurrently
from orderlens.sources.snapshots import Layer, batch_date, read_snapshot
from orderlens.sources.warehouse import Warehouse

# The (order count, amount) columns to sum for each summary table.
SUMMARY_TOTALS = {
    "trade_daily": ("order_cnt", "gmv"),
    "payment_daily": ("paid_order_cnt", "payment_flow"),
    "user_summary": ("order_cnt", "monetary"),
    "product_summary": ("sold_order_cnt", "product_gmv"),
}

# The (base, hit) expressions to sum for each mart: its overall count and the subset it reports on.
MART_TOTALS = {
    "trade_trend": ("order_cnt", "delivered_order_cnt"),
    "repurchase": ("user_cnt", "repurchase_user_cnt"),
    "retention_cohort": ("cohort_size", "retained_cnt"),
    "rfm_segment": ("order_cnt", "int(rfm_segment = 'key_value')"),
}

# The change report sums the first of these columns that a table contains.
CHANGE_TOTALS = ("gmv", "payment_flow", "product_gmv", "recency_days")


def landing_inventory(landing: Layer) -> DataFrame:
    """Return row, null and byte counts per landing column, for reconciliation against the exports."""

    def compute_stats(name: str) -> DataFrame:
        table = read_snapshot(landing.spark, landing.path(name))
        return aggregate_per_column(
            {name: table.drop("dt")},
            dt=f"DATE '{batch_date(table)}'",
            row_cnt="count(*)",
            null_cnt="count_if({column} IS NULL)",
            byte_cnt="coalesce(sum(octet_length({column})), 0)",
        )

    return union_all(
        map_concurrently(landing.spark, compute_stats, landing.schemas).values()
    )


def detail_inventory(detail: Layer) -> DataFrame:
    """Count the rows, distinct first-column values and null cells of each detail table."""

    def build_metrics(name: str) -> list[Column]:
        columns = detail.columns(name)
        key_count_sql = (
            f"count(DISTINCT {columns[0]}) + least(count_if({columns[0]} IS NULL), 1)"
        )
        null_count_sql = " + ".join(f"int({column} IS NULL)" for column in columns)
        return [
            expr(f"{key_count_sql} AS key_cnt"),
            expr(f"coalesce(sum({null_count_sql}), 0) AS null_cells"),
        ]

    return _build_inventory(
        detail, {name: build_metrics(name) for name in detail.schemas}
    )


def summary_inventory(summary: Layer) -> DataFrame:
    """Return the row count, total orders and total amount of each summary table."""
    metrics = {
        name: [
            zero_if_null(F.sum(count_col)).alias("order_total"),
            total(to_cents(amount_col)).alias("amount_total"),
        ]
        for name, (count_col, amount_col) in SUMMARY_TOTALS.items()
    }
    return _build_inventory(summary, metrics)


def mart_inventory(mart: Layer) -> DataFrame:
    """Return each mart's row count and the base and hit totals defined in ``MART_TOTALS``."""
    metrics = {
        name: [
            expr(f"coalesce(sum({base_sql}), 0) AS base_total"),
            expr(f"coalesce(sum({hit_sql}), 0) AS hit_total"),
        ]
        for name, (base_sql, hit_sql) in MART_TOTALS.items()
    }
    return _build_inventory(mart, metrics)


def warehouse_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the batch date and row count of all 26 tables, showing the progress of the last refresh."""
    inventories = {
        name: _build_inventory(layer, dict.fromkeys(layer.schemas, ()))
        for name, layer in warehouse.layers.items()
    }
    return union_with_labels(inventories, "layer")


def change_inventory(
    warehouse: Warehouse,
    previous: Mapping[str, DataFrame],
    previous_files: Mapping[str, set[str]] | None = None,
) -> DataFrame:
    """Return each table's row count, rows added and removed since a previous snapshot, and total.

    An updated row counts as both added and removed. ``previous_files`` holds each table's ``own_files`` at snapshot
    time. If a table still has those files, rows absent from its change log are unchanged and are excluded from the
    comparison to avoid shuffling them.
    """

    def compute_stats(name: str) -> DataFrame:
        current = warehouse.read(name)
        changed_keys = previous_files and warehouse.layer_of(name).changed_keys(
            name, previous_files[name]
        )
        combined = current.withColumn("is_now", lit(True)).unionByName(
            previous[name].withColumn("is_now", lit(False))
        )
        count_exprs = expr("count_if(is_now) AS now"), expr(
            "count_if(NOT is_now) AS was"
        )
        counts = (
            (prefilter_by_keys(combined, changed_keys) if changed_keys else combined)
            .groupBy(current.columns)
            .agg(*count_exprs)
        )
        differences = counts.agg(
            expr("coalesce(sum(greatest(now - was, 0)), 0) AS added_cnt"),
            expr("coalesce(sum(greatest(was - now, 0)), 0) AS removed_cnt"),
        )
        total_col = next(
            (column for column in CHANGE_TOTALS if column in current.columns),
            "double(NULL)",
        )
        totals = current.agg(
            count("*").alias("row_cnt"),
            amount(F.sum(to_cents(total_col))).alias("total"),
        )
        return outer_join_aggregates([totals, differences]).select(
            "row_cnt", "added_cnt", "removed_cnt", "total"
        )

    return union_with_labels(
        map_concurrently(warehouse.detail.spark, compute_stats, previous), "table_name"
    )


def _build_inventory(
    layer: Layer, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    def compute_stats(name: str) -> DataFrame:
        table = layer.snapshot(name)
        return table.agg(
            lit(batch_date(table)).alias("dt"),
            count("*").alias("row_cnt"),
            *metrics[name],
        )

    return union_with_labels(
        {name: compute_stats(name) for name in metrics}, "table_name"
    )
