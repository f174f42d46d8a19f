"""Streaming jobs for order updates. Each job stores its tables and checkpoint under one root path."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from orderlens.frames import union_with_labels, union_all
from orderlens.functions.dates import to_year_month
from orderlens.functions.parsing import is_malformed
from orderlens.functions.rules import on_time_flag
from orderlens.operators.updates import UPDATE_RECENCY
from orderlens.session import materialized
from orderlens.sources.catalog import FEEDS
from orderlens.sources.partitioned import PartitionedTable
from orderlens.streaming import runner

FEED = FEEDS["order_updates"]


class UpdateLanding:
    """Ingests deduplicated updates by arrival date and quarantines those that would fail downstream type casts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        arrival_date = expr("date(received_at)")
        self.landed = PartitionedTable(
            spark, f"{root}/landed", f"{FEED.schema}, dt date", arrival_date
        )
        quarantine_schema = f"{FEED.schema}, bad_column string, dt date"
        self.quarantine = PartitionedTable(
            spark, f"{root}/quarantine", quarantine_schema, arrival_date
        )

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw updates."""
        return runner.start(
            updates,
            lambda batch_df, _: self._append_unseen(batch_df),
            self.root,
            interval,
        )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read updates with their ``destination`` and any ``bad_column``, optionally filtered by arrival date."""
        destinations = {
            "landed": self.landed.read(dates),
            "quarantine": self.quarantine.read(dates),
        }
        return union_with_labels(destinations, "destination")

    def _append_unseen(self, batch_df: DataFrame) -> None:
        """Append the updates that have not been ingested yet.

        A duplicate has the same arrival timestamp as its original, however late it is delivered, so only
        the batch's date partitions need to be scanned. This avoids unbounded streaming state, and a
        replayed batch is deduplicated in the same way.
        """
        dates = [
            dt
            for (dt,) in batch_df.selectExpr("date(received_at)").distinct().collect()
        ]
        existing_df = self.read(dates)
        first_malformed = coalesce(
            *(when(is_malformed(name, kind), name) for name, kind in FEED.kinds.items())
        )
        new_updates = batch_df.distinct().join(existing_df, "update_id", "left_anti")
        with materialized(
            new_updates.withColumn("bad_column", first_malformed), self.spark
        ) as validated_df:
            self.landed.append(validated_df.filter("bad_column IS NULL"))
            self.quarantine.append(validated_df.filter("bad_column IS NOT NULL"))


class SeenUpdates:
    """Deduplication table with selected columns of each processed update and the ID of its first batch.

    A duplicate has the same event time as its original, so a batch is only checked against its own date partitions.
    This avoids a state store that retains every ID, and duplicates within a batch are reduced before any shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, *columns: str):
        schema = ", ".join(
            [
                "update_id bigint, updated_at timestamp_ntz",
                *columns,
                "batch_id bigint, day date",
            ]
        )
        self.table = PartitionedTable(
            spark, f"{root}/seen", schema, expr("date(updated_at)")
        )

    def record(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Append the new rows from the deduplicated ``updates`` and return all stored rows for the batch's dates."""
        dates = [
            dt
            for (dt,) in updates.select(self.table.partition_value).distinct().collect()
        ]
        new_updates = updates.join(self.table.read(dates), "update_id", "left_anti")
        self.table.append(new_updates.selectExpr("*", f"{batch_id}L AS batch_id"))
        return self.table.read(dates)


class OrderState:
    """Maintains each order's current status and on-time flag, handling out-of-order updates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.seen = SeenUpdates(spark, root)
        schema = """
            order_id string, last_update_id bigint, updated_at timestamp_ntz, order_status string, is_on_time int,
            update_cnt bigint, batch_id bigint, updated_month string"""
        self.table = PartitionedTable(
            spark, f"{root}/orders", schema, to_year_month("updated_at")
        )

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw updates."""
        return runner.start(FEED.typed(updates), self._apply_batch, self.root, interval)

    def read(self) -> DataFrame:
        """Return the current state, one row per order."""
        return self.table.rows().drop("batch_id")

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's new updates into the order state, skipping orders it has already been applied to."""
        with materialized(batch_df.distinct(), self.spark) as updates:
            new_updates = self.seen.record(updates, batch_id).filter(
                f"batch_id = {batch_id}"
            )
            batch_states = order_states(
                updates.join(new_updates, "update_id", "left_semi")
            )
            existing_states = self.table.rows_to_update(must_exist=False).join(
                updates, "order_id", "left_semi"
            )
            latest = F.max(
                struct("updated_at", "last_update_id", "order_status", "is_on_time")
            ).alias("newest")
            merged_states = (
                union_all([existing_states, batch_states])
                .groupBy("order_id")
                .agg(
                    latest,
                    F.sum("update_cnt").alias("update_cnt"),
                    F.max("batch_id").alias("applied"),
                )
                .filter(f"NOT applied <=> {batch_id}")
                .selectExpr(
                    "order_id", "newest.*", "update_cnt", f"{batch_id}L AS batch_id"
                )
            )
            with materialized(merged_states, self.spark) as changes:
                self.table.upsert(changes, ["order_id"])


class StatusWindows:
    """Maintains operations dashboard counts of the orders reaching each status per hourly event-time window."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.seen = SeenUpdates(
            spark, root, "received_at timestamp_ntz", "order_status string"
        )
        schema = """
            window_start timestamp_ntz, order_status string, update_cnt bigint, late_cnt bigint,
            max_lag_seconds bigint, window_month string"""
        self.table = PartitionedTable(
            spark, f"{root}/windows", schema, to_year_month("window_start")
        )

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw updates."""
        return runner.start(updates, self._apply_batch, self.root, interval)

    def read(self) -> DataFrame:
        """Return one row per hourly window and status."""
        return self.table.rows()

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the hourly windows for the batch's event dates from all updates recorded for those dates."""
        deduplicated_df = batch_df.select(
            "update_id", "updated_at", "received_at", "order_status"
        ).distinct()
        with (
            materialized(deduplicated_df, self.spark) as updates,
            materialized(
                status_windows(self.seen.record(updates, batch_id)), self.spark
            ) as windows,
        ):
            self.table.upsert(windows, ["window_start", "order_status"])


def order_states(updates: DataFrame) -> DataFrame:
    """Return each order's latest state and update count from deduplicated, typed updates."""
    on_time = on_time_flag(
        "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    latest = F.max(struct(*UPDATE_RECENCY, "order_status", "is_on_time"))
    return (
        updates.select(
            "order_id", *UPDATE_RECENCY, "order_status", on_time.alias("is_on_time")
        )
        .groupBy("order_id")
        .agg(latest.alias("newest"), count("*").alias("update_cnt"))
        .selectExpr(
            "order_id",
            "newest.update_id AS last_update_id",
            "newest.updated_at",
            "newest.order_status",
            "newest.is_on_time",
            "update_cnt",
        )
    )


def status_windows(updates: DataFrame) -> DataFrame:
    """Aggregate deduplicated updates by hour and status: total count, count received after the window, and max lag."""
    return (
        updates.select("update_id", "updated_at", "received_at", "order_status")
        .withColumn("hour", window("updated_at", "1 hour"))
        .groupBy(expr("hour.start AS window_start"), "order_status")
        .agg(
            count("*").alias("update_cnt"),
            expr("count_if(received_at >= hour.end) AS late_cnt"),
            expr("max(cast(received_at - updated_at AS bigint)) AS max_lag_seconds"),
        )
    )
