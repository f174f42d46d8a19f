"""Incrementally update standalone dimensions, facts and summaries from change feeds, each in its own directory.

Each class wraps one table: ``build`` runs the initial load, and ``merge`` applies a batch. Merges are
idempotent, so an interrupted job can simply be rerun. Warehouse tables use a different layout and
depend on each other; these classes reject them, and ``plans.live`` updates them instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    countDistinct,
    desc,
    expr,
    isnull,
    row_number,
    struct,
    when,
)

from orderlens.frames import union_all
from orderlens.functions.dates import (
    to_date_key,
    key_to_month,
    to_year_month,
    validate_months,
)
from orderlens.functions.money import zero_if_null, total
from orderlens.functions.rules import gmv_cents
from orderlens.keys import filter_by_keys, prefilter_by_keys
from orderlens.operators import dimensions, facts, summaries
from orderlens.operators.dimensions import (
    ADDRESS_RECENCY,
    CUSTOMER_ADDRESS,
    SELLER_VERSION_KEY,
)
from orderlens.operators.facts import PURCHASED
from orderlens.operators.updates import (
    UPDATE_RECENCY,
    apply_order_updates,
    get_latest_updates,
    get_updated_orders_for_buyers,
    with_restatement,
)
from orderlens.plans.marketplace import Marketplace
from orderlens.session import materialize
from orderlens.sources.catalog import DAILY_SOURCES
from orderlens.sources.feed_log import FeedLog
from orderlens.sources.partitioned import DEFAULT_BUCKETS, PartitionedTable, hash_bucket
from orderlens.sources.warehouse import DETAIL_SCHEMAS, SUMMARY_SCHEMAS


class SellerDimension:
    """The SCD Type 2 ``dim_seller`` table. Each version stores its ``move_id`` so only a later move can correct it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        market: Marketplace,
        buckets: int = DEFAULT_BUCKETS,
    ):
        schema = f"{DETAIL_SCHEMAS['dim_seller']}, move_id bigint, bucket int"
        self.table = PartitionedTable(
            spark, path, schema, hash_bucket("seller_id", buckets)
        )
        self.market = market

    def build(self, moves: DataFrame | None = None) -> None:
        """Write the seller history from typed ``moves``, defaulting to the full feed."""
        moves = self.market.seller_moves if moves is None else moves
        versions = dimensions.seller_versions(
            self.market.sellers, moves, self.market.period.history_start
        )
        self.table.overwrite(
            dimensions.with_seller_keys(dimensions.with_validity_intervals(versions))
        )

    def merge(self, moves: DataFrame) -> None:
        """Merge a batch of moves, preserving surrogate keys. A backdated move splits the version it falls in."""
        existing = self.table.rows_to_update()
        (max_key,) = existing.agg(zero_if_null(F.max("seller_key"))).first()
        incoming = dimensions.effective_moves(
            existing.filter("is_current"), moves, self.market.period.history_start
        )
        history = existing.join(
            moves.select("seller_id").distinct(), "seller_id", "left_semi"
        )

        # A version has at most two candidates, existing and incoming. Keep the highest move_id and reuse the existing key.
        version_window = Window.partitionBy(*SELLER_VERSION_KEY)
        candidates = (
            union_all([history, incoming])
            .repartition("seller_id")
            .withColumns(
                {
                    "stored_key": F.max("seller_key").over(version_window),
                    "place": row_number().over(version_window.orderBy(desc("move_id"))),
                }
            )
        )
        versions = dimensions.with_validity_intervals(candidates.filter("place = 1"))
        self.table.upsert(
            dimensions.fill_missing_seller_keys(versions, max_key), ["seller_key"]
        )

    def read(self) -> DataFrame:
        """Return the current state of the dimension."""
        return self.table.rows().drop("move_id")


class CustomerDimension:
    """The ``dim_customer`` table. Each address tracks its source order so only a later order can replace it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        market: Marketplace,
        buckets: int = DEFAULT_BUCKETS,
    ):
        schema = f"{DETAIL_SCHEMAS['dim_customer']}, {PURCHASED} timestamp_ntz, customer_id string, bucket int"
        self.table = PartitionedTable(
            spark, path, schema, hash_bucket("customer_unique_id", buckets)
        )
        self.market = market

    def build(self) -> None:
        """Write the initial dimension from the orders export."""
        self.table.overwrite(dimensions.latest_addresses(self.market.placed_orders))

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert buyers and addresses from typed order updates.

        Returns the merged dimension, with each buyer's change type in ``change``: ``inserted``,
        ``updated`` or ``unchanged``.
        """
        incoming = dimensions.latest_addresses(
            facts.placed_orders(get_latest_updates(updates), self.market.customers)
        )
        existing = self.table.rows_to_update().select(
            "customer_unique_id",
            struct(*ADDRESS_RECENCY).alias("stored_recency"),
            struct(*CUSTOMER_ADDRESS).alias("stored_address"),
        )
        is_new = isnull("stored_recency")
        change_type = when(is_new, "inserted").when(
            struct(*CUSTOMER_ADDRESS) != col("stored_address"), "updated"
        )
        upserts = materialize(
            incoming.join(existing, "customer_unique_id", "left")
            .filter(is_new | (struct(*ADDRESS_RECENCY) > col("stored_recency")))
            .select(*incoming.columns, change_type.alias("change"))
        )
        self.table.upsert(upserts, ["customer_unique_id"])
        changes = upserts.select("customer_unique_id", "change")
        return (
            self.read()
            .join(changes, "customer_unique_id", "left")
            .fillna("unchanged", ["change"])
        )

    def read(self) -> DataFrame:
        """Return the current state of the dimension."""
        return self.table.rows().drop(*ADDRESS_RECENCY)


class DeliveryFact:
    """The ``fact_delivery`` table, partitioned by purchase month because updates mostly affect recent orders.

    An order reassigned to an unknown customer is soft-deleted: a tombstone row with a null customer key
    prevents an older update from reinserting it.
    """

    def __init__(self, spark: SparkSession, path: str, market: Marketplace):
        schema = f"{DETAIL_SCHEMAS['fact_delivery']}, updated_at timestamp_ntz, update_id bigint, purchase_month string"
        self.table = PartitionedTable(
            spark, path, schema, key_to_month("purchase_date_key")
        )
        self.market = market

    def build(self) -> None:
        """Write the initial fact table from the orders export."""
        null_update_columns = [
            "cast(NULL AS timestamp_ntz) AS updated_at",
            "bigint(NULL) AS update_id",
        ]
        self.table.overwrite(
            self.market.fact_delivery.selectExpr("*", *null_update_columns)
        )

    def merge(self, updates: DataFrame) -> None:
        """Rebuild and upsert rows for orders whose typed ``updates`` are newer than any already applied."""
        applied = self.table.rows_to_update().filter("update_id IS NOT NULL")
        applied = applied.select("order_id", struct(*UPDATE_RECENCY).alias("applied"))
        new_updates = materialize(
            get_latest_updates(updates)
            .join(applied, "order_id", "left")
            .filter(isnull("applied") | (struct(*UPDATE_RECENCY) > col("applied")))
        )
        payments = self.market.payments.join(new_updates, "order_id", "left_semi")
        rebuilt = facts.fact_delivery(
            facts.placed_orders(new_updates, self.market.customers), payments
        )
        self.table.upsert(
            new_updates.select("order_id", *UPDATE_RECENCY).join(
                rebuilt, "order_id", "left"
            ),
            ["order_id"],
        )

    def read(self) -> DataFrame:
        """Return the current state of the fact table, with the ``last_update_id`` applied to each order."""
        active_rows = self.table.rows().filter("customer_key IS NOT NULL")
        return active_rows.drop("updated_at").withColumnRenamed(
            "update_id", "last_update_id"
        )


class TradeDaily:
    """The ``trade_daily`` table, recomputed only for the dates affected by order updates."""

    def __init__(self, spark: SparkSession, path: str, market: Marketplace):
        self.table = trade_daily_table(spark, path)
        self.log = FeedLog(spark, path, "order_updates")
        self.market = market

    def build(self) -> None:
        """Write the initial summary from the orders export."""
        self.table.overwrite(self.market.trade_daily)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Restate the summary for a batch of typed updates, preserving updates from earlier batches.

        Returns the merged summary, with each day's ``gmv_change`` and ``is_restated`` flag.
        """
        market = self.market
        previous = materialize(self.table.rows_to_update())
        with self.log.applying(updates) as pending:
            if pending is not None:
                versions = _get_all_order_versions(market.orders, self.log, pending)
                affected_dates = materialize(
                    versions.select(to_date_key(PURCHASED).alias("date_key"))
                    .dropna()
                    .distinct()
                )
                # Safe to broadcast: there is at most one row per calendar day.
                affected_orders = apply_order_updates(
                    market.orders, self.log.rows()
                ).join(
                    broadcast(affected_dates),
                    to_date_key(PURCHASED) == col("date_key"),
                    "left_semi",
                )
                placed_orders = facts.placed_orders(affected_orders, market.customers)
                items = facts.sales_items(
                    market.items,
                    placed_orders,
                    market.sellers,
                    market.period.history_start,
                )
                self.table.replace_keys(affected_dates, summaries.trade_daily(items))
        return with_restatement(self.read(), previous, "date_key", "gmv")

    def read(self) -> DataFrame:
        """Return the current state of the summary."""
        return self.table.rows()


class UserSummary:
    """The ``user_summary`` table, recomputed only for buyers affected by order updates. The anchor date is fixed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        market: Marketplace,
        buckets: int = DEFAULT_BUCKETS,
    ):
        schema = f"{SUMMARY_SCHEMAS['user_summary']}, bucket int"
        self.table = PartitionedTable(
            spark, path, schema, hash_bucket("customer_unique_id", buckets)
        )
        self.log = FeedLog(spark, path, "order_updates")
        self.market = market

    def build(self) -> None:
        """Write the initial summary from the orders export."""
        self.table.overwrite(self.market.user_summary)

    def merge(self, updates: DataFrame) -> None:
        """Restate the summary for a batch of typed updates, preserving updates from earlier batches."""
        market = self.market
        self.table.rows_to_update()
        with self.log.applying(updates) as pending:
            if pending is None:
                return
            customer_ids = materialize(
                _get_all_order_versions(market.orders, self.log, pending)
                .select("customer_id")
                .distinct()
            )
            accounts = facts.placed_orders(
                customer_ids, prefilter_by_keys(market.customers, customer_ids)
            )
            buyers = materialize(accounts.select("customer_unique_id").distinct())
            placed_orders = materialize(
                get_updated_orders_for_buyers(
                    market.orders, self.log.rows(), market.customers, buyers
                )
            )
            order_items = prefilter_by_keys(
                market.items, placed_orders.select("order_id")
            )
            items = facts.sales_items(
                order_items, placed_orders, market.sellers, market.period.history_start
            )
            restated = summaries.user_summary(
                facts.order_milestones(placed_orders), items, market.period.anchor
            )
            self.table.replace_keys(buyers, restated)

    def read(self) -> DataFrame:
        """Return the current state of the summary."""
        return self.table.rows()


class ItemFact:
    """The ``fact_order_item`` table, partitioned by purchase month so that any month can be backfilled.

    All months must take their surrogate keys from the same ``dim_seller``. Pass the stored dimension if moves
    have arrived since the initial load; by default it is built from the sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        market: Marketplace,
        dim_seller: DataFrame | None = None,
    ):
        schema = f"{DETAIL_SCHEMAS['fact_order_item']}, purchase_month string"
        self.table = PartitionedTable(spark, path, schema, key_to_month("date_key"))
        self.market = market
        self.dim_seller = market.dim_seller if dim_seller is None else dim_seller

    def months(self) -> list[str]:
        """Return the sorted ``yyyy-MM`` purchase months present in the sources."""
        purchase_months = (
            self.market.orders.select(to_year_month(PURCHASED)).dropna().distinct()
        )
        return sorted(month for (month,) in purchase_months.collect())

    def backfill(self, months: Sequence[str]) -> None:
        """Load the given ``yyyy-MM`` months from the sources, overwriting only those partitions."""
        validate_months(months)
        if not months:
            return
        # Filter on the raw string for predicate pushdown. Timestamps with leading spaces sort before "!".
        raw_ts = col(PURCHASED)
        candidates = self.market.sources.text("raw_orders").filter(
            raw_ts.between(min(months), f"{max(months)}~") | (raw_ts < "!")
        )
        orders = (
            DAILY_SOURCES["raw_orders"]
            .typed(candidates)
            .filter(to_year_month(PURCHASED).isin(list(months)))
        )
        placed_orders = facts.placed_orders(orders, self.market.customers)
        self.table.replace_partitions(
            facts.fact_order_item(self.market.items, placed_orders, self.dim_seller),
            months,
        )

    def read(self) -> DataFrame:
        """Return the current state of the fact table."""
        return self.table.rows()

    def inventory(self) -> DataFrame:
        """Return row, order and seller version counts and GMV for each month partition."""
        return (
            self.table.read()
            .groupBy("purchase_month")
            .agg(
                count("*").alias("row_cnt"),
                countDistinct("order_id").alias("order_cnt"),
                countDistinct("seller_key").alias("seller_key_cnt"),
                total(gmv_cents()).alias("gmv"),
            )
        )


def trade_daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return an updatable ``trade_daily`` table, partitioned by year because it has only one row per day."""
    schema = f"{SUMMARY_SCHEMAS['trade_daily']}, year int"
    return PartitionedTable(spark, path, schema, expr("int(date_key div 10000)"))


def _get_all_order_versions(
    orders: DataFrame, log: FeedLog, updates: DataFrame
) -> DataFrame:
    """Return all versions of the updated orders, since changing a date or buyer affects both the old and new one."""
    return filter_by_keys(
        union_all([orders, log.rows()]), updates.select("order_id").distinct()
    )
