"""Apply change feeds incrementally to the warehouse tables between full refreshes.

After each call the detail, summary and mart tables match a full rebuild from the updated sources. Only the rows
affected by a batch are written, except in tables that depend on all buyers or on the latest date in the data:
the date dimension, the buyer summary and the marts. An interrupted call is completed by the next one.

A full refresh rebuilds the tables from its export and discards applied batches, so replay any that the export lacks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from orderlens.frames import null_safe_semi_join, union_all
from orderlens.functions.dates import (
    to_date_key,
    key_to_month,
    to_year_month,
    validate_months,
)
from orderlens.functions.money import zero_if_null
from orderlens.keys import filter_by_keys, prefilter_by_keys
from orderlens.operators import dimensions, facts, history, summaries
from orderlens.operators.dimensions import SELLER_VERSION_KEY
from orderlens.operators.facts import APPROVED, PURCHASED
from orderlens.operators.updates import (
    apply_order_updates,
    get_updated_orders_for_buyers,
)
from orderlens.period import Period
from orderlens.plans import layers
from orderlens.plans.marketplace import Marketplace
from orderlens.session import map_concurrently, materialize, run_concurrently
from orderlens.sources.catalog import Sources
from orderlens.sources.feed_log import FeedLog
from orderlens.sources.warehouse import Warehouse


class LiveWarehouse:
    """Incrementally updates a warehouse. ``sources`` are those it was built from, by default its landing layer."""

    def __init__(self, warehouse: Warehouse, sources: Sources | None = None):
        self.spark = warehouse.detail.spark
        self.warehouse = warehouse
        self.detail = warehouse.detail
        self.export = Marketplace(
            sources or Sources(warehouse.landing.read), layers.load_period(self.detail)
        )

    def apply_order_updates(self, updates: DataFrame) -> None:
        """Upsert each order from its latest typed update received so far. The period ends on the last purchase date."""
        with self._order_log().applying(updates) as pending:
            if pending is not None:
                self._restate(pending.select("order_id"))

    def backfill(self, months: Sequence[str]) -> None:
        """Reload orders purchased in the given ``yyyy-MM`` months from the sources, preserving applied updates."""
        validate_months(months)
        stored_orders = self.detail.read("fact_delivery").filter(
            key_to_month("purchase_date_key").isin(list(months))
        )
        current_orders = apply_order_updates(
            self.export.orders, self._order_log().rows()
        )
        orders_to_load = current_orders.filter(
            to_year_month(PURCHASED).isin(list(months))
        )
        self._restate(
            stored_orders.select("order_id").union(orders_to_load.select("order_id"))
        )

    def apply_seller_moves(self, moves: DataFrame) -> None:
        """Merge typed moves into ``dim_seller`` and rekey order items to the seller version valid at purchase."""
        self.merge_seller_moves(moves)
        self.rekey_items()

    def merge_seller_moves(self, moves: DataFrame) -> None:
        """Recompute the SCD2 history of sellers that have moved, preserving existing surrogate keys."""
        table = self.detail.updatable("dim_seller")
        move_log = layers.seller_move_log(self.detail)
        with move_log.applying(moves) as pending:
            if pending is None:
                return
            stored = table.rows_to_update()
            (max_key,) = stored.agg(zero_if_null(F.max("seller_key"))).first()
            sellers = null_safe_semi_join(
                self.export.sellers, pending.select("seller_id")
            )
            versions = dimensions.seller_history(
                sellers, move_log.rows(), self.export.period.history_start
            )
            keys = stored.selectExpr(*SELLER_VERSION_KEY, "seller_key AS stored_key")
            keyed = dimensions.fill_missing_seller_keys(
                versions.join(keys, list(SELLER_VERSION_KEY), "left"), max_key
            )
            table.upsert(keyed, ["seller_key"])

    def rekey_items(self) -> None:
        """Reassign seller keys on stored items whose seller version now ends before their purchase date."""
        table = self.detail.updatable("fact_order_item")
        versions = self.detail.read("dim_seller")
        items = table.rows_to_update()
        order_ids = materialize(
            history.find_items_with_stale_seller_key(items, versions)
            .select("order_id")
            .distinct()
        )
        if not order_ids.isEmpty():
            table.replace_keys(
                order_ids,
                history.reassign_seller_keys(
                    null_safe_semi_join(items, order_ids), versions
                ),
            )

    def compact(self) -> None:
        """Merge all pending changes into the base files so that plain Parquet readers see them."""
        for layer in (self.detail, self.warehouse.summary):
            map_concurrently(
                self.spark,
                lambda name, layer=layer: layer.updatable(name).compact(),
                layer.schemas,
            )

    def _order_log(self) -> FeedLog:
        return FeedLog(self.spark, self.detail.path("fact_delivery"), "order_updates")

    def _restate(self, order_ids: DataFrame) -> None:
        export = self.export
        affected_ids = materialize(order_ids.distinct())
        updates = self._order_log().rows()
        bounds_expr = (
            f"explode(array(min({PURCHASED}), max({PURCHASED}))) AS {PURCHASED}"
        )
        exported, updated, purchase_bounds = run_concurrently(
            self.spark,
            lambda: materialize(filter_by_keys(export.orders, affected_ids)),
            lambda: materialize(filter_by_keys(updates, affected_ids)),
            lambda: materialize(
                apply_order_updates(export.orders, updates).selectExpr(bounds_expr)
            ),
        )
        versions = union_all([exported, updated])
        customers = materialize(
            prefilter_by_keys(export.customers, versions.select("customer_id"))
        )
        affected_keys, placed_orders, (last_day,) = run_concurrently(
            self.spark,
            lambda: self._scope(affected_ids, facts.placed_orders(versions, customers)),
            lambda: materialize(
                facts.placed_orders(apply_order_updates(exported, updated), customers)
            ),
            lambda: purchase_bounds.selectExpr(f"date(max({PURCHASED}))").first(),
        )
        period = replace(export.period, last_day=last_day or export.period.last_day)
        dt = self.detail.batch_date("fact_delivery")
        self._restate_detail(
            affected_ids, placed_orders, updates, affected_keys["customer_unique_id"]
        )
        self.detail.write("dim_date", dimensions.dim_date(purchase_bounds), dt)
        self._restate_summaries(affected_keys, period)
        layers.store_period(self.detail, period)
        layers.build_mart_layer(
            self.detail, self.warehouse.summary, self.warehouse.mart, dt, period
        )

    def _scope(self, order_ids: DataFrame, versions: DataFrame) -> dict[str, DataFrame]:
        """Return the buyer, date and product keys affected by any version of the given orders.

        All versions are included because an interrupted call may have left the stored facts partially updated.
        """
        key_dfs = [
            versions.select(
                "customer_unique_id",
                to_date_key(PURCHASED).alias("purchase_day"),
                to_date_key(APPROVED).alias("approval_day"),
            ),
            filter_by_keys(self.detail.read("fact_delivery"), order_ids).select(
                expr("customer_key AS customer_unique_id"),
                expr("purchase_date_key AS purchase_day"),
                to_date_key(APPROVED).alias("approval_day"),
            ),
            filter_by_keys(self.export.items, order_ids).select("product_id"),
            filter_by_keys(self.detail.read("fact_order_item"), order_ids).selectExpr(
                "product_key AS product_id"
            ),
        ]
        all_keys = materialize(union_all(key_dfs))
        return map_concurrently(
            self.spark,
            lambda name: materialize(all_keys.select(name).distinct()),
            all_keys.columns,
        )

    def _restate_detail(
        self,
        order_ids: DataFrame,
        placed_orders: DataFrame,
        updates: DataFrame,
        buyers: DataFrame,
    ) -> None:
        export, detail = self.export, self.detail
        items = prefilter_by_keys(export.items, order_ids)
        payments = prefilter_by_keys(export.payments, order_ids)
        buyer_orders, review_ids = run_concurrently(
            self.spark,
            lambda: get_updated_orders_for_buyers(
                export.orders, updates, export.customers, buyers
            ),
            lambda: materialize(
                prefilter_by_keys(export.reviews, order_ids).select("review_id")
            ),
        )
        changes = {
            "fact_order_item": (
                order_ids,
                facts.fact_order_item(items, placed_orders, detail.read("dim_seller")),
            ),
            "fact_payment": (order_ids, facts.fact_payment(payments, placed_orders)),
            # Detecting a reused review ID also requires its rows from unaffected orders.
            "fact_review": (
                order_ids,
                facts.fact_review(
                    prefilter_by_keys(export.reviews, review_ids), placed_orders
                ),
            ),
            "fact_delivery": (order_ids, facts.fact_delivery(placed_orders, payments)),
            "dim_customer": (buyers, dimensions.dim_customer(buyer_orders)),
        }
        map_concurrently(
            self.spark,
            lambda name: detail.updatable(name).replace_keys(*changes[name]),
            changes,
        )

    def _restate_summaries(
        self, affected_keys: dict[str, DataFrame], period: Period
    ) -> None:
        items, payments, reviews, orders, products = map(
            self.detail.read, layers.SUMMARY_INPUTS
        )
        summary = self.warehouse.summary
        product_ids = affected_keys["product_id"]
        sales_days = affected_keys["purchase_day"].toDF("date_key")
        approval_days = affected_keys["approval_day"].toDF("date_key")
        buyers = affected_keys["customer_unique_id"].toDF("customer_key")
        units = prefilter_by_keys(items, product_ids.toDF("product_key"))
        product_inputs = (
            filter_by_keys(products, product_ids),
            units,
            prefilter_by_keys(reviews, units.select("order_id")),
        )
        changes = {
            "trade_daily": (
                sales_days,
                summaries.trade_daily(filter_by_keys(items, sales_days)),
            ),
            "payment_daily": (
                approval_days,
                summaries.payment_daily(filter_by_keys(payments, approval_days)),
            ),
            "product_summary": (
                product_ids,
                summaries.product_summary(*product_inputs),
            ),
            "user_summary": (
                affected_keys["customer_unique_id"],
                summaries.user_summary(
                    filter_by_keys(orders, buyers),
                    prefilter_by_keys(items, buyers),
                    period.anchor,
                ),
            ),
        }
        map_concurrently(
            self.spark,
            lambda name: summary.updatable(name).replace_keys(*changes[name]),
            changes,
        )

        table = summary.updatable("user_summary")
        recency = datediff(lit(period.anchor), "last_order_date")
        stored = table.rows_to_update()
        # A new anchor date changes every buyer. Rewrite the table, since change log rows are shuffled on every read.
        if not stored.filter(col("recency_days") != recency).isEmpty():
            table.rewrite(stored.withColumn("recency_days", recency.cast("bigint")))
