"""Warehouse tables defined as DataFrames over one source snapshot, without writing to storage."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import dimensions, facts, marts, summaries
from orderlens.operators.payments import order_balances
from orderlens.period import Period
from orderlens.session import WAREHOUSE_DEFAULTS, apply_defaults, materialize
from orderlens.sources.catalog import Sources


def _typed(name: str) -> property:
    return property(
        lambda self: self.sources.typed(name),
        doc=f"``{name}`` with its numbers and times parsed.",
    )


class Marketplace:
    """Defines the inputs of each table. Each table is named after the operator that builds it.

    ``period`` defaults to the date range of the purchases.
    """

    def __init__(self, sources: Sources, period: Period | None = None):
        self.sources = sources
        self._given_period = period
        self._shares_orders = False

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, period: Period | None = None
    ) -> Marketplace:
        """Create a marketplace from the source tables at ``<data_dir>/<name>.parquet``."""
        return cls(
            Sources.from_parquet(apply_defaults(spark, WAREHOUSE_DEFAULTS), data_dir),
            period,
        )

    @cached_property
    def period(self) -> Period:
        return self._given_period or Period.covering(self.orders)

    def share_orders(self) -> None:
        """Materialize the join of parsed orders and customers once, for reuse by tables requested afterwards."""
        if not self._shares_orders:
            self.placed_orders, self._shares_orders = (
                materialize(self.placed_orders),
                True,
            )

    orders = _typed("raw_orders")
    items = _typed("raw_order_items")
    payments = _typed("raw_payments")
    reviews = _typed("raw_reviews")
    customers = _typed("raw_customers")
    products = _typed("raw_products")
    sellers = _typed("raw_sellers")
    geolocation = _typed("raw_geolocation")
    translation = _typed("raw_category_translation")
    seller_moves = _typed("seller_moves")
    order_updates = _typed("order_updates")

    @cached_property
    def placed_orders(self) -> DataFrame:
        return facts.placed_orders(self.orders, self.customers)

    @cached_property
    def order_balances(self) -> DataFrame:
        return order_balances(self.items, self.payments)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.orders)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dimensions.dim_seller(
            self.sellers, self.seller_moves, self.period.history_start
        )

    @cached_property
    def seller_history(self) -> DataFrame:
        return dimensions.seller_history(
            self.sellers, self.seller_moves, self.period.history_start
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.placed_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.products, self.translation)

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return dimensions.dim_geolocation(self.geolocation)

    @cached_property
    def fact_order_item(self) -> DataFrame:
        return facts.fact_order_item(self.items, self.placed_orders, self.dim_seller)

    @cached_property
    def sales_items(self) -> DataFrame:
        return facts.sales_items(
            self.items, self.placed_orders, self.sellers, self.period.history_start
        )

    @cached_property
    def fact_payment(self) -> DataFrame:
        return facts.fact_payment(self.payments, self.placed_orders)

    @cached_property
    def fact_review(self) -> DataFrame:
        return facts.fact_review(self.reviews, self.placed_orders)

    @cached_property
    def fact_delivery(self) -> DataFrame:
        return facts.fact_delivery(self.placed_orders, self.payments)

    @cached_property
    def order_milestones(self) -> DataFrame:
        return facts.order_milestones(self.placed_orders)

    @cached_property
    def trade_daily(self) -> DataFrame:
        return summaries.trade_daily(self.sales_items)

    @cached_property
    def user_summary(self) -> DataFrame:
        return summaries.user_summary(
            self.order_milestones, self.sales_items, self.period.anchor
        )

    @cached_property
    def product_summary(self) -> DataFrame:
        # Items only reference known orders, so the reviews can be used without building fact_review first.
        return summaries.product_summary(
            self.dim_product, self.sales_items, self.reviews
        )

    @cached_property
    def retention_cohort(self) -> DataFrame:
        return marts.retention_cohort(self.order_milestones, self.period)

    @cached_property
    def rfm_segment(self) -> DataFrame:
        return marts.rfm_segment(self.user_summary)

    def unkeyed(self, table: str) -> DataFrame:
        """Return a detail table's rows without seller surrogate keys, which avoids building the seller dimension."""
        return getattr(
            self,
            {"dim_seller": "seller_history", "fact_order_item": "sales_items"}.get(
                table, table
            ),
        )
