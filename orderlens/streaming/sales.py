"""Streaming jobs for items and payments. Each job stores its tables and checkpoint under one root path."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, when
from pyspark.sql.streaming import StreamingQuery

from orderlens.frames import union_all
from orderlens.functions.dates import key_to_month
from orderlens.functions.money import amount
from orderlens.operators.facts import PURCHASE_COLUMNS, sales_items
from orderlens.operators.payments import is_mismatch, order_balances
from orderlens.operators.summaries import order_totals, aggregate_daily_trade
from orderlens.plans.incremental import trade_daily_table
from orderlens.plans.marketplace import Marketplace
from orderlens.session import materialize, materialized
from orderlens.sources.catalog import DAILY_SOURCES
from orderlens.sources.partitioned import DEFAULT_BUCKETS, PartitionedTable, hash_bucket
from orderlens.streaming import runner

ITEMS = DAILY_SOURCES["raw_order_items"]
PAYMENTS = DAILY_SOURCES["raw_payments"]

_TOTALS = ("item_cnt", "gmv_cents", "price_cents", "freight_cents")


class LiveTradeDaily:
    """Maintains ``trade_daily`` from a stream of items joined to static orders, customers and sellers.

    The joins run per micro-batch because Spark would not split a skewed seller key in a stateful plan.
    Order totals are stored per batch, so an order whose items span several batches is still counted once.
    """

    def __init__(self, spark: SparkSession, root: str, market: Marketplace):
        self.spark = spark
        self.root = root
        self.market = market
        self.table = trade_daily_table(spark, f"{root}/trade_daily")
        totals = ", ".join(f"{name} bigint" for name in _TOTALS)
        schema = f"date_key int, order_id string, delivered boolean, {totals}, batch_id bigint, purchase_month string"
        self.ledger = PartitionedTable(
            spark, f"{root}/order_totals", schema, key_to_month("date_key")
        )

    def start(self, items: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw items. The order-customer join runs once for all batches."""
        purchases = materialize(self.market.placed_orders.select(*PURCHASE_COLUMNS))
        return runner.start(
            ITEMS.typed(items),
            partial(self._apply_batch, purchases),
            self.root,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per purchase date."""
        return self.table.rows()

    def _apply_batch(
        self, purchases: DataFrame, items: DataFrame, batch_id: int
    ) -> None:
        sales = sales_items(
            items, purchases, self.market.sellers, self.market.period.history_start
        )
        with materialized(
            order_totals(sales).selectExpr("*", f"{batch_id}L AS batch_id"), self.spark
        ) as batch_totals:
            self._record(batch_totals, batch_id)

    def _record(self, batch_totals: DataFrame, batch_id: int) -> None:
        """Append the batch's order totals to the ledger, then recompute the aggregates for the affected dates."""
        months = dict(
            batch_totals.select("date_key", self.ledger.partition_value)
            .distinct()
            .collect()
        )
        if not months:
            return

        # A replayed batch may already have written some or all of its ledger entries.
        existing_df = self.ledger.read(set(months.values())).filter(
            f"date_key IN ({', '.join(map(str, months))})"
        )
        self.ledger.append(
            batch_totals.join(
                existing_df.filter(f"batch_id = {batch_id}"), "order_id", "left_anti"
            )
        )
        entries = union_all(
            [existing_df.filter(f"batch_id < {batch_id}"), batch_totals]
        )
        sum_exprs = (F.sum(name).alias(name) for name in _TOTALS)
        orders = entries.groupBy("date_key", "order_id", "delivered").agg(*sum_exprs)
        with materialized(aggregate_daily_trade(orders), self.spark) as daily_totals:
            self.table.upsert(daily_totals, ["date_key"])


class PaymentMatching:
    """Tracks orders whose items and payments don't reconcile. Later rows can settle or reopen an order."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root
        schema = """
            order_id string, issue string, item_cnt bigint, pay_cnt bigint, order_amt double, pay_amt double,
            bucket int"""
        self.table = PartitionedTable(
            spark, f"{root}/open_orders", schema, hash_bucket("order_id", buckets)
        )

    def start(
        self, items: DataFrame, payments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on streams of raw items and payments, which may arrive in either order."""
        issues = find_settlement_issues(ITEMS.typed(items), PAYMENTS.typed(payments))
        return runner.start_upserts(
            issues,
            self.table,
            ["order_id"],
            self.root,
            interval,
            keep="issue IS NOT NULL",
        )

    def read(self) -> DataFrame:
        """Return one row per unsettled order."""
        return self.table.rows()


def find_settlement_issues(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's row counts, amounts and ``issue`` (null if settled) from typed batch or streaming input."""
    issue = (
        when(expr("pay_cnt = 0"), "no_payment")
        .when(expr("item_cnt = 0"), "no_items")
        .when(isnull("excess_cents"), "no_amount")
        .when(is_mismatch(), expr("if(excess_cents > 0, 'overpaid', 'underpaid')"))
    )
    return order_balances(items, payments).select(
        "order_id",
        issue.alias("issue"),
        "item_cnt",
        "pay_cnt",
        amount("ordered_cents").alias("order_amt"),
        amount("paid_cents").alias("pay_amt"),
    )
