"""Verify on the full warehouse that an optimized query matches the naive query it will replace.

The naive queries here are deliberately unoptimized. The optimized queries are the library's operators.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, countDistinct, expr

from orderlens.frames import union_with_labels, create_small_df
from orderlens.functions.money import amount, to_cents
from orderlens.functions.rules import is_delivered, item_cents
from orderlens.operators import marts, metrics, payments, sales
from orderlens.quality.compare import Mode, results_match
from orderlens.session import map_concurrently, materialize


@dataclass(frozen=True)
class QueryRewrite:
    """The naive (``plain``) and optimized (``tuned``) versions of a query.

    Attributes:
        total: the column whose sum is reported for each version.
        key: the columns that identify a result row; empty for a single-row result.
        reshape: converts the optimized result to the naive result's shape, if they differ.
    """

    plain: DataFrame
    tuned: DataFrame
    total: str
    key: Sequence[str] = ()
    mode: Mode = "tolerance"
    reshape: Callable[[DataFrame], DataFrame] | None = None


def equivalence_gate(rewrites: Mapping[str, QueryRewrite]) -> DataFrame:
    """Run both versions of each query and report row counts, totals and whether the results match."""
    spark = next(iter(rewrites.values())).plain.sparkSession
    results = map_concurrently(
        spark, lambda name: (name, *_evaluate_rewrite(rewrites[name])), rewrites
    )
    schema = "case_id string, rows_a bigint, rows_b bigint, total_a double, total_b double, passed boolean"
    return create_small_df(spark, results.values(), schema)


def standard_rewrites(
    fact_item: DataFrame,
    fact_payment: DataFrame,
    fact_delivery: DataFrame,
    trade_daily: DataFrame,
) -> dict[str, QueryRewrite]:
    """Return seven common query optimizations as cases C1 to C7.

    The cases are: column pruning, counting at the right grain, join elimination, a semi join, a window
    instead of a self-join, conditional aggregation instead of three scans, and filtering before a join.
    Only C2 may change the result, which happens when a delivered order has no items.
    """
    orders = fact_delivery.select("order_id", "customer_key", "order_status")
    order_payments = orders.join(
        fact_payment.select("order_id", "payment_value"), "order_id"
    )
    order_items = fact_item.drop("order_status").join(orders, "order_id")
    order_count = countDistinct("order_id")
    item_total = amount(F.sum(item_cents()))
    classes = sales.status_classes()
    class_totals = {
        name: fact_item.filter(cond).agg(item_total.alias("amt"))
        for name, cond in classes.items()
    }
    return {
        "C1": QueryRewrite(
            fact_item,
            sales.item_amounts(fact_item),
            total="item_price",
            mode="row_count",
        ),
        "C2": QueryRewrite(
            fact_item.filter(is_delivered()).agg(order_count.alias("delivered_orders")),
            metrics.delivered_orders(fact_delivery),
            total="delivered_orders",
        ),
        "C3": QueryRewrite(
            order_payments.groupBy("customer_key").agg(
                order_count.alias("paid_order_cnt"),
                amount(F.sum(to_cents("payment_value"))).alias("total_paid"),
            ),
            payments.customer_payments(fact_payment),
            total="total_paid",
            key=["customer_key"],
        ),
        "C4": QueryRewrite(
            order_payments.agg(order_count.alias("paid_order_cnt")),
            payments.paid_order_count(fact_delivery, fact_payment),
            total="paid_order_cnt",
        ),
        "C5": QueryRewrite(
            _weekly_mean_by_self_join(trade_daily),
            marts.calendar_moving_average(trade_daily),
            total="gmv_ma7",
            key=["full_date"],
        ),
        "C6": QueryRewrite(
            union_with_labels(class_totals, "status_class"),
            sales.amount_by_status_class(fact_item),
            total="amt",
            key=["status_class"],
            reshape=lambda wide_df: wide_df.unpivot([], None, "status_class", "amt"),
        ),
        "C7": QueryRewrite(
            order_items.filter(is_delivered()).agg(item_total.alias("delivered_amt")),
            sales.delivered_amount_via_join(fact_item, fact_delivery),
            total="delivered_amt",
        ),
    }


def _evaluate_rewrite(rewrite: QueryRewrite) -> tuple[int, int, float, float, bool]:
    naive, optimized = rewrite.plain, rewrite.tuned
    if rewrite.mode != "row_count":
        naive, optimized = materialize(naive), materialize(optimized)
    reshaped = rewrite.reshape(optimized) if rewrite.reshape else optimized
    total_expr = f"double(coalesce(sum(cast({rewrite.total} AS decimal(28, 10))), 0))"
    (rows_a, total_a), (rows_b, total_b) = (
        df.selectExpr("count(*)", total_expr).first() for df in (naive, reshaped)
    )
    if rewrite.reshape:
        rows_b = optimized.count()
    return (
        rows_a,
        rows_b,
        total_a,
        total_b,
        results_match(naive, reshaped, rewrite.mode, rewrite.key),
    )


def _weekly_mean_by_self_join(trade_daily: DataFrame) -> DataFrame:
    day_offsets = trade_daily.selectExpr(
        "full_date", "gmv", "explode(sequence(0, 6)) AS days_back"
    )
    lookback = trade_daily.selectExpr("full_date AS earlier_date", "gmv AS earlier_gmv")
    joined = day_offsets.join(
        lookback, expr("earlier_date = date_sub(full_date, days_back)")
    )
    return joined.groupBy("full_date", "gmv").agg(avg("earlier_gmv").alias("gmv_ma7"))
