"""Payment summaries and order-to-payment reconciliation. ``balances`` is the output of ``order_balances``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    countDistinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from orderlens.frames import union_all
from orderlens.functions.dates import key_to_month
from orderlens.functions.money import (
    amount,
    average_amount,
    to_cents,
    zero_if_null,
    percent,
    ratio,
    total,
)
from orderlens.functions.rules import (
    SETTLEMENT_TOLERANCE_CENTS,
    is_delivered,
    is_invalid,
    is_valid,
)
from orderlens.operators.ranking import top_k

# Exclusive upper bound of each payment gap bucket, as a percentage of the ordered amount.
GAP_BUCKETS = {"1_under_5pct": 5, "2_under_20pct": 20}

_HAS_ITEMS_AND_PAYMENTS = "item_cnt > 0 AND pay_cnt > 0"


def order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return row counts, ordered and paid cents, and ``excess_cents`` for each order id in either table.

    The inputs are unioned and aggregated instead of joined, which avoids fan-out between items and
    payments and also supports streaming inputs. An amount is null if there are no values to sum.
    """
    ordered = items.withColumn("ordered", to_cents("price", "freight_value"))
    paid = payments.withColumn("paid", to_cents("payment_value"))
    entries = union_all(
        [
            ordered.selectExpr(
                "order_id", "1 AS item_rows", "0 AS pay_rows", "ordered"
            ),
            paid.selectExpr(
                "order_id",
                "0 AS item_rows",
                "1 AS pay_rows",
                "paid",
                "payment_installments",
            ),
        ]
    )
    # Use sum instead of count. In a micro-batch with only one input, Spark constant-folds a count of
    # literals, which makes the stored state incompatible with the next batch.
    return entries.groupBy("order_id").agg(
        expr("sum(item_rows) AS item_cnt"),
        expr("sum(pay_rows) AS pay_cnt"),
        expr("sum(ordered) AS ordered_cents"),
        expr("sum(paid) AS paid_cents"),
        expr("sum(paid) - sum(ordered) AS excess_cents"),
        expr("max(payment_installments) AS max_installments"),
    )


def is_mismatch() -> Column:
    """Return whether an ``order_balances`` row is off by more than a cent, or null if either amount is null."""
    return expr(f"abs(excess_cents) > {SETTLEMENT_TOLERANCE_CENTS}")


def amount_reconciliation(balances: DataFrame) -> DataFrame:
    """Compute the mismatch count and mean absolute difference over all orders with both items and payments."""
    matched_cnt = count("*")
    mismatch_cnt = count_if(is_mismatch())
    return balances.filter(_HAS_ITEMS_AND_PAYMENTS).agg(
        matched_cnt.alias("matched_orders"),
        mismatch_cnt.alias("mismatch_cnt"),
        percent(mismatch_cnt, matched_cnt).alias("mismatch_pct"),
        average_amount(F.sum(F.abs("excess_cents")), count("excess_cents")).alias(
            "avg_diff"
        ),
    )


def top_amount_mismatches(
    balances: DataFrame, payments: DataFrame, k: int = 15
) -> DataFrame:
    """Return the ``k`` orders with the largest gap between ordered and paid amounts, with their payment types."""
    mismatches = balances.filter(is_mismatch())
    top_orders = top_k(
        mismatches, [F.abs("excess_cents").desc(), "order_id"], k
    ).select(
        "rank",
        "order_id",
        amount("ordered_cents").alias("order_amt"),
        amount("paid_cents").alias("pay_amt"),
        amount("excess_cents").alias("diff"),
        "pay_cnt",
    )
    # Collect payment types for the top k orders only; doing so for every order would prevent hash aggregation.
    types = expr(
        "if(count(payment_type) > 0, array_join(array_sort(collect_set(payment_type)), '+'), NULL)"
    )
    return (
        payments.join(broadcast(top_orders), "order_id")
        .groupBy(*top_orders.columns)
        .agg(types.alias("pay_types"))
    )


def amount_gap_buckets(balances: DataFrame) -> DataFrame:
    """Bucket orders by relative payment gap, with mean instalments to show whether interest explains the gap."""
    bucket = when(~is_mismatch(), "0_equal")
    for label, limit_pct in GAP_BUCKETS.items():
        # The percentage uses the signed amount, so any gap on a negative amount is below every limit.
        bucket = bucket.when(
            expr(
                f"sign(ordered_cents) * (100 * abs(excess_cents) - {limit_pct} * ordered_cents) < 0"
            ),
            label,
        )
    return (
        balances.filter(_HAS_ITEMS_AND_PAYMENTS)
        .groupBy(bucket.otherwise("3_larger").alias("diff_bucket"))
        .agg(
            count("*").alias("order_cnt"),
            _mean("max_installments").alias("avg_installments"),
        )
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Return the payment count, mean instalments and total value per payment type."""
    return payments.groupBy("payment_type").agg(
        count("*").alias("payment_cnt"),
        _mean("payment_installments").alias("avg_installments"),
        amount(F.sum(to_cents("payment_value"))).alias("total_value"),
    )


def customer_payments(fact_payment: DataFrame) -> DataFrame:
    """Return the paid order count and total paid per buyer. The fact has the buyer key, so no join is needed."""
    return fact_payment.groupBy("customer_key").agg(
        countDistinct("order_id").alias("paid_order_cnt"),
        amount(F.sum(to_cents("payment_value"))).alias("total_paid"),
    )


def paid_order_count(fact_delivery: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Count the orders with at least one payment."""
    paid_orders = fact_payment.select("order_id").distinct()
    return fact_delivery.join(paid_orders, "order_id", "left_semi").agg(
        count("*").alias("paid_order_cnt")
    )


def gmv_to_payment_bridge(
    fact_delivery: DataFrame, fact_item: DataFrame, fact_payment: DataFrame
) -> DataFrame:
    """Reconcile GMV to platform income and payment flow for each purchase month."""
    balances = order_balances(
        fact_item.withColumnRenamed("item_price", "price"), fact_payment
    )
    ordered = zero_if_null("ordered_cents")
    paid = zero_if_null("paid_cents")
    zero = lit(0)
    components = {
        "gmv": when(is_delivered(), ordered),
        "overpaid": when(is_delivered(), greatest(paid - ordered, zero)),
        "underpaid": when(is_delivered(), greatest(ordered - paid, zero)),
        "in_progress_paid": when(is_valid() & ~is_delivered(), paid),
        "platform_income": when(is_valid(), paid),
        "invalid_paid": when(is_invalid(), paid),
        "no_status_paid": when(isnull("order_status"), paid),
        "payment_flow": paid,
    }
    return (
        fact_delivery.join(balances, "order_id", "left")
        .groupBy(key_to_month("purchase_date_key").alias("purchase_month"))
        .agg(*(total(cents).alias(name) for name, cents in components.items()))
    )


def _mean(column: str) -> Column:
    return ratio(F.sum(column), count(column))
