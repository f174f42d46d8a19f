"""Order fulfilment reports: on-time rate, funnel stages, delivery times and review scores.

``balances`` parameters take the output of ``payments.order_balances``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_date,
    when,
)

from orderlens.frames import percent_of_total, outer_join_aggregates
from orderlens.functions.dates import (
    SECONDS_PER_DAY,
    key_to_date,
    key_to_month,
    mean_days,
    seconds_between,
)
from orderlens.functions.money import zero_if_null, percent, ratio, total
from orderlens.functions.rules import BAD_SCORE, is_delivered, is_invalid
from orderlens.operators.facts import APPROVED, DELIVERED, DURATIONS, PROMISED, SHIPPED
from orderlens.operators.quantiles import middle_values
from orderlens.session import materialize

# Maps each post-purchase stage to the timestamp column that records when it was reached.
STAGES = {"approved": APPROVED, "shipped": SHIPPED, "delivered": DELIVERED}

_NO_MONTH, _ALL_MONTHS = 0, -1


def on_time_rate(fact_delivery: DataFrame) -> DataFrame:
    """Compute on-time, late and unknown order counts and the on-time rate, per purchase month and overall."""
    delivered_on_time = when(is_delivered(), col("is_on_time"))
    return _aggregate_by_period(
        fact_delivery,
        "purchase_date_key",
        on_time_cnt=F.expr("count_if(is_on_time = 1)"),
        late_cnt=F.expr("count_if(is_on_time = 0)"),
        unknown_cnt=F.expr("count_if(is_on_time IS NULL)"),
        on_time_pct=percent(F.sum("is_on_time"), count("is_on_time")),
        delivered_on_time_pct=percent(
            F.sum(delivered_on_time), count(delivered_on_time)
        ),
    )


def fulfilment_funnel(fact_delivery: DataFrame) -> DataFrame:
    """Compute the percentage of all orders that reached each stage, per purchase month and overall.

    A stage counts as reached if its timestamp is non-null, regardless of earlier stages, so counts may not be monotonic.
    """
    stage_counts = {
        "placed": count("*"),
        **{stage: count(ts_col) for stage, ts_col in STAGES.items()},
    }
    stack_args = ", ".join(
        f"{stage_no}, '{stage}', {stage}"
        for stage_no, stage in enumerate(stage_counts, start=1)
    )
    return (
        _aggregate_by_period(fact_delivery, "purchase_date_key", **stage_counts)
        .selectExpr(
            "period",
            "placed",
            f"stack({len(stage_counts)}, {stack_args}) AS (stage_no, stage, order_cnt)",
        )
        .withColumn("pct", percent("order_cnt", "placed"))
        .drop("placed")
    )


def delivery_time_stats(fact_delivery: DataFrame) -> DataFrame:
    """Compute mean and exact median delivery days and mean stage durations, per purchase month and overall."""
    durations = (
        seconds_between(*bounds).alias(name) for name, bounds in DURATIONS.items()
    )
    deliveries = fact_delivery.filter(is_delivered()).select(
        "purchase_date_key", *durations
    )
    # The means and both median passes read these six columns; materialize them to parse and join orders only once.
    deliveries = materialize(
        deliveries.withColumnRenamed("purchase_to_delivered", "seconds")
    )
    stage_means = {
        f"avg_{name}": mean_days(col(name))
        for name in DURATIONS
        if name in deliveries.columns
    }
    means = _aggregate_by_period(
        deliveries,
        "purchase_date_key",
        order_cnt=count("*"),
        timed_cnt=count("seconds"),
        avg_days=mean_days(col("seconds")),
        **stage_means,
    )
    median_bounds = middle_values(
        _explode_periods(deliveries, "purchase_date_key"), "period_key", "seconds"
    )
    medians = median_bounds.select(
        _period(),
        ratio(F.expr("lower + upper"), lit(2 * SECONDS_PER_DAY)).alias("median_days"),
    )
    return outer_join_aggregates([means, medians], ["period"]).select(
        "period", "order_cnt", "timed_cnt", "avg_days", "median_days", *stage_means
    )


def score_distribution(fact_review: DataFrame) -> DataFrame:
    """Compute the review count and comment rate for each score, per review month and overall."""
    score_counts = _aggregate_by_period(
        fact_review,
        "date_key",
        "review_score",
        review_cnt=count("*"),
        comment_cnt=F.sum("has_comment"),
    )
    return score_counts.select(
        "period",
        "review_score",
        "review_cnt",
        percent_of_total("review_cnt", "period").alias("pct"),
        "comment_cnt",
        percent("comment_cnt", "review_cnt").alias("comment_pct"),
    )


def review_score_by_delay(
    fact_review: DataFrame, fact_delivery: DataFrame
) -> DataFrame:
    """Aggregate review scores by delivery delay in days, rounded up so that one second late counts as one day."""
    delay_days = ceil(seconds_between(PROMISED, DELIVERED) / SECONDS_PER_DAY).cast(
        "int"
    )
    delays = fact_delivery.select("order_id", delay_days.alias("delay_days"))
    review_count = count("*")
    low_score_count = F.expr(f"count_if(review_score <= {BAD_SCORE})")
    return (
        fact_review.filter("review_score IS NOT NULL")
        .join(delays, "order_id")
        .groupBy("delay_days")
        .agg(
            review_count.alias("review_cnt"),
            low_score_count.alias("low_cnt"),
            percent(low_score_count, review_count).alias("low_pct"),
            ratio(F.sum("review_score"), review_count, 4).alias("avg_score"),
        )
    )


def cancellation_stages(fact_delivery: DataFrame, balances: DataFrame) -> DataFrame:
    """Summarize invalid orders by status and last stage reached: order count, orders without items and amount paid."""
    when_clauses = " ".join(
        f"WHEN {ts_col} IS NOT NULL THEN '{stage}'"
        for stage, ts_col in reversed(STAGES.items())
    )
    invalid_orders = fact_delivery.filter(is_invalid()).selectExpr(
        "order_id",
        "order_status",
        f"CASE {when_clauses} ELSE 'placed' END AS last_stage",
    )
    return (
        invalid_orders.join(balances, "order_id", "left")
        .groupBy("order_status", "last_stage")
        .agg(
            count("*").alias("order_cnt"),
            count_if(zero_if_null("item_cnt") == 0).alias("itemless_cnt"),
            total("paid_cents").alias("paid_amt"),
        )
    )


def daily_quality_monitor(
    fact_delivery: DataFrame, balances: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Count unpaid orders and delivered orders with missing items or delivery timestamps, per purchase date.

    A spike in the unpaid rate relative to the preceding ``lookback_days`` indicates that the feed is dropping payments.
    """
    daily_counts = (
        fact_delivery.join(balances, "order_id", "left")
        .filter("purchase_date_key IS NOT NULL")
        .groupBy(key_to_date("purchase_date_key").alias("full_date"))
        .agg(
            count("*").alias("order_cnt"),
            count_if(zero_if_null("pay_cnt") == 0).alias("unpaid_cnt"),
            count_if(is_delivered() & (zero_if_null("item_cnt") == 0)).alias(
                "delivered_itemless_cnt"
            ),
            count_if(is_delivered() & isnull(DELIVERED)).alias("delivered_untimed_cnt"),
        )
    )
    prior_window = Window.orderBy(unix_date("full_date")).rangeBetween(
        -lookback_days, -1
    )
    return daily_counts.withColumns(
        {
            "unpaid_pct": percent("unpaid_cnt", "order_cnt"),
            "prior_unpaid_pct": percent(
                F.sum("unpaid_cnt").over(prior_window),
                F.sum("order_cnt").over(prior_window),
            ),
        }
    )


def _aggregate_by_period(
    df: DataFrame, date_key: str, *keys: str, **aggs: Column
) -> DataFrame:
    """Aggregate by month of ``date_key`` and compute the ``all`` total in the same pass."""
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    return (
        _explode_periods(df, date_key)
        .groupBy("period_key", *keys)
        .agg(*agg_exprs)
        .select(_period(), *keys, *aggs)
    )


def _explode_periods(df: DataFrame, date_key: str) -> DataFrame:
    """Emit each row twice: once with its month as ``period_key`` and once with the all-months sentinel."""
    month_key = f"coalesce({date_key} - {date_key} % 100, {_NO_MONTH})"
    return df.selectExpr(
        "*", f"explode(array({month_key}, {_ALL_MONTHS})) AS period_key"
    )


def _period() -> Column:
    month = key_to_month(f"nullif(period_key, {_NO_MONTH})")
    return (
        when(F.expr(f"period_key = {_ALL_MONTHS}"), "all")
        .otherwise(month)
        .alias("period")
    )
