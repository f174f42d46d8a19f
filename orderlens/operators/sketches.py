"""Approximate aggregations that use mergeable sketches to avoid a full table shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from orderlens.frames import count_by_key
from orderlens.functions.dates import days_between
from orderlens.functions.rules import is_delivered
from orderlens.operators.facts import DELIVERED, PURCHASED
from orderlens.operators.profiling import aggregate_per_column

# HyperLogLog sketches of 2**14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def approx_active_buyers(
    fact_delivery: DataFrame, windows: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Estimate distinct buyers per purchase day over each trailing window, with lengths given in days.

    Orders are scanned once to build one sketch per day; the windows only merge those sketches.
    """
    daily_sketches = fact_delivery.groupBy(expr(f"date({PURCHASED}) AS full_date")).agg(
        count("*").alias("order_cnt"),
        hll_sketch_agg(xxhash64("customer_key"), SKETCH_BITS).alias("sketch"),
    )
    estimates = (
        expr(f"max(estimate) FILTER (WHERE length = {length}) AS buyers_{length}d")
        for length in windows
    )
    return (
        _trailing_estimates(daily_sketches, windows)
        .groupBy("full_date", "order_cnt")
        .agg(*estimates)
    )


def approx_delivery_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of delivery days per customer state from the output of ``placed_orders``."""
    estimates = percentile_approx(
        "days", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    state_stats = (
        orders.filter(is_delivered())
        .withColumn("days", days_between(PURCHASED, DELIVERED))
        .groupBy("customer_state")
        .agg(count("days").alias("order_cnt"), estimates.alias("estimates"))
    )
    return state_stats.filter("order_cnt > 0").selectExpr(
        "customer_state",
        "order_cnt",
        *(
            f"estimates[{index}] AS p{percentile}_days"
            for index, percentile in enumerate(percentiles)
        ),
    )


def approx_column_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate each column's cardinality in one pass per table, to distinguish keys from categorical columns."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = (
        f"hll_sketch_agg(nvl2({{column}}, xxhash64({{column}}), NULL), {SKETCH_BITS})"
    )
    return aggregate_per_column(
        tables,
        row_cnt="count(*)",
        value_cnt="count({column})",
        approx_distinct=f"hll_sketch_estimate({sketch})",
    )


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values of string ``columns`` that occur in at least ``min_share`` of the rows.

    A frequent-items sketch returns at most ``2 / min_share`` candidates per column, with no false
    negatives. A second pass counts only those candidates, so neither pass shuffles the full key set.
    """
    candidates = (
        df.freqItems(list(columns), min_share / 2)
        .toDF(*columns)
        .unpivot([], None, "column_name", "candidates")
        .selectExpr(
            "column_name", "explode(candidates) AS value", "true AS is_candidate"
        )
    )
    values = df.unpivot([], list(columns), "column_name", "value")
    key_values = values.join(
        broadcast(candidates), ["column_name", "value"], "left"
    ).selectExpr("column_name", "if(is_candidate, value, NULL) AS key_value")
    counts = count_by_key(key_values, "column_name", "key_value", name="approx_rows")
    table_rows = F.sum("approx_rows").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name", "key_value", table_rows.alias("table_rows"), "approx_rows"
    ).filter(f"key_value IS NOT NULL AND approx_rows >= {min_share} * table_rows")


def _trailing_estimates(
    daily_sketches: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Merge daily sketches into a distinct count ``estimate`` for each day and trailing window ``length``.

    Dates are split into blocks of that length, so a window is a prefix of its own block plus a suffix of the
    previous one. Both are cumulative unions, so each sketch is merged twice instead of once per overlapping window.
    """
    block_sketches = (
        daily_sketches.withColumn("length", explode(lit(list(window_lengths))))
        .selectExpr(
            "*",
            "floor(unix_date(full_date) / length) AS home",
            "pmod(unix_date(full_date), length) AS place",
        )
        .selectExpr(
            "*",
            "stack(2, home, sketch, NULL, home + 1, NULL, sketch) AS (block, in_head, in_tail)",
        )
    )
    block_window = Window.partitionBy("length", "block")
    prefix_window = block_window.orderBy("place")
    suffix_window = block_window.orderBy(desc("place")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    merged = block_sketches.withColumns(
        {
            "head": hll_union_agg("in_head").over(prefix_window),
            "tail": hll_union_agg("in_tail").over(suffix_window),
            "tail_days": count("in_tail").over(suffix_window),
        }
    )
    estimate = expr(
        "hll_sketch_estimate(if(tail_days > 0, hll_union(head, tail), head))"
    )
    return merged.filter("block = home").select(
        *daily_sketches.columns, "length", estimate.alias("estimate")
    )
