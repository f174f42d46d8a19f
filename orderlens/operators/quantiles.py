"""Exact distributed median that does not require a group to fit in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from orderlens.frames import count_by_key

_BAND_BITS = 12


def middle_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the ``lower`` and ``upper`` median of an integer ``column`` per non-null ``key``, ignoring nulls.

    The first pass builds a histogram with bands of 4096 values to locate the one or two bands containing the
    median. The second counts individual values within those bands only. The bands are broadcast, so ``key``
    must have low cardinality (e.g. calendar months).
    """
    values = df.selectExpr(
        key, f"{column} AS value", f"{column} >> {_BAND_BITS} AS band"
    ).filter("value IS NOT NULL")
    window = Window.partitionBy(key)
    median_bands = (
        count_by_key(values, key, "band")
        .withColumns(
            {
                "upto": F.sum("row_cnt").over(window.orderBy("band")),
                "n": F.sum("row_cnt").over(window),
            }
        )
        .selectExpr(
            "*",
            "upto - row_cnt AS before",
            "(n + 1) div 2 AS lower_place",
            "n div 2 + 1 AS upper_place",
        )
        .filter("upto >= lower_place AND before < upper_place")
        .select(key, "band", "before", "lower_place", "upper_place")
    )
    candidates = count_by_key(
        values.join(broadcast(median_bands), [key, "band"]),
        *median_bands.columns,
        "value",
    )
    cumulative_cnt = col("before") + F.sum("row_cnt").over(
        Window.partitionBy(key, "band").orderBy("value")
    )
    return (
        candidates.withColumn("reached", cumulative_cnt)
        .groupBy(key)
        .agg(
            expr("min(value) FILTER (WHERE reached >= lower_place) AS lower"),
            expr("min(value) FILTER (WHERE reached >= upper_place) AS upper"),
        )
    )
