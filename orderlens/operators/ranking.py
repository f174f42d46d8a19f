"""Exact global ranking without shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from orderlens.session import materialize

Ordering = Sequence[Column | str]


def surrogate_keys(
    df: DataFrame, order_by: Ordering, name: str = "surrogate_key", first: int = 1
) -> DataFrame:
    """Add consecutive bigint keys starting at ``first``. They are deterministic if ``order_by`` has no ties."""
    indexed, _ = _with_row_index(df, order_by, name)
    return indexed.withColumn(name, col(name) + first)


def with_ntile(
    df: DataFrame, order_by: Ordering, num_tiles: int, name: str
) -> DataFrame:
    """Add a global ``ntile(num_tiles)`` column. Tile sizes differ by at most one row, with larger tiles first."""
    indexed, row_count = _with_row_index(df, order_by, name)
    tile_size, remainder = divmod(row_count, num_tiles)
    offsets = [tile * tile_size + min(tile, remainder) for tile in range(num_tiles)]
    return indexed.withColumn(
        name, expr(" + ".join(f"int({name} >= {offset})" for offset in offsets))
    )


def top_k(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank`` as the first column. Each task keeps only its local top ``k``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def _with_row_index(
    df: DataFrame, order_by: Ordering, name: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row index and return the result with its row count.

    Rows are range-partitioned, then sorted and numbered within each partition. A tie-breaker in the ordering
    lets a skewed value span multiple partitions. Range bounds are sampled, so the result is materialized to keep
    the partition sizes consistent with the rows. Only one summary row per partition is collected.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min(name)).collect()
    )
    *offsets, row_count = accumulate(
        (size for _, size, _ in partition_stats), initial=0
    )
    shifts = {
        index: offset - first_id
        for (index, _, first_id), offset in zip(partition_stats, offsets, strict=True)
    }
    shifts_sql = ", ".join(
        f"{shifts.get(index, 0)}L" for index in range(max(shifts, default=0) + 1)
    )
    return (
        partitioned.withColumn(
            name, expr(f"{name} + array({shifts_sql})[_range]")
        ).drop("_range"),
        row_count,
    )
