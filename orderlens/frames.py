"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.functions.money import percent
from orderlens.functions.parsing import quoted

_ALL_PARTITIONS = 2**31 - 1


def skew_safe_join(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to an aggregate grouped by the join key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle, which
    an aggregate already partitioned by the key does not. ``coalesce`` merges no partitions here; it hides that
    partitioning from the planner, so the small side is reshuffled and the hot key can be split.
    """
    return df.join(aggregated_df.coalesce(_ALL_PARTITIONS), on, how)


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join on all columns of ``keys_df`` using null-safe equality. Pass ``left_anti`` for the unmatched rows."""
    renamed_keys_df = keys_df.toDF(
        *(f"_wanted_{column}" for column in keys_df.columns)
    ).coalesce(_ALL_PARTITIONS)
    return df.join(
        renamed_keys_df,
        expr(
            " AND ".join(f"{column} <=> _wanted_{column}" for column in keys_df.columns)
        ),
        how,
    )


def filter_without_pushdown(df: DataFrame, column: str, predicate: str) -> DataFrame:
    """Filter on a ``column`` parsed from text, using a SQL ``predicate`` such as ``> 0``.

    Spark would push a plain filter below the parsing step and parse every value twice. ``explode`` blocks
    that predicate pushdown.
    """
    return df.withColumn(column, expr(f"explode(array({column}))")).where(
        f"{column} {predicate}"
    )


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls sort lowest.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [
        column for column in df.columns if column not in {*key_columns, *order_by}
    ]
    latest_df = df.groupBy(*key_columns).agg(
        F.max(struct(*order_by, *value_columns)).alias("latest")
    )
    return latest_df.select(
        *(
            column if column in key_columns else f"latest.{column}"
            for column in df.columns
        )
    )


def count_by_key(df: DataFrame, *key_columns: str, name: str = "row_cnt") -> DataFrame:
    """Count rows per key; null keys form their own group."""
    return df.groupBy(*key_columns).count().withColumnRenamed("count", name)


def percent_of_total(count_column: str, *partition_by: str) -> Column:
    """Return a count as a percentage of its window partition's total. Intended for reports with one row per label."""
    return percent(
        count_column, F.sum(count_column).over(Window.partitionBy(*partition_by))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def outer_join_aggregates(
    dfs: Sequence[DataFrame], key_columns: Sequence[str] = ()
) -> DataFrame:
    """Join DataFrames that each have one row per ``key_columns`` value.

    This is a null-safe full outer join, implemented as a union and one small aggregation.
    """
    unioned_df = union_all(dfs)
    measures = [
        quoted(column) for column in unioned_df.columns if column not in key_columns
    ]
    return unioned_df.groupBy(*key_columns).agg(
        *(expr(f"max({column}) AS {column}") for column in measures)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
