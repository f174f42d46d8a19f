"""Generic data profiling: row counts, key uniqueness, nulls, value distributions and referential integrity."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, countDistinct, desc, when

from orderlens.frames import union_with_labels, count_by_key, create_small_df, union_all
from orderlens.functions.money import percent, ratio
from orderlens.functions.parsing import ColumnType, is_malformed, quoted
from orderlens.operators.ranking import top_k

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Relation:
    """Two tables and their join key. Set ``right_key`` only if the column name differs in the right table."""

    left: DataFrame
    right: DataFrame
    key: str
    right_key: str | None = None


def row_counts(tables: Tables) -> DataFrame:
    """Return the row count of each table, largest first."""
    counts = {name: df.selectExpr("count(*) AS row_cnt") for name, df in tables.items()}
    return union_with_labels(counts, "table_name").orderBy(
        desc("row_cnt"), "table_name"
    )


def key_uniqueness(tables: Tables, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compare row and distinct key counts for each table in ``keys``, including keys that contain nulls."""
    aggs = ["coalesce(sum(row_cnt), 0) AS row_cnt", "count(*) AS distinct_keys"]
    counts = {
        name: count_by_key(tables[name], *key).selectExpr(*aggs)
        for name, key in keys.items()
    }
    return union_with_labels(counts, "table_name").selectExpr(
        "*", "row_cnt = distinct_keys AS is_unique"
    )


def null_counts(
    tables: Tables, columns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Count nulls and rows for the given columns (all by default) in one pass per table."""
    if columns is not None:
        tables = {
            name: tables[name].select(*map(quoted, column_names))
            for name, column_names in columns.items()
        }
    return aggregate_per_column(
        tables, row_cnt="count(*)", null_cnt="count_if({column} IS NULL)"
    )


def aggregate_per_column(tables: Tables, **aggs: str) -> DataFrame:
    """Aggregate every column in one pass per table, returning one row per ``table_name`` and ``column_name``.

    Each value in ``aggs`` is a SQL aggregate template, where ``{column}`` is replaced by the column name
    and ``{position}`` by its 1-based position in the table.
    """

    def profile_table(df: DataFrame) -> DataFrame:
        fields = ", ".join(f"{sql} AS {name}" for name, sql in aggs.items())
        structs = ", ".join(
            f"struct({_sql_string(name)} AS column_name, {fields.format(column=quoted(name), position=position)})"
            for position, name in enumerate(df.columns, start=1)
        )
        return df.selectExpr(f"array({structs}) AS profiles")

    profiles = union_with_labels(
        {name: profile_table(df) for name, df in tables.items()}, "table_name"
    )
    return profiles.selectExpr("table_name", "inline(profiles)")


def identity_cardinality(customers: DataFrame) -> DataFrame:
    """Compare distinct customer id and buyer counts, showing that a customer id is per order, not per person."""
    row_cnt = F.count("*")
    buyer_cnt = countDistinct("customer_unique_id")
    return customers.agg(
        row_cnt.alias("row_cnt"),
        countDistinct("customer_id").alias("customer_ids"),
        buyer_cnt.alias("buyers"),
        ratio(row_cnt, buyer_cnt, 4).alias("rows_per_buyer"),
    )


def join_fanout(df: DataFrame, key: str, places: int = 2) -> DataFrame:
    """Compute the mean and maximum fan-out of a join to this table on ``key``."""
    return count_by_key(df.dropna(subset=[key]), key).agg(
        F.expr("coalesce(sum(row_cnt), 0) AS row_cnt"),
        F.count("*").alias("distinct_keys"),
        ratio(F.sum("row_cnt"), F.count("*"), places).alias("mean_rows"),
        F.max("row_cnt").alias("max_rows"),
    )


def date_span(df: DataFrame, column: str) -> DataFrame:
    """Return the first date, last date and number of distinct dates in a timestamp column."""
    days = df.selectExpr(f"date({quoted(column)}) AS day").distinct()
    return days.selectExpr(
        "min(day) AS first_day", "max(day) AS last_day", "count(day) AS active_days"
    )


def group_size_histogram(
    df: DataFrame, key: str, size: str = "group_size", count: str = "group_cnt"
) -> DataFrame:
    """Return a histogram of the number of rows per ``key`` value."""
    return count_by_key(count_by_key(df, key, name=size), size, name=count)


def value_distribution(df: DataFrame, column: str, count: str = "row_cnt") -> DataFrame:
    """Return the row count and percentage for each value of a column, regardless of its cardinality."""
    value_counts = count_by_key(df, column, name=count)
    return value_counts.withColumn(
        "pct", percent(count, value_counts.agg(F.sum(count)).scalar())
    )


def top_duplicate_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most duplicated values of ``key``, with their row counts as ``dup_cnt``."""
    return top_k(
        count_by_key(df, key, name="dup_cnt").filter("dup_cnt > 1"),
        [desc("dup_cnt"), key],
        k,
    )


def duplicate_key_rows(df: DataFrame, key: str, k: int = 1) -> DataFrame:
    """Return all rows for the ``k`` most duplicated values of ``key``."""
    duplicate_keys = top_duplicate_keys(df, key, k).withColumnRenamed(
        key, "repeated_key"
    )
    rows = df.join(broadcast(duplicate_keys), col(key).eqNullSafe(col("repeated_key")))
    return rows.select(
        "rank", key, "dup_cnt", *(column for column in df.columns if column != key)
    )


def malformed_values(
    tables: Tables,
    schemas: Mapping[str, Mapping[str, ColumnType]],
    is_invalid: Callable[[str, ColumnType], Column] = is_malformed,
) -> DataFrame:
    """Count rows per raw value flagged by ``is_invalid`` (by default, values malformed for their column type)."""

    def find_malformed(
        raw_df: DataFrame, schema: Mapping[str, ColumnType]
    ) -> DataFrame:
        values = (
            when(is_invalid(name, dtype), col(name)).alias(name)
            for name, dtype in schema.items()
        )
        return (
            raw_df.select(*values)
            .unpivot([], None, "column_name", "raw_value")
            .filter("raw_value IS NOT NULL")
        )

    malformed = union_with_labels(
        {name: find_malformed(tables[name], schemas[name]) for name in schemas},
        "table_name",
    )
    return count_by_key(malformed, "table_name", "column_name", "raw_value")


def join_loss(relations: Mapping[str, Relation]) -> DataFrame:
    """Count the rows each relation's inner join would drop and duplicate, separately since the two can cancel out.

    The result is derived from per-key row counts on both sides, without running the join.
    """
    return _aggregate_per_relation(
        relations,
        left_rows=F.expr("sum(left_cnt)"),
        joined_rows=F.expr("sum(left_cnt * right_cnt)"),
        lost_rows=F.expr("sum(if(right_cnt = 0, left_cnt, 0))"),
        extra_rows=F.expr("sum(left_cnt * greatest(right_cnt - 1, 0))"),
        max_matches=F.expr("max(if(left_cnt > 0, right_cnt, 0))"),
    )


def orphan_counts(relations: Mapping[str, Relation]) -> DataFrame:
    """Count the left rows of each relation that have no matching key in the right table."""
    return join_loss(relations).selectExpr("relation", "lost_rows AS orphan_cnt")


def key_coverage(relations: Mapping[str, Relation]) -> DataFrame:
    """Count the distinct non-null keys on each side of each relation, and the left keys matched on the right."""
    left_key_cnt = F.expr("count_if(left_cnt > 0 AND key IS NOT NULL)")
    shared_key_cnt = F.expr("count_if(left_cnt > 0 AND right_cnt > 0)")
    return _aggregate_per_relation(
        relations,
        left_keys=left_key_cnt,
        right_keys=F.expr("count_if(right_cnt > 0)"),
        shared_keys=shared_key_cnt,
        coverage_pct=percent(shared_key_cnt, left_key_cnt),
    )


def _aggregate_per_relation(
    relations: Mapping[str, Relation], **aggs: Column
) -> DataFrame:
    """Apply ``aggs`` to each relation's row counts per ``key``, ``left_cnt`` and ``right_cnt``.

    All relations share one shuffle. Null keys never match.
    """
    # A placeholder row keeps each relation in the output even when both of its tables are empty.
    spark = next(iter(relations.values())).left.sparkSession
    dfs = [
        create_small_df(
            spark,
            [(name, 0, 0) for name in relations],
            "relation string, on_left int, on_right int",
        )
    ]
    for name, relation in relations.items():
        label = f"{_sql_string(name)} AS relation"
        left_key = quoted(relation.key)
        right_key = quoted(relation.right_key or relation.key)
        left = relation.left.selectExpr(
            label, f"string({left_key}) AS key", "1 AS on_left", "0 AS on_right"
        )
        right = relation.right.selectExpr(
            label, f"string({right_key}) AS key", "0 AS on_left", "1 AS on_right"
        )
        dfs += [left, right.filter("key IS NOT NULL")]
    count_aggs = F.sum("on_left").alias("left_cnt"), F.sum("on_right").alias(
        "right_cnt"
    )
    key_counts = union_all(dfs).groupBy("relation", "key").agg(*count_aggs)
    return key_counts.groupBy("relation").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
