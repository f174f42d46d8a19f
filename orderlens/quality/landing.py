"""Quality gate for the landing layer: reconcile the exports, the landed tables and the sender's row counts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, expr, lit, struct, xxhash64

from orderlens.frames import create_small_df, union_all
from orderlens.functions.money import amount, to_cents, zero_if_null
from orderlens.functions.parsing import ColumnType, parse, quoted
from orderlens.keys import filter_by_keys
from orderlens.quality.checks import (
    ONE_CENT,
    MetricValues,
    TableReader,
    is_within_tolerance,
    try_collect_metric_values,
)
from orderlens.session import map_concurrently, materialize
from orderlens.sources.catalog import DAILY_SOURCES
from orderlens.sources.drop import SourceDrop

log = logging.getLogger(__name__)


def table_fingerprint(
    raw_df: DataFrame,
    key: Sequence[str] = (),
    amount_cols: Sequence[str] = (),
    read_once: bool = False,
) -> DataFrame:
    """Summarize a string-typed table in one row: row count, distinct key count and the sum of each amount column.

    Empty strings count as null, as after a CSV round trip, and keys containing nulls are counted. Only key hashes
    are shuffled. If any hash is duplicated, the table is read again to tell duplicate keys from hash collisions.
    ``read_once`` shuffles the keys themselves, which is cheaper when reading the table already requires a shuffle.
    """
    typed_df = raw_df.withColumns(
        {column: parse(column, ColumnType.MONEY) for column in amount_cols}
    )
    sums = {
        f"cents_{index}": F.sum(to_cents(quoted(column)))
        for index, column in enumerate(amount_cols)
    }
    key_struct = struct(*(expr(f"nullif({quoted(column)}, '')") for column in key))
    if read_once or not key:
        counts = [count("*"), *([countDistinct(key_struct)] if key else [])]
        return typed_df.agg(*counts, *map(amount, sums.values())).toDF(
            *_measure_names(key, amount_cols)
        )

    key_hash = xxhash64(key_struct).alias("key_hash")
    per_hash = typed_df.groupBy(key_hash).agg(
        count("*").alias("rows"), *(sums[name].alias(name) for name in sums)
    )
    # Aggregate all hashes that occur once into a single row with a null hash.
    groups = per_hash.groupBy(expr("if(rows > 1, key_hash, NULL) AS key_hash"))
    groups = materialize(
        groups.agg(*(F.sum(name).alias(name) for name in ("rows", *sums)))
    )
    partial_aggs = [groups.selectExpr("*", "if(key_hash IS NULL, rows, 0) AS keys")]
    duplicate_hashes = groups.select("key_hash").dropna()
    if not duplicate_hashes.isEmpty():
        duplicate_candidates = filter_by_keys(
            typed_df.select(key_hash, key_struct.alias("key")), duplicate_hashes
        )
        partial_aggs.append(
            duplicate_candidates.agg(countDistinct("key").alias("keys"))
        )
    totals = (
        zero_if_null(F.sum("rows")),
        zero_if_null(F.sum("keys")),
        *(amount(F.sum(name)) for name in sums),
    )
    return union_all(partial_aggs).agg(*totals).toDF(*_measure_names(key, amount_cols))


def reconcile_landing(
    drop: SourceDrop,
    read_landed: TableReader,
    expected_rows: Mapping[str, int | None] | None,
) -> DataFrame:
    """Compare the fingerprints of each export and its landed table, returning one report row per measure.

    Row counts must also match ``expected_rows``: an omitted table fails, and an unknown table name raises an error.
    If it is None, a warning is logged because rows lost upstream of the drop cannot be detected. An unreadable side
    is reported as null and fails, and the other tables are still checked.
    """
    if expected_rows is None:
        log.warning(
            "without the sender's row counts, an export that was cut short passes the landing gate"
        )
    elif unknown := sorted(set(expected_rows) - set(DAILY_SOURCES)):
        raise ValueError(
            f"row counts were given for unknown tables: {', '.join(unknown)}"
        )
    readers = {
        "source": drop.consume,
        "landed": lambda name, action: action(read_landed(name)),
    }

    def compute_fingerprint(side_and_table: tuple[str, str]) -> MetricValues:
        side, name = side_and_table
        source = DAILY_SOURCES[name]
        read_once = side == "source" and source.has_free_text

        def collect_fingerprint(raw_df: DataFrame) -> Row:
            return table_fingerprint(
                raw_df, source.key, source.amounts, read_once
            ).collect()[0]

        return try_collect_metric_values(
            f"{side} {name}", lambda: readers[side](name, collect_fingerprint)
        )

    fingerprints = map_concurrently(
        drop.spark, compute_fingerprint, product(readers, DAILY_SOURCES)
    )
    rows = [
        (
            name,
            measure,
            fingerprints["source", name].get(measure),
            fingerprints["landed", name].get(measure),
            expected_rows.get(name) if expected_rows and measure == "rows" else None,
        )
        for name, source in DAILY_SOURCES.items()
        for measure in _measure_names(source.key, source.amounts)
    ]
    schema = "table_name string, measure string, source_value double, landed_value double, expected_value double"
    report = create_small_df(drop.spark, rows, schema)
    matches_expected = expr(
        "measure != 'rows' OR expected_value <=> source_value"
    ) | lit(expected_rows is None)
    return report.withColumn(
        "passed",
        is_within_tolerance("source_value", "landed_value", ONE_CENT)
        & matches_expected,
    )


def _measure_names(key: Sequence[str], amount_cols: Sequence[str]) -> list[str]:
    return [
        "rows",
        *(["distinct_keys"] if key else []),
        *(f"sum_{column}" for column in amount_cols),
    ]
