"""Compare two DataFrames of any size, ignoring row order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, try_subtract, when
from pyspark.sql.types import NumericType

from orderlens.functions.parsing import quoted

# One cent, plus a margin for floating-point error when summing doubles.
DEFAULT_TOLERANCE = 0.011

Mode = Literal["exact", "tolerance", "row_count"]


def compare_results(
    a: DataFrame, b: DataFrame, key: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return one row per key that differs between two DataFrames with the same columns.

    Each row has the key, its ``difference`` (``only_a``, ``only_b``, ``changed``, or ``repeated`` if the key
    is duplicated on either side), the sorted ``changed_columns`` of a changed row, and the two rows as the
    structs ``a`` and ``b``. Comparisons are null-safe, and numbers within ``tolerance`` count as equal.
    """
    key_cols = [quoted(column) for column in key]
    row_expr = f"struct({', '.join(_shared_columns(a, b))}) AS _row"
    combined = a.selectExpr(*key_cols, row_expr, "true AS _in_a").unionByName(
        b.selectExpr(*key_cols, row_expr, "false AS _in_a")
    )
    # Group by a constant so that two empty inputs with no key don't produce a global aggregate row.
    pairs = combined.groupBy(lit(True), *key_cols).agg(
        expr("any_value(_row) FILTER (WHERE _in_a) AS _a"),
        expr("any_value(_row) FILTER (WHERE NOT _in_a) AS _b"),
        expr("greatest(count_if(_in_a), count_if(NOT _in_a)) > 1 AS _repeated"),
    )

    def get_name_if_changed(column: str) -> Column:
        left = col("_a")[column]
        right = col("_b")[column]
        is_equal = left.eqNullSafe(right)
        if isinstance(a.schema[column].dataType, NumericType):
            is_equal = is_equal | (F.abs(try_subtract(left, right)) <= tolerance)
        return when(is_equal, None).otherwise(column)

    changed_columns = concat_ws(
        ",",
        *(get_name_if_changed(column) for column in sorted(set(a.columns) - set(key))),
    )
    difference = expr(
        "CASE WHEN _repeated THEN 'repeated' WHEN _a IS NULL THEN 'only_b' WHEN _b IS NULL THEN 'only_a'"
        " WHEN _changed != '' THEN 'changed' END"
    )
    return (
        pairs.withColumn("_changed", changed_columns)
        .withColumn("difference", difference)
        .filter("difference IS NOT NULL")
        .withColumn(
            "changed_columns", expr("if(difference = 'changed', _changed, NULL)")
        )
        .selectExpr(*key_cols, "difference", "changed_columns", "_a AS a", "_b AS b")
    )


def results_match(
    a: DataFrame,
    b: DataFrame,
    mode: Mode = "exact",
    key: Sequence[str] = (),
    tolerance: float = DEFAULT_TOLERANCE,
) -> bool:
    """Return whether two DataFrames match under ``mode``: exactly, within a tolerance per ``key``, or by row count."""
    if mode == "tolerance":
        return compare_results(a, b, key, tolerance).isEmpty()
    if mode not in ("exact", "row_count"):
        raise ValueError(f"unknown comparison mode: {mode}")
    columns = _shared_columns(a, b) if mode == "exact" else []
    signed = a.selectExpr(*columns, "1 AS _sign").unionByName(
        b.selectExpr(*columns, "-1 AS _sign")
    )
    return (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter("_surplus != 0")
        .isEmpty()
    )


def _shared_columns(a: DataFrame, b: DataFrame) -> list[str]:
    unmatched = set(a.columns) ^ set(b.columns)
    if unmatched:
        raise ValueError(
            f"only one of the results has the columns {', '.join(sorted(unmatched))}"
        )
    return list(map(quoted, a.columns))
