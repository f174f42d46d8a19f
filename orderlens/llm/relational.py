"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, translate, xxhash64

from orderlens.functions.parsing import quoted

# Broadcasting this many rows with a few numeric columns takes about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quoted(name))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialised table of fixed-width rows and add a broadcast hint if small. Larger tables are shuffled."""
    return broadcast(df) if df.count() <= max_rows else df


def packed(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_cols`` as top-level columns."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_row(
    df: DataFrame, result_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``result_cols`` replaces the column of the same name or is appended."""
    row = col("row")
    for name, value in (result_cols or {}).items():
        row = row.withField(quoted(name), value)
    return df.select(row.alias("row")).select("row.*")


def join_documents(
    docs: DataFrame, lookup_df: DataFrame, how: str, key: str, text: str
) -> DataFrame:
    """Nest documents with ``packed`` and join them to a materialised lookup table on ``doc_id`` and ``text_hash``.

    The hash disambiguates rows with duplicate or null ids.
    """
    packed_df = packed(docs, own_id=column(key), own_hash=xxhash64(column(text)))
    return packed_df.join(
        broadcast_if_small(lookup_df),
        expr("own_id <=> doc_id AND own_hash = text_hash"),
        how,
    )
