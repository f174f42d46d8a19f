"""Filter a large table by a set of keys without shuffling the whole table.

Spark broadcasts small key sets automatically but shuffles the whole table for larger ones. Large key sets are therefore
encoded in a bounded-size Bloom filter, and only rows that pass it are shuffled for the join. The filter is purely an
optimization and never affects results. Keys are read more than once, so materialize them first. Matching is null-safe.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderlens import files
from orderlens.frames import (
    skew_safe_join,
    null_safe_semi_join,
    count_by_key,
    union_all,
)
from orderlens.session import materialize

# Bloom filter size in 64-bit words; gives a false positive rate of about 1% at three million keys.
FILTER_WORDS = 2**19
BITS_PER_KEY = 4


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns (semi-join)."""
    return null_safe_semi_join(
        (
            rows
            if _is_broadcastable(keys_df)
            else _apply_bloom_filter(rows, keys_df, "left_semi")
        ),
        keys_df,
    )


def exclude_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df`` (anti-join)."""
    if _is_broadcastable(keys_df):
        return null_safe_semi_join(rows, keys_df, "left_anti")
    return _apply_bloom_filter(rows, keys_df, "left_anti").union(
        null_safe_semi_join(
            _apply_bloom_filter(rows, keys_df, "left_semi"), keys_df, "left_anti"
        )
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df``, plus possible false positives for a downstream join to drop."""
    return (
        null_safe_semi_join(rows, keys_df)
        if _is_broadcastable(keys_df)
        else _apply_bloom_filter(rows, keys_df, "left_semi")
    )


def sparse_left_join(rows: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Run a left ``skew_safe_join`` to a materialized lookup table that covers only a small fraction of the keys."""
    if _is_broadcastable(lookup_df):
        return skew_safe_join(rows, lookup_df, on, "left")
    candidates_df, unmatched_df = (
        _apply_bloom_filter(rows, lookup_df.select(on), how)
        for how in ("left_semi", "left_anti")
    )
    return union_all(
        [skew_safe_join(candidates_df, lookup_df, on, "left"), unmatched_df]
    )


def find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus possible false positives. Only key hashes are shuffled."""
    hashed_df = rows.withColumn("_key_hash", xxhash64(*key))
    duplicate_hashes_df = materialize(
        count_by_key(hashed_df, "_key_hash").filter("row_cnt > 1").drop("row_cnt")
    )
    return (
        rows.limit(0)
        if duplicate_hashes_df.isEmpty()
        else prefilter_by_keys(hashed_df, duplicate_hashes_df).drop("_key_hash")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the input files is within Spark's auto-broadcast threshold."""
    spark = df.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)(\w)", f"{threshold.strip().lower()}b").groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    return all(
        size <= threshold_bytes
        for size in accumulate(
            files.size(spark, unquote(file)) for file in df.inputFiles()
        )
    )


def _apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the rows that pass a Bloom filter built from ``keys_df``, or with ``left_anti``, the rows it rejects."""
    # Cast the keys to the table's column types, since equal values of different types can hash differently.
    word_index, mask = _bloom_word_and_mask(
        xxhash64(
            *(
                col(name).try_cast(rows.schema[name].dataType)
                for name in keys_df.columns
            )
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(xxhash64(*keys_df.columns))
    return rows.join(
        broadcast(bloom_df),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        how,
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key hash."""
    mask = lit(0)
    for i in range(BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", expr("1L"), bit_position))
    return pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(FILTER_WORDS)), mask
