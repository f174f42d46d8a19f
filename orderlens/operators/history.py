"""Point-in-time lookups against the SCD Type 2 seller dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from orderlens.frames import skew_safe_join, count_by_key
from orderlens.functions.dates import to_date_key, key_to_date
from orderlens.functions.money import zero_if_null

# Sellers with more versions than this are treated as skewed and joined by week bucket.
VERSION_SKEW_THRESHOLD = 16

# Week numbers wrap modulo this value, which caps the number of buckets an open-ended version explodes into.
WEEKS_PER_CYCLE = 128

# Skewed sellers are hashed into this many slots to bound the broadcast size.
SELLER_SLOTS = 2**20


def with_seller_version(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each row to the version of its ``seller_id`` valid as of ``date_key``.

    On the effective date of a move, the new version applies. Rows without a valid version are dropped.
    """
    bounds = {
        "valid_from": to_date_key("effective_start_date"),
        "valid_until": to_date_key("effective_end_date"),
    }
    in_range = (
        "date_key >= valid_from AND (valid_until IS NULL OR date_key < valid_until)"
    )
    return (
        join_candidate_versions(df, versions.withColumns(bounds))
        .filter(in_range)
        .drop(*bounds)
    )


def join_candidate_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each row to a small set of candidate seller versions that includes the valid one.

    The join key is the seller and a week bucket. Most sellers have few versions and use bucket 0, matching them all.
    For skewed sellers, a row matches only the versions in its week bucket, which also spreads the rows across tasks.
    Both sides identify skewed sellers through a broadcast join, so the rows are shuffled only once. A seller whose
    hash slot collides with a skewed seller's is also joined by week, which does not affect the result.
    """
    skewed_sellers = count_by_key(versions, "seller_id", name="many_versions").filter(
        f"many_versions > {VERSION_SKEW_THRESHOLD}"
    )
    slot = pmod(xxhash64("seller_id"), lit(SELLER_SLOTS))
    skewed_slots = broadcast(
        skewed_sellers.select(slot.alias("restless_slot")).distinct()
    )
    slot_matches = slot == col("restless_slot")
    is_skewed = isnotnull("restless_slot")
    week_bucket = pmod(
        floor(unix_date(key_to_date("date_key")) / 7), lit(WEEKS_PER_CYCLE)
    )
    start_week = "floor(unix_date(effective_start_date) / 7)"
    end_week = "floor(unix_date(effective_end_date) / 7)"
    covered_weeks = expr(
        f"sequence({start_week}, least({end_week}, {start_week} + {WEEKS_PER_CYCLE - 1}))"
    )

    df = df.join(skewed_slots, slot_matches, "left").withColumn(
        "week", zero_if_null(when(is_skewed, week_bucket))
    )
    versions = (
        versions.join(skewed_slots, slot_matches, "left")
        .withColumn(
            "week", explode(when(is_skewed, covered_weeks).otherwise(expr("array(0L)")))
        )
        .withColumn("week", pmod("week", lit(WEEKS_PER_CYCLE)))
    )
    return skew_safe_join(df, versions, ["seller_id", "week"]).drop(
        "week", "restless_slot"
    )


def find_items_with_stale_seller_key(
    fact_item: DataFrame, dim_seller: DataFrame
) -> DataFrame:
    """Return items whose seller version expired on or before the purchase date, e.g. after a backdated move."""
    expired_versions = dim_seller.filter("NOT is_current").select(
        "seller_key", to_date_key("effective_end_date").alias("valid_until")
    )
    return (
        fact_item.join(expired_versions, "seller_key")
        .filter("date_key >= valid_until")
        .select(fact_item.columns)
    )


def reassign_seller_keys(fact_item: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Update each item's ``seller_key`` to the ``dim_seller`` version valid on its purchase date."""
    items = fact_item.join(
        dim_seller.select("seller_key", "seller_id"), "seller_key"
    ).drop("seller_key")
    return with_seller_version(items, dim_seller).select(fact_item.columns)
