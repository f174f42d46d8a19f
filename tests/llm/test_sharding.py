"""Tests for jump consistent hashing and slot assignment within shards."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from orderlens.frames import create_small_df
from orderlens.llm.sharding import assign_shards, jump_hash, key_to_shard, write_shards
from tests.comparing import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    with_conflicting_columns,
)


def reference_jump_hash(key: int, n_buckets: int) -> int:
    bucket, next_bucket = -1, 0
    while next_bucket < n_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(3)
    bucket_counts = [1, 2, 24, 1024, 2**31 - 1]
    keys = sorted(
        [
            0,
            1,
            256,
            -1,
            2**63 - 1,
            -(2**63),
            *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
        ]
    )
    buckets_df = create_small_df(spark, zip(keys), "key long").select(
        "key", *(jump_hash(col("key"), n) for n in bucket_counts)
    )
    assert rows(buckets_df) == [
        (key, *(reference_jump_hash(key, n) for n in bucket_counts)) for key in keys
    ]
    assert reference_jump_hash(256, 1024) == 520


def test_adding_shard_keeps_balance_and_only_moves_keys_to_new_shard(spark):
    assignments = (
        spark.range(25_000)
        .select(key_to_shard(col("id"), 24), key_to_shard(col("id"), 25))
        .collect()
    )
    assert all(new_shard in (old_shard, 24) for old_shard, new_shard in assignments)
    assert all(
        850 < size < 1150
        for size in Counter(new_shard for _, new_shard in assignments).values()
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    sharded_df = assign_shards(spark.range(3000).toDF("doc_id"), 5)
    assert_contiguous_slots(sharded_df)
    assert rows(sharded_df) == rows(
        assign_shards(spark.range(2999, -1, -1, 7).toDF("doc_id"), 5)
    )
    assert "SinglePartition" not in get_physical_plan(sharded_df)


def test_hot_key_maps_to_single_shard(spark):
    sharded_df = assign_shards(
        spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id) AS site"),
        4,
        "site",
        ["id"],
    )
    assert_contiguous_slots(sharded_df)
    assert sharded_df.filter("site = 0").select("shard").distinct().count() == 1


def test_handles_null_keys_duplicate_rows_and_conflicting_columns(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        (3, "one"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, records), "cell", "shard", "slot"
    )
    sharded_df = assign_shards(docs_df, 3)
    assert sharded_df.columns == docs_df.columns
    assert rows(sharded_df, "doc_id", "text", "cell") == rows(
        docs_df, "doc_id", "text", "cell"
    )
    assert_contiguous_slots(sharded_df)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents(spark, []), 0)


def test_write_shards_round_trip(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 3)
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text", "shard", "slot") == rows(
        assign_shards(docs_df, 3)
    )
