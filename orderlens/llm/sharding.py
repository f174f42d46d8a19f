"""Sharding by jump consistent hashing, implemented with native Spark expressions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard depends only on
its key and the number of shards. Growing from n to n + 1 shards reassigns 1 / (n + 1) of the keys, all of them to
the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlens.llm.relational import column, packed, unpack_row

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key needs about ln(n_shards) jumps, or 22 at the maximum shard count. Exceeding this limit raises an error.
MAX_JUMPS = 128

# Total number of hash buckets (cells) used for slot numbering, so that no single task has to number a whole shard.
CELLS = 1 << 16


def jump_hash(seed: Column, n_shards: int) -> Column:
    """Return the standard jump consistent hash bucket for a bigint, interpreted as unsigned."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"{n_shards} is not a number of shards")
    modulus = expr(f"{2**64}BD")

    def make_state(random: Column, shard: Column, next_shard: Column) -> Column:
        random = pmod(random, modulus).cast("decimal(20, 0)")
        return struct(
            random.alias("random"),
            shard.cast("long").alias("shard"),
            next_shard.cast("long").alias("next"),
        )

    def jump(state: Column, _: Column) -> Column:
        top_bits = call_function("div", state["random"], lit(2**33))
        next_shard = (state["next"] + 1) * (float(2**31) / (top_bits + 1))
        next_state = make_state(
            state["random"] * MULTIPLIER + 1, state["next"], next_shard
        )
        return when(state["next"] < n_shards, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        return when(state["next"] >= n_shards, state["shard"]).otherwise(
            raise_error("a key jumped too often")
        )

    initial_state = make_state(
        seed.cast("decimal(20, 0)") * MULTIPLIER + 1, lit(-1), lit(0)
    )
    return aggregate(
        sequence(lit(1), lit(min(n_shards, MAX_JUMPS))), initial_state, jump, finish
    ).cast("int")


def key_to_shard(key: Column, n_shards: int) -> Column:
    """Map a key of any type to a shard. Keys are cast to string, so 7 and "7" share a shard, as do all null keys."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by a hash of ``key`` and ``order_by``, which mixes the sources and is independent of partitioning.
    For skewed keys, pass a distinguishing column in ``order_by``: rows with the same key stay in one shard but are
    numbered by many tasks. Ties, such as duplicate rows, get consecutive slots in arbitrary order.

    The key columns are read twice, so ``df`` must be deterministic.
    """
    sort_key = struct(
        *(
            column(name).alias(f"_{index}")
            for index, name in enumerate([key, *order_by])
        )
    )
    shard = key_to_shard(column(key), n_shards)
    buckets_per_shard = max(CELLS // n_shards, 1)
    bucketed_df = packed(
        df,
        identity=sort_key,
        shard=shard,
        cell=pmod(F.hash(sort_key), lit(buckets_per_shard)),
    )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    offsets_df = (
        bucketed_df.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", (running_count - col("count")).alias("base"))
    )
    numbered_df = bucketed_df.withColumn(
        "place",
        row_number().over(Window.partitionBy("shard", "cell").orderBy("identity")),
    )
    joined_df = numbered_df.join(
        broadcast(offsets_df) if n_shards <= CELLS else offsets_df,
        ["shard", "cell"],
        "left",
    )
    return unpack_row(
        joined_df, {"shard": col("shard"), "slot": expr("base + place - 1")}
    )


def write_shards(
    df: DataFrame,
    folder: str,
    n_shards: int,
    key: str = "doc_id",
    order_by: Sequence[str] = (),
) -> None:
    """Write the rows and their slots as Parquet, one ``shard=N`` partition per shard. ``folder`` must not exist."""
    sharded_df = assign_shards(df, n_shards, key, order_by)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
