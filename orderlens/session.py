"""Session settings, shared scratch space and concurrent Spark jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderlens import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    # Split skewed join partitions even when the next aggregation could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the skew threshold from the default 256 MB to the target task size.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streams keep state per order and per update, which must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Warehouse tables are mostly IDs, which Snappy does not compress.
WAREHOUSE_DEFAULTS = SESSION_DEFAULTS | {"spark.sql.parquet.compression.codec": "zstd"}

# Prefer a shuffled hash join to a sort-merge join when one side's runtime partition sizes are within this limit.
# The hash table cannot spill, so enable this only with about 2 GB of heap per core.
HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Settings that must be applied before the session starts. They reduce the overhead between its many small jobs.
STARTUP_SETTINGS = {
    # Don't record the Python call site of every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes, many of them identical; compile each only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SESSION_DEFAULTS
) -> SparkSession:
    """Apply the default settings that the jobs rely on, without overriding any already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this package's jobs. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("orderlens").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return files.make_temporary_dir(spark, _checkpoint_root(spark), label)


def temporary_scratch_dir(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Return a context manager for a ``scratch_dir`` that is deleted on exit."""
    return files.temporary_dir(spark, _checkpoint_root(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch directory and reading it back.

    Unlike a cache, the copy survives executor loss, truncates the lineage and gives the planner
    accurate size statistics for downstream joins.
    """
    return _written(df, df.sparkSession, scratch_dir(df.sparkSession, "table"))


@contextmanager
def materialized(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete the copy on exit, so that a stream doesn't accumulate one per micro-batch.

    The copy is read through ``spark``, because a stream's own session may have adaptive execution disabled.
    """
    with temporary_scratch_dir(spark, "batch") as folder:
        yield _written(df, spark, folder)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently, so that small tables don't leave the cluster idle.

    All jobs finish before the first error, in item order, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs with ``map_concurrently`` and return their results in order."""
    return list(
        map_concurrently(spark, lambda index: jobs[index](), range(len(jobs))).values()
    )


def _written(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return context.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
