"""Helpers for reading source tables as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.session import apply_defaults, materialized
from orderlens.sources.catalog import SOURCES
from orderlens.sources.partitioned import PartitionedTable


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a source table's Parquet files from ``<data_dir>/<name>.parquet`` using its declared schema.

    ``files_per_batch`` limits the micro-batch size, so a backlog is spread over several batches.
    """
    reader = spark.readStream.schema(SOURCES[name].schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    root: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch's new or changed rows, checkpointing to ``<root>/checkpoint``.

    With an ``interval`` such as ``1 minute`` it runs until stopped. Otherwise it processes available data and exits.
    """
    apply_defaults(stream.sparkSession)
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(apply_batch).start()


def start_upserts(
    stream: DataFrame,
    table: PartitionedTable,
    key: Sequence[str],
    root: str,
    interval: str | None,
    keep: str = "true",
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting each micro-batch's changed rows."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df, table.spark) as changes:
            table.upsert(changes, key, keep)

    return start(stream, upsert_batch, root, interval)
