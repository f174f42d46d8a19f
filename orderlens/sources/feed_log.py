"""Track the feed rows that have been ingested into a stored table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlens import files
from orderlens.sources.catalog import FEEDS
from orderlens.sources.partitioned import PartitionedTable


class FeedLog:
    """Deduplicated log of a feed's typed rows, partitioned by the batch in which each first arrived.

    The log lets later batches preserve changes made by earlier ones. It is stored inside the table's directory,
    hidden from readers, so that rebuilding the table also resets the log.
    """

    def __init__(self, spark: SparkSession, table_path: str, feed: str):
        self.spark = spark
        self._key = list(FEEDS[feed].key)
        self._progress = f"{table_path}/_feeds/{feed}_progress"
        schema = f"{FEEDS[feed].typed_schema}, batch int"
        self._table = PartitionedTable(
            spark, f"{table_path}/_feeds/{feed}", schema, col("batch")
        )

    def rows(self) -> DataFrame:
        """Return all logged rows."""
        return self._table.rows()

    def start_with(self, rows: DataFrame) -> None:
        """Initialize the log with the rows that the table was built from."""
        self._table.overwrite(rows.withColumn("batch", lit(0)))

    @contextmanager
    def applying(self, rows: DataFrame) -> Iterator[DataFrame | None]:
        """Append new rows to the log and yield all pending rows, or None if there are none.

        Rows are marked as applied when the ``with`` block exits without an error. Until then, every call yields them.
        """
        batch_id = (
            files.read_json_state(self.spark, self._progress).get("applied", 0) + 1
        )
        new_rows = (
            rows.select(self._table.columns)
            .distinct()
            .join(self.rows(), self._key, "left_anti")
        )
        self._table.append(new_rows.withColumn("batch", lit(batch_id)))
        pending_rows = self._table.read([batch_id]).drop("batch")
        if pending_rows.isEmpty():
            yield None
        else:
            yield pending_rows
            files.write_json_state(self.spark, self._progress, {"applied": batch_id})
