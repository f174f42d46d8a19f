"""Incrementally updated Parquet tables, where update cost scales with the changes rather than the table size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from orderlens import files
from orderlens.frames import null_safe_semi_join, create_small_df
from orderlens.sources.changes import ChangeLog

DEFAULT_BUCKETS = 8

# At this many pending batches, merge them into one, or compact the table if they reach the given ratio of its size.
MAX_WAITING_BATCHES = 8
REWRITE_THRESHOLD_RATIO = 0.25

# Readers of the table skip this directory because of its leading underscore.
_STAGED_ROWS_PATH = "_staging/rows"
_PENDING_MARKER_PATH = "_staging/pending"


def hash_bucket(column: str, buckets: int) -> Column:
    """Return a hash bucket expression for partitioning tables that have no time column."""
    return expr(f"pmod(hash({column}), {buckets})")


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A single-writer partitioned Parquet table. A directory with a different partition layout is rejected.

    Changes are buffered in a ``ChangeLog``. ``read`` sees them immediately; other readers see them after ``compact``.

    Attributes:
        schema: the table schema as a DDL string; the last column is the partition column.
        partition_value: the expression that derives the partition column from the others. It must never be null.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_value: Column

    @cached_property
    def columns(self) -> list[str]:
        """The table's columns, without the partition column."""
        return self._struct.names[:-1]

    @cached_property
    def partition(self) -> str:
        """The name of the partition column."""
        return self._struct.names[-1]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Return the rows with the partition column. Pass ``partitions`` to avoid listing other partitions' files."""
        if partitions is None:
            return self._changes.applied_to(self._filed([self.path]))
        partitions = list(partitions)
        current_rows = self._changes.applied_to(
            self._filed(map(self._folder, partitions))
        )
        return current_rows.filter(col(self.partition).isin(partitions))

    def rows(self) -> DataFrame:
        """Return the rows without the partition column."""
        return self.read().drop(self.partition)

    def rows_to_update(self, must_exist: bool = True) -> DataFrame:
        """Complete any interrupted compaction, then return the rows."""
        if must_exist and not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"no table has been written to {self.path}")
        self._prepare()
        return self.rows()

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._require_own_layout()
        self._write(
            self._with_partition(rows), "overwrite", partitionOverwriteMode="static"
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self.compact()
        self._write(self._with_partition(rows), "append")

    def replace_partitions(self, rows: DataFrame, partitions: Sequence) -> None:
        """Overwrite ``partitions`` with ``rows``, which must all belong to them. Other partitions are unchanged."""
        self.compact()
        files_before = {value: self._file_names(value) for value in partitions}
        self._swap_in(self._with_partition(rows))
        # Every write generates new file names, so a partition with unchanged names received no rows.
        self._empty(
            value
            for value in partitions
            if files_before[value] == self._file_names(value)
        )

    def upsert(
        self, changes: DataFrame, key: Sequence[str], keep: Column | str = "true"
    ) -> None:
        """Upsert ``changes`` by ``key``. A change that does not satisfy ``keep`` is treated as a delete.

        ``changes`` is read several times, so it should be materialized.
        """
        if not changes.isEmpty():
            self.replace_keys(changes.select(*key), changes.filter(keep))

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Atomically replace all rows for ``keys`` with ``rows``. Key matching is null-safe."""
        self._prepare()
        if not files.exists(self.spark, self.path):
            self.overwrite(rows)
            return
        self._changes.record(keys, self._with_partition(rows).to(self._struct))
        if len(self._changes.slots()) >= MAX_WAITING_BATCHES:
            # Compare row counts, not bytes: the footers of a few tiny batches can exceed a well-compressed table.
            if (
                self._changes.size(self._struct)
                >= REWRITE_THRESHOLD_RATIO * self._filed([self.path]).count()
            ):
                self.compact()
            else:
                self._changes.fold(self._struct)

    def compact(self) -> None:
        """Rewrite the partitions that have pending changes.

        Spark swaps partitions one at a time, so a failure partway could lose rows that cannot be recovered from any
        input. The new partitions are therefore fully staged first, so that the next update can always finish the swap.
        """
        self._prepare()
        if not self._changes.slots():
            return
        keys = self._changes.keys(self._struct)
        affected_rows = null_safe_semi_join(self._filed([self.path]), keys).union(
            null_safe_semi_join(self.read(), keys)
        )
        partitions = {
            value
            for (value,) in affected_rows.select(self.partition).distinct().collect()
        }
        self._stage_and_swap(self.read(partitions), partitions)

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the whole table with rows derived from ``rows_to_update``, with the crash safety of ``compact``."""
        self._stage_and_swap(
            self._with_partition(rows),
            [name.partition("=")[2] for name in self._entries()],
        )

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _changes(self) -> ChangeLog:
        return ChangeLog(self.spark, self.path)

    def _stage_and_swap(self, rows: DataFrame, partitions: Iterable) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{_STAGED_ROWS_PATH}")
        staged_partitions = {
            str(value)
            for (value,) in self._staged().select(self.partition).distinct().collect()
        }
        emptied_partitions = [
            value for value in map(str, partitions) if value not in staged_partitions
        ]
        files.write_json_state(
            self.spark,
            f"{self.path}/{_PENDING_MARKER_PATH}",
            {"emptied": emptied_partitions},
        )
        self._prepare()

    def _prepare(self) -> None:
        """Validate the partition layout and swap in any pending staged partitions. This is idempotent."""
        self._require_own_layout()
        if pending := files.read_json_state(
            self.spark, f"{self.path}/{_PENDING_MARKER_PATH}"
        ):
            self._swap_in(self._staged())
            self._empty(pending["emptied"])
            self._changes.clear()
            files.write_json_state(
                self.spark, f"{self.path}/{_PENDING_MARKER_PATH}", {}
            )

    def _require_own_layout(self) -> None:
        if unexpected_entries := [
            name
            for name in self._entries()
            if not name.startswith(f"{self.partition}=")
        ]:
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition}: it holds {min(unexpected_entries)}"
            )

    def _entries(self) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]

    def _filed(self, paths: Iterable[str]) -> DataFrame:
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, ignoreCorruptFiles=False
        )
        return reader.parquet(*paths)

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{_STAGED_ROWS_PATH}"
        )

    def _folder(self, partition_value: object) -> str:
        return f"{self.path}/{self.partition}={partition_value}"

    def _file_names(self, partition_value: object) -> set[str]:
        return set(files.list_dir(self.spark, self._folder(partition_value)))

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, self.partition_value.alias(self.partition))

    def _swap_in(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")

    def _empty(self, partitions: Iterable) -> None:
        for partition_dir in map(self._folder, partitions):
            if files.exists(self.spark, partition_dir):
                self._filed([]).drop(self.partition).write.mode("overwrite").parquet(
                    partition_dir
                )

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        # Rebalancing avoids small files while still spreading a large partition over many tasks.
        writer = (
            rows.hint("rebalance", self.partition).write.mode(mode).options(**options)
        )
        writer.partitionBy(self.partition).parquet(self.path)
