"""Snapshot tables: Parquet tables that hold a single batch date ``dt`` and are fully overwritten on write."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderlens import files
from orderlens.session import map_concurrently
from orderlens.sources.changes import CHANGES_FOLDER, ChangeLog
from orderlens.sources.partitioned import PartitionedTable


def write_snapshot(df: DataFrame, path: str, dt: date) -> int:
    """Overwrite the table at ``path``, including older batch dates, and return the row count read back from it."""
    spark = df.sparkSession
    partition_path = f"{path}/dt={dt}"
    _overwrite(df, path, dt)
    if not files.exists(spark, partition_path):
        # Write an empty partition to distinguish an empty table from one that was never written.
        df.limit(0).write.parquet(partition_path)
    return spark.read.schema(df.schema).parquet(partition_path).count()


def publish_snapshot(
    spark: SparkSession, staging_path: str, path: str, dt: date
) -> int:
    """Replace the table at ``path`` with a staged snapshot by moving its files, falling back to a copy."""
    staged_df = read_snapshot(spark, staging_path).drop("dt")
    partition_path = f"{path}/dt={dt}"
    # This removes all partitions, so if the job fails before the move, the table is treated as never written.
    _overwrite(staged_df.limit(0), path, dt)
    if not files.move(spark, f"{staging_path}/dt={dt}", partition_path):
        return write_snapshot(staged_df, path, dt)
    return spark.read.schema(staged_df.schema).parquet(partition_path).count()


def read_snapshot(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a snapshot, including ``dt``, and apply its change log. Fails on a missing table or a corrupt file."""
    entries = files.list_dir(spark, path)
    if not any(entry.startswith("dt=") for entry in entries):
        raise FileNotFoundError(f"no snapshot has been written to {path}")
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    base_df = (reader.schema(f"{schema}, dt date") if schema else reader).parquet(path)
    return (
        ChangeLog(spark, path).applied_to(base_df)
        if CHANGES_FOLDER in entries
        else base_df
    )


def batch_date(snapshot: DataFrame) -> date:
    """Return the latest ``dt``, parsed from partition directory names so that it also works for empty tables."""
    dir_names = {file.split("/")[-2] for file in snapshot.inputFiles()}
    return max(
        date.fromisoformat(name.removeprefix("dt="))
        for name in dir_names
        if name.startswith("dt=")
    )


def register_layer(spark: SparkSession, root: str, tables: Iterable[str]) -> None:
    """Register each of the given snapshots under ``root`` as a temporary view with the same name."""
    map_concurrently(
        spark,
        lambda name: read_snapshot(spark, f"{root}/{name}").createOrReplaceTempView(
            name
        ),
        tables,
    )


@dataclass(frozen=True)
class Layer:
    """The snapshot tables under one root path and their declared schemas."""

    spark: SparkSession
    root: str
    schemas: Mapping[str, str]

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}"

    def columns(self, name: str) -> list[str]:
        """Return the table's declared column names."""
        return StructType.fromDDL(self.schemas[name]).names

    def snapshot(self, name: str) -> DataFrame:
        """Read the table, including its ``dt`` column."""
        return read_snapshot(self.spark, self.path(name), self.schemas[name])

    def read(self, name: str) -> DataFrame:
        """Read the table without its ``dt`` column."""
        return self.snapshot(name).drop("dt")

    def batch_date(self, name: str) -> date:
        """Return the table's batch date ``dt``."""
        return batch_date(self.snapshot(name))

    def own_files(self, name: str) -> set[str]:
        """Return the table's base files, excluding pending changes. Every write generates new file names."""
        return {
            file
            for file in self.snapshot(name).inputFiles()
            if file.split("/")[-2].startswith("dt=")
        }

    def changed_keys(self, name: str, base_files: set[str]) -> DataFrame | None:
        """Return all keys that may have changed since ``base_files``, or None if the change log doesn't cover them."""
        change_log = ChangeLog(self.spark, self.path(name))
        if not change_log.slots() or self.own_files(name) != base_files:
            return None
        return change_log.keys(StructType.fromDDL(self.schemas[name]))

    def updatable(self, name: str) -> PartitionedTable:
        """Open a snapshot for updates, which keep its ``dt`` and persist until the next overwrite."""
        schema = f"{self.schemas[name]}, dt date"
        return PartitionedTable(
            self.spark, self.path(name), schema, lit(self.batch_date(name))
        )

    def write(self, name: str, df: DataFrame, dt: date) -> int:
        """Overwrite a table and return its row count. Raises ValueError on a schema mismatch."""
        expected = StructType.fromDDL(self.schemas[name]).simpleString()
        actual = df.schema.simpleString()
        if actual != expected:
            raise ValueError(f"{name} must be {expected}, not {actual}")
        return write_snapshot(df, self.path(name), dt)

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]], dt: date
    ) -> dict[str, int]:
        """Build and overwrite several tables concurrently, and return their row counts."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, builders[name](), dt), builders
        )

    def register(self, tables: Iterable[str] | None = None) -> None:
        """Register the given tables, or all of the layer's tables by default, as temporary views."""
        register_layer(
            self.spark, self.root, self.schemas if tables is None else tables
        )


def _overwrite(df: DataFrame, path: str, dt: date) -> None:
    # Force static mode: a session using dynamic partition overwrite would keep older dates and double-count totals.
    writer = (
        df.withColumn("dt", lit(dt))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy("dt").parquet(path)
