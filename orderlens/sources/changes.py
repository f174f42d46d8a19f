"""Merge-on-read change log that stores changes alongside a Parquet table until compaction.

A batch replaces all rows for a set of keys, which covers inserts, updates, deletes and keys with multiple rows.
Write cost depends only on batch size, and readers resolve each key from the latest batch that contains it. Batches
are stored in numbered slots under ``_changes/``, which plain Parquet readers skip, and are committed once the index
lists them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderlens import files
from orderlens.frames import null_safe_semi_join, union_all
from orderlens.keys import exclude_keys

CHANGES_FOLDER = "_changes"


@dataclass(frozen=True)
class ChangeLog:
    """Pending (uncompacted) changes to the table at ``table_path``."""

    spark: SparkSession
    table_path: str

    def slots(self) -> list[int]:
        """Return the slot numbers of the pending batches, oldest first."""
        return self._index().get("slots", [])

    def size(self, schema: StructType) -> int:
        """Return the number of data rows or key entries in the pending batches, whichever is larger."""
        return max(
            self._batches(schema, self.slots())
            .selectExpr("count_if(_is_row)", "count_if(NOT _is_row)")
            .first()
        )

    def record(self, keys: DataFrame, rows: DataFrame) -> None:
        """Append a batch that replaces all rows for ``keys`` with ``rows``. Each row's key must be in ``keys``."""
        index = self._index()
        if index.get("slots") and index["key"] != keys.columns:
            raise ValueError(
                f"{self.table_path} is being changed by {index['key']}, not by {keys.columns}"
            )
        batch = union_all(
            [
                rows.withColumn("_is_row", lit(True)),
                keys.withColumn("_is_row", lit(False)),
            ]
        )
        self._write(batch, keys.columns, after=index.get("slots", []))

    def applied_to(self, base_df: DataFrame) -> DataFrame:
        """Return the table's current rows by merging pending changes into ``base_df``, read from its base files."""
        index = self._index()
        if not index.get("slots"):
            return base_df
        changed_keys = (
            self._batches(base_df.schema, index["slots"])
            .filter("NOT _is_row")
            .select(index["key"])
        )
        return exclude_keys(base_df, changed_keys).union(
            self._newest(base_df.schema).filter("_is_row").drop("_is_row")
        )

    def keys(self, schema: StructType) -> DataFrame:
        """Return the keys changed by the pending batches."""
        return (
            self._batches(schema, self.slots())
            .filter("NOT _is_row")
            .select(self._index()["key"])
        )

    def fold(self, schema: StructType) -> None:
        """Merge the pending batches into a single batch."""
        self._write(self._newest(schema), self._index()["key"], after=[])

    def clear(self) -> None:
        """Mark all changes as compacted into the base files. Later batches reuse the slots."""
        files.write_json_state(self.spark, self._index_path, {"slots": []})

    @property
    def _index_path(self) -> str:
        return f"{self.table_path}/{CHANGES_FOLDER}/index"

    def _index(self) -> dict:
        return files.read_json_state(self.spark, self._index_path)

    def _folder(self, slot: int) -> str:
        return f"{self.table_path}/{CHANGES_FOLDER}/{slot}"

    def _write(
        self, batch: DataFrame, key_columns: Sequence[str], after: list[int]
    ) -> None:
        used_slots = self.slots()
        slot = min(set(range(len(used_slots) + 1)) - set(used_slots))
        batch.write.mode("overwrite").parquet(self._folder(slot))
        files.write_json_state(
            self.spark, self._index_path, {"key": key_columns, "slots": [*after, slot]}
        )

    def _batches(self, schema: StructType, slots: list[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("_is_row", "boolean")
        )
        reader = reader.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        batches = (reader.parquet(self._folder(slot)) for slot in slots)
        return union_all(
            batch.withColumn("_turn", lit(seq_num))
            for seq_num, batch in enumerate(batches)
        )

    def _newest(self, schema: StructType) -> DataFrame:
        index = self._index()
        batches = self._batches(schema, index["slots"])
        if len(index["slots"]) > 1:
            latest_per_key = (
                batches.filter("NOT _is_row")
                .groupBy(index["key"])
                .agg(F.max("_turn").alias("_turn"))
            )
            batches = null_safe_semi_join(batches, latest_per_key)
        return batches.drop("_turn")
