"""Apply vectorised Python functions to a column in Arrow batches of a few megabytes."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from orderlens import files
from orderlens.functions.parsing import quoted
from orderlens.session import scratch_dir

# Bounds worker memory: intermediate arrays take about twenty times the size of the input text.
SLICE_BYTES = 4 << 20

# Spark's default batches are much larger, and the JVM allocates their buffers off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def add_columns(
    df: DataFrame,
    source_col: str,
    added_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns (all by default), followed by the columns declared in ``added_ddl``.

    ``compute`` takes a slice of ``source_col`` and returns one array per added column. Spark cannot prune
    columns through Python, so a narrow ``keep`` avoids sending the text back to the JVM.
    """
    added_schema = StructType.fromDDL(added_ddl)
    kept_schema = (
        (df if keep is None else df.select(*map(quoted, keep)))
        .drop(*added_schema.names)
        .schema
    )
    aliases = [f"_{i}" for i in range(len(kept_schema) + len(added_schema))]
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            values, *kept_columns = batch.columns
            computed = [
                _as_arrow(column, dtype)
                for column, dtype in zip(compute(values), arrow_types, strict=True)
            ]
            yield pa.record_batch([*kept_columns, *computed], aliases)

    input_df = df.select(quoted(source_col), *map(quoted, kept_schema.names)).toDF(
        "source", *aliases[: len(kept_schema)]
    )
    schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(aliases, [*kept_schema, *added_schema])
        ]
    )
    return map_batches(input_df, append_columns, schema).toDF(
        *kept_schema.names, *added_schema.names
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Distribute this package and apply ``mapInArrow``. Sets the session's batch size to ``SLICE_BYTES`` if unset."""
    spark = df.sparkSession
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice's first column holds at most ``slice_bytes`` plus one value."""
    for batch in batches:
        values = batch.column(0)
        is_id_list = pa.types.is_list(values.type)
        sizes = (
            pc.multiply(pc.list_value_length(values), 4)
            if is_id_list
            else pc.binary_length(values)
        )
        offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
        for start, end in pairwise([*run_starts(offsets // slice_bytes), len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_dir(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(context)


def _as_arrow(values, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
