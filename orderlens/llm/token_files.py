"""Read and write a corpus as flat token id files that can be memory-mapped for training.

The output folder is split into parts, each consisting of three headerless arrays of little-endian integers:

- ``<part>.bin``: token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<part>.idx``: each document's start offset within the part, plus the final end offset, as uint64;
- ``<part>.keys``: document keys, as int64. Documents with a null key come first and have no entry.

``manifest/`` is a Parquet table listing the parts. Its ``base`` column is the token count of all preceding parts, so
the ``.bin`` files form a single stream when sorted by name. It is written last: a folder without it is incomplete.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from orderlens import files
from orderlens.llm.array_files import memory_map_file, publishing
from orderlens.llm.batches import SLICE_BYTES, map_batches, run_starts, slice_batches
from orderlens.llm.pieces import (
    Encoder,
    token_ids_column,
    token_ids_type,
    read_tokenizer,
    to_alphabet,
)
from orderlens.llm.relational import column


class TokenPart:
    """A memory-mapped part. ``part[i]`` returns a view of the i-th document's token ids."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        self.ids = memory_map_file(f"{folder}/{name}.bin").view(f"<u{id_bytes}")
        self.offsets = memory_map_file(f"{folder}/{name}.idx").view("<u8")
        keys = pa.array(memory_map_file(f"{folder}/{name}.keys").view("<i8"))
        self.keys = pa.concat_arrays([pa.nulls(len(self) - len(keys), keys.type), keys])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.ids[self.offsets[index] : self.offsets[index + 1]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    part_tokens: int = 1 << 26,
) -> DataFrame:
    """Write each text's token ids, terminated by ``end_id``, in integer key order and return the manifest.

    Each task writes its own key range and rolls over to a new part once the current one reaches ``part_tokens``.
    Tasks need no coordination, since base offsets are prefix sums over the completed parts. Task retries are
    idempotent.

    A null or empty text is encoded as just ``end_id``. Null keys sort first, ties are broken by a hash of the
    text, and duplicate rows are preserved. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer)
    folder = files.qualify_path(spark, folder)
    if any(
        name.endswith(".parquet")
        for name in files.list_dir(spark, f"{folder}/manifest")
    ):
        raise FileExistsError(f"{folder} already holds token files")
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is not a token id")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    rows = docs.select(
        column(text).alias("text"), column(key).cast("long").alias("key")
    )
    sort_keys = ["key", xxhash64("text")]
    parts = map_batches(
        rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partial(
            _write_parts,
            folder=folder,
            definition=definition,
            end_id=end_id,
            dtype=dtype,
            limit=part_tokens,
        ),
        "name string, id_bytes long, n_documents long, n_tokens long",
    )
    cumulative_window = Window.orderBy("name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    manifest = parts.withColumn(
        "base", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )
    manifest.write.mode("append").parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` for each stored document.

    If ``packed`` is set, the ids are returned as a single binary value of little-endian uint32 integers.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            part = TokenPart(folder, entry["name"], entry["id_bytes"])
            for start, end in pairwise(
                [*run_starts(part.offsets[:-1] // (SLICE_BYTES // 4)), len(part)]
            ):
                offsets = part.offsets[start : end + 1].astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": part.keys[start:end],
                        "start": entry["base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_ids_column(
                            part.ids[offsets[0] : offsets[-1]],
                            offsets - offsets[0],
                            packed,
                        ),
                    }
                )

    schema = (
        f"doc_id long, start long, n_tokens long, token_ids {token_ids_type(packed)}"
    )
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_parts, schema
    )


def _write_parts(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    dtype: np.dtype,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    batch_iter = slice_batches(batches)
    for part_index, first_batch in enumerate(batch_iter):
        name = f"part-{TaskContext.get().partitionId():07d}-{part_index:05d}"
        n_documents = n_tokens = 0
        with (
            publishing(f"{folder}/{name}.bin") as id_file,
            publishing(f"{folder}/{name}.idx") as offset_file,
            publishing(f"{folder}/{name}.keys") as key_file,
        ):
            offset_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], batch_iter):
                ids, offsets = _get_encoder(definition).encode(batch["text"])
                end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
                id_file.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
                offset_file.write(end_offsets.astype("<u8"))
                key_file.write(batch["key"].drop_null().to_numpy().astype("<i8"))
                n_documents, n_tokens = n_documents + len(batch), int(end_offsets[-1])
                if n_tokens >= limit:
                    break
        entry = {
            "name": name,
            "id_bytes": dtype.itemsize,
            "n_documents": n_documents,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return an encoder that delegates merging of uncached pieces to the ``tokenizers`` library."""
    tokenize = Tokenizer.from_str(definition).model.tokenize

    def encode_pieces(pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            ids = [token.id for token in tokenize(to_alphabet(piece))]
            yield struct.pack(f"<{len(ids)}I", *ids)

    return Encoder(definition, encode_pieces)
