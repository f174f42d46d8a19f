"""Aggregate n-gram counts with a Spark shuffle.

A corpus has about as many distinct trigrams as words. One Spark row per n-gram would take several times the space of
the text, so n-grams are shuffled as compressed per-shard blocks. Each stage pre-aggregates its counts, and n-grams
are sharded by a hash of all their words, so frequent words and phrases do not cause skew.

In memory, n-grams are a matrix with one column per n-gram: the first ``n`` rows are word ids and the rest are counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from orderlens.llm.batches import map_batches, run_starts
from orderlens.llm.hash_arrays import ShardedHashTable, hash_columns, hash_to_shard

BLOCK_DDL = "shard long, content binary"
_BLOCK_SCHEMA = pa.schema({"shard": pa.int64(), "content": pa.binary()})

# A task aggregates its buffered n-grams whenever it has accumulated this many.
_MAX_BUFFERED_NGRAMS = 1 << 21


@dataclass(frozen=True)
class NgramShuffle:
    """Shuffles ``n``-grams to their shards.

    A batch is split into at most ``fan_out`` blocks to keep blocks large. If there are more shards than that, each
    block initially covers a range of ``span`` shards, and each subsequent shuffle narrows the ranges.
    """

    n: int
    shards: int
    fan_out: int
    span: int

    @classmethod
    def first(cls, n: int, num_shards: int, fan_out: int) -> NgramShuffle:
        """Create the first shuffle stage, which accepts n-grams for any shard."""
        span = 1
        while span * fan_out < num_shards:
            span *= fan_out
        return cls(n, num_shards, fan_out, span)

    def blocks(self, ngrams: np.ndarray) -> pa.RecordBatch:
        """Encode n-grams as compressed blocks with the ``BLOCK_DDL`` schema.

        N-grams are sorted by first word id, which is delta-encoded. Each byte plane of each field is then compressed
        separately, since the high bytes of frequency-ranked ids are mostly zero.
        """
        if not ngrams.shape[1]:
            return pa.RecordBatch.from_pylist([], _BLOCK_SCHEMA)
        hashes = hash_columns(ngrams[: self.n])
        range_ids = hash_to_shard(hashes, self.shards).astype(np.uint64) // self.span
        order = np.argsort(
            range_ids << 40
            | np.minimum(ngrams[0], 2**24 - 1).astype(np.uint64) << 16
            | hashes >> 48
        )
        ngrams, first_indices = self._added(ngrams, hashes, order)
        range_ids = range_ids[first_indices]
        starts = run_starts(range_ids)
        deltas = np.diff(ngrams[0], prepend=0)
        deltas[starts] = ngrams[0, starts]
        fields = [deltas.view(np.uint64), *ngrams[1:].view(np.uint64)]
        widths = [(int(values.max()).bit_length() + 7) // 8 for values in fields]
        planes = [
            (field >> 8 * byte).astype(np.uint8)
            for field, width in zip(fields, widths)
            for byte in range(width)
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        header = bytes([len(widths), *widths])
        payloads = [
            header + _compress(compressor, [plane[start:end] for plane in planes])
            for start, end in pairwise([*starts.tolist(), len(range_ids)])
        ]
        return pa.record_batch(
            [range_ids[starts].view(np.int64), payloads], schema=_BLOCK_SCHEMA
        )

    def store(
        self, blocks: DataFrame, table: ShardedHashTable, emit_blocks: Callable
    ) -> DataFrame:
        """Write every shard's sums to ``table``, even if empty, and return the blocks from ``emit_blocks(sums)``.

        A task writes whole files but holds one shard in memory at a time. Nothing is written until an action runs.
        """
        num_fields = self.n + table.width
        if self.span > 1:
            next_stage = replace(self, span=self.span // self.fan_out)
            salted = blocks.repartition(
                "shard", pmod(xxhash64("content"), lit(self.span))
            )

            def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for _, payloads in _group_by_shard(batches):
                    yield from map(
                        next_stage.blocks, _unpack_blocks(payloads, num_fields)
                    )

            return next_stage.store(
                map_batches(salted.sortWithinPartitions("shard"), reshard, BLOCK_DDL),
                table,
                emit_blocks,
            )

        def write_shard(
            append: Callable, payloads: Iterator[bytes]
        ) -> Iterator[pa.RecordBatch]:
            hashes, sums = self._sums(_unpack_blocks(payloads, num_fields), table.width)
            append(hashes, sums[self.n :])
            yield from emit_blocks(sums)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_id, shards in groupby(
                _group_by_shard(batches),
                lambda shard: shard[0] // table.shards_per_file,
            ):
                with table.writing(file_id) as append:
                    for _, payloads in shards:
                        yield from write_shard(append, payloads)

        shard_placeholders = blocks.sparkSession.range(
            self.shards, numPartitions=1
        ).selectExpr("id", "binary(NULL)")
        by_file = blocks.union(shard_placeholders).repartition(
            expr(f"shard div {table.shards_per_file}")
        )
        return map_batches(
            by_file.sortWithinPartitions("shard"), write_files, BLOCK_DDL
        )

    def _sums(
        self, chunks: Iterable[np.ndarray], width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.zeros(0, np.uint64)
        sums = np.zeros((self.n + width, 0), np.int64)
        for ngrams in chunks:
            hashes = np.concatenate([hashes, hash_columns(ngrams[: self.n])])
            sums, first_indices = self._added(
                np.hstack([sums, ngrams]) if sums.size else ngrams,
                hashes,
                np.argsort(hashes),
            )
            hashes = hashes[first_indices]
        return hashes, sums

    def _added(
        self, ngrams: np.ndarray, hashes: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the counts of equal n-grams adjacent in ``order``. Return the sums and each group's first index."""
        sorted_hashes = hashes.take(order)
        duplicates = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1
        first_indices = np.delete(order, duplicates)
        duplicate_indices = order[duplicates]
        group_ids = duplicates - np.arange(len(duplicates)) - 1
        # Most n-grams occur once, so initialise each sum from the first occurrence and add only the duplicates.
        sums = ngrams.take(first_indices, axis=1)
        for totals, counts in zip(sums[self.n :], ngrams[self.n :]):
            np.add.at(totals, group_ids, counts.take(duplicate_indices))
        return sums, first_indices


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = chain.from_iterable(
        zip(batch["shard"].to_pylist(), batch["content"]) for batch in batches
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        yield shard, (payload.as_py() for _, payload in shard_rows if payload.is_valid)


def _compress(compressor: zstandard.ZstdCompressor, planes: list[np.ndarray]) -> bytes:
    stream = compressor.compressobj(size=sum(map(len, planes)))
    chunks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(chunks) + stream.flush()


def _unpack_blocks(payloads: Iterable[bytes], num_fields: int) -> Iterator[np.ndarray]:
    """Decompress blocks into n-gram matrices of bounded size. Missing trailing count fields default to 0."""
    decompress = zstandard.ZstdDecompressor().decompress
    buffered, num_ngrams = [], 0
    for payload in payloads:
        widths = payload[1 : 1 + payload[0]]
        planes = np.frombuffer(
            decompress(payload[1 + len(widths) :]), np.uint8
        ).reshape(sum(widths), -1)
        buffered.append((widths, planes))
        num_ngrams += planes.shape[1]
        if num_ngrams >= _MAX_BUFFERED_NGRAMS:
            yield _concat_blocks(buffered, num_fields, num_ngrams)
            buffered, num_ngrams = [], 0
    if buffered:
        yield _concat_blocks(buffered, num_fields, num_ngrams)


def _concat_blocks(
    blocks: list[tuple[bytes, np.ndarray]], num_fields: int, num_ngrams: int
) -> np.ndarray:
    ngrams = np.zeros((num_fields, num_ngrams), "<i8")
    start = 0
    byte_view = ngrams.view(np.uint8).reshape(num_fields, num_ngrams, 8)
    for widths, planes in blocks:
        end = start + planes.shape[1]
        plane_indices = [
            (row, byte) for row, width in enumerate(widths) for byte in range(width)
        ]
        for (row, byte), plane in zip(plane_indices, planes):
            byte_view[row, start:end, byte] = plane
        np.cumsum(ngrams[0, start:end], out=ngrams[0, start:end])
        start = end
    return ngrams
