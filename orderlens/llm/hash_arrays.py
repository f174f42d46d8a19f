"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table is hash-partitioned into shards small enough for one task to build. Each shard consists of four arrays:

- ``keys``: the low bits of the hashes, sorted by bucket (the top bits) and then by key;
- ``directory``: the start offset of each bucket in ``keys``, so the top bits need not be stored;
- ``rows``: a small dictionary of the distinct rows of counts, and ``codes``: each key's index into ``rows``.

A file holds consecutive shards and a footer with one ``_Layout`` per shard. Lookups are vectorised across all shards
in a file, so their cost depends on the number of files rather than the number of shards.

With 32-bit keys an entry takes about seven bytes, and about one in 500 million lookups of a missing hash returns
a false positive. With 64-bit keys there are no false positives.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from orderlens.llm.array_files import memory_map_file, publishing
from orderlens.llm.batches import sizes_to_offsets, run_starts
from orderlens.llm.words import mix64

_KEYS_PER_SLOT = 8

# Byte offsets and sizes of a shard's arrays, and the bit shift that maps a hash to its bucket.
_Layout = namedtuple(
    "_Layout", "directory keys codes rows n_keys n_rows code_bytes shift"
)


def hash_columns(columns: np.ndarray) -> np.ndarray:
    """Compute one hash per entry of equal-length integer columns, combining the columns in order."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for values in columns:
        hashes = extend_hashes(hashes, values)
    return hashes


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more column into the hashes returned by ``hash_columns``."""
    return mix64(hashes + values.astype(np.uint64))


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each hash, matching Spark's ``pmod`` on the same bits as a bigint."""
    signed = hashes.view(np.int64)
    # NumPy has a fast path for division by a scalar, but not for modulo.
    return (signed - signed // num_shards * num_shards).astype(
        np.min_scalar_type(num_shards)
    )


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table stored as ``shards`` shards in ``folder``, with ``width`` counts per hash.

    ``shards`` should be odd, so that a key's shard is independent of its stored bits.
    """

    folder: str
    shards: int
    width: int
    key_type: str = "<u4"
    shards_per_file: int = 1
    _open: dict[int, _MappedFile] = field(
        default_factory=dict, compare=False, repr=False
    )

    @contextmanager
    def writing(
        self, file_id: int
    ) -> Iterator[Callable[[np.ndarray, np.ndarray], None]]:
        """Write one file. Yields a function to call with each shard's distinct hashes and counts, in shard order."""
        layouts = []
        with publishing(self._path(file_id)) as file:
            yield lambda hashes, counts: layouts.append(
                _append_shard(file, hashes, counts, self.key_type)
            )
            if len(layouts) != self._shards_in(file_id):
                raise ValueError(
                    f"file {file_id} holds {self._shards_in(file_id)} shards, not {len(layouts)}"
                )
            file.write(np.array(layouts, "<i8").T.tobytes())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row of counts for each hash. Missing hashes return zeros."""
        counts = np.zeros((len(hashes), self.width), np.int64)
        file_ids, local_shards = np.divmod(
            hash_to_shard(hashes, self.shards), min(self.shards_per_file, self.shards)
        )
        order = np.argsort(file_ids, kind="stable")
        for start, end in pairwise([*run_starts(file_ids[order]).tolist(), len(order)]):
            indices = order[start:end]
            hits, rows = self._file(int(file_ids[indices[0]])).find(
                local_shards[indices].astype(np.intp), hashes[indices]
            )
            counts[indices[hits]] = rows
        return counts

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows of counts and the number of hashes that map to each."""
        file_id, local_shard = divmod(shard, self.shards_per_file)
        return self._file(file_id).tally(local_shard)

    def _path(self, file_id: int) -> str:
        return f"{self.folder}/{file_id:07d}.bin"

    def _shards_in(self, file_id: int) -> int:
        return min(self.shards_per_file, self.shards - file_id * self.shards_per_file)

    def _file(self, file_id: int) -> _MappedFile:
        if file_id not in self._open:
            content = memory_map_file(self._path(file_id), keep_copy=True)
            self._open[file_id] = _MappedFile(
                content, self._shards_in(file_id), self.width, self.key_type
            )
        return self._open[file_id]


class _MappedFile:
    """A memory-mapped file of shards, indexed by their position in the file. Data is read lazily on lookup."""

    def __init__(self, content: np.ndarray, num_shards: int, width: int, key_type: str):
        int64_view = content.view("<i8")
        self._layouts = _Layout(
            *int64_view[-num_shards * len(_Layout._fields) :].reshape(-1, num_shards)
        )
        self._directories = content.view("<u4")
        self._keys = content.view(key_type)
        self._code_at_byte = np.ndarray(len(content) - 3, "<u4", content, strides=1)
        self._row_at_number = sliding_window_view(int64_view, width)

    def find(
        self, shards: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each hash's bucket in its shard. Return the indices of the matched hashes and their rows."""
        layouts, keys = self._layouts, self._keys
        buckets = (layouts.directory // 4)[shards] + (
            hashes >> layouts.shift.view(np.uint64)[shards]
        ).view(np.int64)
        key_offsets = (layouts.keys // keys.itemsize)[shards]
        search_keys = hashes.astype(keys.dtype)
        positions = key_offsets + self._directories[buckets]
        ends = key_offsets + self._directories[buckets + 1]
        for power in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + (1 << power)
            positions += (
                (probes < ends) & (keys.take(probes, mode="clip") <= search_keys)
            ) * (1 << power)
        hits = np.flatnonzero((positions < ends) & (keys[positions] == search_keys))
        shards = shards[hits]
        return hits, self._rows(
            shards, self._codes(shards, (positions - key_offsets)[hits])
        )

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of keys that map to each."""
        entries = np.arange(self._layouts.n_keys[shard])
        codes = np.arange(self._layouts.n_rows[shard])
        return self._rows(shard, codes), np.bincount(
            self._codes(shard, entries), minlength=len(codes)
        )

    def _codes(self, shards: np.ndarray | int, entries: np.ndarray) -> np.ndarray:
        code_bytes = self._layouts.code_bytes[shards]
        return self._code_at_byte[
            self._layouts.codes[shards] + entries * code_bytes
        ] & ((1 << 8 * code_bytes) - 1)

    def _rows(self, shards: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        return self._row_at_number[
            (self._layouts.rows // 8)[shards] + codes * self._row_at_number.shape[1]
        ]


def _append_shard(
    file: pa.NativeFile, hashes: np.ndarray, counts: np.ndarray, key_type: str
) -> _Layout:
    """Write a shard's arrays, each padded to a multiple of eight bytes. ``counts`` has one column per hash."""
    bucket_bits = max(len(hashes) // _KEYS_PER_SLOT, 1).bit_length()
    buckets = hashes >> (64 - bucket_bits)
    keys = hashes.astype(key_type)
    order = np.argsort((buckets << (64 - bucket_bits)) | keys)
    directory = sizes_to_offsets(
        np.bincount(buckets.view(np.int64), minlength=1 << bucket_bits)
    ).astype("<u4")
    encoded = pa.array(hash_columns(counts)).dictionary_encode()
    distinct_indices = np.zeros(len(encoded.dictionary), np.int64)
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(distinct_indices)).newbyteorder("<")
    )
    distinct_indices[codes] = np.arange(len(codes))
    offsets = []
    for array in (
        directory,
        keys[order],
        codes[order],
        counts[:, distinct_indices].T.astype("<i8"),
    ):
        offsets.append(file.tell())
        file.write(array.tobytes() + bytes(-array.nbytes % 8))
    return _Layout(
        *offsets, len(keys), len(distinct_indices), codes.itemsize, 64 - bucket_bits
    )
