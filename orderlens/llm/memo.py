"""Memoize an expensive string function in a size-bounded cache backed by flat arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.words import hashes_of

# Longer strings are unlikely to recur, so they are recomputed for each batch instead of cached.
MAX_KEY_BYTES = 64


class MemoCache:
    """A string-to-bytes cache. ``compute`` is called with an array of the distinct strings that miss the cache.

    Each entry takes its own size plus twenty bytes, a third of what a dict would need. Keys are looked up by hash
    and then compared in full, so collisions affect only performance.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        # The first entry is a sentinel that never matches. It has the maximum hash, so every search stays in bounds.
        self._keys = pa.nulls(1, pa.string())
        self._values = pa.nulls(1, pa.binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        """The size of the cache in bytes."""
        return sum(
            array.nbytes
            for array in (self._keys, self._values, self._hashes, self._entries)
        )

    def __call__(self, strings: pa.Array) -> pa.Array:
        """Return the cached or computed result for each string. The input must not contain nulls."""
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary
        hashes = hashes_of(encoded.dictionary)
        order = np.argsort(hashes)
        entries = np.empty(len(hashes), np.int32)
        entries[order] = self._entries[np.searchsorted(self._hashes, hashes[order])]
        is_hit = (
            pc.equal(self._keys.take(entries), distinct)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

        misses = distinct.filter(~is_hit)
        computed = self._compute(misses) if len(misses) else self._values[:0]
        results = interleave_by_mask(
            is_hit, self._values.take(entries[is_hit]), computed
        )
        is_cacheable = pc.binary_length(misses).to_numpy() <= MAX_KEY_BYTES
        self._remember(
            hashes[~is_hit][is_cacheable],
            misses.filter(is_cacheable),
            computed.filter(is_cacheable),
        )
        return results.take(encoded.indices)

    def _remember(self, hashes: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        """Insert entries, evicting the newest when over the size limit, since frequent strings tend to appear early."""
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._entries = np.insert(
            self._entries, insert_positions, len(self._keys) + order
        )
        self._keys, self._values = pa.concat_arrays(
            [self._keys, keys]
        ), pa.concat_arrays([self._values, values])
        if self.nbytes > self._max_bytes:
            n_retained = max(
                int(len(self._keys) * 0.8 * self._max_bytes / self.nbytes), 1
            )
            is_retained = self._entries < n_retained
            self._hashes, self._entries = (
                self._hashes[is_retained],
                self._entries[is_retained],
            )
            self._keys, self._values = (
                self._keys[:n_retained],
                self._values[:n_retained],
            )


def interleave_by_mask(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Take values from ``first`` where ``mask`` is true and from ``second`` elsewhere, preserving each one's order."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)
