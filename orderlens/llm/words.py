"""Split batches of texts on ASCII whitespace and represent the words as flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderlens.llm.batches import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Hashes per chunk, sized to stay in the CPU cache through all mixing steps.
_MIX_CHUNK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using SplitMix64."""
    hashes = values.astype(np.uint64, order="C")
    for start in range(0, hashes.size, _MIX_CHUNK_SIZE):
        chunk = hashes.ravel()[start : start + _MIX_CHUNK_SIZE]
        chunk += GOLDEN_GAMMA
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            chunk ^= chunk >> shift
            chunk *= multiplier
        chunk ^= chunk >> 31
    return hashes


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Encode each text as UTF-8 ``bytes``, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hashes_of(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across batches and processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encode_utf8(texts)), np.uint64, len(texts)
    )


class WordBatch:
    """The dictionary-encoded words of a batch of texts, in their original order.

    For each word, ``codes`` holds its index in ``distinct`` and ``owner`` the index of its source text. ``counts``
    holds the word count of each text.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        words = word_lists.flatten()
        is_word = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_word).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owner: np.ndarray = (
            pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.owner, minlength=len(texts))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The offset of each text's first word, plus the final end offset."""
        return sizes_to_offsets(self.counts)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """The hash of each distinct word."""
        return hashes_of(self.distinct)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.distinct_hashes[self.codes]

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.distinct).to_numpy()[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every n-gram of ``size`` words that lies within a single text."""
        n_windows = max(len(self.codes) - size + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(size):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + n_windows]
        starts = np.flatnonzero(self.owner[:n_windows] == self.owner[size - 1 :])
        return starts, hashes[starts]

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``size`` words that is repeated within its text."""
        starts, hashes = self.windows(size)
        hashes += mix64(np.arange(len(self.counts)))[self.owner[starts]]
        order = np.argsort(hashes)
        duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
        repeated_starts = starts[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        mask = np.zeros(len(self.codes), bool)
        for offset in range(size):
            mask[repeated_starts + offset] = True
        return mask
