"""Shingle sets and similarity sketches for near-duplicate detection over batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderlens.llm.batches import run_starts
from orderlens.llm.words import GOLDEN_GAMMA, WordBatch, mix64

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 44

# Minimum and maximum size of a parity bitmap, which otherwise uses about four bits per shingle.
_PARITY_BITS = (256, 32_768)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words yields a single shingle. A text with no words yields none.
    """
    words = WordBatch(texts, lower=True)
    window_starts, hashes = words.windows(shingle_size)
    hashes, bounds = (
        mix64(hashes),
        np.searchsorted(window_starts, words.offsets).tolist(),
    )
    sets = [np.sort(hashes[start:end]) for start, end in pairwise(bounds)]
    for text_index in np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_size)
    ):
        word_hashes = words.hashes[
            words.offsets[text_index] : words.offsets[text_index + 1]
        ]
        sets[text_index] = mix64(
            word_hashes + np.arange(len(word_hashes), dtype=np.uint64)
        ).sum(keepdims=True)
    return [members[run_starts(members)] for members in sets]


def fast_sketches(sets: list[np.ndarray], width: int) -> np.ndarray:
    """Sketch each set as ``width`` values. The chance that two sketches match at a position is the Jaccard similarity.

    See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). Each pass hashes every member to a
    bin, which keeps the smallest value from the earliest pass. A set is skipped once all its bins are filled, so
    the cost is O(n + width log width), versus O(n * width) for MinHash. Each of the last ``width`` passes assigns
    all members to a single bin, so none is left empty. Match counts satisfy the same Chernoff bounds as MinHash.
    """
    sizes = np.array(list(map(len, sets)))
    sketches = np.full((len(sets), width), _EMPTY)
    members = np.concatenate(sets)
    active_sets = np.flatnonzero(sizes)
    row_offsets = np.repeat(np.arange(len(sets)) * width, sizes)
    for pass_index, salt in enumerate(mix64(np.arange(2 * width))):
        if not len(active_sets):
            break
        hashes = mix64(members ^ salt)
        # The upper hash bits select the bin, then are replaced by the pass index so earlier passes take precedence.
        hashed_bins = ((hashes >> _VALUE_BITS) * width) >> (64 - _VALUE_BITS)
        bins = hashed_bins.view(np.int64) if pass_index < width else pass_index - width
        np.minimum.at(
            sketches.ravel(),
            row_offsets + bins,
            (pass_index << _VALUE_BITS) | (hashes & (2**_VALUE_BITS - 1)),
        )
        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, sizes[active_sets])
            members = members[is_active]
            row_offsets = row_offsets[is_active]
            active_sets = active_sets[has_empty_bin]
    return sketches


def band_hashes(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into equal-sized LSH bands and return one signed 64-bit hash per band."""
    hashes = np.tile(mix64(np.arange(n_bands)), (len(sketches), 1))
    for values in sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1):
        hashes = hashes * GOLDEN_GAMMA + mix64(values)
    return hashes.view(np.int64)


def parity_map(members: np.ndarray) -> bytes:
    """Build a bitmap over a power-of-two number of bins, with a bit set for each bin with an odd member count."""
    n_bits = int(np.clip(1 << (3 * len(members)).bit_length(), *_PARITY_BITS))
    return np.packbits(
        np.bincount((members & (n_bits - 1)).view(np.int64), minlength=n_bits) & 1
    ).tobytes()


def fold_parity_maps(bitmaps: list[bytes], n_bytes: int) -> np.ndarray:
    """XOR-fold each parity bitmap to its ``n_bytes`` equivalent and return the results as rows of 64-bit words.

    Shared members cancel out, so the Hamming distance between two rows is a lower bound on the size of their sets'
    symmetric difference (Sandes et al., "Bitmap Filter", 2020).
    """

    def xor_fold(bitmap: bytes) -> bytes:
        return np.bitwise_xor.reduce(
            np.frombuffer(bitmap, np.uint8).reshape(-1, n_bytes)
        ).tobytes()

    buffer = b"".join(
        bitmap if len(bitmap) == n_bytes else xor_fold(bitmap) for bitmap in bitmaps
    )
    return np.frombuffer(buffer, np.uint64).reshape(len(bitmaps), -1)


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two non-empty sorted sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
