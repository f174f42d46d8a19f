"""Tests that MemoCache returns the wrapped function's results and avoids redundant calls."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderlens.llm import memo
from orderlens.llm.memo import MAX_KEY_BYTES, MemoCache


def make_uppercase_memo(computed_keys: list[str]) -> MemoCache:
    def compute(strings: pa.Array) -> pa.Array:
        computed_keys.extend(strings.to_pylist())
        return pa.array([string.upper().encode() for string in strings.to_pylist()])

    return MemoCache(compute, 1 << 20)


def test_caches_short_keys_and_computes_long_keys_once_per_batch():
    computed_keys = []
    long_key = "x" * (MAX_KEY_BYTES + 1)
    cache = make_uppercase_memo(computed_keys)
    for batch in (["a", "", "a", long_key, long_key], [], ["é", "a", "", long_key]):
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            string.upper().encode() for string in batch
        ]
    assert computed_keys == ["a", "", long_key, "é", long_key]


def test_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        memo, "hashes_of", lambda strings: np.zeros(len(strings), np.uint64)
    )
    cache = make_uppercase_memo([])
    for batch in (["a", "b"], ["b", "c", "a"], ["c"]):
        assert cache(pa.array(batch)).to_pylist() == [
            string.upper().encode() for string in batch
        ]
