"""Byte-pair encoding (BPE) by speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every token and every adjacent pair of tokens encodes
to itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap candidate, the greedy longest
match, can therefore be verified with vectorized operations. Only pieces that fail fall back to sequential merging.
"""

from __future__ import annotations

import struct
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from orderlens.llm.batches import sizes_to_offsets
from orderlens.llm.pieces import BYTE_ALPHABET


class BpeMerges:
    """BPE merge rules loaded from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        if model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError(
                "continuing_subword_prefix and ignore_merges are not supported"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left_ids, right_ids, merged_ids = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(rules))

        self._size = max(vocab.values()) + 1
        self._inner_byte = np.array([vocab[character] for character in BYTE_ALPHABET])
        self._last_byte = np.array(
            [vocab[character + suffix] for character in BYTE_ALPHABET]
        )
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        self._rank[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left_ids,
            right_ids,
        )
        if (self._rank[merged_ids] != ranks).any() or (
            np.maximum(self._rank[left_ids], self._rank[right_ids]) >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one rule, from tokens that earlier rules made"
            )
        self._pairs = pd.Index(left_ids * self._size + right_ids)
        self._rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._made = merged_ids.tolist()
        self._build_trie(rules, self.compatible(left_ids, right_ids, ranks))

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Encode each non-empty piece as token ids, packed as little-endian unsigned 32-bit integers."""
        symbols, offsets = self.symbols(pieces)
        positions, tokens = self.propose(symbols, offsets)
        piece_ids = np.searchsorted(offsets, positions, "right") - 1
        pair_starts = np.flatnonzero(piece_ids[:-1] == piece_ids[1:])
        failed = np.unique(
            piece_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        )

        packed = tokens.astype("<u4").tobytes()
        encoded = [
            packed[start:end]
            for start, end in pairwise(
                (np.searchsorted(positions, offsets) * 4).tolist()
            )
        ]
        for piece_id, start, end in zip(
            failed.tolist(), offsets[failed].tolist(), offsets[failed + 1].tolist()
        ):
            ids = self.merge(symbols[start:end].tolist())
            encoded[piece_id] = struct.pack(f"<{len(ids)}I", *ids)
        return encoded

    def symbols(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated single-byte tokens of all pieces, and the piece offsets."""
        raw = [piece.encode() for piece in pieces]
        content = np.frombuffer(b"".join(raw), np.uint8)
        offsets = sizes_to_offsets(list(map(len, raw)))
        symbols = self._inner_byte[content]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._last_byte[content[last_positions]]
        return symbols, offsets

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the tokens found by greedy longest match.

        The trie traversal is vectorized across positions, then match selection is vectorized across pieces.
        """
        ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = symbols.copy()
        match_length = np.ones(len(symbols), np.int64)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            has_more = starts + depth < ends[starts]
            starts = starts[has_more]
            edges = self._edges.get_indexer(
                nodes[has_more] * self._size + symbols[starts + depth]
            )
            starts = starts[edges >= 0]
            nodes = edges[edges >= 0] + self._size
            depth = depth + 1
            tokens = self._token_at[nodes]
            matched = starts[tokens >= 0]
            longest_match[matched], match_length[matched] = tokens[tokens >= 0], depth

        is_token_start = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            next_starts = starts + match_length[starts]
            starts = next_starts[next_starts < ends[starts]]
        return np.flatnonzero(is_token_start), longest_match[is_token_start]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check, for each token pair, that no rule (with rank below ``rank_limit``) would merge across its boundary.

        Undoing the tokens' merges in reverse rank order visits every pair that was ever adjacent at the boundary,
        along with the rank until which it stayed adjacent. When ranks tie, the leftmost merge is applied first.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = (
            np.full(len(left), len(self._made)) if rank_limit is None else rank_limit
        )
        while len(active):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            is_compatible[active] = (boundary_rank < 0) | (boundary_rank >= rank_limit)
            still_active = is_compatible[active] & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
            left_is_later = self._rank[left] > self._rank[right]
            rank_limit = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merge rules to one piece, lowest rank and leftmost first, in O(n log n)."""
        get_rank = self._rank_of_pair.get
        merged_ids = self._made
        vocab_size = self._size
        end = len(tokens)
        ranks = [
            get_rank(left * vocab_size + right) for left, right in pairwise(tokens)
        ] + [None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            token = tokens[pos] = merged_ids[rank]
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            tokens[removed_pos] = ranks[removed_pos] = None
            next_pos[pos], prev_pos[right] = right, pos
            rank = ranks[pos] = (
                get_rank(token * vocab_size + tokens[right]) if right < end else None
            )
            if rank is not None:
                heappush(heap, (rank, pos))
            if left >= 0:
                rank = ranks[left] = get_rank(tokens[left] * vocab_size + token)
                if rank is not None:
                    heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]

    def _build_trie(
        self, rules: list[tuple[int, int, int]], can_apply: np.ndarray
    ) -> None:
        """Build a trie of the tokens that encode to themselves.

        A first symbol's node id is its token id, and edge ``e`` leads to node ``self._size + e``.
        """
        token_symbols = {
            symbol: (symbol,)
            for symbol in [*self._inner_byte.tolist(), *self._last_byte.tolist()]
        }
        token_to_node = {symbol: symbol for symbol in token_symbols}
        edges: dict[int, int] = {}
        for (left, right, token), applies in zip(rules, can_apply.tolist()):
            if applies and left in token_symbols and right in token_symbols:
                node = token_to_node[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                token_symbols[token], token_to_node[token] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_at = np.full(self._size + len(edges), -1)
        self._token_at[list(token_to_node.values())] = list(token_to_node)
