"""Byte-level BPE encoding from text to token ids, excluding the merge step.

A tokenizer normalises a text, splits it into pieces (pre-tokens) and applies merges within each piece. Corpora are
highly repetitive, so texts are split into words with vectorised operations, and each worker caches the token ids of
the words it has seen. Only uncached words are normalised and split, and only their uncached pieces are merged.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import compress, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from orderlens.llm.batches import sizes_to_offsets, slice_batches
from orderlens.llm.memo import MemoCache, interleave_by_mask

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Per-worker memory budget for each of the word and piece caches: enough for about 700,000 entries each.
CACHE_BYTES = 36 << 20

# Pieces take about 40x the size of their text as Python objects, so limit how much text is split at a time.
_SPLIT_BYTES = 1 << 19

# The ByteLevel pre-tokenizer's split pattern, and the bytes that map to themselves in its alphabet.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# Split pattern for tokenizers that drop whitespace and use an end-of-word marker.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Non-ASCII whitespace from any Unicode version, with its two or three UTF-8 bytes read as a big-endian integer.
_MULTIBYTE_SPACES = [
    int.from_bytes(char.encode(), "big")
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char == "\u180e"
]

_substitute_code_points = count(0x100)
BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE else next(_substitute_code_points))
    for byte in range(0x100)
)
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default ``$TOKENIZER_DIR/word_bpe_49k.json``.

    It travels with the tasks, so executors don't need the file. Anything but byte-level BPE is refused.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    PreTokenizer(definition)
    return definition


def to_alphabet(piece: str) -> str:
    """Encode a piece in the vocabulary's byte-level alphabet: one printable character per UTF-8 byte."""
    return piece.encode().decode("latin-1").translate(BYTE_ALPHABET)


def from_alphabet(spelled: str) -> bytes:
    """Decode a string in the vocabulary's byte-level alphabet to raw bytes."""
    return spelled.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def token_ids_type(packed: bool) -> str:
    """Return the SQL type of a token id column: binary (little-endian uint32) if ``packed``, otherwise an array."""
    return "binary" if packed else "array<int>"


def token_ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a column of ``token_ids_type`` from flat token ids and row ``offsets``."""
    ids = ids.astype("<u4", copy=False)
    if packed:
        buffers = [None, pa.py_buffer(offsets.astype(np.int64) * 4), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view("<i4"))


class PreTokenizer:
    """Splits a text into the same pieces that the tokenizers library produces before merging.

    The library tracks the original offset of every byte, which makes it ten times slower than a regular
    expression. It is only used as a fallback for texts with characters that differ between Unicode versions.

    ``splits_by_word`` is true if splitting each word from ``split_words`` is known to match splitting the whole text.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        added = config["added_tokens"]
        if any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must match the raw text exactly")
        if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
            raise ValueError("the tokenizer's model must be BPE without dropout")
        self.added: dict[str, int] = {token["content"]: token["id"] for token in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pattern = regex.compile(
            _split_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        spans_words = any(char.isspace() for token in self.added for char in token)
        self.splits_by_word = (
            self._pattern.pattern in (BYTE_LEVEL_PATTERN, WORD_END_PATTERN)
            and not spans_words
        )
        self._normalizers = list(
            self._normalizers_of(_steps(config["normalizer"], "normalizers"))
        )
        fallback_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(fallback_config))

    def split(self, text: str) -> list[str | int]:
        """Split a text into pieces. Added tokens, such as ``<|endoftext|>``, are returned as their ids."""
        pieces: list[str | int] = []
        for index, part in enumerate(self._added_pattern.split(text)):
            pieces += [self.added[part]] if index % 2 else self._split_plain(part)
        return pieces

    def _split_plain(self, text: str) -> list[str]:
        if not text.isascii() and _unstable_unicode_pattern().search(text):
            if self._library.normalizer is not None:
                text = self._library.normalizer.normalize_str(text)
            return [
                from_alphabet(piece).decode()
                for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)

    def _normalizers_of(self, steps: list[dict]) -> Iterator[Callable[[str], str]]:
        drops_whitespace = self._pattern.findall("a \n b  , 1 ") == ["a", "b", ",", "1"]
        for step in steps:
            if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
                yield partial(unicodedata.normalize, step["type"])
            elif step["type"] == "Lowercase":
                yield _lower_each_character
            elif step != {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }:
                raise ValueError(f"unsupported normalizer: {step}")
            elif not drops_whitespace:
                yield partial(regex.compile(r"\s+").sub, " ")


class Encoder:
    """Encodes batches of texts. ``merge`` maps a list of uncached pieces to their packed token ids."""

    def __init__(
        self,
        definition: str,
        merge: Callable[[list[str]], Iterable[bytes]],
        memo_bytes: int = CACHE_BYTES,
    ):
        self._splitter = PreTokenizer(definition)
        self.word_ids = MemoCache(self._new_word_ids, memo_bytes)
        self.piece_ids = MemoCache(
            lambda pieces: pa.array(merge(pieces.to_pylist()), pa.binary()), memo_bytes
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = texts.fill_null("").cast(pa.string())
        words, bounds = (
            split_words(texts)
            if self._splitter.splits_by_word
            else (texts, np.arange(len(texts) + 1))
        )
        data, offsets = _flat_bytes(self.word_ids(words))
        return data.view("<u4"), offsets[bounds].astype(np.int64) // 4

    def _new_word_ids(self, words: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"word": words})], _SPLIT_BYTES)
        return pa.concat_arrays(
            [
                self._ids_by_piece(chunk["word"].to_numpy(zero_copy_only=False))
                for chunk in chunks
            ]
        )

    def _ids_by_piece(self, words: Iterable[str]) -> pa.Array:
        pieces, bounds = [], [0]
        for word in words:
            pieces += self._splitter.split(word)
            bounds.append(len(pieces))
        is_plain = np.array([isinstance(piece, str) for piece in pieces], bool)
        plain_ids = self.piece_ids(pa.array(compress(pieces, is_plain), pa.string()))
        added_ids = pa.array(
            [id_.to_bytes(4, "little") for id_ in compress(pieces, ~is_plain)],
            pa.binary(),
        )
        data, offsets = _flat_bytes(interleave_by_mask(is_plain, plain_ids, added_ids))
        return _array_from_bytes(data, offsets[bounds], pa.binary())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, including leading whitespace, and the offsets that delimit each text's words.

    Texts are split wherever a whitespace run starts with an ASCII character. The split is lossless and zero-copy.
    """
    data, offsets = _flat_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[1:] & (data[:-1] > 0x20)) + 1
    ambiguous_starts = starts[data[starts - 1] >= 0x80]
    suffixes = sum(
        data.take(ambiguous_starts - 1 - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts] = True
    is_boundary[
        ambiguous_starts[
            np.isin(suffixes, _MULTIBYTE_SPACES)
            | np.isin(suffixes & 0xFFFF, _MULTIBYTE_SPACES)
        ]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _array_from_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the data buffer and the zero-based offsets of a string or binary array without nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _steps(stage: dict | None, field: str) -> list[dict]:
    if stage is None:
        return []
    return stage[field] if stage["type"] == "Sequence" else [stage]


def _split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _lower_each_character(text: str) -> str:
    """Lowercase each character independently, bypassing Python's only context-sensitive rule (final sigma)."""
    return text.replace("Σ", "σ").lower()


@cache
def _unstable_unicode_pattern() -> re.Pattern:
    """Return a pattern matching all characters except emoji and those with the same category and case as in Unicode 3.2."""

    def is_stable(char: str) -> bool:
        return (
            unicodedata.ucd_3_2_0.category(char)
            == unicodedata.category(char)
            not in ("Cn", "Cs")
        )

    stable_chars = "".join(
        char
        for char in map(chr, range(0x10000))
        if all(map(is_stable, char + char.lower()))
    )
    return re.compile(f"[^{re.escape(stable_chars)}\U0001f300-\U0001faff]")
