"""Tests that BPE encoding and decoding match the tokenizers library."""

from __future__ import annotations

import json
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.frames import create_small_df
from orderlens.llm import bpe, pieces
from orderlens.llm.merging import BpeMerges
from orderlens.llm.pieces import (
    BYTE_ALPHABET,
    Encoder,
    PreTokenizer,
    read_tokenizer,
    to_alphabet,
)
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def merges(path) -> BpeMerges:
    return BpeMerges(json.loads(read_tokenizer(path))["model"])


@pytest.fixture(scope="module")
def encoder(path, merges) -> Encoder:
    return Encoder(read_tokenizer(path), merges.encode)


def test_token_ids_and_decoded_text_match_library(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(3000)]
    id_lists = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (n, len(ids), ids, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    assert (
        rows(
            bpe.encode(documents(spark, texts), path, round_trip=True, keep=["doc_id"])
        )
        == expected
    )

    packed = bpe.decode(
        bpe.encode(documents(spark, texts), path, packed=True, keep=["doc_id"]), path
    )
    assert rows(packed) == [
        (n, size, struct.pack(f"<{size}I", *ids), text)
        for n, size, ids, text in expected
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(text=st.text(max_size=40) | st.text("ab '\n.Σé\u0301", max_size=60))
def test_encoding_matches_library_for_arbitrary_text(encoder, library, text):
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_pre_tokenizer_matches_library_for_stable_unicode_characters(path, library):
    pre_tokenizer = PreTokenizer(read_tokenizer(path))
    stable_chars = [
        chr(code)
        for code in range(0x20000)
        if not pieces._unstable_unicode_pattern().match(chr(code))
    ]
    for start in range(0, len(stable_chars), 500):
        text = "".join(
            f"a{character}\u0323 !{character} "
            for character in stable_chars[start : start + 500]
        )
        normalized = (
            library.normalizer.normalize_str(text) if library.normalizer else text
        )
        expected = [
            piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        assert list(map(to_alphabet, pre_tokenizer.split(text))) == expected


def test_falls_back_to_merge_only_for_incorrect_proposals(merges, monkeypatch):
    words = sorted(set(generate_text(3000).split()) | {"the", "house", "unbelievable"})
    expected = [merges.merge(merges.symbols([word])[0].tolist()) for word in words]
    num_incorrect = sum(
        merges.propose(*merges.symbols([word]))[1].tolist() != ids
        for word, ids in zip(words, expected)
    )
    merge_calls, original_merge = [], merges.merge
    monkeypatch.setattr(
        merges,
        "merge",
        lambda symbols: merge_calls.append(1) or original_merge(symbols),
    )
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in merges.encode(words)
    ] == expected
    assert 0 < len(merge_calls) == num_incorrect < len(words)


@pytest.mark.parametrize("seed", range(20))
def test_verification_handles_overlapping_and_unreachable_merge_rules(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    rules = []
    while len(rules) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            rules.append([left, right])
    vocab = {
        token: token_id
        for token_id, token in enumerate(dict.fromkeys([*BYTE_ALPHABET, *tokens]))
    }
    model = {"type": "BPE", "vocab": vocab, "merges": rules}
    library = Tokenizer.from_str(json.dumps({"model": model}))
    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("ab", repeat=size)
    ]
    encoded = [
        np.frombuffer(ids, "<u4").tolist() for ids in BpeMerges(model).encode(words)
    ]
    assert encoded == [library.encode(word).ids for word in words]


def test_full_cache_does_not_affect_encoding(path, merges, library):
    encoder = Encoder(read_tokenizer(path), merges.encode, memo_bytes=800)
    for text in (f"{generate_text(200, seed)} <|endoftext|>" for seed in range(3)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == library.encode(text, add_special_tokens=False).ids
        )
        assert max(encoder.word_ids.nbytes, encoder.piece_ids.nbytes) <= 800


def test_word_splitting_handles_all_whitespace_characters(encoder, library):
    spaces = [char for char in map(chr, range(0x3001)) if char.isspace()] + [
        "\u180e",
        "\u200b",
        "\u0301",
        "à",
        "",
    ]
    texts = [
        f"{first}{second}x{first}{second}{second}'s{second}{first} "
        for first, second in product(spaces, repeat=2)
    ]
    texts = ["left out by the slice", None, *texts, "", None]
    ids, offsets = encoder.encode(pa.array(texts)[1:])
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts[1:]
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("change", ["added token", "pattern"])
def test_skips_word_splitting_when_pieces_can_span_words(change):
    config = json.loads(read_tokenizer())
    if change == "pattern":
        config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\p{L}+ ?"
    else:
        config["added_tokens"].append(
            config["added_tokens"][-1] | {"id": 49408, "content": "new york"}
        )
    tokenizer_json = json.dumps(config)
    text = "from new york to york"
    ids, _ = Encoder(tokenizer_json, BpeMerges(config["model"]).encode).encode(
        pa.array([text])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


def test_decode_skips_null_and_unknown_ids_and_replaces_truncated_utf8(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    truncated_char_ids = Tokenizer.from_file(path).encode("😀").ids[:1]
    id_lists = [None, [], [64, None, -5, 10**6, 65], truncated_char_ids]
    decoded = bpe.decode(
        create_small_df(spark, enumerate(id_lists), "n int, token_ids array<int>"), path
    )
    assert rows(decoded, "n", "decoded") == [(0, ""), (1, ""), (2, "ab"), (3, "\ufffd")]


def test_handles_duplicates_null_keys_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "a"), (1, "a b"), (1, "a b")]),
        "N_TOKENS",
        "token_ids",
    )
    encoded = bpe.encode(docs)
    assert encoded.columns == [*docs.columns[:-2], "n_tokens", "token_ids"]
    assert rows(encoded, "doc_id", "n_tokens", "row") == [
        (None, 1, "extra"),
        (1, 2, "extra"),
        (1, 2, "extra"),
    ]
    assert bpe.encode(documents(spark, []), round_trip=True).collect() == []


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(read_tokenizer()) | {"pre_tokenizer": {"type": "Whitespace"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported pre-tokenizer"):
        read_tokenizer(str(tmp_path / "other.json"))
