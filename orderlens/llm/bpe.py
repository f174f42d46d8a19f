"""Encode text to BPE token ids and decode it, matching the output of the tokenizers library.

Rows are processed independently, without a shuffle, so duplicate rows are preserved. Null or empty text
produces no ids, and a null or empty id list decodes to an empty string. ``tokenizer`` is the path to a tokenizer
file, and ``keep`` lists the input columns to return (all by default).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.llm.batches import SLICE_BYTES, add_columns, sizes_to_offsets
from orderlens.llm.merging import BpeMerges
from orderlens.llm.pieces import (
    Encoder,
    from_alphabet,
    token_ids_column,
    token_ids_type,
    read_tokenizer,
)

# Token ids and decoded text take several times the size of the input, in both the Python worker and the JVM.
_SLICE_BYTES = SLICE_BYTES // 2


def encode(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    text: str = "text",
    packed: bool = False,
    round_trip: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``. Nothing is truncated or padded, and no special tokens are added.

    With ``packed``, the ids are stored as one binary value of little-endian unsigned 32-bit integers. With
    ``round_trip``, the same pass decodes them into ``decoded``, which shows the text a model will see.
    """
    definition = read_tokenizer(tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = _get_encoder(definition).encode(texts)
        decoded = [_get_decoder(definition).decode(ids, offsets)] if round_trip else []
        return [np.diff(offsets), token_ids_column(ids, offsets, packed), *decoded]

    added_ddl = f"n_tokens long, token_ids {token_ids_type(packed)}" + (
        ", decoded string" if round_trip else ""
    )
    return add_columns(docs, text, added_ddl, encode_batch, keep, _SLICE_BYTES)


def decode(
    encoded: DataFrame,
    tokenizer: str | None = None,
    *,
    ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode a column of token ids (array or packed binary) into a new ``decoded`` column.

    Special tokens are included in the output. Null and out-of-vocabulary ids are skipped.
    """
    definition = read_tokenizer(tokenizer)
    return add_columns(
        encoded,
        ids,
        "decoded string",
        lambda rows: [_get_decoder(definition).decode(*_flatten_token_ids(rows))],
        keep,
    )


class Decoder:
    """Concatenates token bytes or, if the tokenizer has no decoder, joins token strings with spaces."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._joins_bytes = config["decoder"] is not None
        if self._joins_bytes and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {config['decoder']}")
        to_bytes = from_alphabet if self._joins_bytes else str.encode
        tokens_by_id = {
            id_: to_bytes(token) for token, id_ in config["model"]["vocab"].items()
        }
        tokens_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )
        self._is_token = self._tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets``. Invalid UTF-8 is replaced with U+FFFD."""
        is_valid = self._is_token[ids.astype(np.int64).clip(-1, len(self._tokens) - 1)]
        if not is_valid.all():
            ids = ids[is_valid]
            offsets = sizes_to_offsets(is_valid)[offsets]
        sequences = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._tokens.take(ids)
        )
        if not self._joins_bytes:
            return pc.binary_join(sequences, b" ").view(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(sequences, b"").to_pylist()
            ],
            pa.string(),
        )


def _flatten_token_ids(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(rows.type):
        return rows.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(
            pc.list_value_length(rows).fill_null(0).to_numpy()
        )
    packed = rows.fill_null(b"").to_pylist()
    if any(len(ids) % 4 for ids in packed):
        raise ValueError("packed ids must have four bytes each")
    return np.frombuffer(b"".join(packed), "<u4"), sizes_to_offsets(
        [len(ids) // 4 for ids in packed]
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition, BpeMerges(json.loads(definition)["model"]).encode)


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> Decoder:
    return Decoder(definition)
