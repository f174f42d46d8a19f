"""Tests that token files store the reference tokenizer's IDs in key order and round-trip exactly."""

from __future__ import annotations

import random
from itertools import accumulate, chain

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from orderlens.llm import array_files
from orderlens.llm.token_files import TokenPart, read_token_files, write_token_files
from tests.comparing import rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)

SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def test_parts_form_contiguous_stream_in_key_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(50, seed) for seed in range(30))]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    shuffled_records = random.Random(1).sample(list(enumerate(texts)), len(texts))
    output_dir = tmp_path / "with space"
    with settings(spark, SMALL_BATCH_SETTINGS):
        manifest = sorted(
            write_token_files(
                make_documents_df(spark, shuffled_records),
                str(output_dir),
                2,
                part_tokens=100,
            ).collect()
        )

    stream = np.concatenate(
        [np.memmap(file, "<u2", "r") for file in sorted(output_dir.glob("*.bin"))]
    )
    assert stream.tolist() == list(chain(*expected))
    assert len(manifest) > 3
    assert [part.base for part in manifest] == [
        0,
        *accumulate(part.n_tokens for part in manifest[:-1]),
    ]
    assert TokenPart(str(output_dir), manifest[-1].name, 2)[-1].tolist() == expected[-1]
    offsets = accumulate(map(len, expected), initial=0)
    assert rows(read_token_files(spark, str(output_dir))) == [
        (doc_id, offset, len(ids), ids)
        for doc_id, (ids, offset) in enumerate(zip(expected, offsets))
    ]


def test_handles_null_negative_and_duplicate_keys_with_32_bit_token_ids(
    spark, tmp_path
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(5, "a"), (None, "a"), (5, "a"), (-(2**63), None)]),
        "start",
    )
    assert rows(write_token_files(docs_df, str(tmp_path), 70_000), "id_bytes") == [(4,)]
    assert rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "token_ids"
    ) == [
        (0, None, [320, 70_000]),
        (2, -(2**63), [70_000]),
        (3, 5, [320, 70_000]),
        (5, 5, [320, 70_000]),
    ]


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["late"]), str(tmp_path), 2)
    assert not list(tmp_path.glob("*.bin"))


def test_publishing_is_atomic_and_idempotent(tmp_path):
    path = str(tmp_path / "part.bin")
    with pytest.raises(InterruptedError), array_files.publishing(path) as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "part.bin").exists()
    for _ in range(2):
        with array_files.publishing(f"file://{path}") as file:
            file.write(b"whole")
    assert array_files.memory_map_file(path).tobytes() == b"whole"


def test_remote_file_is_fetched_once_per_executor(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_locate = array_files._locate
    cache_dir = tmp_path / "executor"
    monkeypatch.setattr(
        array_files,
        "_locate",
        lambda uri: (remote_fs, uri[7:]) if "remote:" in uri else original_locate(uri),
    )
    monkeypatch.setattr(
        array_files.SparkFiles, "get", lambda name: str(cache_dir / name)
    )
    with array_files.publishing("remote:bucket/part.bin") as file:
        file.write(b"ids")
    assert (
        array_files.memory_map_file("remote:bucket/part.bin").tobytes() == b"ids"
        and not cache_dir.exists()
    )
    assert [
        array_files.memory_map_file("remote:bucket/part.bin", keep_copy=True).tobytes()
        for _ in range(2)
    ] == [b"ids"] * 2
    assert len(list(cache_dir.iterdir())) == 1
