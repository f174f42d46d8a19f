"""Tests for the predefined queries against the generated tables."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderlens.llm import queries
from orderlens.queries.definitions import sql_definition
from tests.comparing import sort_rows, get_physical_plan, rows, settings
from tests.llm.corpus import passes_luhn, tokenizer_path

PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")
PII_PATTERN = re.compile(
    r"\S+@\S+\w|\b\d{16}\b|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+|AKIA\w+|(?:password=|token = .)\w+"
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.fixture(scope="module")
def quality(data_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize("name", ["benchmark_overlap", "duplicate_components"])
def test_query_matches_sql_definition(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql_definition(name, queries.SQL_FOLDER))
        assert (result_df.columns, rows(result_df)) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )


def test_token_digests(spark, data_dir, texts):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    token_ids = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    packed_ids = [struct.pack(f"<{len(ids)}I", *ids) for ids in token_ids]
    decoded_texts = [
        reference_tokenizer.decode(ids, skip_special_tokens=False).encode()
        for ids in token_ids
    ]
    assert rows(queries.token_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(token_bytes) // 4,
            hashlib.sha256(token_bytes).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, token_bytes, text in zip(texts, packed_ids, decoded_texts)
    ]
    offsets = accumulate((len(ids) + 1 for ids in token_ids), initial=0)
    assert rows(queries.token_file_digests(spark, data_dir)) == [
        (
            doc_id,
            offset,
            len(token_bytes) // 4 + 1,
            zlib.crc32(token_bytes + b"\2\0\0\0"),
        )
        for doc_id, token_bytes, offset in zip(texts, packed_ids, offsets)
    ]


def test_document_shards(spark, data_dir, texts):
    result_df = queries.document_shards(spark, data_dir)
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(result_df))
    assert rows(
        result_df.where("shard < 24 AND grown_shard IN (shard, 24)"),
        "doc_id",
        "size",
        "text_crc32",
        "law",
    ) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]


def test_url_verdicts(spark, data_dir):
    verdicts = rows(queries.url_verdicts(spark, data_dir), "verdict", "rule")
    assert len(verdicts) == pq.read_table(f"{data_dir}/pages.parquet").num_rows
    assert (
        {("allow", "com/"), ("block", "example.com/en/")}
        <= set(verdicts)
        <= {*queries.URL_RULES, ("allow", None)}
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, quality, tmp_path):
    scores = rows(queries.quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in scores
    )
    assert (
        np.mean(
            [
                prediction == quality[doc_id]
                for doc_id, held_out, _, prediction in scores
                if held_out and doc_id in quality
            ]
        )
        >= 0.85
    )

    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    flipped_labels_df = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_held_out_expr
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == scores


def test_compression_bands_do_not_reject_high_quality_documents(
    spark, data_dir, quality
):
    rejected_rows = rows(
        queries.quality_verdicts(spark, data_dir).where("NOT kept"),
        "doc_id",
        "base_failed",
    )
    assert rejected_rows and all(
        base_failed or quality.get(doc_id) != 1 for doc_id, base_failed in rejected_rows
    )


def test_pseudonymisation_replaces_pii_and_preserves_clean_texts(
    spark, data_dir, texts
):
    with settings(spark, {queries.SECRET_SETTING: "made up for the test"}):
        result_df = queries.pseudonymised_documents(spark, data_dir)
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(result_df))
    for (doc_id, text, n_replaced), original in zip(
        rows(result_df), texts.values(), strict=True
    ):
        pii_values = [
            value
            for value in PII_PATTERN.findall(original)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert n_replaced == len(pii_values) and (text == original) == (
            not pii_values
        ), doc_id
        assert not any(value in text for value in pii_values)


def test_language_model_scores(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).collect()
    train_rows = [row for row in scores if zlib.crc32(b"%d" % row.doc_id) % 5 != 1]
    assert train_rows == [row for row in scores if not row.held_out]
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows) and all(
        row.score < 0 for row in scores
    )
