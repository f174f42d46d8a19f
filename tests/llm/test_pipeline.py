"""The stages catch what was planted for them. The personal data in here is made up for the tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.session import materialize
from tests.comparing import rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)

BENCHMARK_QUESTION = generate_text(30, 50)
CLEAN_DOCS = {
    1: generate_text(200, 1),
    2: generate_text(30_000, 2),
    None: generate_text(40, 3),
}
PII_TEXT = f"{generate_text(50, 4)} write to jo.doe@example.org {generate_text(50, 5)}"
BAD_DOCS_BY_STAGE = {
    "quality_rules": [(10, None), (11, ""), (12, "spam and eggs " * 100)],
    "near_dedup": [
        (20, CLEAN_DOCS[1]),
        (21, replace_random_words(CLEAN_DOCS[1], 2, 1)),
        (2, CLEAN_DOCS[2]),
    ],
    "decontamination": [(30, f"{generate_text(100, 6)} {BENCHMARK_QUESTION.upper()}")],
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    documents(spark, [BENCHMARK_QUESTION, None]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_only_its_target_documents(spark, data_dir):
    remaining_records = [
        *CLEAN_DOCS.items(),
        (40, PII_TEXT),
        *(record for records in BAD_DOCS_BY_STAGE.values() for record in records),
    ]
    docs_df = make_documents_df(spark, remaining_records).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "n_replaced", "n_tokens", "contaminated"
    )
    expected_dtypes = docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for record in BAD_DOCS_BY_STAGE.get(stage_name, []):
            remaining_records.remove(record)
        assert docs_df.dtypes == expected_dtypes
        assert rows(docs_df, "doc_id") == rows(
            make_documents_df(spark, remaining_records), "doc_id"
        )

    texts = dict(
        rows(
            docs_df.filter("n_chars = length(text) AND n_replaced = 'extra'"),
            "doc_id",
            "text",
        )
    )
    assert texts == CLEAN_DOCS | {40: texts[40]}
    assert [word for word in PII_TEXT.split() if word not in texts[40]] == [
        "jo.doe@example.org"
    ]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenized_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert dict(rows(tokenized_df, "doc_id", "token_ids")) == {
        doc_id: reference_tokenizer.encode(text).ids for doc_id, text in texts.items()
    }


def test_handles_empty_input(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded"],
        0,
    )
