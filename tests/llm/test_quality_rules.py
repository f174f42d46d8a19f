"""Word counts against a plain version, and the compression bands on texts that are made up for the tests."""

from __future__ import annotations

import base64
import random
from collections import Counter
from pydoc_data.topics import topics

from orderlens.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def random_base64(size: int) -> str:
    return base64.encodebytes(random.Random(1).randbytes(size * 3 // 4)).decode()


def test_counts_match_reference_implementation(spark):
    rng, phrase = random.Random(2), "a b c d e "
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "é#", "\n", "\r"], k=n * 3))
        for n in range(60)
    ]
    boundary_texts = [
        phrase + " ".join(map(str, range(n_filler_words))) + " " + phrase
        for n_filler_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        phrase,
        phrase,
        generate_text(9),
        generate_text(10),
    ]
    assert rows(
        evaluate_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    ) == [(doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)]


def test_keeps_prose_of_varying_lengths(spark):
    pydoc_texts = [
        " ".join(topics[name].split())
        for name in ("objects", "naming", "exceptions", "truth")
    ]
    texts = [
        *pydoc_texts,
        *(
            generate_text(n_words, n_words)
            for n_words in (10, 15, 30, 100, 170, 1000, 20_000, 800_000)
        ),
    ]
    assert rows(
        evaluate_quality(documents(spark, texts), keep=[]), "kept", "reason"
    ) == [(True, None)] * len(texts)


def test_rejects_low_quality_text_with_expected_reason(spark):
    templated_text = " ".join(
        f"row_{number:08}_of_the_same_long_generated_table" for number in range(200)
    )
    cases = [
        (None, "too_few_words"),
        ("buy now " * 50, "repeated_words"),
        (templated_text, "repetitive"),
        (random_base64(4000), "incompressible"),
        (templated_text + " " + random_base64(len(templated_text)), "odd_chunks"),
    ]
    evaluated_df = evaluate_quality(documents(spark, [text for text, _ in cases]))
    assert rows(evaluated_df, "doc_id", "kept", "reason") == [
        (doc_id, False, reason) for doc_id, (_, reason) in enumerate(cases)
    ]


def test_compression_limits_depend_on_length_and_are_configurable(spark):
    min_ratios, max_ratios = QualityRules().limits([0, 64, 512, 10**9])
    assert min_ratios.round(3).tolist() == [0.4, 0.4, 0.3, 0.18] and max_ratios.round(
        3
    ).tolist() == [1, 1, 0.885, 0.64]
    strict_rules = QualityRules(bands=[(100, 0.9, 1.0)])
    assert rows(
        evaluate_quality(documents(spark, [generate_text(500)]), strict_rules), "reason"
    ) == [("repetitive",)]


def test_drop_low_quality_preserves_schema_and_passing_rows(spark):
    valid_text = generate_text(100)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(None, valid_text), (1, valid_text), (1, valid_text), (2, None), (3, "")],
        ),
        "kept",
        "n_words",
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df) == rows(docs_df.filter("length(text) > 0"))
    assert rows(evaluate_quality(docs_df), "kept") == [(False,)] * 2 + [(True,)] * 3
    assert drop_low_quality(documents(spark, [])).collect() == []
