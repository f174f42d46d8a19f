"""Tests that winnowing finds exactly the same matches as a brute-force n-gram comparison."""

from __future__ import annotations

import random
import re

import pytest

from orderlens.frames import create_small_df
from orderlens.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
    with_fingerprints,
    extract_words,
)
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
)

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, pairs):
    return create_small_df(spark, pairs, "item_id long, text string")


def brute_force_contamination(text: str | None, items: list[str | None]) -> tuple:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    words = tokenize(text)
    hits = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(tokenize, items)):
        size = min(len(item), 10)
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hits.update(range(start, start + size))
                matched_item_ids.add(item_id)
    spans = list(
        zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
    )
    return len(words), len(hits), spans, sorted(matched_item_ids), bool(hits)


@pytest.mark.parametrize(
    ("settings", "short_items"),
    [
        (WinnowingConfig(), False),
        (WinnowingConfig(), True),
        (WinnowingConfig(gram=2, max_broadcast_bytes=0), True),
    ],
    ids=["long items", "short items", "shuffled"],
)
def test_contamination_matches_brute_force(spark, settings, short_items):
    rng = random.Random(4)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b"]) + rng.choice([" ", "-", ".\n"])
            for _ in range(num_words)
        )

    items = [
        None,
        "?!",
        generate_text(60, 1),
        "la " * 12,
        *(random_text(size) for size in (10, 11, 25)),
    ]
    items += (
        ["One", "école İstanbul", *(random_text(size) for size in (4, 5, 7, 9))]
        if short_items
        else []
    )
    item_words = items[2].split()
    excerpts = [
        " ".join(
            [generate_text(n, n), *item_words[n : n + size], generate_text(n % 3, n)]
        )
        for n in range(45)
        for size in (9, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *excerpts,
        *items,
        *(random_text(size) for size in range(60)),
        f"{generate_text(40_000)} {items[2]}",
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items)), settings
    )
    assert rows(result_df) == [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    words_df = documents(spark, [generate_text(3000)]).select(
        extract_words("text").alias("words")
    )
    positions = [
        packed % 2**32
        for packed in with_fingerprints(words_df, {5: 10}).first().fingerprints
    ]
    assert len(positions) < 3000 / 3
    assert (
        max(end - start for start, end in zip([0, *positions], [*positions, 2997])) <= 6
    )


def test_handles_duplicates_null_keys_and_conflicting_columns(spark):
    pairs = [
        (None, NUMBER_WORDS),
        (None, "clean"),
        (1, NUMBER_WORDS),
        (1, NUMBER_WORDS),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, pairs), "n_words", "contaminated", "item_id"
    )
    items = with_conflicting_columns(
        benchmark(
            spark,
            [
                (7, NUMBER_WORDS),
                (7, NUMBER_WORDS),
                (None, NUMBER_WORDS),
                (3, NUMBER_WORDS),
            ],
        ),
        "doc_id",
    )
    assert rows(find_contamination(docs, items), "doc_id", "n_hit", "item_ids") == [
        (None, 0, []),
        (None, 12, [3, 7]),
        (1, 0, []),
        (1, 12, [3, 7]),
        (1, 12, [3, 7]),
        (2, 0, []),
        (2, 0, []),
    ]
    assert rows(drop_contaminated(docs, items)) == rows(
        docs.filter(~docs.text.eqNullSafe(NUMBER_WORDS))
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert rows(
        find_contamination(documents(spark, [NUMBER_WORDS]), benchmark(spark, []))
    ) == [(0, 12, 0, [], [], False)]
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, NUMBER_WORDS)])
        ).collect()
        == []
    )
