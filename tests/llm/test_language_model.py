"""Tests that the sharded language model matches a reference Kneser-Ney implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm.hash_arrays import ShardedHashTable, hash_to_shard
from orderlens.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
    score_texts,
    train_language_model,
)
from orderlens.llm.words import mix64
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    ascii_lower,
    generate_text,
    split_words,
    with_conflicting_columns,
)

START, END = "< s >", "< /s >"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.spared = defaultdict(float)
        for n, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *estimate_discounts(
                    *(counts_of_counts[count] for count in range(1, 5))
                ),
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.spared[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_words(ascii_lower(text)) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.spared[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def phrases(seed: int) -> str:
    """Generate text from a fixed set of phrases so that word order is predictive."""
    return " ".join(
        generate_text(4, phrase_seed)
        for phrase_seed in random.Random(seed).choices(range(300), k=12)
    )


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        pytest.param(1, {}, id="unigrams"),
        pytest.param(2, {"shard_tokens": 2000, "fan_out": 3}, id="relayed bigrams"),
        pytest.param(3, {"shard_tokens": 700}, id="sharded trigrams"),
        pytest.param(
            3,
            {"shard_tokens": 700, "fan_out": 5, "max_files": 4},
            id="trigram shards that share files",
        ),
        pytest.param(4, {}, id="4-grams"),
    ],
)
def test_scores_match_reference_model(spark, tmp_path, order, layout):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *map(phrases, range(60)),
        *(generate_text(100, seed) for seed in range(40)),
    ]
    texts = [
        *train_texts,
        *map(phrases, range(60, 70)),
        "never seen before",
        generate_text(20_000, 99),
    ]
    train_language_model(documents(spark, train_texts), str(tmp_path), order, **layout)
    scored_rows = rows(
        score_texts(
            documents(spark, texts),
            LanguageModel.load(spark, str(tmp_path)),
            keep=["doc_id"],
        )
    )

    reference = ReferenceKneserNey(train_texts, order)
    unigram_counts = Counter(
        ngram[-1] for text in train_texts for ngram in reference.grams(text)
    )
    for text, (_, n_tokens, n_known, base_score, score, perplexity) in zip(
        texts, scored_rows, strict=True
    ):
        token_counts = [unigram_counts[ngram[-1]] for ngram in reference.grams(text)]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        unigram_probs = (np.array(token_counts) + 0.5) / (
            unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        )
        assert base_score == pytest.approx(np.log10(unigram_probs).sum())
        assert score == pytest.approx(reference.score(text), rel=1e-9)
        assert perplexity == pytest.approx(10 ** (-score / n_tokens))
    if order > 1:
        assert all(
            score > base_score + 10
            for _, _, _, base_score, score, _ in scored_rows[len(train_texts) : -2]
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey([phrases(seed) for seed in range(40)], 3)
    vocab = [*(ngram[0] for ngram in reference.counts[1]), "unknown"]
    for context in [
        (START, START),
        reference.grams(phrases(1))[5][:2],
        ("unknown", vocab[0]),
        ("unknown", "unknown"),
    ]:
        assert sum(
            reference.probability((*context, word)) for word in vocab
        ) == pytest.approx(1)


def test_estimate_discounts_uses_counts_of_counts_or_falls_back():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 1, 0)
        == estimate_discounts(100, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("size", [0, 1, 765, 30_000, 196_608])
@pytest.mark.parametrize("key_type", ["<u4", "<u8"])
@pytest.mark.parametrize(
    "files", [[[0], [1], [2]], [[0, 1], [2]], [[0, 1, 2]]], ids=str
)
def test_hash_table_returns_stored_counts_and_zero_for_missing_keys(
    tmp_path, size, key_type, files
):
    table = ShardedHashTable(str(tmp_path), 3, 2, key_type, len(files[0]))
    hashes = mix64(np.arange(size + 5000))
    counts = np.stack([np.arange(size) % 7 + 1, np.arange(size) * 2**33])
    for file_index, shards in enumerate(files):
        with table.writing(file_index) as append:
            for shard in shards:
                key_indices = np.flatnonzero(hash_to_shard(hashes[:size], 3) == shard)
                append(hashes[key_indices], counts[:, key_indices])
    actual = table.find(hashes)
    assert (actual[:size] == counts.T).all() and not actual[size:].any()


def test_file_with_missing_shard_is_not_published(tmp_path):
    table = ShardedHashTable(str(tmp_path), 3, 1, shards_per_file=2)
    with pytest.raises(ValueError, match="holds 2 shards"), table.writing(0) as append:
        append(np.zeros(1, np.uint64), np.ones((1, 1), np.int64))
    assert not list(tmp_path.glob("*.bin"))


def test_handles_duplicate_rows_null_keys_conflicting_columns_and_empty_shards(
    spark, tmp_path
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a a"), (1, "a a"), (1, "a a"), (2, None)]),
        "score",
        "n_tokens",
    )
    model = train_language_model(docs_df, str(tmp_path), shard_tokens=1)
    reference = ReferenceKneserNey(["a a"] * 3 + [None], 3)
    assert (model.n_tokens, model.n_distinct) == (10, 2)
    assert rows(score_texts(docs_df, model), "doc_id", "score") == [
        (doc_id, pytest.approx(reference.score(text)))
        for doc_id, text in rows(docs_df, "doc_id", "text")
    ]
    with pytest.raises(FileExistsError):
        train_language_model(docs_df, str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert rows(score_texts(documents(spark, ["any words"]), model, keep=[])) == [
        (3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_texts(documents(spark, []), model).collect() == []
