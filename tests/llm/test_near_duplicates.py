"""Tests that sketches meet their guarantees and near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from orderlens.llm import near_duplicates, shingles
from orderlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from orderlens.llm.words import mix64
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_documents_df,
    ascii_lower,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    word_lists = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[a] != labels[b]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def numbers(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


def test_sketch_fills_all_bins_for_non_empty_sets():
    sketches = shingles.fast_sketches(
        [mix64(np.arange(size)) for size in (1, 2, 50, 5000, 0)], 64
    )
    assert (sketches[:-1] < np.iinfo(np.uint64).max).all()


def test_union_sketch_equals_elementwise_minimum():
    left, right, union = shingles.fast_sketches(
        [mix64(np.arange(*bounds)) for bounds in [(0, 3), (2, 900), (0, 900)]], 96
    )
    assert (np.minimum(left, right) == union).all()


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_sketches_estimate_jaccard_and_similar_sets_share_lsh_band(size):
    starts = np.arange(200) * 10_000
    left = shingles.fast_sketches(
        [mix64(np.arange(start, start + size * 9 // 10)) for start in starts], 288
    )
    right = shingles.fast_sketches(
        [mix64(np.arange(start + size // 10, start + size)) for start in starts], 288
    )
    match_rates = (left == right).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(0.8, abs=0.01)
        and match_rates.std() < 1.1 * (0.8 * 0.2 / 288) ** 0.5
    )
    assert (
        (shingles.band_hashes(left, 48) == shingles.band_hashes(right, 48))
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("size", [5, 85, 700, 50_000])
def test_parity_maps_give_lower_bound_on_symmetric_difference(size):
    parity_maps = [
        shingles.parity_map(mix64(np.arange(*bounds)))
        for bounds in [(0, size), (2, size + size // 5)]
    ]
    left, right = shingles.fold_parity_maps(parity_maps, min(map(len, parity_maps)))
    assert (
        0.7 * (2 + size // 5) <= np.bitwise_count(left ^ right).sum() <= 2 + size // 5
    )


@pytest.mark.parametrize(
    "settings",
    [SimilarityConfig(), SimilarityConfig(shingle_words=2, tile_nodes=3)],
    ids=["five", "two"],
)
def test_groups_match_brute_force(spark, settings):
    shingle_size = settings.shingle_words
    base_text = generate_text(200, 1)
    passage = generate_text(70, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        *("b a", "a b", "A\n b"),
        *(
            replace_random_words(base_text, seed % (36 // shingle_size), seed)
            for seed in range(90)
        ),
        *(f"{passage} {generate_text(5 + seed % 12, seed)}" for seed in range(60)),
        *(numbers(start, start + 100) for start in range(0, 200, 8)),
        *(
            numbers(start, start + shingle_count + shingle_size - 1)
            for start, shingle_count in [(1000, 100), (1000, 80)]
        ),
        *(
            numbers(start, start + shingle_count + shingle_size - 1)
            for start, shingle_count in [(2000, 100), (2000, 79)]
        ),
        *(
            generate_text(30_000, 3) + suffix
            for suffix in ("", " more", " " + generate_text(30_000, 4))
        ),
    ]
    random.Random(1).shuffle(texts)
    assert rows(
        near_duplicate_groups(documents(spark, texts), settings)
    ) == brute_force_near_duplicates(texts, shingle_size)


def test_tiled_search_alone_finds_all_matches_with_loose_parity_bound(
    spark, monkeypatch
):
    def compute_zero_parity_signatures(settings, texts) -> list:
        return [
            [bytes(32)] * len(texts),
            near_duplicates._compute_signatures(settings, texts)[-1],
        ]

    monkeypatch.setattr(near_duplicates, "_MIN_VOTES", 1000)
    monkeypatch.setattr(near_duplicates, "_summaries", compute_zero_parity_signatures)
    variants = [
        replace_random_words(generate_text(400, 1), 5, seed) for seed in range(20)
    ]
    texts = [
        *variants,
        *(
            replace_random_words(variant, 7, 100 + seed)
            for seed, variant in enumerate(variants)
        ),
    ]
    assert rows(
        near_duplicate_groups(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 5)


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    original_linked = near_duplicates._linked

    def spy_linked(roots_df, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_linked(roots_df, pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_linked", spy_linked)
    base_text = generate_text(200, 1)
    texts = [replace_random_words(base_text, 1, seed) for seed in range(1000)] + [
        base_text
    ] * 1000
    assert rows(
        near_duplicate_groups(documents(spark, texts)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 2000


def test_shared_passage_does_not_trigger_all_pairs_search(spark, monkeypatch):
    bucket_sizes = []
    original_components = near_duplicates._components

    def spy_components(members_df, *args):
        bucket_sizes.extend(
            size for _, size in members_df.groupBy("bucket").count().collect()
        )
        return original_components(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_components", spy_components)
    texts = [
        f"{numbers(0, 100)} {numbers(start, start + 30)}"
        for start in range(1000, 61_000, 100)
    ]
    texts += [f"{texts[7]} more", f"{texts[9]} more"]
    assert rows(
        near_duplicate_groups(documents(spark, texts), SimilarityConfig(tile_nodes=2))
    ) == brute_force_near_duplicates(texts, 5)
    assert max(bucket_sizes) <= 16


def test_deduplication_handles_duplicate_rows_null_keys_and_conflicting_columns(spark):
    text_a, text_b, text_c = (generate_text(100, seed) for seed in range(3))
    records = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (5, text_a + " x"),
        (4, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*records, (8, None), (8, None), (9, "")]),
        "kept",
        "digest",
        "rows",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(rows(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        [(4, text_a), (4, text_b), (None, text_c), (8, None), (8, None), (9, "")],
        key=str,
    )


def test_groups_rank_null_keys_last_and_preserve_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, "a"), (4, "a"), (4, "a"), (7, "A"), (None, "b"), (7, None)]
        ),
        "kept",
    )
    assert rows(near_duplicate_groups(docs_df)) == [
        (None, 1, None, True),
        (None, 1, 4, False),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (7, 0, 7, True),
        (7, 1, 4, False),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
