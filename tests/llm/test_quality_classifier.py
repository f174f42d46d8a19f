"""Tests for the additive model and quality classifier, evaluated on held-out rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.frames import create_small_df
from orderlens.llm import additive_model
from orderlens.llm.additive_model import AdditiveModel, BoostingConfig, fit
from orderlens.llm.quality_classifier import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, records):
    return create_small_df(spark, records, "doc_id long, quality int")


def make_low_quality_text(text: str, seed: int) -> str:
    """Junk that is made up for the test: shouting, a list of keywords or one word over and over."""
    words = text.split()
    return random.Random(seed).choice(
        ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * len(words)]
    )


def held_out_accuracy(
    model: AdditiveModel, features: np.ndarray, targets: np.ndarray
) -> float:
    return np.mean((model.probabilities(features[3000:]) > 0.5) == targets[3000:])


def test_main_effects_learn_nonlinear_boundary():
    features = np.random.default_rng(1).normal(size=(4000, 3))
    targets = np.abs(features[:, 1]) < 0.7
    assert (
        held_out_accuracy(
            fit(features[:3000], targets[:3000], BoostingConfig(pairs=0)),
            features,
            targets,
        )
        > 0.97
    )


def test_learns_interaction_only_with_pairwise_term():
    features = np.random.default_rng(2).normal(size=(4000, 5))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    main_effects_model, pairwise_model = (
        fit(features[:3000], targets[:3000], BoostingConfig(pairs=n_pairs))
        for n_pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        held_out_accuracy(main_effects_model, features, targets) < 0.6
        and held_out_accuracy(pairwise_model, features, targets) > 0.95
    )
    assert (
        AdditiveModel.from_json(pairwise_model.to_json()).probabilities(features)
        == pairwise_model.probabilities(features)
    ).all()


def test_features_are_finite_and_independent_of_batching():
    batch_features = extract_text_features(pa.array(EDGE_CASE_TEXTS))
    assert (
        batch_features.shape == (len(EDGE_CASE_TEXTS), len(FEATURES))
        and np.isfinite(batch_features).all()
    )
    assert (
        batch_features
        == np.vstack(
            [
                extract_text_features(pa.array(EDGE_CASE_TEXTS)[i : i + 1])
                for i in range(len(batch_features))
            ]
        )
    ).all()


def test_classifies_unlabelled_documents(spark, monkeypatch):
    texts = [
        (
            generate_text(30 + i, i)
            if i % 3
            else make_low_quality_text(generate_text(30 + i, i), i)
        )
        for i in range(400)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (9999, 0), (4, 1)]
    train_sizes = []
    monkeypatch.setattr(
        additive_model,
        "fit",
        lambda features, *args: train_sizes.append(len(features))
        or fit(features, *args),
    )
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS)
    train_labels = [(i, int(i % 3 > 0)) for i in range(0, 400, 2)]
    model = train_quality_model(
        docs_df, labels(spark, train_labels + edge_case_labels), max_examples=150
    )
    scores = [
        score for _, score in rows(score_quality(docs_df, model, keep=["doc_id"]))
    ]
    assert train_sizes == [150]
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in range(1, 400, 2)]) > 0.98
    assert all(0 <= score <= 1 for score in scores) and scores[400] == scores[401]


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 1 / 2), ([(2, 1), (2, 1)], 2 / 3), ([(2, 0), (2, 1)], 1 / 2)],
)
def test_handles_few_labels_duplicate_rows_and_conflicting_columns(spark, known, score):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a"), (1, None), (1, None), (2, "b")]),
        "score",
        "label",
        "quality",
    )
    model = train_quality_model(
        docs_df, with_conflicting_columns(labels(spark, known), "text")
    )
    assert rows(score_quality(docs_df, model), "score") == [(pytest.approx(score),)] * 4
    assert score_quality(documents(spark, []), model).collect() == []
