"""Train a text quality classifier on labelled documents and use it to score a corpus.

The model is a sum of lookup tables over text features, so each table can be inspected to explain a document's
score. Scores depend only on the text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from orderlens.llm import additive_model
from orderlens.llm.additive_model import AdditiveModel, BoostingConfig
from orderlens.llm.batches import add_columns
from orderlens.llm.quality_rules import SYMBOLS, compression_ratios, line_counts
from orderlens.llm.relational import column
from orderlens.llm.words import WordBatch, encode_utf8

# Each class defines one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "full_stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": SYMBOLS,
    "markup_share": b"()[]{}=/\\_@^~`",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}

# Feature names. Order matters: model terms refer to features by index.
FEATURES = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "recurring_word_share",
    "recurring_phrase_share",
    "words_per_line",
    "duplicate_line_share",
    "compression_ratio",
    *BYTE_CLASSES,
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> AdditiveModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their key.

    Features are extracted in Spark, so the texts are never collected to the driver. Labels are ignored if they are
    not 0 or 1, have a null key or match no document. Labels are deduplicated, and a document with both labels
    yields one example of each. With no training examples, every text scores 0.5.
    """
    texts = docs.select(column(key).alias("key"), column(text).alias("text"))
    valid_labels = labels.select(
        column(key).alias("key"), column(label).cast("double").alias("label")
    )
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .distinct()
        .join(texts, "key", "left_semi")
    )
    sample_order = [xxhash64("key"), "key", "label"]
    examples = texts.join(
        broadcast(valid_labels.orderBy(*sample_order).limit(max_examples)), "key"
    )
    features_df = add_columns(
        examples, "text", "features array<double>", _feature_lists, ["key", "label"]
    )
    sample = (
        features_df.orderBy(*sample_order, "features").limit(max_examples).toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return additive_model.fit(feature_matrix, sample["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``score``, the predicted probability of label 1.

    Identical texts get identical scores. A null text is scored as an empty string.
    """
    return add_columns(
        docs,
        text,
        "score double",
        lambda texts: [model.probabilities(extract_text_features(texts))],
        keep,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Shares with a zero denominator are 0."""
    words = WordBatch(texts)
    utf8_texts = encode_utf8(texts)
    lengths, (n_lines, n_dup_lines) = words.lengths(), line_counts(utf8_texts)
    word_metrics = [
        lengths,
        lengths <= 3,
        words.in_repeated_window(1),
        words.in_repeated_window(3),
    ]
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=0x100)
            for text in utf8_texts
        ]
    )
    sizes = np.maximum(byte_counts.sum(axis=1), 1)
    return np.column_stack(
        [
            words.counts,
            *(
                words.total(values) / np.maximum(words.counts, 1)
                for values in word_metrics
            ),
            words.counts / np.maximum(n_lines, 1),
            n_dup_lines / np.maximum(n_lines, 1),
            compression_ratios(utf8_texts),
            *(
                byte_counts[:, list(byte_class)].sum(axis=1) / sizes
                for byte_class in BYTE_CLASSES.values()
            ),
        ]
    )


def _feature_lists(texts: pa.Array) -> list:
    return [list(extract_text_features(texts))]
