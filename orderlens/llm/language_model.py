"""An interpolated modified Kneser-Ney n-gram model, trained with Spark and memory-mapped for scoring.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998),
without n-gram pruning. Each text is tokenized into words, with A to Z lowercased, followed by one end token. The
context of the first words is padded with start tokens. Unigrams are interpolated with a uniform distribution over
all tokens plus the unknown word.

N-grams are counted from the highest order down, with one shuffle per order. Each shard stores its n-grams and emits
two things to the next lower order: a continuation count increment for each n-gram's suffix, and context statistics
for its prefix. A single lookup therefore returns both an n-gram's count and its context statistics.

A model folder contains ``words/``, one ``<n>-grams/`` per order (see ``hash_arrays``) and ``model.json``, which is
written last. Every worker memory-maps the whole model, about ten bytes per training token at order 3. The training
corpus should therefore fit in each machine's memory, while the scored corpus can be any size.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit, pmod

from orderlens import files
from orderlens.llm.batches import (
    add_columns,
    map_batches,
    sizes_to_offsets,
    slice_batches,
)
from orderlens.llm.gram_counts import BLOCK_DDL, NgramShuffle
from orderlens.llm.hash_arrays import ShardedHashTable, extend_hashes, hash_columns
from orderlens.llm.relational import column
from orderlens.llm.words import WordBatch
from orderlens.session import materialized

UNKNOWN, START, END, FIRST_WORD = -1, 0, 1, 2

# Discounts for counts of 1, 2 and 3+, used when an order's counts of counts don't yield valid estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Table locations and metadata for a trained model.

    ``n_tokens`` and ``n_distinct`` are the total and distinct training token counts. ``unigram_context`` holds the
    statistics of the empty context: the sum of unigram counts, and the number of unigrams with count 1, 2 and 3+.
    """

    folder: str
    version: str
    order: int
    n_tokens: int
    n_distinct: int
    n_documents: int
    word_shards: int
    gram_shards: int
    max_files: int
    discounts: tuple[tuple[float, ...], ...] = ()
    unigram_context: tuple[int, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model from ``folder``, which may differ from where it was trained."""
        if not files.exists(spark, f"{folder}/model.json"):
            raise FileNotFoundError(f"{folder} holds no finished model")
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        return replace(
            cls(**metadata),
            folder=files.qualify_path(spark, folder),
            discounts=tuple(map(tuple, metadata["discounts"])),
            unigram_context=tuple(metadata["unigram_context"]),
        )

    def words(self) -> ShardedHashTable:
        """Return the vocabulary table of word ids and counts. Frequent words have small ids."""
        return ShardedHashTable(
            f"{self.folder}/words", self.word_shards, width=2, key_type="<u8"
        )

    def grams(self, n: int) -> ShardedHashTable:
        """Return the table of n-gram counts, which includes context statistics for all but the highest order.

        Lower orders store continuation counts: the number of distinct words that precede the n-gram.
        """
        width = 1 if n == self.order else 5
        shards_per_file = math.ceil(self.gram_shards / self.max_files)
        return ShardedHashTable(
            f"{self.folder}/{n}-grams",
            self.gram_shards,
            width,
            shards_per_file=shards_per_file,
        )


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    *,
    text: str = "text",
    shard_tokens: int = 750_000,
    fan_out: int = 256,
    max_files: int = 256,
) -> LanguageModel:
    """Train a model on all texts and write it to ``folder``, which must not already contain one.

    Each task processes the n-grams of about ``shard_tokens`` tokens at a time, at roughly 300 bytes each. Each order's
    shards are written to at most ``max_files`` files, which bounds the number of write tasks and lookup steps. Neither
    these settings nor ``fan_out`` (see ``NgramShuffle``) affect the scores.

    Every row is counted, including duplicates, and a null or empty text is a single end token. A model trained on no
    rows contains only the unknown word, so it assigns every text a probability of 1.
    """
    spark = docs.sparkSession
    if order < 1 or max_files < 1 or fan_out < 2:
        raise ValueError(
            "the order and the number of files must be at least 1, and the fan-out at least 2"
        )
    if files.exists(spark, f"{folder}/model.json"):
        raise FileExistsError(f"{folder} already holds a model")
    texts = docs.select(column(text).alias("text"))
    model = _build_vocabulary(
        texts, files.qualify_path(spark, folder), order, shard_tokens, max_files
    )

    shuffles = {
        n: NgramShuffle.first(n, model.gram_shards, fan_out)
        for n in range(order, 0, -1)
    }
    blocks = map_batches(
        texts, partial(_count_ngrams, model, shuffles[order]), BLOCK_DDL
    )
    for n, shuffle in shuffles.items():
        blocks = shuffle.store(
            blocks,
            model.grams(n),
            partial(_emit_lower_order_blocks, n, shuffles.get(n - 1)),
        )
    blocks.write.format("noop").mode("overwrite").save()

    model = _with_discounts(spark, model)
    files.write_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append score columns to the ``keep`` columns (all by default) without a shuffle.

    ``score`` is the log10 probability of the text's ``n_tokens`` tokens, of which ``n_known`` were seen in training.
    ``perplexity`` is per token. ``base_score`` is a unigram baseline with add-0.5 smoothing, which shows how much
    word order contributes. A null or empty text is a single end token, and identical texts get identical scores.
    """
    return add_columns(docs, text, SCORE_SCHEMA, partial(_score, model), keep)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    base = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _build_vocabulary(
    texts: DataFrame, folder: str, order: int, shard_tokens: int, max_files: int
) -> LanguageModel:
    batch_counts = map_batches(texts, _count_words, "hash long, count long")
    with materialized(
        batch_counts.groupBy("hash").agg(F.sum("count").alias("count")),
        texts.sparkSession,
    ) as words:
        n_documents, (n_distinct, n_words) = (
            texts.count(),
            words.selectExpr("count(*)", "nvl(sum(count), 0)").first(),
        )
        model = LanguageModel(
            folder,
            uuid.uuid4().hex,
            order,
            n_tokens=n_words + n_documents,
            n_distinct=n_distinct + bool(n_documents),
            n_documents=n_documents,
            word_shards=n_distinct // shard_tokens | 1,
            gram_shards=(n_words + n_documents) // shard_tokens | 1,
            max_files=max_files,
        )

        def write_shard(key: tuple, shard: pa.Table) -> pa.Table:
            ranked = shard.drop_null().sort_by(
                [("count", "descending"), ("hash", "ascending")]
            )
            ids = (
                FIRST_WORD + key[0].as_py() + model.word_shards * np.arange(len(ranked))
            )
            ids_and_counts = np.stack([ids, ranked["count"].to_numpy()])
            with model.words().writing(key[0].as_py()) as append:
                append(ranked["hash"].to_numpy().view(np.uint64), ids_and_counts)
            return pa.table({"words": [len(ranked)]})

        all_shard_ids = texts.sparkSession.range(
            model.word_shards, numPartitions=1
        ).toDF("shard")
        sharded_words = words.withColumn("shard", pmod("hash", lit(model.word_shards)))
        shards = sharded_words.unionByName(
            all_shard_ids, allowMissingColumns=True
        ).groupBy("shard")
        shards.applyInArrow(write_shard, "words long").write.format("noop").mode(
            "overwrite"
        ).save()
    return model


def _with_discounts(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    def read_count_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for n in range(1, model.order + 1):
                rows, frequencies = model.grams(n).tally(shard)
                yield pa.record_batch(
                    {
                        "n": np.full(len(rows), n),
                        "count": rows[:, 0],
                        "grams": frequencies,
                    }
                )

    shard_histograms = map_batches(
        spark.range(model.gram_shards),
        read_count_histograms,
        "n long, count long, grams long",
    )
    bins = shard_histograms.groupBy("n", least("count", lit(5))).agg(
        F.sum("grams"), expr("sum(count * grams)")
    )
    histogram, sums = np.zeros((2, model.order + 1, 6), np.int64)
    for n, count, frequency, total in bins.collect():
        histogram[n, count], sums[n, count] = frequency, total
    return replace(
        model,
        discounts=tuple(
            estimate_discounts(*counts_of_counts[1:5])
            for counts_of_counts in histogram[1:].tolist()
        ),
        unigram_context=tuple(
            map(
                int,
                [
                    sums[1].sum(),
                    histogram[1, 1],
                    histogram[1, 2],
                    histogram[1, 3:].sum(),
                ],
            )
        ),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = WordBatch(batch["text"], lower=True)
        yield pa.record_batch(
            {
                "hash": words.distinct_hashes.view(np.int64),
                "count": np.bincount(words.codes),
            }
        )


def _count_ngrams(
    model: LanguageModel, shuffle: NgramShuffle, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = model.words()
    for batch in slice_batches(batches):
        tokens = _TokenBatch(batch["text"], model, vocabulary)
        ids, pos = tokens.ids[tokens.codes], np.flatnonzero(tokens.codes != START)
        yield shuffle.blocks(
            np.stack(
                [
                    *(ids[pos - lag] for lag in reversed(range(model.order))),
                    np.ones_like(pos),
                ]
            )
        )


def _emit_lower_order_blocks(
    n: int, lower: NgramShuffle | None, grams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if lower:
        *words, counts = grams[: n + 1].compress(grams[n] > 0, axis=1)
        yield lower.blocks(np.stack([*words[1:], np.ones_like(counts)]))
        yield lower.blocks(
            np.stack(
                [
                    *words[:-1],
                    np.zeros_like(counts),
                    counts,
                    counts == 1,
                    counts == 2,
                    counts > 2,
                ]
            )
        )


class _TokenBatch:
    """The concatenated tokens of a batch of texts, including start and end tokens, dictionary-encoded as ``codes``.

    ``ids`` and ``counts`` map each code to its token id and training count. ``per_text`` is the number of tokens in
    each text, excluding start tokens.
    """

    def __init__(
        self, texts: pa.Array, model: LanguageModel, vocabulary: ShardedHashTable
    ):
        words = WordBatch(texts, lower=True)
        word_ids, word_counts = vocabulary.find(words.distinct_hashes).T
        self.ids = np.concatenate(
            [[START, END], np.where(word_counts > 0, word_ids, UNKNOWN)]
        )
        self.counts = np.concatenate([[0, model.n_documents], word_counts])
        self.per_text = words.counts + 1

        end_positions = sizes_to_offsets(words.counts + model.order)[1:] - 1
        word_positions = (
            np.arange(len(words.codes)) + (words.owner + 1) * model.order - 1
        )
        self.codes = np.full(end_positions[-1] + 1, START)
        self.codes[word_positions], self.codes[end_positions] = (
            FIRST_WORD + words.codes,
            END,
        )


def _score(model: LanguageModel, texts: pa.Array) -> list[np.ndarray]:
    vocabulary, *tables = _get_mapped_tables(model)
    tokens = _TokenBatch(texts, model, vocabulary)
    is_scored = tokens.codes != START
    text_offsets = sizes_to_offsets(tokens.per_text)[:-1]
    codes = tokens.codes[is_scored]
    base_probs = (tokens.counts + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
    n_known = np.add.reduceat((tokens.counts > 0)[codes], text_offsets, dtype=np.int64)
    base_score = np.add.reduceat(np.log10(base_probs)[codes], text_offsets)
    score = np.add.reduceat(
        np.log10(_token_probabilities(model, tables, tokens)[is_scored]), text_offsets
    )
    return [
        tokens.per_text,
        n_known,
        base_score,
        score,
        10 ** (-score / tokens.per_text),
    ]


def _token_probabilities(
    model: LanguageModel, tables: list[ShardedHashTable], tokens: _TokenBatch
) -> np.ndarray:
    """Return each token's probability given its context. Unigrams are looked up once per distinct token."""
    hashes = hash_columns(tokens.ids[None])
    counts, *context_stats = tables[0].find(hashes).T
    probability = _interpolate(
        counts, model.unigram_context, model.discounts[0], 1 / (model.n_distinct + 1)
    )
    per_code = (tokens.ids, hashes, probability, *context_stats)
    ids, hashes, probability, *context_stats = (
        values[tokens.codes] for values in per_code
    )
    for table, discounts in zip(tables[1:], model.discounts[1:]):
        hashes = extend_hashes(np.roll(hashes, 1), ids)
        context = [np.roll(values, 1) for values in context_stats]
        counts, *context_stats = table.find(hashes).T
        probability = _interpolate(counts, context, discounts, probability)
    return probability


def _interpolate(
    counts: np.ndarray, context: Sequence, discounts: tuple, lower: np.ndarray | float
) -> np.ndarray:
    """Interpolate discounted counts with the ``lower``-order probability, backing off fully for unseen contexts."""
    total, *continuations = context
    backoff_mass = sum(
        discount * n_words for discount, n_words in zip(discounts, continuations)
    )
    discounted = counts - np.array([0, *discounts]).take(counts, mode="clip")
    return np.where(
        total > 0, (discounted + backoff_mass * lower) / np.maximum(total, 1), lower
    )


@lru_cache(maxsize=1)
def _get_mapped_tables(model: LanguageModel) -> list[ShardedHashTable]:
    """Return the model's tables, cached so that their files stay memory-mapped across a worker's tasks."""
    return [model.words(), *(model.grams(n) for n in range(1, model.order + 1))]
