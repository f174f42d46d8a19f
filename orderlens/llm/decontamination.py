"""Detect benchmark contamination in training documents by winnowing, using native Spark expressions.

Based on Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).
In each sliding window of words, the k-gram with the smallest hash is the fingerprint, with ties going to the
leftmost. The choice depends only on the window, so a window shared by a document and a benchmark item has the same
fingerprint in both and no match is missed. Adjacent windows usually share a fingerprint, so under a third of the
k-grams need a lookup. Each hit is expanded to its candidate windows, which are then compared word for word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    inline_outer,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    struct,
    xxhash64,
)

from orderlens.frames import skew_safe_join
from orderlens.llm.relational import column, join_documents, lower_ascii, unpack_row
from orderlens.session import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z has already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]

# Broadcast overhead per row or array element, excluding its text.
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing settings: a match is ``window`` consecutive shared words, found using k-grams of ``gram`` words.

    Each of the two benchmark indexes is broadcast if its estimated size is at most ``max_broadcast_bytes``;
    otherwise it uses a shuffle join. Only ``window`` affects the result.
    """

    window: int = 10
    gram: int = 5
    max_broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if not 0 < self.gram <= self.window:
            raise ValueError("a gram has at least one word, and no more than a window")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Report each document's overlap with the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words in matching windows), ``spans`` (their zero-based,
    end-exclusive word ranges), ``item_ids`` (sorted) and ``contaminated``.

    An item shorter than a window is treated as one window, and an item with no words matches nothing. An item with
    a null id still matches but is omitted from ``item_ids``. Each row of ``docs`` produces one row for its own text,
    including duplicates and rows with null keys. ``docs`` is read twice, so it must be deterministic.
    """
    # Structs with null fields compare equal, which makes this join key null-safe.
    join_key = struct("doc_id", "text_hash").alias("document")
    doc_keys = (
        docs.select(column(key), xxhash64(column(text)))
        .toDF("doc_id", "text_hash")
        .select(join_key)
    )
    report = _build_contamination_report(docs, benchmark, config, key, text).select(
        join_key, "*"
    )
    return skew_safe_join(doc_keys, report, "document").drop("document", "text_hash")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving duplicates among the remaining rows."""
    report = _build_contamination_report(docs, benchmark, config, key, text)
    contaminated_keys = materialize(
        report.filter("contaminated").select("doc_id", "text_hash")
    )
    return unpack_row(join_documents(docs, contaminated_keys, "left_anti", key, text))


def extract_words(text: Column) -> Column:
    """Split text into words. Null text returns an empty array."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


def with_fingerprints(df: DataFrame, window_by_gram: dict[int, int]) -> DataFrame:
    """Add ``fingerprints``, computed from the ``words`` array for each pair of k-gram size and window size.

    A fingerprint packs the k-gram's hash into the upper 32 bits and its one-based position into the lower 32.
    """
    hashed = df.withColumns(
        {f"grams_{gram}": F.expr(_grams(str(gram))) for gram in window_by_gram}
    )
    min_exprs = [
        f"transform({_ngram_starts_sql(window)}, i -> array_min(slice(grams_{gram}, i, {window - gram + 1})))"
        for gram, window in window_by_gram.items()
    ]
    # Reference each k-gram array twice so Spark does not inline it and recompute the hashes for every window.
    guarded_exprs = [
        f"if(size(grams_{gram}) = 0, array(), {expr})"
        for gram, expr in zip(window_by_gram, min_exprs)
    ]
    return hashed.selectExpr(
        *df.columns,
        f"array_distinct(concat({', '.join(guarded_exprs)})) AS fingerprints",
    )


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig, key: str, text: str
) -> DataFrame:
    """Return one report row per distinct ``doc_id`` and ``text_hash``."""
    passages = materialize(_build_window_index(benchmark, config))
    fingerprints = materialize(
        passages.groupBy("hash").agg(
            F.expr("collect_set(struct(before, length)) AS reaches")
        )
    )
    passage_size_sql = f"octet_length(passage || cast(item_ids AS string)) + {_ENTRY_BYTES}L * (1 + size(item_ids))"
    lengths, passage_bytes = passages.selectExpr(
        "collect_set(length)", f"sum({passage_size_sql})"
    ).first()
    # A window's fingerprint is also selected by a shorter window inside it, so keep only the shortest per k-gram size.
    window_by_gram = {
        min(length, config.gram): length
        for length in sorted({config.window, *lengths}, reverse=True)
    }

    tokenized = docs.select(
        column(key), xxhash64(column(text)), extract_words(column(text))
    )
    tokenized = tokenized.toDF("doc_id", "text_hash", "words").withColumn(
        "n_words", F.size("words").cast("long")
    )
    candidates = (
        _find_hits(tokenized, window_by_gram, fingerprints, config)
        .select(*_DOCUMENT_COLUMNS, "words", "position", inline_outer("reaches"))
        .withColumn("start", F.expr("position - before"))
        .withColumn(
            "passage",
            F.expr("if(start > 0, array_join(slice(words, start, length), ' '), NULL)"),
        )
        .drop("words")
    )
    lookup = passages.select("passage", "length", "item_ids")
    lookup = (
        broadcast(lookup)
        if (passage_bytes or 0) <= config.max_broadcast_bytes
        else lookup
    )
    return _summarize(candidates.join(lookup, ["passage", "length"], "left"))


def _build_window_index(benchmark: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return each distinct benchmark window with its item ids and its fingerprint's hash and word offset."""
    items = benchmark.select(
        "item_id", extract_words(col("text")).alias("words")
    ).filter("size(words) > 0")
    items = items.withColumn("length", least(F.size("words"), lit(config.window)))
    windows = explode(
        F.expr(
            f"transform({_ngram_starts_sql('length')}, i -> slice(words, i, length))"
        )
    ).alias("words")
    distinct_windows = (
        items.select("item_id", windows)
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    fingerprint = F.expr(f"array_min({_grams(f'least(size(words), {config.gram})')})")
    return distinct_windows.withColumn("fingerprint", fingerprint).selectExpr(
        "array_join(words, ' ') AS passage",
        "size(words) AS length",
        "sort_array(item_ids) AS item_ids",
        "shiftright(fingerprint, 32) AS hash",
        f"int(fingerprint & {2**32 - 1}) - 1 AS before",
    )


def _find_hits(
    tokenized: DataFrame,
    window_by_gram: dict[int, int],
    fingerprints: DataFrame,
    config: WinnowingConfig,
) -> DataFrame:
    """Return ``words``, ``position`` and ``reaches`` for each fingerprint hit, with at least one row per document."""
    probes = (
        with_fingerprints(tokenized, window_by_gram)
        .select(
            *_DOCUMENT_COLUMNS,
            "words",
            posexplode_outer("fingerprints").alias("number", "fingerprint"),
        )
        .withColumn("hash", shiftright("fingerprint", 32))
        .withColumn("position", F.expr(f"int(fingerprint & {2**32 - 1})"))
    )
    index_bytes = (
        fingerprints.selectExpr(f"sum({_ENTRY_BYTES}L * (1 + size(reaches)))").first()[
            0
        ]
        or 0
    )
    if index_bytes <= config.max_broadcast_bytes:
        joined = probes.join(broadcast(fingerprints), "hash", "left")
        return joined.filter("reaches IS NOT NULL OR coalesce(number, 0) = 0")

    # Aggregate hits per document before joining back to the text, to avoid shuffling the words with every fingerprint.
    hits = (
        probes.drop("words")
        .join(fingerprints, "hash")
        .withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit"})
    )
    hits_by_doc = hits.groupBy("hit_id", "hit").agg(
        F.expr("collect_set(struct(position, reaches)) AS hits")
    )
    joined = tokenized.join(
        hits_by_doc, F.expr("doc_id <=> hit_id AND text_hash = hit"), "left"
    )
    return joined.select(*_DOCUMENT_COLUMNS, "words", inline_outer("hits"))


def _summarize(matches: DataFrame) -> DataFrame:
    matches_by_doc = matches.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.expr(
            "collect_set(if(item_ids IS NULL, NULL, struct(start, length))) AS found"
        ),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
        ),
    )
    covered = "sort_array(array_distinct(flatten(transform(found, w -> sequence(w.start, w.start + w.length - 1)))))"
    span_starts = "filter(covered, (word, i) -> NOT get(covered, i - 1) <=> word - 1)"
    span_ends = "filter(covered, (word, i) -> NOT get(covered, i + 1) <=> word + 1)"
    return matches_by_doc.withColumn("covered", F.expr(covered)).selectExpr(
        *_DOCUMENT_COLUMNS,
        "bigint(size(covered)) AS n_hit",
        f"zip_with({span_starts}, {span_ends}, (first, last) -> named_struct('start', first - 1, 'end', last)) AS spans",
        "item_ids",
        "size(found) > 0 AS contaminated",
    )


def _grams(size: str) -> str:
    return f"transform({_ngram_starts_sql(size)}, i -> shiftleft(bigint(hash(slice(words, i, {size}))), 32) | i)"


def _ngram_starts_sql(size: int | str) -> str:
    """Return SQL for the one-based start positions of all n-grams of length ``size`` in ``words``."""
    return f"if(size(words) < {size}, array(), sequence(1, size(words) - {size} + 1))"
