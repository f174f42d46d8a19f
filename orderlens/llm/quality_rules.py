"""Filter out texts whose compression ratio is outside the expected range for prose.

Repetitive text compresses very well, while encoded or random data barely compresses. Prose falls in between, and
its ratio decreases with length as the compressor gains context. Each text is evaluated both whole and in fixed-size
chunks, to detect texts whose repetitive and random parts average out to a normal ratio.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from orderlens.llm.batches import add_columns
from orderlens.llm.relational import column, packed, unpack_row
from orderlens.llm.words import WordBatch, encode_utf8

SYMBOLS = b"#*$%&|<>"

# Header overhead of a single-block zstandard frame.
_FRAME_BYTES = 9

# (size in bytes, min ratio, max ratio) for prose at compression level 3. Latin-script prose is near 0.65 at 256 bytes
# and 0.35 at 64 KiB; denser scripts are somewhat higher. Base64-encoded random data never falls below 0.75.
PROSE_BANDS = (
    (64, 0.40, 1.00),
    (256, 0.33, 1.00),
    (1_024, 0.27, 0.77),
    (4_096, 0.23, 0.70),
    (16_384, 0.20, 0.66),
    (65_536, 0.18, 0.64),
)

REPORT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reason string, ratio double, odd_chunk_share double
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio limits are interpolated by log size between ``bands`` and clamped outside them."""

    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for the given text sizes."""
        band_sizes, min_ratios, max_ratios = np.array(sorted(self.bands)).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(band_sizes), min_ratios), np.interp(
            log_sizes, np.log(band_sizes), max_ratios
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus each text's quality metrics and pass/fail result.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in an n-gram that occurs more than once in the text, compared by 64-bit hash;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept`` (whether all checks passed) and ``reason`` (the first failed check, if any);
    - ``ratio`` (compressed / raw size) and ``odd_chunk_share`` (share of bytes in chunks with an out-of-range ratio).

    Thresholds are inclusive. A null or empty text has counts of 0 and a ratio of 1, and fails for too few words.
    Rows are evaluated independently, so duplicate rows get the same result.
    """
    return add_columns(
        docs,
        text,
        REPORT_SCHEMA,
        lambda texts: list(_compute_quality_metrics(texts, rules).values()),
        keep,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    evaluated_df = add_columns(
        packed(docs, text=column(text)),
        "text",
        "kept boolean",
        partial(_compute_keep_mask, rules),
        ["row"],
    )
    return unpack_row(evaluated_df.filter("kept"))


def compression_ratios(texts: Iterable[bytes]) -> np.ndarray:
    """Return compressed size / raw size for each text, excluding frame headers and capped at 1."""
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    return np.array(
        [
            min((len(compress(text)) - _FRAME_BYTES) / len(text), 1.0) if text else 1.0
            for text in texts
        ]
    )


def line_counts(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    n_lines, n_distinct = np.array(
        [(len(lines), len(set(lines))) for lines in non_blank_lines]
    ).T
    return n_lines, n_lines - n_distinct


def _compute_keep_mask(rules: QualityRules, texts: pa.Array) -> list[np.ndarray]:
    return [_compute_quality_metrics(texts, rules)["kept"]]


def _compute_quality_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, Sequence]:
    words = WordBatch(texts)
    utf8_texts = encode_utf8(texts)
    sizes = np.array(list(map(len, utf8_texts)))
    ratios = compression_ratios(utf8_texts)
    min_ratios, max_ratios = rules.limits(sizes)
    n_repeat_words = words.total(words.in_repeated_window(rules.repeat_window))
    outlier_share = _outlier_chunk_bytes(utf8_texts, sizes, rules) / np.maximum(
        sizes, 1
    )
    failures_by_reason = {
        "too_few_words": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": outlier_share > rules.max_odd_chunk_share,
    }
    failure_masks = np.array(list(failures_by_reason.values()))
    keep_mask = ~failure_masks.any(axis=0)
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths()),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in utf8_texts
        ],
        "n_dup_lines": line_counts(utf8_texts)[1],
        "n_repeat_words": n_repeat_words,
        "base_failed": failures_by_reason["too_few_words"]
        | failures_by_reason["repeated_words"],
        "kept": keep_mask,
        "reason": pa.array(list(failures_by_reason)).take(
            pa.array(failure_masks.argmax(axis=0), mask=keep_mask)
        ),
        "ratio": ratios,
        "odd_chunk_share": outlier_share,
    }


def _outlier_chunk_bytes(
    utf8_texts: Sequence[bytes], sizes: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Count each text's bytes in chunks with an out-of-range ratio. A short last chunk uses the limits for its size."""
    chunk_bytes = rules.chunk_bytes
    chunks = [
        text[start : start + chunk_bytes]
        for text in utf8_texts
        for start in range(0, len(text), chunk_bytes)
    ]
    text_indices = np.repeat(np.arange(len(utf8_texts)), -(-sizes // chunk_bytes))
    lengths = np.array(list(map(len, chunks)))
    ratios = compression_ratios(chunks)
    min_ratios, max_ratios = rules.limits(lengths)
    return np.bincount(
        text_indices,
        lengths * ((ratios < min_ratios) | (ratios > max_ratios)),
        minlength=len(utf8_texts),
    )
