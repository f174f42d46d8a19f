"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import os
import random
import re
import string
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlens.frames import create_small_df

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po qua ri so tu ve wi xo zy str ent ion al".split()
_VOCABULARY = [
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + min(n // 25, 1 + n % 3)))
    for n in range(6000)
]
_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(_VOCABULARY))))
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "nul\0byte and no\xa0break\u2003space\x1fhere\x85too",
    "École ÉCOLE e\u0301cole İstanbul ΟΔΟΣ Straße ǅ K",
    "😀 👩‍👩‍👧 𝔘𝔫𝔦 日本語のテキスト 한국어 مرحبا",
    "it's THEY'LL 3.14 1,000 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w>",
    "x" * 30_000,
    "la " * 5_000,
]


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate sentences of synthetic words with Zipf-like frequencies."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, cum_weights=_WEIGHTS, k=num_words)
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, pairs) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_df(spark, pairs, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns, one with special characters, and ``names``."""
    default_names = [
        "row",
        "key",
        "source",
        "_0",
        "count",
        "hash",
        "node",
        "root",
        "text_hash",
        "words",
        "a.b `c`",
    ]
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*default_names, *names])
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def passes_luhn(digits: str) -> bool:
    """Return whether the number has a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a tokenizer file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
