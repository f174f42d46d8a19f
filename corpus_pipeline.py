"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenize raw documents.

The cheap quality filter runs first so that the expensive stages process fewer rows. PII is replaced after the
text-matching stages and before tokenization. Each stage takes the session, the previous stage's output, and the
directory of ``<table>.parquet`` sources. All stages but the last preserve their input columns.

Every stage treats null text as empty, never truncates long text, and returns empty output for empty input. Extra
columns may contain nulls and have any name; only ``n_tokens``, ``token_ids`` and ``decoded`` are overwritten, by the
last stage. Duplicate rows are processed identically, except that deduplication keeps only one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orderlens.llm import bpe
from orderlens.llm.decontamination import drop_contaminated
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.quality_rules import drop_low_quality
from orderlens.llm.queries import read_table, get_surrogate_secret
from orderlens.llm.relational import packed, unpack_row
from orderlens.llm.surrogates import replace_personal_data
from orderlens.session import apply_defaults, materialize


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8).

    The smallest ``doc_id`` is kept (nulls last), with ties broken by a hash of the text. Documents with no words are
    never clustered.
    """
    apply_defaults(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` where the text changed."""
    pseudonymised_df = replace_personal_data(
        packed(docs, text=col("text")), get_surrogate_secret(apply_defaults(spark))
    )
    n_chars = expr("if(n_replaced > 0, length(text), row.n_chars)")
    return unpack_row(
        pseudonymised_df,
        {"text": col("text")}
        | ({"n_chars": n_chars} if "n_chars" in docs.columns else {}),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its BPE token ids and their round-trip decoding."""
    return bpe.encode(
        docs, round_trip=True, keep=[name for name in docs.columns if name != "text"]
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymise),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each reads what the one before wrote under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
