"""Predefined corpus queries. Each takes a SparkSession and a directory of ``<table>.parquet`` sources.

Each query applies one operator to a whole table and returns one row per document or page, with digests in place of
large outputs. Any files are written to a scratch directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from orderlens.llm import bpe
from orderlens.llm.decontamination import find_contamination
from orderlens.llm.language_model import score_texts, train_language_model
from orderlens.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from orderlens.llm.quality_classifier import score_quality, train_quality_model
from orderlens.llm.quality_rules import evaluate_quality
from orderlens.llm.sharding import assign_shards, key_to_shard
from orderlens.llm.surrogates import replace_personal_data
from orderlens.llm.token_files import read_token_files, write_token_files
from orderlens.llm.url_filter import classify_urls, build_rule_table
from orderlens.session import apply_defaults, scratch_dir

log = logging.getLogger(__name__)

SQL_FOLDER = Path(__file__).with_name("sql")

SECRET_SETTING = "spark.orderlens.surrogates.secret"

END_ID = 2
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
QUALITY_SCORE_THRESHOLD = 0.7
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    output_dir = scratch_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, END_ID)
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count were increased by one."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", key_to_shard(col("doc_id"), SHARDS + 1)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's scores in the link graph."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained with 25% of the documents held out."""
    is_held_out = _assign_fold(4) == 2
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    scored_df = score_quality(docs, model, keep=["doc_id"])
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"), keep=["doc_id"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data (PII) replaced by surrogates."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_secret(spark),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"),
        packed=True,
        round_trip=True,
        keep=["doc_id"],
    )
    digest_exprs = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded_df.selectExpr("doc_id", "n_tokens", *digest_exprs)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents."""
    is_held_out = _assign_fold(5) == 1
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(
        docs.filter(~is_held_out), scratch_dir(spark, "language-model")
    )
    return score_texts(docs, model, keep=["doc_id"]).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. If unset, warn and return a public default suitable only for testing."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    log.warning(
        "%s is not set, so anyone can test guesses of the replaced values",
        SECRET_SETTING,
    )
    return "public"


def _assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold by hashing ``doc_id``. Null ids go to fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds
