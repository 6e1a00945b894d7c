"""Corpus jobs over a folder of stored tables.

Every job takes ``(spark, tables_dir)`` and returns one row for each row of
the table it works on; reports say what their rows stand for.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.decontaminate import contamination
from rentscope.llm.exact_dedup import find_copies
from rentscope.llm.filter_audit import audit_filters
from rentscope.llm.language_model import score_documents
from rentscope.llm.main_text import extract_main_text
from rentscope.llm.mixing import plan_copies, word_count
from rentscope.llm.near_dedup import near_copy_groups
from rentscope.llm.quality import score_quality
from rentscope.llm.repeated_spans import remove_repeated_spans
from rentscope.llm.sharding import assign_shards
from rentscope.llm.staging import stage
from rentscope.llm.token_counts import count_tokens
from rentscope.llm.token_files import read_token_files, write_token_files
from rentscope.sources.workspace import new_job_dir

SHARDS = 16
GOOD = 0.7
TOKEN_LIMIT = 512


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 16 shards of equal row counts, in random order."""
    body = F.coalesce(F.col("text"), F.lit(""))
    narrow = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
    )
    keys = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return assign_shards(narrow, keys, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of each document to be of good quality, learned from three quarters of the labels."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(_table(spark, tables_dir, "documents"), labels, ~held_out(4, 2))
    return scores.select(
        "doc_id",
        F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each stored web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    return remove_repeated_spans(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of each document under a model of six sevenths of the corpus."""
    scores = score_documents(_table(spark, tables_dir, "documents"), ~held_out(7, 2))
    return scores.select(
        "doc_id",
        F.coalesce(held_out(7, 2), F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_lengths(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document; ``vocabulary`` defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group with one and the same text."""
    return find_copies(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix to target weights takes of each document."""
    documents = _table(spark, tables_dir, "documents")
    sizes = stage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return plan_copies(sizes, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_copy_groups(_table(spark, tables_dir, "documents"))


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes, by language, for every order of the filters."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def stored_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files and report from them where each document lies.

    ``vocabulary`` defaults to word_bpe_49k.json in TOKENIZER_DIR.
    """
    path = new_job_dir(spark, "token-files")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(_table(spark, tables_dir, "documents"), vocabulary, path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
