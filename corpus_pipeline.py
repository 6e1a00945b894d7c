"""From raw documents to shuffled training shards.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; ``run`` writes every result to the shared folder and
hands what it reads back to the next step. All steps but the last return the
columns they were given.

``docs`` has to be read from files: a row is known by its place in them, so rows
that share an id, or have none, are kept or dropped each for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.decontaminate import drop_contaminated
from rentscope.llm.jobs import GOOD, SHARDS
from rentscope.llm.mixing import mix_documents, word_count
from rentscope.llm.near_dedup import near_copy_groups
from rentscope.llm.quality import score_quality
from rentscope.llm.sharding import assign_shards
from rentscope.llm.staging import stage

ROW = "_row_place"


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with the place of each row: a short name of its file, and its number there."""
    file = F.hex(F.xxhash64("_metadata.file_path"))
    return docs.select("*", F.concat_ws(":", file, "_metadata.row_index").alias(ROW))


def _without(placed: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The rows whose place is not in ``dropped(doc_id)``."""
    return placed.join(stage(dropped.select(F.col("doc_id").alias(ROW)), name), ROW, "left_anti").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    placed = _placed(docs)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    known = placed.select("doc_id", ROW).join(labels, "doc_id").select(F.col(ROW).alias("doc_id"), "label")
    scores = score_quality(placed, known, F.lit(True), doc_id=ROW)
    return _without(placed, scores.where(F.col("score") < GOOD), "rejected-documents")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first stored document of each group of near-copies.

    Near-copies share four fifths of their five-word sequences.
    """
    placed = _placed(docs)
    groups = near_copy_groups(placed, doc_id=ROW, words=5, percent=80)
    return _without(placed, groups.where("doc_id <> component_id"), "near-copies")


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return drop_contaminated(_placed(docs), benchmark, doc_id=ROW).drop(ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mix_documents(docs, word_count(F.col("text")))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the mix into shards: adds ``shard`` and ``slot``."""
    return assign_shards(docs, [F.col("doc_id"), F.crc32("text")], SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_near_copies),
    ("benchmarks", keep_clean),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), f"stage-{name}")
    return docs
