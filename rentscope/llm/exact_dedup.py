"""Exact duplicates through a hash index kept in shared files.

Every text gets a 64-bit key, whose leading bits name its bucket. While a bucket
holds more keys than its capacity, the directory doubles: one more bit is used,
and overfull buckets split. One task owns a bucket with its range of keys. It
chains the texts that share a key, tells them apart by their length and 256-bit
digest, chooses which copy of each stays, and writes that to the bucket's folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.staging import stage
from rentscope.sources.workspace import new_job_dir

# Distinct texts in a bucket: about 100 MB of index entries.
BUCKET_ENTRIES = 1 << 20

# Bits that the directory starts with, so that small tables have several owners too.
FIRST_DEPTH = 5

# Entries of one text that may reach its bucket; copies are summed up to them before.
ENTRIES_PER_TEXT = 64

ENTRY = ["text_key", "text_bytes", "text_sha256"]


def text_entries(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One narrow row for each document: its id and what identifies its text; null is empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    return documents.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(body).alias("text_key"),
        F.octet_length(body).alias("text_bytes"),
        F.sha2(body, 256).alias("text_sha256"),
    )


def bucket_of(key: Column, depth: int) -> Column:
    """The key's ``depth`` leading bits."""
    return F.shiftrightunsigned(key, 64 - depth)


def directory_depth(texts: DataFrame, capacity: int = BUCKET_ENTRIES) -> int:
    """Double the directory until no bucket holds more than ``capacity`` keys.

    Entries with one and the same key stay chained in one bucket, so keys are
    counted, not entries.
    """
    keys = texts.select("text_key").distinct()
    depth = FIRST_DEPTH
    while depth < 63:
        fullest = keys.groupBy(bucket_of(F.col("text_key"), depth)).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= capacity:
            break
        depth += max((fullest // capacity).bit_length() - 1, 1)
    return depth


def build_index(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write and reread the index: per distinct text the largest doc_id and the number of copies.

    Copies are summed up in parts before they reach their bucket, so a text that
    a third of all documents share brings its owner a few entries.
    """
    session = entries.sparkSession
    part = F.pmod(F.xxhash64("doc_id"), F.lit(ENTRIES_PER_TEXT))
    parts = stage(
        entries.groupBy(*ENTRY, part.alias("part")).agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        ),
        "summed-entries",
    )
    depth = directory_depth(parts, capacity)
    # Rows lie by bucket already when they are grouped, so the owner does that in place.
    index = (
        parts.withColumn("bucket", bucket_of(F.col("text_key"), depth))
        .repartition("bucket")
        .groupBy("bucket", *ENTRY)
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    path = new_job_dir(session, "text-index")
    index.write.partitionBy("bucket").parquet(path)
    return session.read.schema(index.schema).parquet(path)


def find_copies(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = BUCKET_ENTRIES,
) -> DataFrame:
    """One row for each document: which copy of its text stays, and how many there are.

    Of equal texts the row with the largest id stays. Null and empty texts are
    equal. A repeated row with the id that stays is kept as well; a null id
    stays only where a text has no other, and then ``kept`` is true for it.
    """
    entries = stage(text_entries(documents, doc_id, text), "text-entries")
    return entries.join(build_index(entries, capacity), ENTRY).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
