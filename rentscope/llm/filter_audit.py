"""What each document filter removes, and how that depends on the order of filters.

Word counts come from a sparse document-term matrix. Tasks cut the corpus into
shards and count each document's words over the shard's own terms; then terms are
numbered for the whole corpus, and every shard takes over their numbers. Row sums
of the matrix are a document's words, and its nonzero entries the distinct ones.

All orders of the filters are judged from one small table: how many documents of
each part fail which combination of filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.joins import lookup_join
from rentscope.llm.staging import stage
from rentscope.llm.words import SPACED, split_words, text_slices

# Words of a shard of the matrix.
SHARD_WORDS = 1 << 22

# Groups that terms are numbered in, side by side.
TERM_GROUPS = 4096

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKS = "#$%&*|"


def packed(values: np.ndarray) -> pa.Array:
    """An integer array as one compressed binary value."""
    return pa.array([pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)], pa.binary())


def unpacked(value: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(value, size * np.dtype(kind).itemsize, "zstd"), dtype=kind)


def _local_shards(documents: DataFrame) -> DataFrame:
    """Count each document's words over the terms of its shard; null texts are empty.

    ``documents`` has ``text`` and ``about``, which stays with its row. A shard
    has ``terms``, the sorted hashes of its words, and the rows' entries one after
    another: ``row_sizes`` of them each, ``columns`` (places in ``terms``) and ``counts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId() << 32, 0
        hashes, sizes, about, held = [], [], [], 0
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words = split_words(texts, SPACED, lower=False)
                hashes.append(words.hashes)
                sizes.append(np.diff(words.bounds))
                about.append(batch["about"].slice(texts.first, len(texts.offsets) - 1))
                held += len(words.hashes)
                if held >= SHARD_WORDS:
                    yield _count_words(shard + number, hashes, sizes, about)
                    hashes, sizes, about, held, number = [], [], [], 0, number + 1
        if sizes:
            yield _count_words(shard + number, hashes, sizes, about)

    kind = documents.schema["about"].dataType.simpleString()
    return documents.select("text", "about").mapInArrow(
        run,
        f"shard long, about array<{kind}>, terms array<long>, row_sizes array<int>, "
        "n_entries long, columns binary, counts binary",
    )


def _count_words(shard: int, hashes: list, sizes: list, about: list) -> pa.RecordBatch:
    rows, sizes = pa.concat_arrays(about), np.concatenate(sizes)
    terms, column = np.unique(np.concatenate(hashes), return_inverse=True)
    entries = np.repeat(np.arange(len(sizes)) * max(len(terms), 1), sizes) + column
    entries.sort()
    starts = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1]))) if len(entries) else entries
    counts = np.diff(np.append(starts, len(entries)))
    owner, column = np.divmod(entries[starts], max(len(terms), 1))

    def listed(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return pa.RecordBatch.from_arrays(
        [
            pa.array([shard], pa.int64()),
            listed(rows),
            listed(pa.array(terms.view(np.int64))),
            listed(pa.array(np.bincount(owner, minlength=len(sizes)), pa.int32())),
            pa.array([len(column)], pa.int64()),
            packed(column.astype(np.uint32)),
            packed(counts.astype(np.uint32)),
        ],
        names=["shard", "about", "terms", "row_sizes", "n_entries", "columns", "counts"],
    )


def term_numbers(shards: DataFrame) -> DataFrame:
    """``shard, place, term_id``: the corpus-wide number of each term of each shard.

    Equal terms meet in one group, whose terms are numbered in order; groups
    take turns in the numbers, so none has to wait for another.
    """
    terms = shards.select("shard", F.posexplode("terms").alias("place", "term"))
    group = F.pmod(F.xxhash64("term"), F.lit(TERM_GROUPS))
    rank = F.dense_rank().over(Window.partitionBy("group").orderBy("term"))
    return terms.withColumn("group", group).select(
        "shard", "place", ((rank.cast("long") - 1) * TERM_GROUPS + F.col("group")).alias("term_id")
    )


def term_matrix(documents: DataFrame) -> DataFrame:
    """The document-term matrix of ``documents(text, about)`` in compressed sparse rows.

    One row for each shard: ``about`` of its documents, ``row_sizes``, and the
    packed ``term_ids`` (64 bits) and ``counts`` (32 bits) of ``n_entries`` entries.
    """
    shards = stage(_local_shards(documents), "term-shards")
    local = shards.drop("terms")

    def run(numbers: pa.Table, own: pa.Table) -> pa.Table:
        row = own.combine_chunks().to_batches()[0]
        ids = np.zeros(numbers.num_rows, dtype=np.int64)
        ids[numbers["place"].to_numpy()] = numbers["term_id"].to_numpy()
        size = row["n_entries"][0].as_py()
        found = packed(ids[unpacked(row["columns"][0].as_py(), size, np.uint32)] if size else ids)
        return pa.table(
            [row["about"], row["row_sizes"], row["n_entries"], found, row["counts"]],
            names=["about", "row_sizes", "n_entries", "term_ids", "counts"],
        )

    kind = local.schema["about"].dataType.simpleString()
    return (
        term_numbers(shards)
        .groupBy("shard")
        .cogroup(local.groupBy("shard"))
        .applyInArrow(run, f"about {kind}, row_sizes array<int>, n_entries long, term_ids binary, counts binary")
    )


def row_totals(matrix: DataFrame) -> DataFrame:
    """``about, n_words, n_distinct`` of each document: row sums and nonzero entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1)
                sizes = row["row_sizes"].flatten().to_numpy()
                counts = unpacked(row["counts"][0].as_py(), row["n_entries"][0].as_py(), np.uint32)
                running = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
                ends = np.cumsum(sizes, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        row["about"].flatten(),
                        pa.array(running[ends] - running[ends - sizes]),
                        pa.array(sizes.astype(np.int64)),
                    ],
                    names=["about", "n_words", "n_distinct"],
                )

    kind = matrix.schema["about"].dataType.elementType.simpleString()
    return matrix.select("about", "row_sizes", "n_entries", "counts").mapInArrow(
        run, f"about {kind}, n_words long, n_distinct long"
    )


def document_failures(documents: DataFrame) -> DataFrame:
    """Which of the filters A to E each document fails, with its ``doc_id`` and ``part``.

    A: few words. B: few distinct words. C: many capitals. D: marks that prose
    does not use. E: the text of a document with a smaller id. Null texts are
    empty, and ``part`` is ``lang``, null as an empty string. A document without
    an id is no copy of others, nor they of it.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    capitals = F.length(F.regexp_replace(body, "[^A-Z]+", ""))
    about = F.struct(
        F.col("doc_id").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        (capitals * 100 > F.length(body).cast("long") * MAX_CAPITAL_PERCENT).alias("C"),
        (F.length(F.translate(body, MARKS, "")) < F.length(body)).alias("D"),
        F.xxhash64(body).alias("key"),
        F.xxhash64(F.octet_length(body), body).alias("check"),
    )
    totals = row_totals(term_matrix(documents.select("text", about.alias("about"))))
    counted = stage(totals.select("about.*", "n_words", "n_distinct"), "document-words")
    copied = counted.groupBy("key", "check").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    return lookup_join(counted, copied.where("copies > 1"), ["key", "check"], "left", spread_by="doc_id").select(
        "doc_id",
        "part",
        (F.col("n_words") < MIN_WORDS).alias("A"),
        (F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT).alias("B"),
        "C",
        "D",
        F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias("E"),
    )


def audit_orders(failures: DataFrame, filters: str, marked: dict[str, Column]) -> DataFrame:
    """Effect of every filter in every order of the filters, for each ``part``.

    ``failures`` has ``part`` and a boolean column for each letter of ``filters``;
    null counts as passed. ``marked`` names further counts and their conditions.
    One row for each part, ``filter_order`` and ``step``: documents ``kept`` after
    the step, ``removed`` by it, ``redundant`` (they fail its filter, but were
    removed before), ``unique_fails`` (they fail no other filter), the removed ones
    of each mark, and ``shapley``: what the filter removes, summed over all orders.
    """
    bits = {name: 1 << place for place, name in enumerate(filters)}
    failed = sum((F.when(F.col(name), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    # A row for each combination that occurs; orders multiply these rows, not documents.
    combinations = failures.groupBy("part", failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("documents"), *(F.count_if(condition).alias(name) for name, condition in marked.items())
    )
    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(filters))))
    steps = combinations.withColumn("filter_order", orders).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    )
    bit_of = F.create_map(*(F.lit(value) for pair in bits.items() for value in pair))
    own = F.try_element_at(bit_of, F.substring("filter_order", F.col("step"), F.lit(1)))
    letters = F.split(F.substring("filter_order", F.lit(1), F.col("step") - 1), "")
    before = F.aggregate(letters, F.lit(0), lambda mask, one: mask + F.coalesce(F.try_element_at(bit_of, one), F.lit(0)))
    judged = steps.withColumns({"own": own, "before": before})
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    documents = F.col("documents")
    # A document that fails k filters goes by each of them in one k-th of all orders.
    share = F.lit(factorial(len(filters))) / F.greatest(F.bit_count("failed"), F.lit(1))
    return judged.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(~fails & ~gone, documents).alias("kept"),
        total(fails & ~gone, documents).alias("removed"),
        total(fails & gone, documents).alias("redundant"),
        total(F.col("failed") == F.col("own"), documents).alias("unique_fails"),
        *(total(fails & ~gone, F.col(name)).alias(name) for name in marked),
        total(fails, documents * F.round(share).cast("long")).alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters A to E over ``documents``, with the good and toxic ones that they cost.

    ``labels`` has ``doc_id, quality, toxic``; a document with several labels has
    the largest of each. Documents without a label or an id are neither good nor
    toxic, empty tables have no rows, and other columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = document_failures(documents).join(marks, "doc_id", "left")
    lost = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return audit_orders(judged, "ABCDE", lost)
