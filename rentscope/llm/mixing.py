"""Mix sources to target weights by repeating or thinning their documents.

Token totals per source give each source's target and, from it, a repetition
rate. A document is taken ``floor(rate)`` times, and once more with the
remaining fraction as its chance, drawn from a hash of its id: reruns agree,
and no document's fate depends on another's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float
) -> DataFrame:
    """Targets for a table of (source, source_size): together ``share`` of all sizes.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``most_repeats`` times its source's size, and what is left over
    goes to the others by weight. That level is found in one pass: sources in
    order of the level that fills them, each compared with the level that the
    sources before it leave.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    by_fill = Window.orderBy("_fill", "_turn_order")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("_turn_order", F.row_number().over(by_name))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("_most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("_fill", F.col("_most") / F.col("_weight"))
        .withColumn(
            "_level",
            (
                F.sum("source_size").over(everything) * F.lit(float(share))
                - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
            )
            / (
                F.sum("_weight").over(everything)
                - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
            ),
        )
        .withColumn("target", F.least("_most", F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "source_size", "target")
    )


def plan_copies(
    documents: DataFrame,
    size: Column,
    doc_id: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies`` and ``row``, the
    document itself; leave ``row`` out and its text is not moved. Null is a
    source like any other. A source without words has target 0, and its
    documents are taken 0 times.
    """
    sized = documents.select(
        F.struct(*documents.columns).alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        size.alias("size"),
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A written table has a known size: Spark itself broadcasts it where it is
    # small, and else splits the partitions of large sources.
    targets = stage(source_targets(totals, weights, share, most_repeats), "source-targets")
    targets = targets.withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate).cast("int") + (chance < rate - F.floor(rate)).cast("int")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), "row"
    )


def mix_documents(documents: DataFrame, size: Column, **options) -> DataFrame:
    """The mix itself: every document as often as its plan says, with its own columns."""
    plan = plan_copies(documents, size, **options)
    return plan.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("row.*")
