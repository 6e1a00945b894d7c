"""Find benchmark passages in documents by winnowed fingerprints.

A window is ``WINDOW`` consecutive words of a benchmark item; an item with
fewer words is one window. Both sides hash all k-grams and keep the smallest
hash of every stretch of k-grams that a window holds. Equal windows keep equal
fingerprints, so no shared window is missed. Fingerprints are joined, and each
hit is extended word by word to the whole shared run.

Every fingerprint carries the hashes of the words around it, as far as a
window that contains it can reach. That is all that extending needs, so no
text is read twice or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.staging import stage
from rentscope.llm.words import ALPHANUMERIC, ngram_hashes, split_words, text_slices

WINDOW = 10

# Bits of the filter that holds back fingerprints no benchmark item has. Its
# size is fixed (2 MB); a fuller filter only lets more rows through to the join.
FILTER_BITS = 1 << 24

FINGERPRINT = (
    "array<struct<span:int,hash:long,at:int,before:array<long>,after:array<long>>>"
)


def gram_length(span: int) -> int:
    """Words per k-gram so that ``span`` words hold about as many k-grams as words in one."""
    return (span + 1) // 2


def winnow(hashes: np.ndarray, stretch: int) -> np.ndarray:
    """Positions of the smallest hash (the first of equals) in every ``stretch`` neighbours."""
    if len(hashes) < stretch:
        return np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, stretch)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def fingerprints(words: np.ndarray, span: int) -> list[dict]:
    """Winnowed k-grams of one text, each with the words around it."""
    size = gram_length(span)
    reach = span - size
    grams = ngram_hashes(words, size)
    signed = words.view(np.int64)
    return [
        {
            "span": span,
            "hash": int(grams[at].view(np.int64)),
            "at": int(at),
            "before": signed[max(at - reach, 0) : at][::-1].tolist(),
            "after": signed[at + size : at + size + reach].tolist(),
        }
        for at in winnow(grams, span - size + 1)
    ]


def fingerprint_rows(
    frame: DataFrame, key: str, text: str, spans: list[int] | None, bits: np.ndarray | None
) -> DataFrame:
    """``key``, ``n_words`` and ``prints`` for each row.

    ``spans``: window lengths to fingerprint; None takes each text's own, at
    most ``WINDOW``. ``bits``: leave out fingerprints whose bit is not set.
    """
    session = frame.sparkSession
    shared = session.sparkContext.broadcast(bits) if bits is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value if shared else None
        for batch in batches:
            counts, prints = [], []
            for texts in text_slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                candidates = None
                if known is not None:
                    candidates = candidate_texts(words.hashes, words.bounds, spans, known)
                for row, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    own = words.hashes[first:last]
                    counts.append(len(own))
                    if candidates is not None and not candidates[row]:
                        prints.append([])
                        continue
                    found = [
                        one
                        for span in (spans if spans is not None else [min(len(own), WINDOW)])
                        if 0 < span <= len(own)
                        for one in fingerprints(own, span)
                    ]
                    if known is not None:
                        found = [one for one in found if known[one["hash"] % FILTER_BITS]]
                    prints.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, PRINTS)],
                names=["key", "n_words", "prints"],
            )

    kind = frame.schema[key].dataType.simpleString()
    return frame.select(key, text).mapInArrow(
        run, f"key {kind}, n_words long, prints {FINGERPRINT}"
    )


PRINTS = pa.list_(
    pa.struct(
        [
            ("span", pa.int32()),
            ("hash", pa.int64()),
            ("at", pa.int32()),
            ("before", pa.list_(pa.int64())),
            ("after", pa.list_(pa.int64())),
        ]
    )
)


def candidate_texts(
    words: np.ndarray, bounds: np.ndarray, spans: list[int], known: np.ndarray
) -> np.ndarray:
    """Which texts have any k-gram in the filter: the others need no winnowing."""
    out = np.zeros(len(bounds) - 1, dtype=bool)
    for span in spans:
        grams = ngram_hashes(words, gram_length(span))
        hits = np.flatnonzero(known[(grams & np.uint64(FILTER_BITS - 1)).astype(np.int64)])
        out[np.searchsorted(bounds, hits, side="right") - 1] = True
    return out


def filter_of(prints: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """One flag for each remainder of a benchmark fingerprint's hash."""
    return np.unpackbits(packed_filter(prints, bits), bitorder="little").view(bool)


def packed_filter(prints: DataFrame, bits: int) -> np.ndarray:
    """The flags of ``filter_of``, eight in a byte.

    Spark ORs 64 flags at a time, so at most ``bits / 64`` rows reach
    the driver however many items there are.
    """
    slot = F.pmod(F.col("hash"), F.lit(bits))
    words = (
        prints.select(
            F.floor(slot / 64).cast("int").alias("word"),
            F.expr(f"shiftleft(1L, cast(pmod(hash, {bits}) % 64 AS int))").alias("flag"),
        )
        .groupBy("word")
        .agg(F.bit_or("flag").alias("flags"))
        .toArrow()
    )
    packed = np.zeros(bits // 64, dtype=np.int64)
    packed[words["word"].to_numpy()] = words["flags"].to_numpy()
    return packed.view(np.uint8)


def _shared_words(ours: str, theirs: str) -> F.Column:
    """Length of the common start of two arrays."""
    differs = F.expr(
        f"array_position(zip_with({ours}, {theirs}, (a, b) -> a <=> b), false)"
    )
    shorter = F.least(F.size(ours), F.size(theirs)).cast("long")
    return F.when(differs > 0, differs - 1).otherwise(shorter)


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """All documents with their word counts, and the runs of words they share with items.

    Returns ``(doc_id, n_words)`` and ``(doc_id, item_id, first, last)``, word
    positions with ``last`` excluded. Null and empty texts have no words.
    """
    items = stage(
        fingerprint_rows(benchmark, item_id, item_text, None, None)
        .select(F.col("key").alias("item_id"), F.explode("prints").alias("print"))
        .select("item_id", "print.*"),
        "benchmark-prints",
    )
    # At most WINDOW values: the full length and those of shorter items.
    spans = sorted(row[0] for row in items.select("span").distinct().collect())
    found = stage(
        fingerprint_rows(documents, doc_id, text, spans, filter_of(items)), "document-prints"
    )
    size = F.floor((F.col("span") + 1) / 2).cast("int")
    ours = found.select(F.col("key").alias("doc_id"), F.explode("prints").alias("p")).select(
        "doc_id", "p.*"
    )
    theirs = items.select(
        "item_id",
        "span",
        "hash",
        F.col("before").alias("item_before"),
        F.col("after").alias("item_after"),
    ).distinct()
    runs = (
        ours.join(theirs, ["span", "hash"])
        .withColumn("first", F.col("at") - _shared_words("before", "item_before"))
        .withColumn("last", F.col("at") + size + _shared_words("after", "item_after"))
        .where(F.col("last") - F.col("first") >= F.col("span"))
        .select("doc_id", "item_id", "first", "last")
    )
    return found.select(F.col("key").alias("doc_id"), "n_words"), runs


def contamination(documents: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from.

    Returns ``doc_id, n_words, n_hit, n_items, items`` (item ids as strings, in
    order). A document without words has zeros; documents with a repeated id
    share their hits; an item with a null id counts for ``n_hit`` only.
    """
    counts, runs = benchmark_hits(documents, benchmark, **columns)
    runs = stage(runs, "benchmark-runs")
    earlier = (
        Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = (
        runs.select("doc_id", "first", "last")
        .distinct()
        .withColumn("from", F.greatest("first", F.max("last").over(earlier)))
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(F.col("last") - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    items = runs.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    hits = covered.join(items, F.col("doc_id").eqNullSafe(F.col("_doc"))).drop("doc_id")
    return counts.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """The documents without any benchmark window, unchanged."""
    _, runs = benchmark_hits(documents, benchmark, **columns)
    key = columns.get("doc_id", "doc_id")
    leaked = stage(runs.select(F.col("doc_id").alias("_leaked")).distinct(), "leaked-documents")
    return documents.join(leaked, F.col(key).eqNullSafe(F.col("_leaked")), "left_anti")
