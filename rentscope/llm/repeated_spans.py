"""Remove byte spans that an earlier document already has, with a sparse suffix array.

A string of ``SPAN`` bytes that two documents share starts at different places
in them, but both see the same bytes: of its ``GRAM``-byte strings the one with
the smallest hash is its anchor in either. Neighbouring strings mostly have
one anchor and form a run. Only the suffixes at anchors are sorted, about one
in seventeen.

1. Documents are dealt into blocks. A block sends each suffix (its leading
   bytes, a digest of its run and the smallest document that has it) to the
   bucket of its leading bytes; splitters sampled from the corpus keep buckets
   even.
2. A bucket sorts its suffixes key by key. A run that a smaller document has
   too is removed whole. Where suffixes agree at first and their runs differ,
   as at the borders of a shared passage, the bucket asks for the run's bytes.
3. Blocks send these bytes, once for each different run, and buckets compare
   all their ``SPAN``-byte strings.

Equal suffixes of a block travel as one, so a passage that very many documents
share costs its bucket one row from each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.words import SLICE_BYTES, mix, prefix_hash, text_slices

SPAN = 50
GRAM = 16

# Text in a block; a bucket gets the suffixes of about as much.
BLOCK_BYTES = 8 << 20

# Documents whose suffixes the splitters are taken from, and their least share of all:
# some 30 suffixes for each block, however many blocks there are.
SPLITTER_DOCUMENTS = 400
SPLITTER_SHARE = 2**-14

PLACE = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of neighbouring ``SPAN``-byte strings with one anchor, as columns."""

    start: np.ndarray
    strings: np.ndarray
    lead: np.ndarray
    follow: np.ndarray
    digest: np.ndarray
    row: np.ndarray


def runs_of_slice(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """Runs of a few texts; ``start`` counts from the first text's first byte."""
    size = len(data)
    padded = np.zeros(size + 16, dtype=np.uint8)
    padded[:size] = data
    eight = np.ndarray((size + 8,), dtype=">u8", buffer=padded.data, strides=(1,)).astype(np.uint64)
    least = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    least ^= eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(31)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    least &= ~PLACE
    least |= np.arange(size, dtype=np.uint64)
    reach, grams = 1, SPAN - GRAM + 1
    while reach * 2 <= grams:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (grams - reach)], least[grams - reach :])
    anchor = np.full(size + 1, -1, dtype=np.int64)
    anchor[: len(least)] = (least & PLACE).astype(np.int64)
    for end in offsets[1:].tolist():
        anchor[max(end - SPAN + 1, 0) : end] = -1
    edges = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    used = anchor[edges] >= 0
    start = edges[used]
    stop = np.append(edges[1:], size + 1)[used]
    end = stop + SPAN - 1
    digest = (stop - start).astype(np.uint64)
    # The longest run is covered by six words from its start and five up to its end.
    for at in (*(start + 8 * step for step in range(6)), *(end - 8 * step for step in range(1, 6))):
        digest = (digest ^ eight[at]) * np.uint64(0x9E3779B97F4A7C15)
        digest ^= digest >> np.uint64(29)
    at = anchor[start]
    return Runs(
        start,
        stop - start,
        eight[at],
        (mix(eight[at + 8]) >> np.uint64(32)).astype(np.uint32),
        digest,
        np.searchsorted(offsets, start, side="right") - 1,
    )


class Block:
    """The documents of a block and their distinct suffixes, in an order that every pass repeats."""

    def __init__(self, table: pa.Table, splitters: np.ndarray):
        ids = pc.fill_null(table.column("doc_id").cast(pa.int64()), np.iinfo(np.int64).max)
        texts = pc.fill_null(table.column("text").cast(pa.binary()).cast(pa.large_binary()), b"")
        table = pa.table({"order": ids, "text": texts, "doc_id": table.column("doc_id")})
        table = table.take(pc.sort_indices(table, [("order", "ascending"), ("text", "ascending")]))
        self.doc_id = table.column("doc_id")
        self.order = table.column("order").to_numpy()
        whole = next(text_slices(table.column("text"), limit=1 << 62))
        self.data, self.offsets = whole.data, whole.offsets
        found = []
        for part in text_slices(table.column("text"), limit=1 << 18):
            runs = runs_of_slice(part.data, part.offsets)
            found.append(runs._replace(start=runs.start + self.offsets[part.first], row=runs.row + part.first))
        self.runs = Runs(*(np.concatenate(columns) for columns in zip(*found)))
        runs = self.runs
        sort = np.lexsort((runs.start, runs.digest, runs.follow, runs.lead))
        new = changes(runs.lead[sort], runs.follow[sort], runs.digest[sort])
        self.first = sort[new]
        self.which = np.empty(len(sort), dtype=np.int64)
        self.which[sort] = np.cumsum(new) - 1
        # The first of equal suffixes is in the block's smallest document.
        self.smallest = self.order[runs.row[self.first]]
        bucket = np.searchsorted(splitters, runs.lead[self.first], side="right")
        self.buckets, begins = np.unique(bucket, return_index=True)
        self.parts = dict(zip(self.buckets.tolist(), zip(begins, np.append(begins[1:], len(bucket)))))

    def answers(self, table: pa.Table, kind: int, dtype: str) -> np.ndarray:
        """What the buckets said about each suffix, 0 where they were not asked."""
        out = np.zeros(len(self.first), dtype=dtype)
        for row in table.filter(pc.equal(table.column("kind"), kind)).to_pylist():
            first, last = self.parts[row["bucket"]]
            out[first:last] = np.frombuffer(row["answer"], dtype=dtype)
        return out


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before it."""
    out = np.zeros(len(columns[0]), dtype=bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


REMOVED, ASKED = 1, 2

SUFFIXES = "block int, bucket int, lead binary, follow binary, digest binary, smallest binary"
ANSWERS = "block int, bucket int, kind int, answer binary"
PASSAGES = "block int, bucket int, total int, place binary, smallest binary, sizes binary, passages binary"


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.int32() if field.endswith(" int") else pa.binary() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)


def _gather(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=dtype)


def match_suffixes(table: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes; say which runs to remove and which to send in full."""
    table = table.sort_by("block")
    lead, follow = _gather(table, "lead", "u8"), _gather(table, "follow", "u4")
    digest, smallest = _gather(table, "digest", "u8"), _gather(table, "smallest", "i8")
    sort = np.lexsort((smallest, digest, follow, lead))
    new_run = changes(lead[sort], follow[sort], digest[sort])
    new_lead = changes(lead[sort], follow[sort])
    run = np.cumsum(new_run) - 1
    group = np.cumsum(new_lead) - 1
    several = np.bincount(group, weights=new_run)[group] > 1
    answer = np.zeros(len(sort), dtype=np.uint8)
    answer[sort] = np.where(smallest[sort] > smallest[sort][new_run][run], REMOVED, 0)
    answer[sort[new_run & several]] |= ASKED
    sizes = [len(part) for part in table.column("smallest").to_pylist()]
    parts = np.split(answer, np.cumsum(sizes)[:-1] // 8)
    blocks, buckets = table.column("block").to_pylist(), table.column("bucket").to_pylist()
    return _rows(ANSWERS, [(b, k, 1, part.tobytes()) for b, k, part in zip(blocks, buckets, parts)])


def match_strings(table: pa.Table) -> pa.Table:
    """Compare all ``SPAN``-byte strings of the runs sent in full; bit i stands for a run's string i."""
    table = table.sort_by("block")
    sizes, smallest = _gather(table, "sizes", "i8"), _gather(table, "smallest", "i8")
    data = _gather(table, "passages", "u1")
    total, down = prefix_hash(data)
    counts = sizes - SPAN + 1
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), counts)
    shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = begin[owner] + shift
    hashes = mix((total[start + SPAN] - total[start]) * down[start])
    sort = np.lexsort((smallest[owner], hashes))
    new = changes(hashes[sort])
    least = smallest[owner][sort][new][np.cumsum(new) - 1]
    again = sort[smallest[owner][sort] > least]
    masks = np.zeros(len(sizes), dtype=np.uint64)
    np.bitwise_or.at(masks, owner[again], np.uint64(1) << shift[again].astype(np.uint64))
    rows, at = [], 0
    for row in table.select(["block", "bucket", "total", "place"]).to_pylist():
        place = np.frombuffer(row["place"], dtype="i8")
        answer = np.zeros(row["total"], dtype=np.uint64)
        answer[place] = masks[at : at + len(place)]
        at += len(place)
        rows.append((row["block"], row["bucket"], 2, answer.tobytes()))
    return _rows(ANSWERS, rows)


def kept_bytes(block: Block, answers: pa.Table) -> pa.Table:
    """Apply the answers to a block's documents."""
    runs = block.runs
    said = block.answers(answers, 1, "u1")[block.which]
    own = block.order[runs.row]
    whole = ((said & REMOVED) > 0) | (own > block.smallest[block.which])
    masks = np.where(whole, np.uint64(0), block.answers(answers, 2, "u8")[block.which])
    some = np.flatnonzero(masks)
    bits = (masks[some, None] >> np.arange(SPAN - GRAM + 1, dtype=np.uint64)) & np.uint64(1)
    which, shift = np.nonzero(bits)
    begins = np.concatenate((runs.start[whole], runs.start[some[which]] + shift))
    ends = np.concatenate(((runs.start + runs.strings)[whole] + SPAN - 1, runs.start[some[which]] + shift + SPAN))
    begins.sort()
    ends.sort()
    lengths = np.diff(block.offsets)
    gone = np.zeros(len(block.data), dtype=bool)
    removed, spans = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    # Counters take many times the room of the text, so a few documents are worked through at a time.
    first = 0
    while first < len(lengths):
        last = int(np.searchsorted(block.offsets, block.offsets[first] + SLICE_BYTES, side="right")) - 1
        last = max(last, first + 1)
        low, high = block.offsets[first], block.offsets[last]
        opened = begins[np.searchsorted(begins, low) : np.searchsorted(begins, high)] - low
        closed = ends[np.searchsorted(ends, low, side="right") : np.searchsorted(ends, high, side="right")] - low
        change = np.bincount(opened, minlength=high - low + 1) - np.bincount(closed, minlength=high - low + 1)
        part = np.cumsum(change)[:-1] > 0
        gone[low:high] = part
        offsets = block.offsets[first : last + 1] - low
        heads = part.copy()
        heads[1:] &= ~part[:-1]
        filled = offsets[:-1][np.diff(offsets) > 0]
        heads[filled] = part[filled]
        removed[first:last] = np.diff(np.concatenate(([0], np.cumsum(part)))[offsets])
        spans[first:last] = np.diff(np.concatenate(([0], np.cumsum(heads)))[offsets])
        first = last
    left = np.concatenate(([0], np.cumsum(lengths - removed)))
    kept = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(block.data[~gone])]
    )
    return pa.table(
        {
            "doc_id": block.doc_id,
            "n_bytes": lengths.astype(np.int64),
            "n_removed": removed,
            "n_spans": spans,
            "kept": kept.cast(pa.binary()),
        }
    )


def remove_repeated_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each document.

    A byte goes if a ``SPAN``-byte string that covers it also starts in a
    document with a smaller id. Strings are judged on the texts as given, and
    matches do not cross documents. ``kept`` holds the remaining bytes, which
    may cut a character. Null is empty; a null id counts as the largest; ids
    are whole numbers. Documents with one id do not remove each other's bytes.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    amount = texts.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    blocks = max(-(-(amount[0] or 0) // BLOCK_BYTES), 1)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    share = min(max(SPLITTER_DOCUMENTS / max(amount[1], 1), SPLITTER_SHARE), 1.0)

    def send_leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                leads = runs_of_slice(part.data, part.offsets).lead.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(leads)], names=["lead"])

    sampled = texts.where(draw <= int(share * (1 << 30))).select("text")
    leads = sampled.mapInArrow(send_leads, "lead long").toPandas()["lead"].to_numpy(dtype=np.int64).view(np.uint64)
    leads = np.sort(leads)
    splitters = np.unique(leads[np.arange(1, blocks) * len(leads) // blocks]) if len(leads) else leads

    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    def send_suffixes(table: pa.Table) -> pa.Table:
        block, number = Block(table, splitters), table.column("block")[0].as_py()
        rows = []
        for bucket, (first, last) in block.parts.items():
            part = block.first[first:last]
            columns = (block.runs.lead[part], block.runs.follow[part], block.runs.digest[part], block.smallest[first:last])
            rows.append((number, bucket, *(column.tobytes() for column in columns)))
        return _rows(SUFFIXES, rows)

    def send_passages(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, splitters)
        asked = (block.answers(answers, 1, "u1") & ASKED) > 0
        rows = []
        for bucket, (first, last) in block.parts.items():
            place = np.flatnonzero(asked[first:last])
            if len(place):
                run = block.first[first:last][place]
                sizes = block.runs.strings[run] + SPAN - 1
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                passages = block.data[np.repeat(block.runs.start[run], sizes) + inside]
                columns = (place, block.smallest[first:last][place], sizes, passages)
                rows.append((key[0].as_py(), bucket, last - first, *(column.tobytes() for column in columns)))
        return _rows(PASSAGES, rows)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        return kept_bytes(Block(table, splitters), answers)

    by_block = dealt.groupBy("block")
    first_answers = by_block.applyInArrow(send_suffixes, SUFFIXES).groupBy("bucket").applyInArrow(match_suffixes, ANSWERS)
    passages = by_block.cogroup(first_answers.groupBy("block")).applyInArrow(send_passages, PASSAGES)
    answers = first_answers.unionByName(passages.groupBy("bucket").applyInArrow(match_strings, ANSWERS))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        finish, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
