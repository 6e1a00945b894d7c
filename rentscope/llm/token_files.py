"""Token ids of a corpus in compressed files that can be read at any position.

Documents are put in order of their ids and cut into blocks. A block is one row
of a Parquet table, so files of lost or repeated tasks never count. Its ids are
compressed by a grammar (Re-Pair): frequent neighbours are replaced by a new
symbol, again and again. A rule is stored with the number of ids it stands for,
so any stretch of a block can be found and expanded without the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm.words import SPACED, Texts, mix, runs, split_words, text_slices

END_ID = 2

# Ids in a block; a longer document is a block of its own.
BLOCK_IDS = 1 << 20

# Blocks in a file. A reader may hold all of them at once.
FILE_BLOCKS = 8

# Bytes of text that a task encodes.
TASK_BYTES = 1 << 26

# Most tasks that write; beyond them each takes more text. Their totals are a table
# of at most so many rows, which is why it may be broadcast.
MOST_TASKS = 1 << 20

# Words a worker remembers before it starts afresh; this bounds memory only.
REMEMBERED = 1 << 21

# Words given to the tokenizer in one call; what it returns takes about a kilobyte for each.
ENCODED_AT_ONCE = 1 << 13

# A pair has to occur so often to be worth a rule, and a round has to replace
# this share of the symbols to be followed by another.
MIN_USES = 4
MIN_GAIN = 1 / 32

PAIR_SLOTS = 20


class WordEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    The vocabulary has to drop white space, so that words between it are encoded
    alike in every text.
    """

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.starts, self.sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts; those of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""
        words = split_words(texts, SPACED, lower=False)
        distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if len(self.known) + new.sum() > REMEMBERED:
            self.forget()
            new[:] = True
        self._learn(distinct[new], texts.data.tobytes(), words.starts[example[new]], words.ends[example[new]])
        at = np.searchsorted(self.known, distinct)[which]
        sizes = self.sizes[at]
        bounds = np.concatenate(([0], np.cumsum(sizes)))[words.bounds]
        return self.ids[runs(self.starts[at], sizes)], bounds

    def _learn(self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        if not len(hashes):
            return
        sizes, ids = [], [self.ids]
        for first in range(0, len(hashes), ENCODED_AT_ONCE):
            part = slice(first, first + ENCODED_AT_ONCE)
            words = [data[low:high].decode() for low, high in zip(starts[part].tolist(), ends[part].tolist())]
            found = [one.ids for one in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32))
        sizes = np.concatenate(sizes)
        at = np.searchsorted(self.known, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate(ids)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    """One encoder for each worker process, which keeps what it has learned between tasks."""
    return WordEncoder(vocabulary)


class Grammar(NamedTuple):
    """``symbols`` below ``first`` are ids; ``first + r`` stands for ``left[r], right[r]``, ``lengths[r]`` ids."""

    first: int
    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent neighbours by new symbols until that hardly shortens the sequence.

    Of overlapping pairs the more frequent one is replaced. Pairs are counted in
    a hashed table; a pair that shares its slot waits for a later round.
    """
    symbols = ids.astype(np.uint64)
    first = int(symbols.max()) + 1 if len(symbols) else 0
    pairs_of_rules, lengths = [np.zeros(0, dtype=np.uint64)], np.zeros(0, dtype=np.int64)
    while len(symbols) > 1:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        slots = (mix(pairs) >> np.uint64(64 - PAIR_SLOTS)).astype(np.int64)
        counts = np.bincount(slots, minlength=1 << PAIR_SLOTS)
        # Neighbours never tie: of equally frequent ones the odd place wins.
        weight = np.zeros(len(pairs) + 2, dtype=np.int64)
        weight[1:-1] = counts[slots] * 2 + np.arange(len(pairs)) % 2
        own = weight[1:-1]
        at = np.flatnonzero((own > weight[:-2]) & (own > weight[2:]) & (own >= 2 * MIN_USES))
        owner = np.zeros(1 << PAIR_SLOTS, dtype=np.uint64)
        owner[slots[at]] = pairs[at]
        at = at[owner[slots[at]] == pairs[at]]
        uses = np.bincount(slots[at], minlength=1 << PAIR_SLOTS)
        at = at[uses[slots[at]] >= MIN_USES]
        ruled = np.flatnonzero(uses >= MIN_USES)
        if len(at) < max(len(symbols) * MIN_GAIN, 1):
            break
        number = np.zeros(1 << PAIR_SLOTS, dtype=np.uint64)
        number[ruled] = np.arange(len(ruled), dtype=np.uint64) + np.uint64(first + len(lengths))
        symbols[at] = number[slots[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        new = owner[ruled]
        pairs_of_rules.append(new)
        sides = [expanded_sizes(side, first, lengths) for side in (new >> np.uint64(32), new & np.uint64(2**32 - 1))]
        lengths = np.concatenate((lengths, sides[0] + sides[1]))
    rules = np.concatenate(pairs_of_rules)
    return Grammar(
        first,
        symbols.astype(np.uint32),
        (rules >> np.uint64(32)).astype(np.uint32),
        rules.astype(np.uint32),
        lengths.astype(np.uint32),
    )


def expanded_sizes(symbols: np.ndarray, first: int, lengths: np.ndarray) -> np.ndarray:
    """Number of ids that each symbol stands for."""
    sizes = np.ones(len(symbols), dtype=np.int64)
    ruled = symbols >= first
    sizes[ruled] = lengths[(symbols[ruled] - symbols.dtype.type(first)).astype(np.int64)]
    return sizes


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only symbols that cover them are expanded."""
    ends = np.cumsum(expanded_sizes(grammar.symbols, grammar.first, grammar.lengths))
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, dtype=np.uint32)
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    symbols = grammar.symbols[low:high]
    before = int(ends[low - 1]) if low else 0
    while True:
        ruled = symbols >= grammar.first
        if not ruled.any():
            return symbols[start - before : stop - before]
        at = np.cumsum(1 + ruled) - 1 - ruled
        rules = symbols[ruled] - np.uint32(grammar.first)
        wider = np.empty(len(symbols) + len(rules), dtype=np.uint32)
        wider[at] = symbols
        wider[at[ruled]] = grammar.left[rules]
        wider[at[ruled] + 1] = grammar.right[rules]
        symbols = wider


BUFFERS = ["symbols", "left", "right", "lengths"]


def write_token_files(
    documents: DataFrame,
    vocabulary: str,
    path: str,
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode all texts and write them to ``path`` in ascending order of their ids.

    ``vocabulary``: path of a ``tokenizers`` file whose pre-tokenizer drops white
    space. Special tokens are not added, those inside a text are handled as that
    library does by default, and ``end_id`` closes every document. Null and
    empty texts have that id only. Documents without an id come first; those that
    share one follow each other in a fixed order.
    """
    with open(vocabulary, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = documents.schema[doc_id].dataType.simpleString()
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]
    # The place of a task among the ranges is the place of its blocks in the corpus.
    ordered = texts.repartitionByRange(min(int(size // TASK_BYTES) + 1, MOST_TASKS), *order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(content.value)
        part, before = TaskContext.get().partitionId(), 0
        held, sizes, names, waiting = [], [], [], 0
        for batch in batches:
            for texts in text_slices(batch["text"]):
                ids, bounds = encoder.encode(texts)
                held.append(np.insert(ids, bounds[1:], end_id))
                sizes.append(np.diff(bounds) + 1)
                names.append(batch["doc_id"].slice(texts.first, len(bounds) - 1))
                waiting += len(held[-1])
                if waiting >= BLOCK_IDS:
                    yield _block(part, before, held, sizes, names)
                    held, sizes, names, waiting, before = [], [], [], 0, before + waiting
        if held:
            yield _block(part, before, held, sizes, names)

    columns = ", ".join(f"{name} binary" for name in BUFFERS)
    ordered.mapInArrow(
        run, f"part int, before long, n_ids long, doc_ids array<{kind}>, doc_sizes array<long>, first long, {columns}"
    ).write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(path)


def _block(part: int, before: int, held: list, sizes: list, names: list) -> pa.RecordBatch:
    ids, doc_ids, doc_sizes = np.concatenate(held), pa.concat_arrays(names), np.concatenate(sizes)
    grammar = compress(ids)
    whole = pa.array([0, len(doc_ids)], pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([part], pa.int32()),
            pa.array([before], pa.int64()),
            pa.array([len(ids)], pa.int64()),
            pa.ListArray.from_arrays(whole, doc_ids),
            pa.ListArray.from_arrays(whole, pa.array(doc_sizes, pa.int64())),
            pa.array([grammar.first], pa.int64()),
            *(pa.array([getattr(grammar, name).astype("<u4").tobytes()], pa.binary()) for name in BUFFERS),
        ],
        names=["part", "before", "n_ids", "doc_ids", "doc_sizes", "first", *BUFFERS],
    )


def stored_grammar(row: dict) -> Grammar:
    """The grammar of a stored block, given as a dictionary of its columns."""
    return Grammar(row["first"], *(np.frombuffer(row[name], dtype="<u4") for name in BUFFERS))


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``start``, the number of ids before each in the whole corpus."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    ahead = parts.select(
        "part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("before_part")
    )
    return blocks.join(F.broadcast(ahead), "part").withColumn("start", F.col("before_part") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every stored document.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included;
    ``start`` counts the ids of all documents before it.
    """
    blocks = token_blocks(spark, path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1)
                stored = {name: row[name][0].as_py() for name in ["first", *BUFFERS]}
                data = expand(stored_grammar(stored)).astype("<u4", copy=False)
                sizes = row["doc_sizes"].flatten().to_numpy()
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                bodies = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets * 4), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].flatten(), pa.array(offsets[:-1] + row["start"][0].as_py()), bodies.cast(pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.select("start", "doc_ids", "doc_sizes", "first", *BUFFERS).mapInArrow(
        run, f"doc_id {kind}, start long, ids binary"
    )
