"""Token counts of texts under a byte-level BPE vocabulary, by merging arrays.

Texts are cut into pre-tokens. All pre-tokens that a task has not met yet are
held together as one ragged array of symbols; every round, each of them merges
its lowest-ranked pair, wherever that pair stands in it. What is left when no
pair has a rank are its tokens.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.words import SLICE_BYTES, mix, prefix_hash

# Endings that are pre-tokens of their own after an apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]

SPACE, LETTER, NUMBER, OTHER = range(4)

# Pre-tokens a worker remembers before it starts afresh; this bounds memory only.
REMEMBERED = 1 << 22

NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves; the others take the
    letters from U+0100 on, in order.
    """
    letters, spare = [], 0x100
    for byte in range(256):
        if 0x21 <= byte <= 0x7E or (0xA1 <= byte <= 0xFF and byte != 0xAD):
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


class MergeTable:
    """The merges of a ``tokenizers`` JSON file as arrays: pair, rank and merged symbol."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.base = np.int64(max(ids.values()) + 1)
        pairs = np.array([ids[a] * int(self.base) + ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.of_byte = np.array([ids[letter] for letter in byte_letters()], dtype=np.int64)
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.known_lengths = np.zeros(0, dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_RANK)

    def lengths(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece, a non-empty byte string."""
        sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
        counts = np.ones(len(pieces), dtype=np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        while len(symbols) > 1:
            inside = owner[1:] == owner[:-1]
            ranks = np.full(len(symbols), NO_RANK)
            ranks[:-1][inside] = self.rank(symbols[:-1][inside], symbols[1:][inside])
            starts = np.flatnonzero(np.concatenate(([True], ~inside)))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            counts[owner[starts]] = sizes
            at = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != NO_RANK))
            if not len(at):
                break
            # Of overlapping equal pairs (a a a) every other one merges, from the left.
            run = np.cumsum(np.concatenate(([True], np.diff(at) > 1))) - 1
            first_of_run = at[np.searchsorted(run, np.arange(run[-1] + 1))]
            at = at[(at - first_of_run[run]) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stays = np.repeat(lowest != NO_RANK, sizes)
            stays[at + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        if len(symbols):
            last, left = np.unique(owner, return_counts=True)
            counts[last] = left
        return counts


    def count(self, body: str, breaks: np.ndarray) -> np.ndarray:
        """Tokens of each part of ``body`` that starts at one of ``breaks`` (the first is 0)."""
        points, starts = pre_tokens(body, breaks)
        wide = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        offsets = np.concatenate(([0], np.cumsum(wide)))[np.append(starts, len(points))]
        data = np.frombuffer(body.encode(), dtype=np.uint8)
        total, down = prefix_hash(data)
        first, last = offsets[:-1], offsets[1:]
        hashes = mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        near = at < len(self.known)
        new[near] = self.known[at[near]] != distinct[near]
        lengths = np.zeros(len(distinct), dtype=np.int64)
        lengths[~new] = self.known_lengths[at[~new]]
        if new.any():
            raw = data.tobytes()
            pieces = [raw[first[one] : last[one]] for one in example[new]]
            lengths[new] = self.lengths(pieces)
            if len(self.known) > REMEMBERED:
                self.forget()
                at = np.zeros(len(distinct), dtype=np.int64)
            self.known = np.insert(self.known, at[new], distinct[new])
            self.known_lengths = np.insert(self.known_lengths, at[new], lengths[new])
        running = np.concatenate(([0], np.cumsum(lengths[which])))
        return np.diff(running[np.append(np.searchsorted(starts, breaks), len(starts))])


@lru_cache(maxsize=1)
def merge_table(content: bytes) -> MergeTable:
    """One table for each worker process, which keeps what it has learned between tasks."""
    return MergeTable(content)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number or other."""
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for match in regex.finditer(pattern, every):
            first, last = ord(match[0][0]), ord(match[0][-1])
            kinds[first : last + 1] = np.where(
                (np.arange(first, last + 1) >= 0xD800) & (np.arange(first, last + 1) < 0xE000), OTHER, kind
            )
    return kinds


def pre_tokens(body: str, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``body`` and where its pre-tokens start; none crosses a break.

    Runs of letters, numbers or other characters are pre-tokens, with one
    blank before them if there is one. Of a run of white space before them the
    last character is otherwise a pre-token of its own, and so is the rest.
    An apostrophe right after a pre-token takes a common ending with it.
    """
    points = np.frombuffer(body.encode("utf-32-le"), dtype=np.uint32)
    size = len(points)
    kinds = character_kinds()[points]
    start = np.ones(size + 1, dtype=bool)
    start[1:size] = kinds[1:] != kinds[:-1]
    edge = np.zeros(size + 1, dtype=bool)
    edge[breaks] = True
    edge[size] = True
    start |= edge
    after_space = np.flatnonzero(start[1:size] & ~edge[1:size] & (kinds[:-1] == SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 0x20]] = False
    marks = np.flatnonzero((points == ord("'")) & start[:size])
    marks = marks[marks + 1 < size]
    marks = marks[start[marks + 1] & ~edge[marks + 1] & (kinds[marks + 1] == LETTER)]
    for mark in marks.tolist():
        for ending in ENDINGS:
            stop = mark + 1 + len(ending)
            if body[mark + 1 : stop] == ending and not edge[mark + 2 : stop].any():
                start[mark + 1] = False
                start[stop] = True
                break
    return points, np.flatnonzero(start[:size])


def count_tokens(
    documents: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each document; null and empty texts have 0 of both.

    ``vocabulary``: path of a byte-level BPE file of the ``tokenizers``
    library, read once here. Special tokens inside a text count as one token,
    as that library counts them; none are added.
    """
    with open(vocabulary, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(content.value)
        for batch in batches:
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            parts, rows, held = [], [], 0
            for row in range(batch.num_rows):
                body = batch.column(1)[row].as_py() or ""
                at = 0
                for match in table.special.finditer(body):
                    counts[row] += 1
                    parts.append(body[at : match.start()])
                    rows.append(row)
                    at = match.end()
                parts.append(body[at:])
                rows.append(row)
                held += len(body)
                if held > SLICE_BYTES or row == batch.num_rows - 1:
                    sizes = np.array([len(part) for part in parts])
                    filled = sizes > 0
                    if filled.any():
                        breaks = np.cumsum(sizes) - sizes
                        found = table.count("".join(parts), breaks[filled])
                        np.add.at(counts, np.array(rows)[filled], found)
                    parts, rows, held = [], [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts)],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    kind = documents.schema[doc_id].dataType.simpleString()
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_bytes")
    return documents.select(doc_id, text, size).mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long"
    )
