"""Groups of near-copies: a Jaccard join of word n-gram sets by vertical partitioning.

All n-grams have one global order, that of their 64-bit hashes. Cutting the
order into fragments cuts every document's set the same way. Two sets that
differ in at most d n-grams agree on at least one of d + 1 fragments, so
documents that share a whole fragment are the only candidates. The overlap of a
candidate pair is counted fragment by fragment and summed.

A passage that many documents quote can fill a small fragment in some of them.
So candidates are first held against each other by sketches, which show that two
sets differ in too many n-grams without moving their texts. What still hangs
together forms a family. Large groups are compared block by block inside tasks,
which return only as many links as connect what they hold: pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.decontaminate import FILTER_BITS, packed_filter
from rentscope.llm.graph import components
from rentscope.llm.staging import stage
from rentscope.llm.words import SPACED, mix, ngram_hashes, runs, split_words, text_slices

WORDS = 3
PERCENT = 90

# Growth of set sizes from one level to the next; sets are cut by level.
LEVEL_GROWTH = 1.35

# Sets compared at once: a task holds two blocks of a large family, or many
# small families.
BLOCK_SETS = 1024

# Fewest classes of n-grams in a sketch; larger sets have half as many again as n-grams, or more.
SKETCH_BITS = 512

# Slots of the filter that tells keys of several sets from others.
KEY_FILTER_BITS = 1 << 26

# Bits of a key that are counted to fill the filter. Keys that agree in them by
# chance only let more keys by.
COUNTED_BITS = 40

# Sketches that a task holds.
TASK_SKETCHES = 1 << 16

# The global order is cut into 2 ** FRAGMENT_BITS fragments when overlaps are counted.
FRAGMENT_BITS = 3


def ngram_sets(texts, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one none."""
    words = split_words(texts, SPACED)
    grams = ngram_hashes(words.hashes, length)
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if last - first >= length:
            own = np.sort(grams[first : last - length + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif last > first:
            yield ngram_hashes(words.hashes[first:last], int(last - first))
        else:
            yield grams[:0]


class Levels:
    """Set sizes in growing steps, and how finely a set is cut on each."""

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1]

    def of(self, size: int) -> int:
        while self.edges[-1] < size:
            self.edges.append(int(self.edges[-1] * LEVEL_GROWTH) + 1)
        return int(np.searchsorted(self.edges, size))

    def reached(self, size: int) -> range:
        """Levels of all sets that are no smaller and may be similar to one of ``size``."""
        return range(self.of(size), self.of(size * 100 // self.percent) + 1)

    def differences(self, level: int) -> int:
        """Most n-grams that only one of two similar sets on this level has."""
        return 2 * self.edges[level] * (100 - self.percent) // (100 + self.percent)


def fragment_keys(grams: np.ndarray, levels: Levels) -> np.ndarray:
    """Keys of which two similar but different sets have at least one in common.

    There is one fragment more than differences call for, so that an empty
    fragment, equal in many sets, need not count. A set with several empty
    ones adds the n-grams at the start of the global order, of which similar
    sets always share one.
    """
    size = len(grams)
    if not size:
        return np.zeros(0, dtype=np.uint64)
    out = []
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams))))
    for level in levels.reached(size):
        differences = levels.differences(level)
        if not differences:
            continue
        cuts = np.uint64(differences + 2)
        fragment = ((grams >> np.uint64(32)) * cuts) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1])))
        ends = np.append(starts[1:], size)
        salt = np.uint64(level << 32)
        out.append(mix((sums[ends] - sums[starts]) ^ mix(fragment[starts] + salt)))
        if int(cuts) - len(starts) > 1:
            ahead = size - -(-size * levels.percent // 100) + 1
            out.append(mix(grams[:ahead] ^ mix(np.array([salt + np.uint64(1 << 31)]))))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def sketch(grams: np.ndarray) -> bytes:
    """For each class of n-grams, whether the set has an odd number of them.

    Sets whose sketches differ in d bits differ in at least d n-grams. The number
    of classes is a power of two, so a long sketch can be folded to a shorter one.
    """
    classes = max(SKETCH_BITS, 1 << (len(grams) * 3 // 2).bit_length())
    counts = np.bincount((grams >> np.uint64(20)).astype(np.int64) % classes, minlength=classes)
    return np.packbits(counts % 2 == 1).tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit numbers, all as short as the shortest."""
    width = min(map(len, sketches)) // 8
    words = (np.frombuffer(one, dtype=np.uint64).reshape(-1, width) for one in sketches)
    return np.stack([np.bitwise_xor.reduce(one, axis=0) for one in words])


def _sets(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, the size of its n-gram set, ``set_key``, equal for equal sets, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [g for texts in text_slices(batch.column(1)) for g in ngram_sets(texts, words)]
            columns = [batch.column(0), pa.array([len(g) for g in sets], pa.int64()), pa.array(_set_keys(sets))]
            columns.append(pa.array([sketch(g) for g in sets], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_key long, sketch binary")


def _texts_by_set(documents: DataFrame, words: int, first: Broadcast) -> DataFrame:
    """``doc_id, text, set_key`` of rows whose id ``first`` flags.

    Rows of a task that agree in id and set are given once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in map(partial(_with_flagged_ids, first), batches):
            sets = [g for texts in text_slices(batch.column(1)) for g in ngram_sets(texts, words)]
            keys = _set_keys(sets)
            new = []
            for row in zip(batch.column(0).to_pylist(), keys.tolist()):
                new.append(row not in seen)
                seen.add(row)
            found = pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=["doc_id", "text", "set_key"])
            yield found.filter(pa.array(new, pa.bool_()))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _with_hashed_ids(documents, "doc_id").mapInArrow(run, f"doc_id {kind}, text string, set_key long")


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    keys = [mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams)) for grams in sets]
    return np.array(keys, dtype=np.uint64).view(np.int64)


def flagged(packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a packed filter has a flag for."""
    slots = (keys & np.uint64(len(packed) * 8 - 1)).astype(np.int64)
    return (packed[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).view(bool)


def _flags_of_first(nodes: DataFrame) -> Broadcast:
    """A filter of fixed size for the first id of each set in ``nodes``; it lets few others by."""
    packed = packed_filter(nodes.select(F.xxhash64("first_id").alias("hash")), FILTER_BITS)
    return nodes.sparkSession.sparkContext.broadcast(packed)


def _with_hashed_ids(documents: DataFrame, *more: str) -> DataFrame:
    return documents.select(*more, "text", F.xxhash64("doc_id").alias("id_hash"))


def _with_flagged_ids(first: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows whose ``id_hash``, the last column, has a flag; without that column."""
    hashes = batch.column("id_hash").to_numpy().view(np.uint64)
    return batch.filter(pa.array(flagged(first.value, hashes))).drop_columns(["id_hash"])


def _keyed_sets(
    documents: DataFrame, words: int, percent: int, first: Broadcast, known: Broadcast | None = None
) -> DataFrame:
    """``node, key`` for each fragment key of each text whose id ``first`` flags.

    With ``known``, only keys that it flags.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(percent)
        for batch in map(partial(_with_flagged_ids, first), batches):
            for texts in text_slices(batch.column(0)):
                sets = list(ngram_sets(texts, words))
                keys = [fragment_keys(grams, levels) for grams in sets]
                if known is not None:
                    keys = [k[flagged(known.value, k)] for k in keys]
                nodes = np.repeat(_set_keys(sets), [len(k) for k in keys])
                flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(flat)], names=["node", "key"])

    return _with_hashed_ids(documents).mapInArrow(run, "node long, key long")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a list, at most one less than there are sets.

    The n-grams' global order is cut into fragments. A set's overlaps with the
    others are counted in one fragment after another and added up; a pair is
    dropped once the fragments left can't make it similar.
    """
    sizes = np.array([len(one) for one in sets])
    grams = np.concatenate(sets)
    fragment = (grams >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
    places = np.repeat(np.arange(len(sets)), sizes) << FRAGMENT_BITS | fragment
    widths = np.bincount(places, minlength=len(sets) << FRAGMENT_BITS).reshape(len(sets), -1)
    starts = (np.cumsum(widths) - widths.ravel()).reshape(widths.shape)
    left = sizes[:, None] - np.cumsum(widths, axis=1)
    grams = np.unique(grams, return_inverse=True)[1]
    member = np.zeros(len(grams), dtype=bool)

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        own = grams[starts[one, 0] : starts[one, 0] + sizes[one]]
        member[own] = True
        common = np.zeros(len(others), dtype=np.int64)
        for part in range(widths.shape[1]):
            width = widths[others, part]
            hits = np.concatenate(([0], np.cumsum(member[grams[runs(starts[others, part], width)]])))
            ends = np.cumsum(width)
            common += hits[ends] - hits[ends - width]
            most = common + np.minimum(left[one, part], left[others, part])
            stays = most * (100 + percent) >= (sizes[one] + sizes[others]) * percent
            others, common = others[stays], common[stays]
        member[own] = False
        return others

    return spanning_tree(len(sets), similar)


def spanning_tree(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``similar`` does; it picks those of some items that one is linked to.

    An item is only held against those that no link has reached yet.
    """
    links, waiting = [], np.ones(count, dtype=bool)
    for root in range(count):
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = [root]
        while reached and waiting.any():
            one = reached.pop()
            more = similar(one, np.flatnonzero(waiting))
            waiting[more] = False
            links.extend((one, int(other)) for other in more)
            reached.extend(more.tolist())
    return links


def possible_links(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose sizes and sketches don't rule out that they are similar."""

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        differences = np.bitwise_count(sketches[one] ^ sketches[others]).sum(axis=1, dtype=np.int64)
        both, own = sizes[others], sizes[one]
        fits = np.minimum(both, own) * 100 >= np.maximum(both, own) * percent
        return others[fits & (differences * (100 + percent) <= (both + own) * (100 - percent))]

    return spanning_tree(len(sizes), similar)


def near_copy_groups(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row for each document: ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of ``words``-grams overlap in at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest id
    reachable by links. Equal sets are one node, however many documents have
    them. Null, empty and blank texts have no n-grams and are linked with
    nothing; a text with fewer words is one n-gram.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = stage(_sets(texts, words), "ngram-sets")
    filled = sets.where("n_shingles > 0")
    nodes = stage(
        filled.groupBy(F.col("set_key").alias("node")).agg(
            F.min("doc_id").alias("first_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        ),
        "distinct-sets",
    )
    links = _links(texts, nodes, words, percent)
    groups = components(links).withColumnRenamed("component", "root")
    rooted = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stage(rooted.join(smallest, "root").select("node", "component_id"), "named-sets")
    return sets.join(
        named, (F.col("set_key") == F.col("node")) & (F.col("n_shingles") > 0), "left"
    ).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(documents: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links enough to connect whatever is connected, as node pairs ``a, b``."""
    families = components(_candidates(documents, nodes, words, percent))
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    placed = stage(
        families.join(sizes, "component").join(nodes, "node").select("node", "component", "members", "first_id"),
        "family-members",
    )
    # Most texts are in no family. A filter of fixed size keeps them from being
    # shuffled; it never drops a member, and the join drops what else it lets by.
    # An id may be missing or stand for several texts, so the set has to agree too.
    documents = _texts_by_set(documents, words, _flags_of_first(placed))
    own = documents.join(
        placed, (F.col("set_key") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    copies = placed.agg(F.sum(blocks_of("members"))).first()[0]
    met = _met_in_blocks(own, "component", copies, BLOCK_SETS).select("task", "meeting", "node", "text")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        grams = [g for texts in text_slices(table.column("text")) for g in ngram_sets(texts, words)]
        return _links_of_meetings(table, lambda rows: spanning_links([grams[row] for row in rows], percent))

    return met.groupBy("task").applyInArrow(compare, "a long, b long")


def blocks_of(members: str) -> Column:
    """Blocks that a group of so many sets is dealt into."""
    return F.ceil(F.col(members) / BLOCK_SETS).cast("int")


def _met_in_blocks(rows: DataFrame, group: str, copies: int | None, per_task: int) -> DataFrame:
    """Repeat ``rows`` so that each two blocks of a group meet once: adds ``meeting`` and ``task``.

    A row is repeated for each block, never for each other member. ``members``
    is the size of a row's group, and ``copies`` the number of rows that result.
    """
    block = F.pmod(F.xxhash64("node"), blocks_of("members")).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks_of("members") - 1))
    met = rows.withColumn("block", block).withColumn("other", other)
    meeting = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    tasks = -(-max(copies or 0, 1) // per_task)
    return met.withColumn("meeting", meeting).withColumn("task", F.pmod("meeting", F.lit(tasks)))


def _links_of_meetings(table: pa.Table, connect: Callable[[np.ndarray], list[tuple[int, int]]]) -> pa.Table:
    """Links ``a, b`` that ``connect`` finds among the rows of each meeting, every set taken once."""
    nodes, meeting = table.column("node").to_numpy(), table.column("meeting").to_numpy()
    order = np.lexsort((nodes, meeting))
    meeting, ordered = meeting[order], nodes[order]
    new = np.concatenate(([True], meeting[1:] != meeting[:-1]))
    order = order[new | np.concatenate(([True], ordered[1:] != ordered[:-1]))]
    meeting = table.column("meeting").to_numpy()[order]
    starts = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1])))
    found = []
    for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
        own = order[first:last]
        if len(own) > 1:
            found.extend((nodes[own[x]], nodes[own[y]]) for x, y in connect(own))
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _candidates(documents: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets, and few others."""
    # Few keys are in more than one set. The second pass over the texts makes
    # all keys anew, which costs less than storing them, and shuffles only those
    # that a filter of fixed size takes for shared; the join drops the rest.
    # One text stands for each set; the few others that get by only add keys to check.
    first = _flags_of_first(nodes)
    short = F.col("key").bitwiseAND(F.lit((1 << COUNTED_BITS) - 1))
    counted = _keyed_sets(documents, words, percent, first).groupBy(short.alias("hash")).agg(F.count(F.lit(1)).alias("uses"))
    shared = counted.where("uses > 1").select("hash")
    flags = documents.sparkSession.sparkContext.broadcast(packed_filter(shared, KEY_FILTER_BITS))
    keys = stage(_keyed_sets(documents, words, percent, first, flags).distinct(), "shared-keys")
    # Copies share most of their keys, so many keys stand for one and the same group of sets.
    groups = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
    )
    groups = stage(
        groups.where("members > 1").groupBy("members", "x", "y").agg(F.min("key").alias("key")).drop("x", "y"), "key-groups"
    )
    rows = keys.join(groups, "key").join(nodes.select("node", "n_shingles", "sketch"), "node")
    copies = groups.agg(F.sum(F.col("members") * blocks_of("members"))).first()[0]
    met = _met_in_blocks(rows, "key", copies, TASK_SKETCHES)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sizes = table.column("n_shingles").to_numpy()
        sketches = table.column("sketch").to_pylist()
        return _links_of_meetings(
            table, lambda rows: possible_links(sizes[rows], folded([sketches[row] for row in rows]), percent)
        )

    found = met.select("task", "meeting", "node", "n_shingles", "sketch")
    return found.groupBy("task").applyInArrow(compare, "a long, b long")
