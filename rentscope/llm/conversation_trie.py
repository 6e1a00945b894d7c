"""Shared beginnings of conversations, as the nodes of one prefix trie.

Conversations that start with the same turns share the work of reading them.
Every beginning is named by a hash of its turns. Each task inserts its
conversations into a Z-fast trie of its own: a compacted node is filed under the
hash of its beginning at the 2-fattest depth of its edge, so a conversation's
exit node is found by a binary search over depths. A task then sends one row for
each distinct beginning it has seen, with its counts summed up, and Spark merges
the rows of all tasks. A beginning that a third of all conversations share is
one row from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.joins import lookup_join
from rentscope.llm.mixing import word_count
from rentscope.llm.staging import stage

# Turns that a task's trie holds before it is sent and a new one is begun.
TRIE_TURNS = 1 << 21

ROOT = 0


def two_fattest(above: int, last: int) -> int:
    """The number in ``above + 1 .. last`` that is divisible by the highest power of two."""
    return last & (-1 << ((above ^ last).bit_length() - 1))


class FastTrie:
    """A compacted trie over sequences of prefix hashes.

    ``path[d]`` names the first ``d`` turns of a conversation. Node ``n`` covers
    the depths ``above[n] + 1`` to ``depth[n]`` of ``paths[n]``.
    """

    def __init__(self):
        self.above, self.depth, self.parent = [-1], [0], [-1]
        self.paths = [[ROOT]]
        self.ends, self.smallest = [0], [None]
        self.handles: dict[int, int] = {}
        self.branches: dict[int, int] = {}
        self.turns = 0

    def insert(self, path: list[int], member: int) -> None:
        """Add the conversation ``member``."""
        node, matched = self.exit_node(path)
        if matched < self.depth[node]:
            node = self._split(node, matched)
        if matched < len(path) - 1:
            node = self._add(node, matched, len(path) - 1, path)
            self.turns += len(path) - 1 - matched
        self.ends[node] += 1
        if self.smallest[node] is None or member < self.smallest[node]:
            self.smallest[node] = member

    def exit_node(self, path: list[int]) -> tuple[int, int]:
        """The deepest node that ``path`` reaches, and how many turns it shares with it."""
        node, low, high = 0, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
                continue
            node, low = found, self.depth[found]
            if low >= len(path) or self.paths[found][low] != path[low]:
                return found, self._shared(found, path, middle)
        if low < len(path) - 1:
            child = self.branches.get(path[low + 1])
            if child is not None:
                return child, self._shared(child, path, low + 1)
        return node, low

    def _shared(self, node: int, path: list[int], low: int) -> int:
        """Depth up to which ``path`` follows a node's edge; it does so at ``low``."""
        own, high = self.paths[node], min(self.depth[node], len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if own[middle] == path[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def _add(self, parent: int, above: int, depth: int, path: list[int]) -> int:
        node = len(self.depth)
        self.above.append(above)
        self.depth.append(depth)
        self.parent.append(parent)
        self.paths.append(path)
        self.ends.append(0)
        self.smallest.append(None)
        self._file(node)
        return node

    def _file(self, node: int) -> None:
        above, depth, path = self.above[node], self.depth[node], self.paths[node]
        self.handles[path[two_fattest(above, depth)]] = node
        self.branches[path[above + 1]] = node

    def _split(self, lower: int, at: int) -> int:
        """Cut a node's edge below depth ``at`` and return the new upper node."""
        del self.handles[self.paths[lower][two_fattest(self.above[lower], self.depth[lower])]]
        upper = self._add(self.parent[lower], self.above[lower], at, self.paths[lower])
        self.above[lower], self.parent[lower] = at, upper
        self._file(lower)
        return upper

    def expand(self) -> pa.RecordBatch:
        """One row for each beginning on every edge, with the conversations below it summed up."""
        counts, smallest = list(self.ends), list(self.smallest)
        for node in sorted(range(1, len(counts)), key=self.depth.__getitem__, reverse=True):
            parent = self.parent[node]
            counts[parent] += counts[node]
            if smallest[parent] is None or smallest[node] < smallest[parent]:
                smallest[parent] = smallest[node]
        lengths = np.array(self.depth) - np.array(self.above)
        prefixes, parents, depths = [], [], []
        for path, above, depth in zip(self.paths, self.above, self.depth):
            prefixes.extend(path[above + 1 : depth + 1])
            parents.extend(path[max(above, 0) : depth] if depth else [None])
            depths.extend(range(above + 1, depth + 1))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(prefixes, pa.int64()),
                pa.array(parents, pa.int64()),
                pa.array(depths, pa.int32()),
                pa.array(np.repeat(np.array(smallest, dtype=np.int64), lengths)),
                pa.array(np.repeat(np.array(counts, dtype=np.int64), lengths)),
            ],
            names=["prefix", "parent", "depth", "conv_id", "n_convs"],
        )


def beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, prefixes, totals``: names of all beginnings of each conversation, and their words.

    Only hashes of the turns are moved, never their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("content"), word_count(text).alias("size")
    )
    if conversations is not None:
        # Rows without content stand for conversations that may have no turn.
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ahead = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content").rowsBetween(
        Window.unboundedPreceding, 0
    )
    numbered = rows.withColumn("depth", F.count("content").over(ahead))
    named = numbered.withColumn(
        "prefix", F.bit_xor(F.when(F.col("content").isNotNull(), F.xxhash64("depth", "content"))).over(ahead)
    ).withColumn("total", F.sum("size").over(ahead))
    turn = F.when(F.col("content").isNotNull(), F.struct("depth", "prefix", "total"))
    return (
        named.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.concat(F.array(F.lit(ROOT).cast("long")), F.col("turns.prefix")).alias("prefixes"),
            F.concat(F.array(F.lit(0).cast("long")), F.col("turns.total").cast("array<long>")).alias("totals"),
        )
    )


def _nodes(paths: DataFrame) -> DataFrame:
    """One row for each distinct beginning: its parent, smallest conversation and number of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FastTrie()
        for batch in batches:
            for path, member in zip(batch["prefixes"].to_pylist(), batch["conv_id"].to_pylist()):
                trie.insert(path, member)
            if trie.turns > TRIE_TURNS:
                yield trie.expand()
                trie = FastTrie()
        if trie.smallest != [None]:
            yield trie.expand()

    parts = paths.select("conv_id", "prefixes").mapInArrow(
        run, "prefix long, parent long, depth int, conv_id long, n_convs long"
    )
    return parts.groupBy("prefix").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
    )


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``prefix, n_leaves, saved_tokens``, summed over the conversations below each beginning.

    A node belongs to its smallest conversation, whose own nodes are the deepest
    ones of its path. What it shares with smaller conversations, it saves; and a
    leaf is counted by the conversation that it belongs to.
    """
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max(F.col("n_children") == 0).alias("leaf"))
    last = F.size("prefixes") - 1
    owned = paths.join(owners, "conv_id", "left").select(
        F.coalesce("leaf", F.lit(False)).alias("leaf"),
        F.greatest(F.coalesce(F.col("top") - 1, last), F.lit(0)).alias("shared"),
        "prefixes",
        "totals",
    )
    depths = F.sequence(F.lit(0), F.when(F.col("leaf"), last).otherwise(F.col("shared")))
    before = F.get("totals", F.greatest(F.col("depth") - 1, F.lit(0)))
    each = owned.withColumn("depth", F.explode(depths)).select(
        F.get("prefixes", F.col("depth")).alias("prefix"),
        F.col("leaf").cast("long").alias("leaf"),
        F.when(F.col("depth") <= F.col("shared"), F.get("totals", F.col("shared")) - before).otherwise(0).alias("saved"),
    )
    return each.groupBy("prefix").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _ending_digests(paths: DataFrame) -> DataFrame:
    """``prefix, ends_sha256`` of the conversations that end with a beginning.

    Their ids pass through the task in order; none are gathered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            prefixes = batch["prefix"].to_numpy()
            if not len(prefixes):
                continue
            starts = np.flatnonzero(np.concatenate(([True], prefixes[1:] != prefixes[:-1])))
            ids = batch["conv_id"].to_pylist()
            done = []
            for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                listed = ",".join(map(str, ids[first:last])).encode()
                if digest is not None and current == prefixes[first]:
                    digest.update(b"," + listed)
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = int(prefixes[first]), hashlib.sha256(listed)
            yield _digests(done)
        if digest is not None:
            yield _digests([(current, digest.hexdigest())])

    ends = paths.select(F.element_at("prefixes", -1).alias("prefix"), "conv_id")
    return ends.repartition("prefix").sortWithinPartitions("prefix", "conv_id").mapInArrow(
        run, "prefix long, ends_sha256 string"
    )


def _digests(done: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([one for one, _ in done], pa.int64()), pa.array([two for _, two in done], pa.string())],
        names=["prefix", "ends_sha256"],
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation.

    ``turns`` has ``conv_id, turn, role, text``; the optional ``conversations``
    lists ids of which some may have no turns: these end at the root.

    A beginning is named by its smallest conversation and its number of turns:
    ``conv_id, depth, parent_conv_id`` (null at the root). ``n_convs``
    conversations have it, ``n_children`` beginnings are one turn longer,
    ``n_leaves`` of those below it, itself included, are not continued.
    ``saved_tokens`` is what reading each turn below it once spares, in words, and
    ``ends_sha256`` the digest of the ids, in order and joined by commas, of the
    conversations that end here.

    Turns are taken by ``turn``, null first and ties in a fixed order. A null
    role or text is empty, rows without a ``conv_id`` are left out, other columns
    are ignored, and an empty table has no beginnings.
    """
    paths = stage(beginnings(turns, conversations), "conversation-paths")
    found = stage(_nodes(paths), "trie-parts")
    children = found.where("parent IS NOT NULL").groupBy(F.col("parent").alias("prefix")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = stage(found.join(children, "prefix", "left").na.fill(0, ["n_children"]), "trie-nodes")
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        lookup_join(nodes, parents, ["parent"], "left", spread_by="prefix")
        .join(_subtree_sums(paths, nodes), "prefix", "left")
        .join(_ending_digests(paths), "prefix", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )
