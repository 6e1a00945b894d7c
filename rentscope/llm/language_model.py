"""Log-likelihood of whole documents under a language model trained on the corpus.

The chance of a word is that of its class, which a gated recurrent network
predicts from everything before it, times the word's share of its class.
Everything is learned from all training documents, in tasks: the kinds of
documents, word counts for each kind, and the network. Words met more than
once are grouped into classes by the kind of document they occur in most and
by frequency. A table of fixed size takes the most frequent words to every
task; what is known of all others is joined to the documents that use them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.gated_network import GatedNetwork, train
from rentscope.llm.staging import stage
from rentscope.llm.words import SPACED, Words, split_words, text_slices

# Words that go to every task: 3 MB, whatever the corpus. The others are joined.
TABLE_WORDS = 1 << 17

KINDS = 8
STEPS_PER_KIND = 14

# A document's profile has one place for each value of a word hash's last bits.
PROFILE = 256
FIRST_PROFILES = 1000
CLUSTER_ROUNDS = 8

# The network sees one part of the corpus in each round; after it the weights
# of all tasks are averaged. A task has about TASK_TOKENS over all rounds.
TRAINING_ROUNDS = 8
TASK_TOKENS = 1 << 22
LEAST_UPDATES = 700
LEARNING_RATE = 0.01

# Words met once stand for all that the training documents do not show.
END_CLASS, RARE_CLASS = 0, 1
CLASSES = 2 + KINDS * STEPS_PER_KIND

# Words of like frequency share a level; so many levels double the count.
LEVELS = 64


class Vocabulary(NamedTuple):
    """Words in order of their hash: class and log10(count + 1)."""

    words: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


def add_up(frame: DataFrame, values_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Sum of one array of fixed size from each task; only the sum reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = values_of(batches).astype(np.float64)
        places = pa.array(np.arange(len(values), dtype=np.int32))
        yield pa.RecordBatch.from_arrays([places, pa.array(values)], names=["place", "value"])

    summed = frame.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return summed.toPandas().sort_values("place")["value"].to_numpy()


def profiles_of(split: Words) -> np.ndarray:
    """One row of bytes for each text: square roots of how its words spread over the places."""
    lengths = np.diff(split.bounds)
    places = (split.hashes % np.uint64(PROFILE)).astype(np.int64)
    places += np.repeat(np.arange(len(lengths)), lengths) * PROFILE
    uses = np.bincount(places, minlength=len(lengths) * PROFILE).reshape(-1, PROFILE)
    return np.rint(255 * np.sqrt(uses / np.maximum(lengths, 1)[:, None])).astype(np.uint8)


def nearest(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre that each profile is most similar to."""
    return (profiles.astype(np.float32) @ centres.T).argmax(axis=1)


def unpack(column: pa.Array) -> np.ndarray:
    """Profiles from a column of byte strings."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, PROFILE)


def document_kinds(profiles: DataFrame, documents: int, seed: int = 0) -> np.ndarray:
    """Centres of the kinds of documents: clusters of all ``profiles``.

    Some profiles, far from each other, are the first centres.
    """
    some = F.pmod(F.xxhash64("profile"), F.lit(max(documents // FIRST_PROFILES, 1))) == 0
    first = sorted(bytes(row[0]) for row in profiles.where(some).distinct().collect())
    if not first:
        return np.zeros((KINDS, PROFILE), dtype=np.float32)
    first = np.frombuffer(b"".join(first), dtype=np.uint8).reshape(-1, PROFILE).astype(np.float32)
    first /= np.maximum(np.linalg.norm(first, axis=1, keepdims=True), 1)
    random = np.random.default_rng(seed)
    centres = first[random.integers(len(first), size=1)]
    while len(centres) < KINDS:
        far = np.clip(1 - (first @ centres.T).max(axis=1), 1e-6, None).astype(np.float64) ** 2
        centres = np.vstack([centres, first[random.choice(len(first), p=far / far.sum())]])
    for _ in range(CLUSTER_ROUNDS):

        def sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> np.ndarray:
            total = np.zeros((KINDS, PROFILE))
            for batch in batches:
                own = unpack(batch.column(0))
                kinds = nearest(own, centres)
                total += np.stack([own[kinds == kind].sum(axis=0, dtype=np.int64) for kind in range(KINDS)])
            return total.ravel()

        total = add_up(profiles, sums).reshape(KINDS, PROFILE)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 0, total / np.maximum(size, 1), centres).astype(np.float32)
    return centres


def document_profiles(documents: DataFrame, text: str) -> DataFrame:
    """``profile`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                found = profiles_of(split_words(texts, SPACED))
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in found], pa.binary())], ["profile"])

    return documents.select(text).mapInArrow(run, "profile binary")


def word_counts(documents: DataFrame, text: str, centres: np.ndarray) -> DataFrame:
    """``word`` (a hash), ``times`` over all documents and ``in_0, in_1, ...`` over those of each kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kinds = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for texts in text_slices(batch.column(0)):
                split = split_words(texts, SPACED)
                found.append(split.hashes)
                kinds.append(np.repeat(nearest(profiles_of(split), centres), np.diff(split.bounds)))
            words, place = np.unique(np.concatenate(found), return_inverse=True)
            times = np.bincount(place * KINDS + np.concatenate(kinds), minlength=len(words) * KINDS)
            used = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words[used // KINDS].view(np.int64)),
                    pa.array((used % KINDS).astype(np.int32)),
                    pa.array(times[used].astype(np.int64)),
                ],
                names=["word", "kind", "times"],
            )

    counted = documents.select(text).mapInArrow(run, "word long, kind int, times long")
    of_kind = [
        F.sum(F.when(F.col("kind") == kind, F.col("times")).otherwise(0)).alias(f"in_{kind}") for kind in range(KINDS)
    ]
    return counted.groupBy("word").agg(F.sum("times").alias("times"), *of_kind)


def word_classes(levels: pd.DataFrame) -> np.ndarray:
    """Class of each ``kind, level`` from 2 on: a kind's levels, highest first, cut into parts of like weight."""
    classes = np.zeros(len(levels), dtype=np.int64)
    for kind in range(KINDS):
        own = np.flatnonzero(levels["kind"] == kind)
        own = own[np.argsort(-levels["level"].to_numpy()[own])]
        if len(own):
            weight = levels["weight"].to_numpy()[own]
            before = np.cumsum(weight) - weight
            part = np.minimum(before * STEPS_PER_KIND / weight.sum(), STEPS_PER_KIND - 1).astype(np.int64)
            classes[own] = 2 + kind * STEPS_PER_KIND + part
    return classes


def class_sequences(documents: DataFrame, known: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document's words as a string of class numbers, one byte each, closed by the end's.

    ``documents`` has ``doc_id, text, learned``; ``known`` has ``word, class,
    times`` of all words. Returns ``doc_id, learned, row_id, n_tokens,
    n_known, base, classes``, where ``base`` adds up log10(count + 1).
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                split = split_words(texts, SPACED)
                place = table.find(split.hashes)
                found = place >= 0
                lengths = np.diff(split.bounds)
                rows = len(lengths)
                owner = np.repeat(np.arange(rows), lengths)
                classes = np.full(len(place), RARE_CLASS, dtype=np.uint8)
                classes[found] = table.classes[place[found]]
                classes = np.insert(classes, split.bounds[1:], END_CLASS)
                bounds = np.concatenate(([0], np.cumsum(lengths + 1)))
                others = np.flatnonzero(~found)
                word = pa.array(split.hashes[others].view(np.int64))
                at = pa.array((others - split.bounds[owner[others]]).astype(np.int32))
                offsets = np.concatenate(([0], np.cumsum(np.bincount(owner[others], minlength=rows))))
                ids = batch.column(0).slice(texts.first, rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        batch.column(2).slice(texts.first, rows),
                        pa.array(row_id + np.arange(rows)),
                        pa.array((lengths + 1).astype(np.int64)),
                        pa.array(np.bincount(owner[found], minlength=rows).astype(np.int64)),
                        pa.array(np.bincount(owner[found], weights=table.counts[place[found]], minlength=rows)),
                        pa.array([classes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays([word, at], ["word", "at"])
                        ),
                    ],
                    names=["doc_id", "learned", "row_id", "n_tokens", "n_known", "base", "classes", "others"],
                )
                row_id += rows

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, learned boolean, row_id long, n_tokens long, n_known long, base double, classes binary"
    read = stage(documents.mapInArrow(run, f"{columns}, others array<struct<word: long, at: int>>"), "read-texts")
    # The words in the table are left out, so neither side of this join has hot keys.
    found = (
        read.select("row_id", F.explode("others").alias("other"))
        .select("row_id", "other.*")
        .join(known, "word")
        .groupBy("row_id")
        .agg(
            F.count(F.lit(1)).alias("more_known"),
            F.sum(F.log10(F.col("times") + 1)).alias("more_base"),
            F.collect_list(F.when(F.col("class") != RARE_CLASS, F.col("at") * 256 + F.col("class"))).alias("changes"),
        )
    )

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = []
            for own, changes in zip(batch.column(6), batch.column(7)):
                own = np.frombuffer(own.as_py(), dtype=np.uint8)
                if changes.is_valid and len(changes):
                    places = changes.values.to_numpy()
                    own = own.copy()
                    own[places >> 8] = places & 255
                classes.append(own.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(classes, pa.binary())], names=batch.schema.names[:7]
            )

    joined = read.drop("others").join(found, "row_id", "left").select(
        "doc_id",
        "learned",
        "row_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base"),
        "classes",
        "changes",
    )
    return stage(joined.mapInArrow(change, columns), "class-sequences")


def learn(sequences: DataFrame, tokens: int, class_uses: np.ndarray) -> GatedNetwork:
    """A network trained on all ``sequences``, which have ``tokens`` classes in all."""
    network = GatedNetwork(CLASSES)
    shares = class_uses + 1.0
    network.weights["output"][-1] = np.log(shares / shares.sum())
    sequences = sequences.coalesce(max(tokens // TASK_TOKENS, 1))
    for turn in range(TRAINING_ROUNDS if tokens else 0):
        rates = tuple(LEARNING_RATE * (1 - at / TRAINING_ROUNDS) for at in (turn, turn + 1))

        def improve(
            batches: Iterator[pa.RecordBatch],
            weights: dict[str, np.ndarray] = network.weights,
            rates: tuple[float, float] = rates,
        ) -> np.ndarray:
            stream = np.frombuffer(b"".join(b"".join(batch.column(0).to_pylist()) for batch in batches), dtype=np.uint8)
            own = GatedNetwork(CLASSES)
            own.weights = {name: values.copy() for name, values in weights.items()}
            if len(stream):
                train(own, stream, LEAST_UPDATES // TRAINING_ROUNDS, rates)
            flat = np.concatenate([values.ravel() for values in own.weights.values()]).astype(np.float64)
            return np.append(flat, 1) * len(stream)

        part = sequences.where(F.pmod("row_id", F.lit(TRAINING_ROUNDS)) == turn)
        total = add_up(part.sortWithinPartitions("row_id").select("classes"), improve)
        if len(total) and total[-1]:
            flat, first = (total[:-1] / total[-1]).astype(np.float32), 0
            averaged = {}
            for name, values in network.weights.items():
                averaged[name] = flat[first : first + values.size].reshape(values.shape)
                first += values.size
            network.weights = averaged
    return network


def score_documents(
    documents: DataFrame, learns_from: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each document.

    A text's tokens are its words, lower-cased in A to Z, and one end. ``score``
    is the model's log10 probability of them all, ``base_score`` that of word
    counts alone; words that no training document has count as one more word.
    Null and empty texts are one end. Without any training document both rest
    on counts of zero.
    """
    training = documents.where(learns_from)
    profiles = stage(document_profiles(training, text), "document-profiles")
    ends = profiles.count()
    counts = stage(word_counts(training, text, document_kinds(profiles, ends)), "word-counts")
    totals = counts.agg(
        F.sum("times"), F.count(F.lit(1)), F.count_if(F.col("times") == 1), *[F.sum(f"in_{k}") for k in range(KINDS)]
    ).first()
    tokens, distinct, once = (totals[0] or 0) + ends, totals[1] + (ends > 0), totals[2]
    # A word belongs to the kind of document in which its share is largest.
    rates = [F.col(f"in_{kind}") / F.lit(float(max(totals[3 + kind] or 0, 1))) for kind in range(KINDS)]
    kind = (F.array_position(F.array(*rates), F.greatest(*rates)) - 1).cast("int")
    level = F.floor(F.log2("times") * LEVELS).cast("int")
    placed = counts.select("word", "times", kind.alias("kind"), level.alias("level"))
    levels = (
        placed.where("times > 1")
        .groupBy("kind", "level")
        .agg(F.count(F.lit(1)).alias("words"), F.sum("times").alias("uses"), F.sum(F.sqrt("times")).alias("weight"))
        .toPandas()
        .sort_values(["level", "kind"], ascending=False)
    )
    levels["class"] = word_classes(levels)
    uses = np.bincount(levels["class"], weights=levels["uses"], minlength=CLASSES)
    words = np.bincount(levels["class"], weights=levels["words"], minlength=CLASSES)
    uses[END_CLASS], uses[RARE_CLASS], words[RARE_CLASS] = ends, once, once
    # The last place of the class of rare words is for one that no training document has.
    mass = np.log10(np.maximum(uses + words + np.isin(np.arange(CLASSES), (END_CLASS, RARE_CLASS)), 1))

    session = documents.sparkSession
    by_level = session.createDataFrame(
        [(int(k), int(v), int(c)) for k, v, c in levels[["kind", "level", "class"]].itertuples(index=False)],
        "kind int, level int, class int",
    )
    known = stage(
        placed.join(F.broadcast(by_level), ["kind", "level"], "left").select(
            "word", "times", F.when(F.col("times") > 1, F.col("class")).otherwise(RARE_CLASS).alias("class"), "level"
        ),
        "word-classes",
    )
    by_frequency = levels.groupby("level")["words"].sum().sort_index(ascending=False).cumsum()
    fitting = by_frequency.index[by_frequency <= TABLE_WORDS]
    table = known.where((F.col("times") > 1) & (F.col("level") >= int(min(fitting, default=1 << 20)))).toPandas()
    table = table.assign(word=table["word"].to_numpy(dtype=np.int64).view(np.uint64)).sort_values("word")
    vocabulary = Vocabulary(
        table["word"].to_numpy(),
        table["class"].to_numpy(dtype=np.uint8),
        np.log10(table["times"].to_numpy(dtype=np.float64) + 1),
    )
    sequences = class_sequences(
        documents.select(
            F.col(doc_id).alias("doc_id"),
            F.col(text).alias("text"),
            F.coalesce(learns_from, F.lit(False)).alias("learned"),
        ),
        known.select("word", "times", "class"),
        vocabulary,
    )
    shared = session.sparkContext.broadcast(learn(sequences.where("learned"), tokens, uses))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(4).to_pylist()
            classes = np.frombuffer(b"".join(texts), dtype=np.uint8)
            bounds = np.concatenate(([0], np.cumsum([len(one) for one in texts]))).astype(np.int64)
            by_class = shared.value.score(classes, bounds) / np.log(10)
            shares = np.add.reduceat(mass[classes], bounds[:-1]) if texts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(by_class - shares)],
                names=["doc_id", "n_tokens", "n_known", "base", "model"],
            )

    id_type = documents.schema[doc_id].dataType.simpleString()
    scored = sequences.select("doc_id", "n_tokens", "n_known", "base", "classes").mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, n_known long, base double, model double"
    )
    counted = F.col("base") + F.lit(float(np.log10(ends + 1)))
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (counted + F.col("model")).alias("score"),
    )
