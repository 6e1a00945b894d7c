"""Quality scores: a kernel ridge classifier over document statistics.

Random Fourier features turn a Gaussian kernel over a document's statistics
into a linear model. Each partition adds up its share of the normal equations,
their sum is solved once, and the raw scores are calibrated to shares of good
documents by isotonic regression on rows the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.staging import stage
from rentscope.llm.words import SPACED, mix, split_words, text_slices

# Labelled rows the model is fitted to. A larger table is thinned by a hash of
# the ids; more rows would not change so small a model.
FIT_ROWS = 200_000
FIT_PARTITIONS = 16
FEATURES = 384
KERNEL_WIDTH = 6.0
RIDGE = 1e-3
CALIBRATION_BINS = 400

# Byte kinds whose shares are statistics.
KINDS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"|<>{}[]()/\\=_",
    b"#$%&*@^~+",
    b"'\"-`",
    b" \t",
    b"\r\n",
]
KIND_OF = np.full(256, len(KINDS), dtype=np.uint8)
for _number, _members in enumerate(KINDS):
    KIND_OF[list(_members)] = _number

STATISTICS = [
    *(f"share_{number}" for number in range(len(KINDS) + 1)),
    "log_bytes",
    "log_words",
    "word_bytes",
    "word_spread",
    "new_words",
    "top_word",
    "repeated_neighbours",
    "repeated_pairs",
    "line_words",
    "short_lines",
    "repeated_lines",
    "symbol_words",
    "upper_words",
    "bar_words",
]


def text_statistics(texts) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; an empty text has zeros."""
    rows = len(texts.offsets) - 1
    sizes = np.diff(texts.offsets)
    owner = np.repeat(np.arange(rows), sizes)
    width = len(KINDS) + 1
    kinds = np.bincount(owner * width + KIND_OF[texts.data], minlength=rows * width)
    out = np.zeros((rows, len(STATISTICS)))
    out[:, :width] = kinds.reshape(rows, width) / np.maximum(sizes, 1)[:, None]
    words = split_words(texts, SPACED, lower=False)
    lengths = words.ends - words.starts
    kind_last = KIND_OF[texts.data[words.ends - 1]] if len(lengths) else lengths
    kind_first = KIND_OF[texts.data[words.starts]] if len(lengths) else lengths
    second = np.minimum(words.starts + 1, words.ends - 1)
    upper = (kind_first == 1) & (KIND_OF[texts.data[second]] == 1) if len(lengths) else lengths
    breaks = np.flatnonzero(texts.data == 0x0A)
    line_bounds = np.searchsorted(breaks, texts.offsets)
    for row, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        count = last - first
        if not count:
            continue
        own = words.hashes[first:last]
        _, times = np.unique(own, return_counts=True)
        pairs = np.unique(own[1:] * np.uint64(3) + own[:-1])
        ends = np.searchsorted(words.starts[first:last], breaks[line_bounds[row] : line_bounds[row + 1]])
        lines = np.unique(np.concatenate(([0], ends, [count])))
        line_sizes = np.diff(lines)
        line_keys = np.add.reduceat(mix(own * np.uint64(5)), lines[:-1])
        out[row, width:] = (
            np.log1p(sizes[row]),
            np.log1p(count),
            lengths[first:last].mean(),
            lengths[first:last].std(),
            len(times) / count,
            times.max() / count,
            (own[1:] == own[:-1]).mean() if count > 1 else 0.0,
            1 - len(pairs) / (count - 1) if count > 1 else 0.0,
            np.log1p(line_sizes.mean()),
            (line_sizes < 4).mean(),
            1 - len(np.unique(line_keys)) / len(line_keys),
            (kind_last[first:last] == 6).mean(),
            upper[first:last].mean(),
            (kind_first[first:last] == 5).mean(),
        )
    return out


def statistics_table(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` (an array in the order of ``STATISTICS``) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_statistics(texts) for texts in text_slices(batch.column(1))]
            values = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            stats = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats], names=["doc_id", "stats"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, stats array<float>")


class Model(NamedTuple):
    """What scoring needs; a few hundred kilobytes whatever the corpus."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(stats), 1)), waves])

    def raw_scores(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(stats), self.raw, self.calibrated)


def isotonic(raw: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing share of good rows over bins in order of their raw score."""
    blocks: list[list[float]] = []
    for value, hits, count in zip(raw, good, rows):
        blocks.append([value * count, hits, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    merged = np.array(blocks)
    return merged[:, 0] / merged[:, 2], merged[:, 1] / merged[:, 2]


def fit(labelled: DataFrame, seed: int = 0) -> Model:
    """Fit to ``labelled(doc_id, stats, label)``, labels 0 and 1; a fifth is kept for calibration.

    Without labelled rows every score is 0.5.
    """
    rows = labelled.count()
    keep = min(1.0, FIT_ROWS / max(rows, 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20))
    sample = stage(
        labelled.where(draw < int(keep * (1 << 20)))
        .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)) == 0)
        .select("stats", F.col("label").cast("double").alias("label"), "calibrates")
        .repartition(FIT_PARTITIONS),
        "labelled-sample",
    )
    width = len(STATISTICS)
    random = np.random.default_rng(seed)
    moments = sample.agg(
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    centre = np.array([moments[f"m{i}"] or 0.0 for i in range(width)])
    scale = np.array([moments[f"s{i}"] or 0.0 for i in range(width)])
    model = Model(
        centre,
        np.where(scale > 1e-9, scale, 1.0),
        random.normal(0, 1 / KERNEL_WIDTH, (width, FEATURES)),
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.zeros(1),
        np.full(1, 0.5),
    )

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        square, cross = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for frame in frames:
            if len(frame):
                values = model.features(np.stack(frame["stats"].to_numpy()).astype(float))
                square += values.T @ values
                cross += values.T @ frame["label"].to_numpy()
        yield pd.DataFrame({"square": [square.tobytes()], "cross": [cross.tobytes()]})

    # At most FIT_PARTITIONS sums of one fixed size reach the driver.
    parts = sample.where("NOT calibrates").mapInPandas(partial, "square binary, cross binary").collect()
    square = sum((np.frombuffer(p["square"]) for p in parts), np.zeros((FEATURES + 1) ** 2))
    cross = sum((np.frombuffer(p["cross"]) for p in parts), np.zeros(FEATURES + 1))
    square = square.reshape(FEATURES + 1, FEATURES + 1)
    count = max(square[0, 0], 1.0)
    model = model._replace(
        weights=np.linalg.solve(square / count + RIDGE / FEATURES * np.eye(FEATURES + 1), cross / count)
    )
    fitted = model

    @F.pandas_udf("double")
    def raw_score(stats: pd.Series) -> pd.Series:
        return pd.Series(fitted.raw_scores(np.stack(stats.to_numpy()).astype(float)) if len(stats) else [], dtype=float)

    bins = (
        sample.where("calibrates")
        .select("label", raw_score("stats").alias("raw"))
        .groupBy(F.round(F.greatest(F.least("raw", F.lit(2.0)), F.lit(-1.0)) * CALIBRATION_BINS / 3).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.sum("label").alias("good"), F.count(F.lit(1)).alias("rows"))
        .orderBy("bin")
        .toPandas()
    )
    if bins.empty:
        return model
    raw, calibrated = isotonic(bins["raw"].to_numpy(), bins["good"].to_numpy(), bins["rows"].to_numpy())
    return model._replace(raw=raw, calibrated=calibrated)


def score_quality(
    documents: DataFrame, labels: DataFrame, learns_from: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the chance of label 1) for every document.

    ``labels(doc_id, label)``; ``learns_from`` is a condition on ``doc_id``
    that labelled rows must meet to be learned from. Null labels are left out.
    Null and empty texts are scored like any other, by their statistics.
    """
    stats = stage(statistics_table(documents, doc_id, text), "text-statistics")
    known = labels.where(F.col("label").isNotNull() & learns_from).select("doc_id", "label")
    model = fit(stats.join(known, "doc_id"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        if values.empty:
            return pd.Series([], dtype=float)
        return pd.Series(shared.value.scores(np.stack(values.to_numpy()).astype(float)))

    return stats.select("doc_id", score("stats").alias("score"))
