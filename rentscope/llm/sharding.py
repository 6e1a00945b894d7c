"""Shuffled shards: a pseudo-random permutation of row numbers gives shard and slot.

Rows are numbered 0 to n - 1 in an order that depends on their values alone.
A Feistel network permutes the numbers; results outside 0 to n - 1 are fed
through again until they fall inside (cycle walking), so the permutation is
exact for every n. Position p goes to shard ``p % shards``, slot ``p // shards``:
shard sizes differ by one row at most, and anyone who knows a row's number can
compute its place without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.words import mix

# Groups that row numbers are counted in. Their totals are a table of at most
# so many rows, which is why it may be broadcast whatever the input's size.
NUMBER_GROUPS = 4096
ROUNDS = 6


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Image of each number under a fixed permutation of ``range(total)``."""
    half = np.uint64(max((max(total - 1, 1).bit_length() + 1) // 2, 1))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        value = out[walking]
        left, right = value >> half, value & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        value = (left << half) | right
        out[walking] = value
        walking = walking[value >= np.uint64(total)]
    return out.astype(np.int64)


def number_rows(frame: DataFrame, keys: list[Column]) -> DataFrame:
    """Add ``row_number`` (0 to n - 1) and ``row_total`` (n).

    The numbers follow from the values of ``keys`` only, not from files or
    partitions. Rows that agree in all keys are interchangeable. Groups are
    numbered side by side, so no task sorts the whole table.
    """
    grouped = frame.withColumn("_group", F.pmod(F.xxhash64(keys[0]), F.lit(NUMBER_GROUPS)).cast("int"))
    in_order = Window.orderBy("_group")
    totals = (
        grouped.groupBy("_group")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "_group",
            (F.sum("_rows").over(in_order) - F.col("_rows")).alias("_before"),
            F.sum("_rows").over(Window.partitionBy()).alias("row_total"),
        )
    )
    place = F.row_number().over(Window.partitionBy("_group").orderBy(*keys))
    return (
        grouped.withColumn("_place", place)
        .join(F.broadcast(totals), "_group")
        .withColumn("row_number", F.col("_before") + F.col("_place") - 1)
        .drop("_group", "_place", "_before")
    )


def assign_shards(frame: DataFrame, keys: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: every shard is a random sample in random order.

    The same rows and seed give the same places again. Null keys are ordinary
    values, an empty table stays empty, and repeated rows get places of their
    own. Columns named ``shard`` or ``slot`` are replaced.
    """

    @F.pandas_udf("long")
    def position(numbers: pd.Series, totals: pd.Series) -> pd.Series:
        if numbers.empty:
            return numbers.astype("int64")
        return pd.Series(permute(numbers.to_numpy(), int(totals.iloc[0]), seed))

    names = [f"key{number}" for number in range(len(keys))]
    rows = frame.select(
        F.struct(*frame.columns).alias("row"), *[key.alias(name) for key, name in zip(keys, names)]
    )
    kept = [F.col("row")[name].alias(name) for name in frame.columns if name not in ("shard", "slot")]
    return (
        number_rows(rows, [F.col(name) for name in names])
        .withColumn("position", position("row_number", "row_total"))
        .select(
            *kept,
            (F.col("position") % shards).cast("int").alias("shard"),
            F.floor(F.col("position") / shards).cast("long").alias("slot"),
        )
    )
