"""Many-to-one lookups that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are dealt out to; the looked-up table, which
# is narrow and has one row for each key, is repeated as often.
KEY_PARTS = 16


def lookup_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "left", spread_by: str = "url"
) -> DataFrame:
    """``left.join(right, keys, how)`` for a ``right`` that is unique on ``keys``.

    The hash of ``spread_by``, a column of ``left``, deals the rows of every
    key into ``KEY_PARTS`` parts, so neither a very common key nor the rows
    without a key meet in one task.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(KEY_PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))
    dealt = left.withColumn("_part", part)
    return dealt.join(right.withColumn("_part", parts), [*keys, "_part"], how).drop("_part")
