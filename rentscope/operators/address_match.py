"""Coordinates for addresses that the geocoder knows in another spelling.

Addresses are compared as sets of words: a similarity join with a prefix filter.
Two addresses with the same house number whose words overlap enough share at
least one of their rarer words, so only such pairs are looked at; a common word
such as "street" brings nobody together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.geocode import NO_ADDRESS

MIN_SCORE = 0.6


def _with_words(addresses: DataFrame) -> DataFrame:
    """Adds ``number``, the first word, and ``words``, the distinct others, in lower case."""
    found = F.transform(F.regexp_extract_all("address", F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)
    split = addresses.withColumn("found", found).where(F.size("found") > 0)
    number = F.get("found", F.lit(0))
    return split.withColumns({"number": number, "words": F.array_remove(F.array_distinct("found"), number)}).drop("found")


def _rare_words(addresses: DataFrame, frequency: DataFrame, min_score: float) -> DataFrame:
    """One row for each word of which a match has to share one; '' where an address is its number only."""
    each = addresses.select("address", "words", F.explode("words").alias("word"))
    ranked = each.join(frequency, "word", "left").groupBy("address").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word"))).alias("ranked")
    )
    # Of n words, the number among them, a match shares ceil(score * n).
    size = F.size("words") + 1
    needed = F.ceil(size * min_score - 1e-9).cast("int")
    rare = F.slice(F.col("ranked.word"), 1, size - needed + 1)
    keyed = addresses.join(ranked, "address", "left")
    none = F.array(F.lit(""))
    # An address may share its number alone only with one that is hardly longer.
    keys = F.when(F.size("words") == 0, none).when(needed <= 1, F.concat(rare, none)).otherwise(rare)
    return keyed.withColumn("key", F.explode(keys)).drop("ranked")


def geocode_fallback(wanted: DataFrame, cache: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The best known spelling of each distinct address, and its coordinates.

    ``cache`` has one row per geocoded ``address`` with ``lat`` and ``lon``. An
    address that is known itself keeps its own coordinates, with score 1. For the
    others the score is the share of words that both spellings have; the first
    word, the house number, has to agree. If several spellings come out best, the
    smallest is taken when all have the same coordinates, and none otherwise.
    """
    wanted = wanted.select("address").where(F.col("address").isNotNull() & ~F.col("address").isin(*NO_ADDRESS)).distinct()
    known = cache.where("lat IS NOT NULL AND lon IS NOT NULL").where(~F.col("address").isin(*NO_ADDRESS))
    known = known.select("address", "lat", "lon")
    exact = wanted.join(known, "address").select("address", F.col("address").alias("matched_address"), F.lit(1.0).alias("score"), "lat", "lon")

    left, right = _with_words(wanted.join(known, "address", "left_anti")), _with_words(known)
    frequency = right.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    right = _rare_words(right, frequency, min_score).select(
        F.struct(F.col("address").alias("matched_address"), "lat", "lon").alias("match"), F.col("words").alias("other"), "number", "key"
    )
    pairs = _rare_words(left, frequency, min_score).join(right, ["number", "key"])
    both = F.size(F.array_intersect("words", "other")) + 1
    scored = pairs.withColumn("score", both / (F.size("words") + F.size("other") + 2 - both)).where(F.col("score") >= min_score)
    best = (
        scored.groupBy("address", "score")
        .agg(
            F.min("match").alias("match"),
            F.min(F.struct("match.lat", "match.lon")).alias("lowest"),
            F.max(F.struct("match.lat", "match.lon")).alias("highest"),
        )
        .groupBy("address")
        .agg(F.max_by(F.struct("*"), "score").alias("best"))
        .where("best.lowest = best.highest")
        .select("address", "best.match.matched_address", "best.score", "best.match.lat", "best.match.lon")
    )
    return wanted.join(exact.unionByName(best), "address", "left")
