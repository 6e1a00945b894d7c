"""Address cleaning over the site's listing index.

The inputs are the distinct raw addresses of the catalog: the street address
followed by the unit text when there is one. Each distinct raw address is
cleaned once; the steps are exposed separately so each can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions import address as addr


def catalog_raw_addresses(catalog: DataFrame) -> DataFrame:
    """Distinct ``raw`` = address, plus a space and the unit when it is not NULL."""
    raw = F.when(F.col("unit").isNotNull(), F.concat(F.col("address"), F.lit(" "), F.col("unit"))).otherwise(
        F.col("address")
    )
    return catalog.select(raw.alias("raw")).distinct()


def address_parentheticals(raw: DataFrame) -> DataFrame:
    return addr.with_parentheticals(raw, "raw", "rest", "parts").select("raw", "rest", "parts")


def address_unit_extract(raw: DataFrame) -> DataFrame:
    df = addr.with_parentheticals(raw, "raw", "rest", "parts")
    return addr.with_unit_rules(df, "rest", "parts").select("raw", "rest", "parts")


def address_abbreviations(raw: DataFrame) -> DataFrame:
    df = address_unit_extract(raw)
    return df.select("raw", addr.expand_abbreviations(F.col("rest")).alias("expanded"))


def address_tidy(raw: DataFrame) -> DataFrame:
    df = address_unit_extract(raw)
    return df.select("raw", addr.tidy(addr.expand_abbreviations(F.col("rest"))).alias("address"))


def unit_dedup(raw: DataFrame) -> DataFrame:
    df = address_unit_extract(raw)
    return df.select("raw", addr.unit_details(F.col("parts")).alias("unit_details"))


def normalize_addresses(raw: DataFrame) -> DataFrame:
    """Cleaned street address and unit details of each raw address."""
    return addr.normalize(raw, "raw").select("raw", "address", "unit_details")
