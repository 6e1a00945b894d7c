"""The saved rental search evaluated over the site's listing index."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.params import SEARCH_FILTER, SEARCH_PAGE_SIZE


def search_criteria(params: dict | None = None) -> dict[str, F.Column]:
    """The search's condition on each catalog column; text comparisons are exact and NULL never matches."""
    p = {**SEARCH_FILTER, **(params or {})}
    return {
        "latitude": F.col("latitude").between(p["lat_min"], p["lat_max"]),
        "longitude": F.col("longitude").between(p["lon_min"], p["lon_max"]),
        "class": F.col("class").isin(*p["classes"]),
        "availability": F.col("availability") == p["availability"],
        "sale_or_rent": F.col("sale_or_rent") == p["sale_or_rent"],
        "area": F.col("area") == p["area"],
        "price": F.col("price").between(p["price_min"], p["price_max"]),
        "bedrooms": F.col("bedrooms").isin(*p["bedrooms"]),
        "bathrooms": F.col("bathrooms").isin(*p["bathrooms"]),
        "laundry_access": F.col("laundry_access") == p["laundry_access"],
    }


def search_condition(params: dict | None = None) -> F.Column:
    """The whole search as one boolean column."""
    return reduce(and_, search_criteria(params).values())


def search_filter(catalog: DataFrame, params: dict | None = None) -> DataFrame:
    """Catalog listings matching the saved search."""
    return catalog.where(F.coalesce(search_condition(params), F.lit(False))).select(
        "url", "address", "unit", "price", "bedrooms", "bathrooms"
    )


def loss_reasons(lost: DataFrame, catalog: DataFrame, params: dict | None = None) -> DataFrame:
    """Why each lost listing is gone, as far as the site's index shows, and the criteria it fails.

    ``removed`` from the index, ``status_changed`` (no longer available),
    ``no_longer_matches`` the search, or ``unexplained``. ``lost`` has one row per
    ``url`` with its ``lost_date``.
    """
    fails = [
        F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in search_criteria(params).items()
    ]
    index = catalog.where("url IS NOT NULL").dropDuplicates(["url"])
    index = index.select("url", F.array_compact(F.array(*fails)).alias("failed"))
    reason = (
        F.when(F.col("failed").isNull(), "removed")
        .when(F.array_contains("failed", "availability"), "status_changed")
        .when(F.size("failed") > 0, "no_longer_matches")
        .otherwise("unexplained")
    )
    return lost.select("url", "lost_date").join(index, "url", "left").select(
        "url",
        "lost_date",
        reason.alias("reason"),
        F.coalesce("failed", F.array().cast("array<string>")).alias("failed_criteria"),
    )


def search_page(catalog: DataFrame, skip: int = 0, top: int = SEARCH_PAGE_SIZE, params: dict | None = None) -> DataFrame:
    """One page of the search results ordered by address (code points), then url.

    A top-(skip + top) selection keeps only that many rows per partition;
    the positions are numbered on the page alone.
    """
    matches = search_filter(catalog, params).select("url", "address")
    page = matches.orderBy("address", "url").offset(skip).limit(top)
    # The page holds at most ``top`` rows, so numbering it needs no partitioning.
    order = Window.orderBy("address", "url")
    return page.select((F.row_number().over(order) - 1 + F.lit(skip)).cast("int").alias("pos"), "url", "address")


# Check SQL (DuckDB) for the catalog rows matching the default saved search.
SEARCH_FILTER_SQL = """
SELECT url, address, unit, price, bedrooms, bathrooms FROM catalog
WHERE latitude BETWEEN 43.509984771114674 AND 44.3211647695919
  AND longitude BETWEEN -80.16184227185687 AND -77.96457664685687
  AND price BETWEEN 1750 AND 2500
  AND class IN ('FREE', 'CONDO') AND bedrooms IN (2, 3, 4) AND bathrooms IN (2, 3)
  AND availability = 'A' AND sale_or_rent = 'RENT' AND area = 'Toronto' AND laundry_access = 'Ensuite'
"""

# Check SQL (DuckDB) for the first page of those results ordered by address.
SEARCH_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY address, url) - 1 AS INTEGER) AS pos, url, address
FROM (""" + SEARCH_FILTER_SQL + """)
QUALIFY pos < 100
"""
