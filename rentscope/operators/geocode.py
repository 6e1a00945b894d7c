"""Coordinates for listings from the stored geocoder request log.

Every new listing's cleaned address was sent to a geocoder, so the log
repeats popular addresses (a tower with hundreds of units) many times. The
log is first reduced to one coordinate per distinct address, with a partial
aggregate that absorbs the repeats before the shuffle; listings then look
their address up with a left join, so a miss keeps its row. A very common
address makes one join key hot; adaptive execution splits that partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.address import strip
from rentscope.functions.joins import lookup_join
from rentscope.params import DEPARTURE_TIME, DESTINATION

# Addresses that are never looked up: no address, or the placeholder for one.
NO_ADDRESS = ("", "N/A")


# A plain decimal number; the cast alone would take NaN, infinities and "43.6d".
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _number(text: Column) -> Column:
    text = strip(text)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def geocode_parse(geocode_responses: DataFrame) -> DataFrame:
    """Each response row with the first hit's coordinates, or NULLs when unusable."""
    v = F.try_parse_json(F.col("body"))
    is_array = F.col("body").rlike(r"^[ \t\n\r]*\[")
    lat = _number(F.try_variant_get(v, "$[0].lat", "string"))
    lon = _number(F.try_variant_get(v, "$[0].lon", "string"))
    df = geocode_responses.withColumn("_lat", lat).withColumn("_lon", lon)
    usable = (F.col("http_status") == 200) & is_array & F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    return df.select(
        "address",
        "requested_at",
        "http_status",
        F.when(usable, F.col("_lat")).alias("lat"),
        F.when(usable, F.col("_lon")).alias("lon"),
    )


def geocode_cache(geocode_responses: DataFrame) -> DataFrame:
    """One coordinate per distinct address: its latest usable answer (ties: smallest lat, lon)."""
    parsed = geocode_parse(geocode_responses)
    usable = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    best = F.max_by(
        F.struct("lat", "lon", "requested_at"),
        F.when(usable, F.struct(F.col("requested_at"), -F.col("lat"), -F.col("lon"))),
    )
    return parsed.groupBy("address").agg(best.alias("b"), F.count("*").alias("requests")).select(
        "address", "b.lat", "b.lon", "b.requested_at", "requests"
    )


def _lookup_key(address: Column) -> Column:
    return F.when(~address.isin(*NO_ADDRESS), address)


def attach_coordinates(
    df: DataFrame, cache: DataFrame, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Adds ``lat`` and ``lon`` from ``cache`` by exact address; placeholders are never looked up.

    Listings that share an address are spread over several tasks (see
    :func:`rentscope.functions.joins.lookup_join`).
    """
    lookup = cache.select(F.col("address").alias("_geo_key"), F.col("lat").alias(lat), F.col("lon").alias(lon))
    keyed = df.withColumn("_geo_key", _lookup_key(F.col("address")))
    return lookup_join(keyed, lookup, ["_geo_key"], "left").drop("_geo_key")


def geocode_join(live: DataFrame, cache: DataFrame) -> DataFrame:
    """Every saved Live row with the coordinate of its cleaned address (NULL when unknown)."""
    return attach_coordinates(live.select("url", "address"), cache, "geo_lat", "geo_lon")


def geocode_listings(records: DataFrame, cache: DataFrame) -> DataFrame:
    """Extracted listing records with coordinates and a ``geocoded`` flag; misses keep their row."""
    out = attach_coordinates(records, cache)
    return out.withColumn("geocoded", F.col("lat").isNotNull() & F.col("lon").isNotNull())


def departure_at(run_id: Column, at: _dt.time = DEPARTURE_TIME) -> Column:
    """The planned departure on the run's date (``run_id`` is ``yyyymmdd``)."""
    day = F.to_date(run_id.cast("string"), "yyyyMMdd")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(at.hour), F.lit(at.minute), F.lit(at.second)
    )


def with_trip_key(geocoded: DataFrame, destination=DESTINATION, at: _dt.time = DEPARTURE_TIME) -> DataFrame:
    """Adds the five values that identify a listing's trip plan."""
    return geocoded.withColumns(
        {
            "from_lat": F.col("lat"),
            "from_lon": F.col("lon"),
            "to_lat": F.lit(float(destination[0])),
            "to_lon": F.lit(float(destination[1])),
            "depart_at": departure_at(F.col("run_id"), at),
        }
    )


# Check SQL (DuckDB) for the per-address coordinate lookup built from the log.
GEOCODE_CACHE_SQL = """
WITH parsed AS (
  SELECT address, requested_at,
         CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN TRY_CAST(trim(json_extract_string(body, '$[0].lat')) AS DOUBLE) END AS lat,
         CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN TRY_CAST(trim(json_extract_string(body, '$[0].lon')) AS DOUBLE) END AS lon
  FROM geocode_responses),
usable AS (SELECT * FROM parsed WHERE lat IS NOT NULL AND lon IS NOT NULL),
best AS (SELECT address, lat, lon, requested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, lat, lon) AS rn FROM usable)
  WHERE rn = 1)
SELECT a.address, b.lat, b.lon, b.requested_at, a.requests
FROM (SELECT address, count(*) AS requests FROM geocode_responses GROUP BY address) a
LEFT JOIN best b USING (address)
"""
