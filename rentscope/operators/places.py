"""Distances between listings: a grid join over coordinates.

The globe is cut into bands of latitude, and every band into cells about as wide
as the search radius. Two points within the radius lie in the same or in
neighbouring cells, so an ordinary equi-join finds all close pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance between two points in degrees (haversine)."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(
        F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2
    )
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_KM)


def _cells(band: Column, degrees: float) -> Column:
    """Cells of a band: each is at least ``degrees`` of a great circle wide wherever it is cut."""
    edge = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * degrees, F.lit(90.0))
    return F.greatest(F.floor(F.cos(F.radians(edge)) * (360 / degrees)), F.lit(1))


def _cell(lon: Column, cells: Column) -> Column:
    return F.floor((lon + 180) / 360 * cells)


def near_pairs(points: DataFrame, radius_km: float) -> DataFrame:
    """Every point with each point within ``radius_km``, itself included, as ``here`` and ``there``.

    ``points`` has ``latitude`` and ``longitude`` without NULLs, and should have
    one row for each pair of coordinates: a tall building is one point then.
    """
    # A little more than the radius, so that rounding never hides a neighbour.
    degrees = math.degrees(radius_km / EARTH_KM) * 1.001
    band = F.floor(F.col("there.latitude") / degrees)
    there = points.select(F.struct(*points.columns).alias("there")).withColumn("band", band)
    there = there.withColumn("cell", F.pmod(_cell(F.col("there.longitude"), _cells(F.col("band"), degrees)), _cells(F.col("band"), degrees)))

    own = F.floor(F.col("here.latitude") / degrees)
    here = points.select(F.struct(*points.columns).alias("here")).withColumn("band", F.explode(F.sequence(own - 1, own + 1)))
    cells = _cells(F.col("band"), degrees)
    middle = _cell(F.col("here.longitude"), cells)
    # Towards the poles a band has few cells, and the radius may span several.
    around = F.sequence(middle - F.least(F.lit(2), cells), middle + F.least(F.lit(2), cells))
    around = F.array_distinct(F.transform(around, lambda cell: F.pmod(cell, cells)))
    here = here.withColumn("cell", F.explode(around))
    close = distance_km("here.latitude", "here.longitude", "there.latitude", "there.longitude") <= radius_km
    return here.join(there, ["band", "cell"]).where(close).select("here", "there")


def turnover_nearby(stays: DataFrame, catalog: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Listing stays around each place where a listing stood, and the share of them that ended.

    ``stays`` has ``url`` and ``end_run_id``. Stays of listings without known
    coordinates are left out.
    """
    places = catalog.where("url IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    places = places.select("url", "latitude", "longitude").dropDuplicates(["url"])
    points = stays.join(places, "url").groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("spells"), F.count("end_run_id").alias("closed_spells")
    )
    return (
        near_pairs(points, radius_km)
        .groupBy("here.latitude", "here.longitude")
        .agg(F.sum("there.spells").alias("spells"), F.sum("there.closed_spells").alias("closed_spells"))
        .withColumn("turnover", F.col("closed_spells") / F.col("spells"))
    )
