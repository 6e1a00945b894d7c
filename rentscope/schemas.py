"""Declared schemas of the stored inputs and of the Live and Lost state.

Tables are always read with these schemas, so an empty or missing table still
has typed columns and a mistyped file fails instead of being reinterpreted.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRAWL_RUNS = _struct(
    ("run_id", LongType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
    ("crawler", StringType()),
)

CATALOG = _struct(
    ("url", StringType()),
    ("address", StringType()),
    ("unit", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("class", StringType()),
    ("availability", StringType()),
    ("sale_or_rent", StringType()),
    ("area", StringType()),
    ("price", IntegerType()),
    ("bedrooms", IntegerType()),
    ("bathrooms", IntegerType()),
    ("laundry_access", StringType()),
    ("listed_at", TimestampNTZType()),
)

SEARCH_PAGES = _struct(
    ("run_id", LongType()),
    ("search_id", LongType()),
    ("skip", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("html", StringType()),
)

LISTING_PAGES = _struct(
    ("run_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("html", StringType()),
)

GEOCODE_RESPONSES = _struct(
    ("address", StringType()),
    ("requested_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

PLAN_RESPONSES = _struct(
    ("request_id", LongType()),
    ("run_id", LongType()),
    ("from_lat", DoubleType()),
    ("from_lon", DoubleType()),
    ("to_lat", DoubleType()),
    ("to_lon", DoubleType()),
    ("depart_at", TimestampNTZType()),
    ("requested_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

# One chosen trip option: the fewest-transfer or the fastest itinerary.
TRIP_OPTION = _struct(
    ("duration_sec", LongType()),
    ("transfers", IntegerType()),
    ("routes", ArrayType(StringType(), True)),
    ("headways_min", ArrayType(IntegerType(), True)),
)

LIVE = _struct(
    ("url", StringType()),
    ("raw_address", StringType()),
    ("address", StringType()),
    ("unit_parts", ArrayType(StringType(), True)),
    ("price_text", StringType()),
    ("sqft_text", StringType()),
    ("included", ArrayType(StringType(), True)),
    ("included_count", IntegerType()),
    ("first_seen", TimestampNTZType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("transit_status", StringType()),
    ("min_transfers", TRIP_OPTION),
    ("shortest", TRIP_OPTION),
)

LOST = StructType(
    list(LIVE.fields)
    + [
        StructField("lost_date", TimestampNTZType(), True),
        StructField("status", StringType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "crawl_runs": CRAWL_RUNS,
    "catalog": CATALOG,
    "search_pages": SEARCH_PAGES,
    "listing_pages": LISTING_PAGES,
    "recheck_pages": LISTING_PAGES,
    "geocode_responses": GEOCODE_RESPONSES,
    "plan_responses": PLAN_RESPONSES,
    "live_state": LIVE,
    "lost_state": LOST,
}

LIVE_COLUMNS = [f.name for f in LIVE.fields]
LOST_COLUMNS = [f.name for f in LOST.fields]
