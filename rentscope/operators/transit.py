"""Trip-plan responses to transit metrics.

A stored plan response holds up to a dozen itineraries, each a list of legs.
For every plan the job classifies the response, estimates a headway per
route from the departures seen across its itineraries, summarises each
itinerary (duration, transfers, routes and their headways) and picks the
fewest-transfer and the fastest itinerary.

Plan shape: a plan is small and independent of all others, so everything
per plan is computed inside one row with higher-order array functions over
the parsed JSON: no shuffle, no Python, and no skew however many listings
share a plan. Bodies are parsed as VARIANT, which keeps the difference
between an absent key and a JSON null that the classification needs.
Exploded views (legs, routes, itineraries) are derived from those arrays.
The only shuffle is the choice of one response per trip key, done with a
partial aggregate so a trip requested for many listings stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.arrays import explode_rows, spread
from rentscope.params import ITINERARY_CAP, NON_TRANSIT_MODES

TRIP_KEY = ["from_lat", "from_lon", "to_lat", "to_lon", "depart_at"]


def _empty_variants() -> Column:
    return F.array().cast("array<variant>")


def _non_transit(modes=NON_TRANSIT_MODES) -> Column:
    return F.array(*[F.lit(m) for m in modes])


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _floor_div(x: Column, d: int) -> Column:
    """Integer division rounding down, also for negative values."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def _leg(leg: Column, pos: Column) -> Column:
    start = _get(leg, "$.startTime", "variant")
    return F.struct(
        pos.alias("leg_pos"),
        _get(leg, "$.mode", "string").alias("mode"),
        F.is_variant_null(start).alias("start_null"),
        _get(leg, "$.startTime", "bigint").alias("start_time_ms"),
        _get(leg, "$.route.shortName", "string").alias("short_name"),
        _get(leg, "$.route.longName", "string").alias("long_name"),
    )


def _itinerary(it: Column, pos: Column) -> Column:
    duration = _get(it, "$.duration", "variant")
    legs = _get(it, "$.legs", "variant")
    return F.struct(
        pos.alias("itin_pos"),
        F.when(F.schema_of_variant(duration) == "BIGINT", _get(it, "$.duration", "bigint")).alias("duration"),
        F.is_variant_null(legs).alias("legs_null"),
        F.transform(F.coalesce(_get(it, "$.legs", "array<variant>"), _empty_variants()), _leg).alias("legs"),
    )


def parse_plans(plan_responses: DataFrame) -> DataFrame:
    """Adds ``body_kind`` and ``itins`` (all itineraries, parsed) to each response row.

    ``body_kind`` is ``error`` (no body, not JSON, not an object, an
    ``errors`` key, or a null ``data``), ``no_plan`` (no data, no plan, no
    itineraries) or ``plan``.
    """
    v = F.try_parse_json(F.col("body"))
    df = spread(plan_responses).withColumn("_v", v)
    data = _get(F.col("_v"), "$.data", "variant")
    plan = _get(F.col("_v"), "$.data.plan", "variant")
    itins = _get(F.col("_v"), "$.data.plan.itineraries", "array<variant>")
    is_object = F.col("body").rlike(r"^[ \t\n\r]*\{")
    kind = (
        F.when(F.col("_v").isNull() | ~is_object, F.lit("error"))
        .when(_get(F.col("_v"), "$.errors", "variant").isNotNull(), F.lit("error"))
        .when(F.is_variant_null(data), F.lit("error"))
        .when(data.isNull() | plan.isNull() | F.is_variant_null(plan), F.lit("no_plan"))
        .when(itins.isNull() | (F.size(itins) == 0), F.lit("no_plan"))
        .otherwise(F.lit("plan"))
    )
    return df.withColumns(
        {
            "body_kind": kind,
            "itins": F.when(itins.isNotNull(), F.transform(itins, _itinerary)),
        }
    ).drop("_v")


def _is_transit(leg: Column, modes=NON_TRANSIT_MODES) -> Column:
    return leg["mode"].isNotNull() & ~F.array_contains(_non_transit(modes), leg["mode"])


def route_name(leg: Column) -> Column:
    """Short name, else long name, else the mode; an empty name falls through."""
    return F.coalesce(F.nullif(leg["short_name"], F.lit("")), F.nullif(leg["long_name"], F.lit("")), leg["mode"])


def with_metrics(parsed: DataFrame, cap: int = ITINERARY_CAP, modes=NON_TRANSIT_MODES) -> DataFrame:
    """Adds ``transit_status``, ``routes_info``, ``summaries``, ``mt`` and ``sh`` to parsed plans.

    Only the first ``cap`` itineraries count. ``routes_info`` holds, per
    route name, its sorted distinct departure seconds and its headway;
    ``summaries`` one struct per itinerary; ``mt`` and ``sh`` the chosen
    summaries. All are NULL unless ``transit_status`` is ``ok``.
    """
    capped = F.slice(F.col("itins"), 1, cap)
    malformed = F.exists(
        capped,
        lambda it: it["duration"].isNull()
        | it["legs_null"]
        | F.exists(
            it["legs"],
            lambda leg: leg["mode"].isNull() | (_is_transit(leg, modes) & leg["start_null"]),
        ),
    )
    status = (
        F.when(F.col("body_kind") == "error", F.lit("router_error"))
        .when(F.col("body_kind") == "no_plan", F.lit("no_route"))
        .when(malformed, F.lit("router_error"))
        .otherwise(F.lit("ok"))
    )
    df = parsed.withColumn("transit_status", status)
    ok = F.col("transit_status") == "ok"

    # Transit legs of each kept itinerary, reduced to route name and departure second.
    tlegs = F.transform(
        capped,
        lambda it: F.transform(
            F.filter(it["legs"], lambda leg: _is_transit(leg, modes)),
            lambda leg: F.struct(
                route_name(leg).alias("route_name"),
                _floor_div(F.coalesce(leg["start_time_ms"], F.lit(0)), 1000).alias("dep"),
            ),
        ),
    )
    df = df.withColumn("_tlegs", F.when(ok, tlegs))
    pooled = F.flatten(F.col("_tlegs"))
    names = F.array_distinct(F.transform(pooled, lambda x: x["route_name"]))

    def _departures(name: Column) -> Column:
        deps = F.transform(F.filter(pooled, lambda x: x["route_name"] == name), lambda x: x["dep"])
        return F.struct(name.alias("route_name"), F.sort_array(F.array_distinct(deps)).alias("departures"))

    def _headway(r: Column) -> Column:
        # The gaps between sorted departures telescope: their mean is (last - first) / (n - 1).
        deps = r["departures"]
        n = F.size(deps)
        span = F.element_at(deps, -1) - F.element_at(deps, 1)
        headway = F.when(n > 1, F.bround(span / F.greatest(n - 1, F.lit(1)) / 60.0).cast("int"))
        return F.struct(r["route_name"].alias("route_name"), deps.alias("departures"), n.alias("n"),
                        headway.alias("headway_min"))

    df = df.withColumn("_rd", F.when(ok, F.transform(names, _departures)))
    df = df.withColumn("routes_info", F.transform(F.col("_rd"), _headway)).drop("_rd")
    headway_of = F.map_from_arrays(
        F.transform(F.col("routes_info"), lambda r: r["route_name"]),
        F.transform(F.col("routes_info"), lambda r: r["headway_min"]),
    )
    df = df.withColumn("_hw", headway_of)
    def _summary(it: Column, i: Column) -> Column:
        tl = F.get(F.col("_tlegs"), i)
        return F.struct(
            it["itin_pos"].alias("itin_pos"),
            it["duration"].alias("duration_sec"),
            F.greatest(F.size(tl) - 1, F.lit(0)).alias("transfers"),
            F.transform(tl, lambda x: x["route_name"]).alias("routes"),
            F.transform(tl, lambda x: F.try_element_at(F.col("_hw"), x["route_name"])).alias("headways_min"),
        )

    summaries = F.transform(capped, _summary)
    df = df.withColumn("summaries", F.when(ok, summaries))
    mt = F.array_min(
        F.transform(
            F.col("summaries"), lambda s: F.struct(s["transfers"], s["duration_sec"], s["itin_pos"], s.alias("s"))
        )
    )["s"]
    sh = F.array_min(
        F.transform(
            F.col("summaries"), lambda s: F.struct(s["duration_sec"], s["transfers"], s["itin_pos"], s.alias("s"))
        )
    )["s"]
    return df.withColumns({"mt": mt, "sh": sh}).drop("_tlegs", "_hw")


def plan_metrics(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Every response row with its parsed itineraries and metrics."""
    return with_metrics(parse_plans(plan_responses), cap)


# -- per-row views -------------------------------------------------------


def transit_status(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    return plan_metrics(plan_responses.select("request_id", "body"), cap).select("request_id", "transit_status")


def itinerary_flatten(plan_responses: DataFrame) -> DataFrame:
    """One row per itinerary leg of every plan with an itinerary array; legless itineraries keep one row."""
    parsed = parse_plans(plan_responses.select("request_id", "body"))
    itins = explode_rows(parsed, "itins", "it", "request_id")
    legs = itins.select(
        "request_id",
        F.col("it.itin_pos").cast("int").alias("itin_pos"),
        F.col("it.duration").alias("duration"),
        F.explode_outer("it.legs").alias("leg"),
    )
    return legs.select(
        "request_id",
        "itin_pos",
        "duration",
        F.col("leg.leg_pos").cast("int").alias("leg_pos"),
        F.col("leg.mode").alias("mode"),
        F.col("leg.start_time_ms").alias("start_time_ms"),
        F.col("leg.short_name").alias("short_name"),
        F.col("leg.long_name").alias("long_name"),
    )


def transit_leg_filter(flat_legs: DataFrame, modes=NON_TRANSIT_MODES) -> DataFrame:
    """Transit legs of flattened plans: a leg with a mode that is not walking, cycling or driving."""
    return flat_legs.where(
        F.col("leg_pos").isNotNull() & F.col("mode").isNotNull() & ~F.col("mode").isin(*modes)
    ).select("request_id", "itin_pos", "leg_pos", "mode", "start_time_ms", "short_name", "long_name")


def route_names(transit_legs: DataFrame) -> DataFrame:
    leg = F.struct("short_name", "long_name", "mode")
    return transit_legs.select("request_id", "itin_pos", "leg_pos", route_name(leg).alias("route_name"))


def itinerary_cap(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Itineraries kept and dropped by the cap, for every response with an itinerary array."""
    itins = F.try_variant_get(F.try_parse_json(F.col("body")), "$.data.plan.itineraries", "array<variant>")
    df = plan_responses.select("request_id", F.size(itins).alias("n"), itins.isNull().alias("none"))
    return df.where(~F.col("none")).select(
        "request_id",
        F.least(F.lit(cap), F.col("n")).cast("int").alias("kept"),
        (F.col("n") - F.least(F.lit(cap), F.col("n"))).cast("int").alias("dropped"),
    )


def _metrics(plan_responses: DataFrame, cap: int) -> DataFrame:
    return plan_metrics(plan_responses.select("request_id", "body"), cap)


def _only_ok(value: Column) -> Column:
    """``value`` wrapped in a one-element array for ok plans, NULL otherwise.

    Exploding it keeps ok plans without a Filter: a filter on the status
    would be pushed below the projections and inline the JSON parse into
    its condition, parsing every body again.
    """
    return F.when(F.col("transit_status") == "ok", F.array(value))


def route_departures(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Per ok plan and route name: sorted distinct departure seconds of its transit legs."""
    plans = explode_rows(_metrics(plan_responses, cap), "routes_info", "r", "request_id")
    return plans.select("request_id", "r.route_name", F.col("r.departures").alias("departures"))


def route_headway(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Per ok plan and route name: departures count and headway in minutes (NULL: single trip)."""
    plans = explode_rows(_metrics(plan_responses, cap), "routes_info", "r", "request_id")
    return plans.select(
        "request_id", "r.route_name", F.col("r.n").cast("int").alias("n"), F.col("r.headway_min").alias("headway_min")
    )


def leg_headway(plan_responses: DataFrame, cap: int = ITINERARY_CAP, modes=NON_TRANSIT_MODES) -> DataFrame:
    """Each transit leg of an ok plan's kept itineraries with its route's headway."""
    plans = _metrics(plan_responses, cap)
    hw = F.map_from_arrays(
        F.transform("routes_info", lambda r: r["route_name"]),
        F.transform("routes_info", lambda r: r["headway_min"]),
    )
    kept = F.when(F.col("transit_status") == "ok", F.slice("itins", 1, cap))
    its = explode_rows(plans, kept, "it", "request_id", hw.alias("hw"))
    legs = explode_rows(
        its,
        F.filter("it.legs", lambda leg: _is_transit(leg, modes)),
        "leg",
        "request_id",
        "hw",
        F.col("it.itin_pos").alias("itin_pos"),
    )
    name = route_name(F.col("leg"))
    return legs.select(
        "request_id",
        F.col("itin_pos").cast("int").alias("itin_pos"),
        F.col("leg.leg_pos").cast("int").alias("leg_pos"),
        name.alias("route_name"),
        F.try_element_at(F.col("hw"), name).alias("headway_min"),
    )


def itinerary_summary(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Per kept itinerary of an ok plan: duration, transfers, routes and headways in leg order."""
    plans = explode_rows(_metrics(plan_responses, cap), "summaries", "s", "request_id")
    return plans.select(
        "request_id",
        F.col("s.itin_pos").cast("int").alias("itin_pos"),
        F.col("s.duration_sec").alias("duration_sec"),
        F.col("s.transfers").cast("int").alias("transfers"),
        F.col("s.routes").alias("routes"),
        F.col("s.headways_min").alias("headways_min"),
    )


def _pick(plan_responses: DataFrame, which: str, cap: int) -> DataFrame:
    plans = explode_rows(_metrics(plan_responses, cap), _only_ok(F.col(which)), "p", "request_id")
    return plans.select(
        "request_id",
        F.col("p.itin_pos").cast("int").alias("itin_pos"),
        F.col("p.duration_sec").alias("duration_sec"),
        F.col("p.transfers").cast("int").alias("transfers"),
        F.col("p.routes").alias("routes"),
    )


def min_transfers_pick(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Per ok plan, the itinerary with the fewest transfers, then shortest, then earliest."""
    return _pick(plan_responses, "mt", cap)


def shortest_pick(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Per ok plan, the fastest itinerary, then fewest transfers, then earliest."""
    return _pick(plan_responses, "sh", cap)


# -- per trip key --------------------------------------------------------


def _latest(value: Column) -> Column:
    """The value of the latest request (ties: larger request id) within a group."""
    return F.max_by(value, F.struct("requested_at", "request_id"))


def plan_dedup(plan_responses: DataFrame) -> DataFrame:
    """One response per trip key: the latest request, with the number of requests for the key."""
    return plan_responses.groupBy(*TRIP_KEY).agg(
        _latest(F.col("request_id")).alias("request_id"),
        F.count("*").alias("requests"),
    )


def _option(which: str) -> dict[str, Column]:
    return {
        "duration_sec": F.col(f"{which}.duration_sec"),
        "transfers": F.col(f"{which}.transfers").cast("int"),
        "routes": F.col(f"{which}.routes"),
        "headways_min": F.col(f"{which}.headways_min"),
    }


def option_columns(prefix: str, which: str) -> list[Column]:
    return [c.alias(f"{prefix}_{name}") for name, c in _option(which).items()]


def transit_metrics(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Per trip key: status and the two chosen options of its latest response.

    Metrics are computed per response row, then one response per key is kept
    with a partial aggregate; only the small result crosses the shuffle.
    """
    rows = plan_metrics(
        plan_responses.select(*TRIP_KEY, "run_id", "request_id", "requested_at", "body"), cap
    ).select(
        *TRIP_KEY,
        "run_id",
        "request_id",
        "requested_at",
        F.struct(
            "run_id",
            "request_id",
            "transit_status",
            *option_columns("mt", "mt"),
            *option_columns("sh", "sh"),
        ).alias("m"),
    )
    chosen = rows.groupBy(*TRIP_KEY).agg(_latest(F.col("m")).alias("m"))
    return chosen.select(*TRIP_KEY, "m.*")


METRIC_COLUMNS = [
    "transit_status",
    "mt_duration_sec",
    "mt_transfers",
    "mt_routes",
    "mt_headways_min",
    "sh_duration_sec",
    "sh_transfers",
    "sh_routes",
    "sh_headways_min",
]


def plan_outcomes_by_run(plan_responses: DataFrame, cap: int = ITINERARY_CAP) -> DataFrame:
    """Per run and status: trip keys, and ok plans whose fastest itinerary uses no transit."""
    m = transit_metrics(plan_responses, cap)
    walk_only = (F.col("transit_status") == "ok") & (F.size("sh_routes") == 0)
    return m.groupBy("run_id", "transit_status").agg(
        F.count("*").alias("plans"),
        F.count_if(walk_only).alias("walk_only_best"),
    )


# Check SQL (DuckDB) for one response per trip key, latest request first.
PLAN_DEDUP_SQL = """
SELECT from_lat, from_lon, to_lat, to_lon, depart_at,
       arg_max(request_id, (requested_at, request_id)) AS request_id, count(*) AS requests
FROM plan_responses GROUP BY ALL
"""

# Check SQL (DuckDB) for itineraries kept and dropped by the cap of ten.
ITINERARY_CAP_SQL = """
SELECT request_id, CAST(least(10, n) AS INTEGER) AS kept, CAST(n - least(10, n) AS INTEGER) AS dropped
FROM (SELECT request_id, json_array_length(body, '$.data.plan.itineraries') AS n FROM plan_responses
      WHERE json_valid(body) AND json_type(body, '$.data.plan.itineraries') = 'ARRAY')
"""
