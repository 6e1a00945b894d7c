import json
import os

import pytest

from rentscope.operators import transit

T0 = 1704097800000  # 08:30 on a day, epoch milliseconds


def leg(mode, start=None, short=None, long=None, **extra):
    out = {"mode": mode}
    if start is not None:
        out["startTime"] = start
    out["route"] = None if short is None and long is None else {"shortName": short, "longName": long}
    out.update(extra)
    return out


def body(*itineraries):
    return json.dumps({"data": {"plan": {"itineraries": list(itineraries)}}})


def plans(spark, bodies):
    rows = [(i + 1, 1, 43.0, -79.0, 43.6, -79.3, None, None, 200, b) for i, b in enumerate(bodies)]
    schema = ("request_id bigint, run_id bigint, from_lat double, from_lon double, to_lat double, to_lon double, "
              "depart_at timestamp_ntz, requested_at timestamp_ntz, http_status int, body string")
    return spark.createDataFrame(rows, schema)


def test_status_classes(spark):
    ok = body({"duration": 60, "legs": [leg("WALK")]})
    bodies = [
        ok,
        '{"errors": []}',
        '{"errors": null, "data": {}}',
        '{"data": null}',
        "not json",
        "[1, 2]",
        None,
        "{}",
        '{"data": {"plan": null}}',
        '{"data": {"plan": {"itineraries": []}}}',
        body({"duration": None, "legs": []}),
        body({"duration": 12.5, "legs": []}),
        body({"duration": 60, "legs": None}),
        body({"duration": 60, "legs": [{"startTime": T0}]}),
        body({"duration": 60, "legs": [leg("BUS", short="5", startTime=None)]}),
        body({"duration": 60, "legs": [leg("BUS", short="5")]}),
        body({"duration": 60}),
    ]
    got = {r["request_id"]: r["transit_status"] for r in transit.transit_status(plans(spark, bodies)).collect()}
    want = ["ok", "router_error", "router_error", "router_error", "router_error", "router_error", "router_error",
            "no_route", "no_route", "no_route", "router_error", "router_error", "router_error", "router_error",
            "router_error", "ok", "ok"]
    assert [got[i + 1] for i in range(len(bodies))] == want


def test_route_names_cap_and_flatten(spark):
    its = [{"duration": i, "legs": [leg("BUS", T0 + i * 1000, short="" if i == 0 else None, long="Night" if i == 1 else None)]}
           for i in range(12)]
    p = plans(spark, [body(*its)])
    cap = transit.itinerary_cap(p).first()
    assert (cap["kept"], cap["dropped"]) == (10, 2)
    names = {r["itin_pos"]: r["route_name"] for r in transit.leg_headway(p).collect()}
    assert len(names) == 10 and names[0] == "BUS" and names[1] == "Night"
    flat = transit.itinerary_flatten(plans(spark, [body({"duration": 5}, {"duration": 6, "legs": []})]))
    assert sorted((r["itin_pos"], r["leg_pos"]) for r in flat.collect()) == [(0, None), (1, None)]


def test_metrics_use_latest_request_per_trip(spark):
    rows = [
        (1, 1, 43.0, -79.0, 43.6, -79.3, "2026-03-02 08:30:00", "2026-03-02 09:00:00", 200, '{"errors": []}'),
        (2, 1, 43.0, -79.0, 43.6, -79.3, "2026-03-02 08:30:00", "2026-03-02 09:05:00", 200,
         body({"duration": 60, "legs": [leg("WALK")]})),
        (3, 1, 43.0, -79.0, 43.6, -79.3, "2026-03-02 08:30:00", "2026-03-02 09:05:00", 200, "{}"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, run_id bigint, from_lat double, from_lon double, "
                                     "to_lat double, to_lon double, depart_at string, requested_at string, "
                                     "http_status int, body string")
    df = df.selectExpr("request_id", "run_id", "from_lat", "from_lon", "to_lat", "to_lon",
                       "cast(depart_at as timestamp_ntz) depart_at", "cast(requested_at as timestamp_ntz) requested_at",
                       "http_status", "body")
    dedup = transit.plan_dedup(df).first()
    assert (dedup["request_id"], dedup["requests"]) == (3, 3)
    m = transit.transit_metrics(df).first()
    assert m["transit_status"] == "no_route" and m["mt_duration_sec"] is None


def test_later_itineraries_and_part_seconds_do_not_count(spark):
    slow = [{"duration": 900 - i, "legs": [leg("TRAM", T0 + 90 * i, long="Harbour"), {"mode": "WALK", "startTime": None}]}
            for i in range(10)]
    p = plans(spark, [body(*slow, {"duration": 5, "legs": [leg("WALK")]})])
    best = transit.shortest_pick(p).first()
    assert (best["itin_pos"], best["duration_sec"], best["routes"]) == (9, 891, ["Harbour"])
    # All ten rides leave within one second, so they are one departure.
    assert transit.route_headway(p).first()["n"] == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_picks_are_the_best_of_each_stored_plan(spark, data_root, folder):
    stored = spark.read.parquet(os.path.join(data_root, folder, "plan_responses.parquet"))
    options = {}
    for r in transit.itinerary_summary(stored).collect():
        options.setdefault(r["request_id"], []).append(r)
    status = {r["request_id"]: r["transit_status"] for r in transit.transit_status(stored).collect()}
    assert set(options) == {request for request, one in status.items() if one == "ok"}
    for pick, order in ((transit.min_transfers_pick, ["transfers", "duration_sec", "itin_pos"]),
                        (transit.shortest_pick, ["duration_sec", "transfers", "itin_pos"])):
        got = {r["request_id"]: [r[c] for c in order] for r in pick(stored).collect()}
        assert got == {request: min([r[c] for c in order] for r in rows) for request, rows in options.items()}
