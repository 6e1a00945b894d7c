import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.operators import geocode, history

RUNS = [20260302, 20260303, 20260304, 20260305, 20260306, 20260309, 20260310]


def _spells(spark, presence, incomplete=()):
    snap = spark.createDataFrame(
        [(r, u) for u, runs in presence.items() for r in runs], "run_id bigint, url string"
    )
    comp = spark.createDataFrame([(r, r not in incomplete) for r in RUNS], "run_id bigint, complete boolean")
    return history.Spells(spark, snap, comp)


def test_spells_and_analytics(spark):
    presence = {
        "a": RUNS,                                 # open from the first run
        "b": [20260302, 20260303, 20260306],        # closed, then back and closed again
        "c": [20260304],                            # one run, closed
        "d": [20260305, 20260309, 20260310],        # 20260306 is incomplete: one stay, open
    }
    sp = _spells(spark, presence, incomplete={20260306})
    got = {(r["url"], r["spell_no"]): (r["first_run_id"], r["last_run_id"], r["end_run_id"], r["runs_seen"])
           for r in sp.table().collect()}
    assert got == {
        ("a", 1): (20260302, 20260310, None, 6),
        ("b", 1): (20260302, 20260303, 20260304, 2),
        ("c", 1): (20260304, 20260304, 20260305, 1),
        ("d", 1): (20260305, 20260310, None, 3),
    }
    active = {(r["url"], r["spell_no"]): (r["days_active"], r["open"]) for r in history.time_active(sp).collect()}
    assert active[("a", 1)] == (8, True) and active[("b", 1)] == (2, False) and active[("c", 1)] == (1, False)
    loss = history.time_to_loss(history.time_active(sp)).first()
    closed = [2, 1]
    assert loss["closed_spells"] == 2
    assert loss["p50_days"] == pytest.approx(np.percentile(closed, 50))
    assert loss["p90_days"] == pytest.approx(np.percentile(closed, 90))
    assert loss["mean_days"] == pytest.approx(1.5)
    weekly = {r["week_start"]: (r["new_spells"], r["new_urls"]) for r in history.weekly_new(sp).collect()}
    assert weekly == {dt.date(2026, 3, 2): (4, 4)}


def test_reappeared_counts_runs_away(spark):
    presence = {"b": [20260302, 20260305, 20260306], "c": [20260302, 20260303]}
    sp = _spells(spark, presence)
    rows = {r["url"]: r for r in history.reappeared(sp).collect()}
    assert set(rows) == {"b"}
    assert (rows["b"]["spells"], rows["b"]["gone_runs"], rows["b"]["last_run_id"]) == (2, 2, 20260306)


def test_no_closed_spells_gives_nulls(spark):
    sp = _spells(spark, {"a": RUNS})
    row = history.time_to_loss(history.time_active(sp)).first()
    assert (row["closed_spells"], row["p50_days"], row["mean_days"]) == (0, None, None)
    approx = history.time_to_loss_approx(history.time_active(sp)).first()
    assert (approx["closed_spells"], approx["p50_days"]) == (0, None)


def test_geocode_parse_and_cache(spark):
    hit = json.dumps([{"lat": " 43.5 ", "lon": "-79.1", "display_name": "x"}, {"lat": "1", "lon": "1"}])
    rows = [
        ("A", "2026-03-02 08:00:00", 200, hit),
        ("A", "2026-03-02 09:00:00", 200, "[]"),
        ("A", "2026-03-02 07:00:00", 200, json.dumps([{"lat": "40", "lon": "-70"}])),
        ("B", "2026-03-02 08:00:00", 500, hit),
        ("B", "2026-03-02 08:00:00", 200, '{"lat": "1", "lon": "2"}'),
        ("C", "2026-03-02 08:00:00", 200, json.dumps([{"lat": "", "lon": "-79"}])),
        ("D", "2026-03-02 08:00:00", None, None),
        ("E", "2026-03-02 08:00:00", 200, "not json"),
    ]
    df = spark.createDataFrame(rows, "address string, requested_at string, http_status int, body string")
    df = df.withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    parsed = [(r["address"], r["lat"], r["lon"]) for r in geocode.geocode_parse(df).collect()]
    assert parsed.count(("A", 43.5, -79.1)) == 1 and ("C", None, None) in parsed and ("B", None, None) in parsed
    cache = {r["address"]: (r["lat"], r["lon"], r["requests"]) for r in geocode.geocode_cache(df).collect()}
    assert cache == {"A": (43.5, -79.1, 3), "B": (None, None, 2), "C": (None, None, 1), "D": (None, None, 1),
                     "E": (None, None, 1)}
    listings = spark.createDataFrame([(1, "u1", "A"), (1, "u2", "A"), (1, "u3", "N/A"), (1, "u4", "")],
                                     "run_id bigint, url string, address string")
    out = {r["url"]: (r["lat"], r["geocoded"]) for r in geocode.geocode_listings(listings, geocode.geocode_cache(df)).collect()}
    assert out == {"u1": (43.5, True), "u2": (43.5, True), "u3": (None, False), "u4": (None, False)}


def test_hot_key_lookup_matches_plain_join(spark):
    from rentscope.functions.joins import lookup_join

    # One address holds most rows, as a tower of many units does.
    left = spark.createDataFrame(
        [(i, "tower" if i % 4 else f"house{i}") for i in range(400)] + [(999, None)], "id bigint, address string"
    )
    right = spark.createDataFrame([("tower", 1.0)] + [(f"house{i}", float(i)) for i in range(0, 400, 8)],
                                  "address string, lat double")
    plain = sorted(map(tuple, left.join(right, ["address"], "left").collect()), key=str)
    split = sorted(map(tuple, lookup_join(left, right, ["address"], "left", spread_by="id").collect()), key=str)
    assert split == plain and len(split) == 401


def test_survival_counts_listings_still_on_offer(spark):
    presence = {
        "old": [20260302],                            # may have begun before the first run
        "a": [20260303],                              # 1 day
        "b": [20260303, 20260304],                    # 2 days
        "c": [20260304, 20260305, 20260306, 20260309, 20260310],  # open after 6 days
        "d": [20260309, 20260310],                    # open after 1 day
        "e": [20260305],                              # 1 day, size unknown
    }
    rooms = spark.createDataFrame([(url, 2) for url in "abcd"], "url string, bedrooms int")
    got = {tuple(row) for row in history.listing_survival(_spells(spark, presence), rooms).collect()}
    assert got == {(2, 1, 4, 1, 0.75), (2, 2, 2, 1, 0.375), (None, 1, 1, 1, 0.0)}


def test_periods_are_answered_from_one_summary_per_run(spark, scratch_dir):
    seen = {run: {f"u{number}" for number in range(place * 300, place * 300 + 900)} for place, run in enumerate(RUNS)}

    def rows(runs):
        return spark.createDataFrame([(run, url) for run in runs for url in seen[run]], "run_id bigint, url string")

    history.store_run_sketches(rows(RUNS[:4]), f"{scratch_dir}/runs")
    history.store_run_sketches(rows(RUNS[4:]), f"{scratch_dir}/runs")
    got = history.distinct_listings_by_period(spark.read.parquet(f"{scratch_dir}/runs")).collect()
    assert len(got) == len(RUNS) * (len(RUNS) + 1) // 2
    for row in got:
        runs = [run for run in RUNS if row.from_run_id <= run <= row.to_run_id]
        exact = len(set().union(*(seen[run] for run in runs)))
        assert row.runs == len(runs) and abs(row.approx_urls - exact) <= 0.05 * exact
