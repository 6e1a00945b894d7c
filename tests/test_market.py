"""Prices, rents, relisted units and whole state rows, on hand-worked runs."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from rentscope.operators import history, market, replay
from rentscope.params import LOST_STATUS
from rentscope.schemas import LIVE, LOST

# Two weeks of runs; 20260305 was skipped, so it is in no list of applied runs.
RUNS = [20260302, 20260303, 20260304, 20260309]
SEEN = {"a": RUNS[:2], "b": RUNS, "c": RUNS[3:], "d": RUNS}
SAVED = dt.datetime(2026, 2, 20, 8)


def started(run):
    return dt.datetime.strptime(str(run), "%Y%m%d") + dt.timedelta(hours=8)


def saved_row(schema, **values):
    return tuple(values.get(name) for name in schema.names)


@pytest.fixture
def live(spark):
    rows = [saved_row(LIVE, url="a", price_text="$1,000", first_seen=SAVED),
            saved_row(LIVE, url="d", price_text="$700", first_seen=SAVED),
            saved_row(LIVE, price_text="$1", first_seen=SAVED)]
    return spark.createDataFrame(rows, LIVE)


@pytest.fixture
def lost(spark):
    row = saved_row(LOST, url="z", price_text="$50", first_seen=SAVED, lost_date=SAVED, status="rented")
    return spark.createDataFrame([row], LOST)


@pytest.fixture
def snapshot(spark):
    return spark.createDataFrame([(run, url) for url, runs in SEEN.items() for run in runs], "run_id long, url string")


@pytest.fixture
def order(spark):
    return replay.RunOrder(spark, spark.createDataFrame([(r, started(r)) for r in RUNS], "run_id long, run_ts timestamp_ntz"))


@pytest.fixture
def rows(spark, live, lost, snapshot, order):
    added = spark.createDataFrame([(RUNS[0], "b", "$2,000"), (RUNS[3], "c", "$900")],
                                  "run_id long, url string, price_text string")
    iv = replay.intervals(live, lost, snapshot, added.select("run_id", "url"), order)
    return replay.interval_rows(iv, live, lost, added)


@pytest.fixture
def fetches(spark):
    shown = [(20260302, "a", "$1,100"), (20260302, "b", "$2,000"), (20260303, "b", "$2,000"), (20260304, "b", "$2000"),
             (20260304, "a", "$1,000"), (20260305, "b", "$2,100"), (20260309, "b", None), (20260309, "a", "$5"),
             (20260309, "c", "$900")]
    return spark.createDataFrame(shown, "run_id long, url string, price_text string")


def test_rows_keep_their_details_from_run_to_run(rows, order):
    each = rows.select("*").withColumnRenamed("price_text", "price")
    got = {(r["url"], r["state"], r["from_seq"], r["to_seq"]): (r["price"], r["status"]) for r in each.collect()}
    assert got == {
        ("a", "live", 1, 2): ("$1,000", None),
        ("a", "lost", 3, 4): ("$1,000", LOST_STATUS),
        ("b", "live", 1, 4): ("$2,000", None),
        ("c", "live", 4, 4): ("$900", None),
        ("d", "live", 1, 4): ("$700", None),
        ("z", "lost", 1, 4): ("$50", "rented"),
    }


def test_price_changes_compare_with_the_row_before_the_run(rows, order, live, fetches):
    got = {(r["run_id"], r["url"]): tuple(r)[2:] for r in market.price_changes(rows, order, live, fetches).collect()}
    assert got == {
        (20260302, "a"): (SAVED, "$1,000", "$1,100", Decimal(1000), Decimal(1100)),
        (20260304, "b"): (started(RUNS[0]), "$2,000", "$2000", Decimal(2000), Decimal(2000)),
        (20260305, "b"): (started(RUNS[0]), "$2,000", "$2,100", Decimal(2000), Decimal(2100)),
        (20260309, "b"): (started(RUNS[0]), "$2,000", None, Decimal(2000), None),
    }


def test_rents_are_those_known_by_the_sunday(spark, snapshot, live, fetches):
    places = spark.createDataFrame([("a", "East", 2), ("b", "East", 2), ("d", "West", None)],
                                   "url string, area string, bedrooms int")
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    assert {tuple(r) for r in market.rent_trends(snapshot, fetches, live, places).collect()} == {
        (first, "East", 2, 2, 2, 1550.0),
        (first, "West", None, 1, 1, 700.0),
        (second, "East", 2, 1, 0, None),
        (second, None, None, 1, 1, 900.0),
        (second, "West", None, 1, 1, 700.0),
    }


def test_units_that_come_back_under_another_url(spark, live):
    seen = {"p": [RUNS[0], RUNS[3]], "q": [RUNS[1]], "r": [RUNS[3]], "other": RUNS, "blank": [RUNS[3]], "gone": [RUNS[0]]}
    snap = spark.createDataFrame([(run, url) for url, runs in seen.items() for run in runs], "run_id long, url string")
    complete = spark.createDataFrame([(run, True) for run in RUNS], "run_id long, complete boolean")
    records = spark.createDataFrame(
        [(RUNS[0], "p", "1 Oak Street", "Upper"), (RUNS[1], "q", "1 OAK Street", "upper"),
         (RUNS[3], "r", "1 Oak Street", "UPPER"), (RUNS[0], "other", "1 Oak Street", ""),
         (RUNS[3], "blank", "", ""), (RUNS[0], "gone", "", "")],
        "run_id long, url string, address string, unit_details string")
    got = {tuple(r) for r in market.relisted_units(history.Spells(spark, snap, complete), records, live).collect()}
    assert got == {
        ("q", "1 OAK Street", "upper", "p", RUNS[1], RUNS[1], 0),
        ("r", "1 Oak Street", "UPPER", "q", RUNS[2], RUNS[3], 5),
    }


def test_frontier_keeps_what_no_other_listing_beats(spark):
    """Made-up listings with many ties, against all pairs."""
    draw = random.Random(6)
    live, rooms = [], []
    for number in range(400):
        rent = draw.choice(["$99.50", "$100", "$999", "$1,000", "$1,050", "$2300", "$0", "Contact agent", None])
        option = (draw.choice([None, *range(600, 640)]), 1, ["a"], [5])
        live.append((f"u{number}", "x", rent, draw.choice(["ok", "ok", "ok", "no_route"]), option))
        if number % 7:
            rooms.append((f"u{number}", draw.choice([None, 1, 2])))
    shape = "url string, address string, price_text string, transit_status string"
    option = "shortest struct<duration_sec:bigint,transfers:int,routes:array<string>,headways_min:array<int>>"
    catalog = spark.createDataFrame(rooms, "url string, bedrooms int")
    got = market.rent_commute_frontier(spark.createDataFrame(live, f"{shape}, {option}"), catalog).collect()
    sized = dict(rooms)
    candidates = {
        url: (sized.get(url), float(rent.strip("$").replace(",", "")), option[0])
        for url, _, rent, status, option in live
        if status == "ok" and option[0] is not None and rent not in (None, "Contact agent")
    }
    want = {
        url
        for url, (beds, rent, time) in candidates.items()
        if not any(b == beds and r <= rent and t <= time and (r, t) != (rent, time) for b, r, t in candidates.values())
    }
    assert sorted(row.url for row in got) == sorted(want)
    assert all((row.bedrooms, float(row.rent), row.duration_sec) == candidates[row.url] for row in got)
