"""Hand-derived results for small stored pages, responses and runs (made up for the test)."""

import datetime as dt
import os
import shutil
import time

import pytest

from rentscope.functions.html import Document
from rentscope.operators import geocode, lifecycle, pages, replay, search
from rentscope.plans import jobs
from rentscope.schemas import LIVE, LOST
from rentscope.streaming import streams

SEARCH = "run_id long, search_id long, skip int, fetched_at timestamp_ntz, http_status int, html string"
LISTING = "run_id long, url string, fetched_at timestamp_ntz, http_status int, html string"
AT = dt.datetime(2026, 3, 2, 8, 0)
SITE = "https://rentals.example.test"


def link(name):
    return f'<a href="/listings/LX-{name}">x</a>'


@pytest.fixture
def search_pages(spark):
    return spark.createDataFrame(
        [
            (1, 1, 0, AT, 200, '<a href="/listings/LX&#45;a">x</a><a href="/about">y</a>'),
            (1, 1, 10, AT, 200, link("b") + link("b") + link("a")),
            (1, 1, 20, AT, 200, "<p>No more results</p>"),
            (2, 1, 0, AT, 200, link("a")),
            (2, 1, 10, AT, 503, None),
        ],
        SEARCH,
    )


def test_entity_encoded_links_count(search_pages):
    links = {(r["run_id"], r["skip"], r["url"]) for r in search.link_extract(search_pages).collect()}
    a, b = f"{SITE}/listings/LX-a", f"{SITE}/listings/LX-b"
    assert links == {(1, 0, a), (1, 10, a), (1, 10, b), (2, 0, a)}
    stops = {r["run_id"]: (r["pages_accepted"], r["stop_reason"]) for r in search.pagination_cutoff(search_pages).collect()}
    assert stops == {1: (2, "end"), 2: (1, "failed")}
    sizes = {tuple(r) for r in search.snapshot_urls(search_pages).collect()}
    assert sizes == {(1, 2, 3, 2), (2, 1, 1, 1)}


def test_snapshot_completeness(spark, search_pages):
    runs = spark.createDataFrame([(1, AT), (2, AT), (3, None)], "run_id long, finished_at timestamp_ntz")
    found = {tuple(r) for r in search.snapshot_completeness(runs, search_pages).collect()}
    assert found == {(1, 1, 1, True, False, 2), (2, 1, 0, False, False, 1), (3, 0, 0, False, True, 0)}


def test_new_files_are_seen_by_the_same_session(spark, search_pages, scratch_dir):
    tables, other = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "other")
    search_pages.where("run_id = 1").coalesce(1).write.parquet(f"{tables}/search_pages.parquet")
    search_pages.where("run_id = 2").coalesce(1).write.parquet(other)
    assert jobs.discover_snapshot(spark, tables).count() == 2
    for name in os.listdir(other):
        if name.startswith("part-"):
            shutil.copy(os.path.join(other, name), f"{tables}/search_pages.parquet/")
    assert jobs.discover_snapshot(spark, tables).count() == 3


def test_skipped_runs_name_the_search_that_stopped(search_pages):
    assert [tuple(r) for r in search.skipped_runs(search_pages).collect()] == [(2, 1, 1, "failed")]


def test_streams_take_back_a_run_that_turns_out_incomplete(spark, scratch_dir):
    source, done = f"{scratch_dir}/source", "<p>No more results</p>"
    batches = [
        [(1, 1, 0, AT, 200, link("a") + link("b")), (1, 1, 10, AT, 200, done)],
        [(2, 1, 0, AT, 200, link("a")), (2, 1, 10, AT, 200, done)],
        [(2, 2, 0, AT, 500, None)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, SEARCH).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)
    events = streams.listing_change_feed(spark, source, f"{scratch_dir}/feed", files_per_batch=1)
    a, b = f"{SITE}/listings/LX-a", f"{SITE}/listings/LX-b"
    assert {tuple(r) for r in events.collect()} == {(1, a, "appeared"), (1, b, "appeared")}

    runs = spark.createDataFrame([(1, AT), (2, AT + dt.timedelta(days=1))], "run_id long, started_at timestamp_ntz")
    saved = spark.createDataFrame([(a, AT), (b, AT)], "url string, first_seen timestamp_ntz")
    live, lost = streams._as_state(spark, saved, LIVE), spark.createDataFrame([], LOST)
    details = f"{scratch_dir}/details"
    spark.createDataFrame([], LISTING).write.parquet(details)
    args = (source, details, f"{scratch_dir}/state", runs, live, lost)
    state = streams.lifecycle_stream(spark, *args, files_per_batch=1)
    assert {(r["url"], r["state"]) for r in state.collect()} == {(a, "live"), (b, "live")}


def test_a_late_detail_page_makes_its_listing_live(spark, scratch_dir):
    source, details = f"{scratch_dir}/source", f"{scratch_dir}/details"
    done = "<p>No more results</p>"
    found = [(run, 1, skip, AT, 200, html) for run in (1, 2) for skip, html in ((0, link("a") + link("b")), (10, done))]
    spark.createDataFrame(found, SEARCH).coalesce(1).write.parquet(source)
    a, b = f"{SITE}/listings/LX-a", f"{SITE}/listings/LX-b"
    page = '<div class="addr"><h1>7 Oak Ave</h1></div>'
    spark.createDataFrame([(1, a, AT, 200, page), (1, b, AT, 500, None)], LISTING).coalesce(1).write.parquet(details)
    next_day = AT + dt.timedelta(days=1)
    runs = spark.createDataFrame([(1, AT), (2, next_day)], "run_id long, started_at timestamp_ntz")
    live, lost = spark.createDataFrame([], LIVE), spark.createDataFrame([], LOST)
    args = (source, details, f"{scratch_dir}/state", runs, live, lost)
    assert [tuple(r) for r in streams.lifecycle_stream(spark, *args).collect()] == [(a, "live", AT, None)]
    late = [(2, b, next_day, 200, page)]
    spark.createDataFrame(late, LISTING).coalesce(1).write.mode("append").parquet(details)
    state = {tuple(r) for r in streams.lifecycle_stream(spark, *args).collect()}
    assert state == {(a, "live", AT, None), (b, "live", next_day, None)}


def test_running_totals_span_the_searches_of_a_run(spark):
    done = "<p>No more results</p>"
    rows = [
        (1, 1, 0, AT, 200, link("a") + link("b")),
        (1, 1, 10, AT, 200, link("b") + link("c")),
        (1, 1, 20, AT, 200, done),
        (1, 2, 0, AT, 200, link("a") + link("d")),
        (1, 2, 10, AT, 200, done),
    ]
    found = {tuple(r) for r in search.discovery_progress(spark.createDataFrame(rows, SEARCH)).collect()}
    assert found == {(1, 1, 0, 2, 2, 2), (1, 1, 10, 2, 1, 3), (1, 2, 0, 2, 1, 4)}


def test_page_scan_keeps_the_latest_usable_page(spark):
    later = AT + dt.timedelta(hours=1)
    rows = [(1, "u", AT, 200, "old"), (1, "u", later, 200, "new"), (1, "u", later, 500, "bad"), (1, "v", AT, 404, None)]
    found = pages.page_scan(spark.createDataFrame(rows, LISTING)).collect()
    assert [tuple(r) for r in found] == [(1, "u", later, "new")]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<small>< 700</small>", "< 700"),
        ("<small> a < b <!-- c --> d </small>", "a < bd"),
        ("<small> a <b> b </b> c</small>", "abc"),
    ],
)
def test_text_with_a_bare_angle_bracket_is_one_node(html, text):
    assert Document(html).text(0) == text


def test_run_times_do_not_depend_on_the_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Toronto")
    time.tzset()
    try:
        live = spark.range(1).select(lifecycle.wall_clock(AT).alias("at")).first()["at"]
        runs = spark.range(1).selectExpr("1L AS run_id").withColumn("run_ts", lifecycle.wall_clock(AT))
        order = replay.RunOrder(spark, runs)
        assert live == AT and order.df.first()["run_ts"] == AT
    finally:
        monkeypatch.undo()
        time.tzset()


def test_only_plain_numbers_are_coordinates(spark):
    texts = ["43.6", " -79.4 ", "NaN", "Infinity", "43.6d", "", "1e1"]
    rows = [(t, AT, 200, f'[{{"lat": "{t}", "lon": "1"}}]') for t in texts]
    frame = spark.createDataFrame(rows, "address string, requested_at timestamp_ntz, http_status int, body string")
    found = {r["address"]: r["lat"] for r in geocode.geocode_parse(frame).collect()}
    assert found == {"43.6": 43.6, " -79.4 ": -79.4, "NaN": None, "Infinity": None, "43.6d": None, "": None, "1e1": 10.0}
