import os

from pyspark.sql import functions as F

from rentscope.plans import jobs
from rentscope.sources.tables import Tables
from rentscope.streaming import streams


def _split_by_run(df, folder, runs):
    """Writes one Parquet folder per run so a stream sees the runs arrive one file at a time."""
    for run in runs:
        df.where(F.col("run_id") == run).coalesce(1).write.parquet(os.path.join(folder, f"run={run}"))
    return folder


def _flat_copy(spark, df, folder, runs):
    """One Parquet file per run in one folder (a stream source needs files, not sub-folders)."""
    src = _split_by_run(df, folder + "-parts", runs)
    os.makedirs(folder)
    for run in runs:
        part = [f for f in os.listdir(os.path.join(src, f"run={run}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, f"run={run}", part), os.path.join(folder, f"{run}.parquet"))
    return folder


def test_lifecycle_stream_restart_equals_batch(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    runs = sorted(r["run_id"] for r in t.search_pages.select("run_id").distinct().collect())[:6]
    pages = t.search_pages.where(F.col("run_id").isin(runs))
    source = os.path.join(scratch_dir, "search_pages")
    os.makedirs(source)
    parts = _flat_copy(spark, pages, os.path.join(scratch_dir, "flat"), runs)
    work = os.path.join(scratch_dir, "work")
    # First start sees three runs, the restart the remaining ones.
    for run in runs[:3]:
        os.link(os.path.join(parts, f"{run}.parquet"), os.path.join(source, f"{run}.parquet"))
    details = os.path.join(small_dir, "listing_pages.parquet")
    args = (source, details, work, t.crawl_runs, t.live_state, t.lost_state)
    streams.lifecycle_stream(spark, *args, files_per_batch=1)
    for run in runs[3:]:
        os.link(os.path.join(parts, f"{run}.parquet"), os.path.join(source, f"{run}.parquet"))
    final = streams.lifecycle_stream(spark, *args, files_per_batch=1)
    got = {tuple(r) for r in final.collect()}

    class OnlyRuns(jobs.Crawl):
        def __init__(self, spark, d):
            super().__init__(spark, d)
            self.t = type("T", (), {})()
            base = Tables(spark, d)
            for name in ("crawl_runs", "live_state", "lost_state", "listing_pages", "catalog"):
                setattr(self.t, name, getattr(base, name))
            self.t.search_pages = pages

    r = jobs.Replay(OnlyRuns(spark, small_dir))
    want = {tuple(x) for x in r.iv.where(F.col("to_seq") == r.order.n).select(
        "url", "state", "first_seen", "lost_date").collect()}
    assert got == want
    skipped = {x["run_id"] for x in streams.skipped_runs(spark, work).collect()}
    applied = {x["run_id"] for x in r.order.df.collect()}
    assert skipped.isdisjoint(applied) and skipped | applied == set(runs)


def test_page_ingest_stream_equals_extract(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    runs = sorted(r["run_id"] for r in t.listing_pages.select("run_id").distinct().collect())
    source = _flat_copy(spark, t.listing_pages, os.path.join(scratch_dir, "pages"), runs)
    work = os.path.join(scratch_dir, "work")
    streams.page_ingest_stream(spark, source, work, files_per_batch=5)
    out = streams.page_ingest_stream(spark, source, work, files_per_batch=5)
    want = jobs.extract_listings(spark, small_dir)
    cols = ["run_id", "url", "raw_address", "address", "unit_details", "price_text", "sqft_text", "included_count"]
    assert sorted(map(tuple, out.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_fetch_health_counts_every_row(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    out = streams.fetch_health_windows(spark, os.path.join(small_dir, "listing_pages.parquet"),
                                       os.path.join(scratch_dir, "w"))
    rows = out.collect()
    assert sum(r["fetches"] for r in rows) == t.listing_pages.count()
    for r in rows:
        assert r["ok"] + r["not_found"] + r["server_error"] + r["other_status"] + r["failed"] == r["fetches"]


def test_a_smaller_page_size_reopens_earlier_runs(spark, scratch_dir):
    """A later run shows pages between those of an earlier one, which is then incomplete.

    The search pages are made up. Run by run and all at once have to agree.
    """
    import datetime as dt

    from rentscope.schemas import CRAWL_RUNS, LISTING_PAGES, LIVE, LOST, SEARCH_PAGES

    def page(run, skip, *names):
        links = "".join(f'<a href="/listings/LX-{name}">x</a>' for name in names)
        return run, 1, skip, dt.datetime(2026, 3, 2, 9), 200, f"<html>{links}</html>"

    pages = {20260302: [(0, "a"), (20,)], 20260303: [(0, "a"), (10, "b"), (20,)], 20260304: [(0, "b"), (10,)]}
    runs = [(run, dt.datetime(2026, 3, 2 + place), None, "v") for place, run in enumerate(pages)]
    runs = spark.createDataFrame(runs, CRAWL_RUNS)
    details = spark.createDataFrame(
        [(run, f"https://rentals.example.test/listings/LX-{one}", dt.datetime(2026, 3, 2, 9), 200, "<p>x</p>")
         for run in pages for one in "ab"], LISTING_PAGES)
    details.coalesce(1).write.parquet(f"{scratch_dir}/details")
    saved = spark.createDataFrame([], LIVE), spark.createDataFrame([], LOST)
    found = []
    for name, arrivals in {"at-once": [list(pages)], "run-by-run": [[run] for run in pages], "late": [[20260304], [20260303], [20260302]]}.items():
        source = f"{scratch_dir}/{name}/pages"
        for some in arrivals:
            rows = [page(run, *one) for run in some for one in pages[run]]
            spark.createDataFrame(rows, SEARCH_PAGES).coalesce(1).write.mode("append").parquet(source)
            state = streams.lifecycle_stream(spark, source, f"{scratch_dir}/details", f"{scratch_dir}/{name}/life", runs, *saved)
            feed = streams.listing_change_feed(spark, source, f"{scratch_dir}/{name}/feed")
        found.append((sorted(map(tuple, state.collect())), sorted(map(tuple, feed.collect()))))
    assert found[0] == found[1] == found[2]
    assert [(run, url[-1], event) for run, url, event in found[0][1]] == [
        (20260303, "a", "appeared"), (20260303, "b", "appeared"), (20260304, "a", "gone")
    ]
