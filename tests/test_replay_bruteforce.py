"""The all-runs fold on stored tables against the plain per-run fold."""

import os

import pyarrow.parquet as pq
import pytest

from rentscope.operators import pages
from rentscope.plans import jobs
from tests.folds import fold_python


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_plain_fold(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    c = jobs.Crawl(spark, d)
    applied = sorted((r["run_id"], r["run_ts"]) for r in jobs.applied_runs(c).collect())
    snap = {}
    for r in c.snapshot().collect():
        snap.setdefault(r["run_id"], set()).add(r["url"])
    got_pages = {}
    for r in pages.parsed_pages(c.listing_pages()).where("parsed").select("run_id", "url").collect():
        got_pages.setdefault(r["run_id"], set()).add(r["url"])
    live0 = [(r["url"], r["first_seen"]) for r in pq.read_table(os.path.join(d, "live_state.parquet")).to_pylist()]
    lost0 = [(r["url"], r["first_seen"], r["lost_date"])
             for r in pq.read_table(os.path.join(d, "lost_state.parquet")).to_pylist()]
    runs = [(rid, ts, snap.get(rid, set()), got_pages.get(rid, set())) for rid, ts in applied]
    want = set().union(*fold_python(live0, lost0, runs)) if runs else set()
    out = jobs.replay_state_history(spark, d)
    got = {tuple(r) for r in out.select("run_id", "url", "state", "first_seen", "lost_date").collect()}
    assert got == want
    summary = {r["run_id"]: r for r in jobs.run_summary(spark, d).collect()}
    for (rid, _), rows in zip(applied, fold_python(live0, lost0, runs)):
        assert summary[rid]["live_count"] == sum(1 for x in rows if x[2] == "live")
        assert summary[rid]["lost_count"] == sum(1 for x in rows if x[2] == "lost")
        assert summary[rid]["snapshot_count"] == len(snap.get(rid, set()))
