"""discover_snapshot and pagination_cutoff against a plain Python walk of the stored pages."""

import os

import pyarrow.parquet as pq
import pytest

from rentscope.functions.html import parse
from rentscope.operators import search

BASE = "https://rentals.example.test"
MARKER = "/listings/LX-"


def walk(rows):
    """Page through every (run, search) as the crawler did; returns (snapshot, cutoffs)."""
    sizes = {}
    for r in rows:
        if r["skip"] > 0:
            sizes[r["search_id"]] = min(sizes.get(r["search_id"], r["skip"]), r["skip"])
    pages = {}
    for r in rows:
        key = (r["run_id"], r["search_id"], r["skip"])
        entry = pages.setdefault(key, [False, set()])
        if r["http_status"] is not None and 200 <= r["http_status"] <= 299 and r["html"] is not None:
            entry[0] = True
            doc = parse(r["html"])
            for h in doc.hrefs() if doc else []:
                if MARKER in h:
                    entry[1].add(h if h.startswith("http") else BASE + h)
    snapshot, cut = set(), {}
    for run, sid in {(k[0], k[1]) for k in pages}:
        size, k, reason = sizes.get(sid), 0, None
        while True:
            skip = k * size if size else (0 if k == 0 else None)
            page = pages.get((run, sid, skip)) if skip is not None else None
            if page is None:
                reason = "missing"
                break
            if not page[0]:
                reason = "failed"
                break
            if not page[1]:
                reason = "end"
                break
            snapshot |= {(run, u) for u in page[1]}
            k += 1
        cut[(run, sid)] = (k, reason)
    return snapshot, cut


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_matches_plain_walk(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    path = os.path.join(d, "search_pages.parquet")
    rows = pq.read_table(path).to_pylist()
    want_snap, want_cut = walk(rows)
    df = spark.read.parquet(path)
    got_snap = {(r["run_id"], r["url"]) for r in search.discover_snapshot(df).collect()}
    got_cut = {(r["run_id"], r["search_id"]): (r["pages_accepted"], r["stop_reason"])
               for r in search.pagination_cutoff(df).collect()}
    assert got_snap == want_snap
    assert got_cut == want_cut
