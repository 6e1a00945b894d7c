import datetime as dt
import random

from pyspark.sql import functions as F

from rentscope.operators import lifecycle, replay
from rentscope.schemas import LIVE, LOST
from tests.folds import fold_python

STATUS = "No longer found in current search"


def ts(run):
    return dt.datetime(2026, 3, run, 8, 0)


def live_df(spark, rows):
    """rows: (url, first_seen)."""
    data = [tuple([u] + [None] * 7 + [fs] + [None] * 2 + ["ok", None, None]) for u, fs in rows]
    return spark.createDataFrame(data, LIVE)


def lost_df(spark, rows):
    """rows: (url, first_seen, lost_date)."""
    data = [tuple([u] + [None] * 7 + [fs] + [None] * 2 + ["ok", None, None, ld, STATUS]) for u, fs, ld in rows]
    return spark.createDataFrame(data, LOST)


def pairs_df(spark, pairs):
    return spark.createDataFrame(pairs, "run_id bigint, url string")


def run_fold(spark, live0, lost0, runs):
    order = replay.RunOrder(
        spark, spark.createDataFrame([(r, t) for r, t, _, _ in runs], "run_id bigint, run_ts timestamp_ntz")
    )
    snaps = pairs_df(spark, [(r, u) for r, _, s, _ in runs for u in s])
    got = pairs_df(spark, [(r, u) for r, _, _, g, in runs for u in g])
    iv = replay.intervals(live_df(spark, live0), lost_df(spark, lost0), snaps, got, order)
    rows = replay.per_run(iv, order.df).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], set()).add((r["run_id"], r["url"], r["state"], r["first_seen"], r["lost_date"]))
    return [by_run.get(r, set()) for r, _, _, _ in runs], iv, snaps, order


def test_five_run_scenario(spark):
    runs = [
        (1, ts(1), {"a", "b", "c", "d"}, {"a", "b", "c"}),
        (2, ts(2), {"b", "d"}, {"b", "d"}),
        (3, ts(3), {"a", "b"}, {"a"}),
        (4, ts(4), {"a", "c"}, {"a"}),
        (5, ts(5), set(), set()),
    ]
    got, iv, snaps, order = run_fold(spark, [], [], runs)
    assert got == fold_python([], [], runs)
    last = {u: (s, fs, ld) for _, u, s, fs, ld in got[3]}
    assert last == {"a": ("live", ts(3), None), "b": ("lost", ts(1), ts(4)), "d": ("lost", ts(2), ts(3))}
    assert {u for _, u, _, _, _ in got[4]} == {"a", "b", "d"}
    counts = {r["run_id"]: r for r in replay.run_counts(iv, snaps, order.df).collect()}
    assert [counts[r]["live_count"] for r in range(1, 6)] == [3, 2, 2, 1, 0]
    assert [counts[r]["lost_count"] for r in range(1, 6)] == [0, 2, 2, 2, 3]
    assert [counts[r]["new_count"] for r in range(1, 6)] == [3, 1, 1, 0, 0]
    assert [counts[r]["newly_lost_count"] for r in range(1, 6)] == [0, 2, 1, 1, 1]


def test_random_histories_match_plain_fold(spark):
    rnd = random.Random(7)
    urls = [f"u{i}" for i in range(12)]
    for _ in range(3):
        live0 = [(u, dt.datetime(2026, 2, rnd.randint(1, 20))) for u in urls if rnd.random() < 0.35]
        live0 += [live0[0]] if live0 else []  # a repeated Live row
        lost0 = [(u, dt.datetime(2026, 1, rnd.randint(1, 20)), dt.datetime(2026, 2, rnd.randint(21, 28)))
                 for u in urls if rnd.random() < 0.35]
        lost0 += [(lost0[0][0], lost0[0][1], dt.datetime(2026, 2, 1))] if lost0 else []
        runs = []
        for r in range(1, 8):
            snap = {u for u in urls if rnd.random() < 0.6}
            runs.append((r, ts(r), snap, {u for u in snap if rnd.random() < 0.7}))
        got, _, _, _ = run_fold(spark, live0, lost0, runs)
        assert got == fold_python(live0, lost0, runs)


def test_single_run_operators_agree_with_fold(spark):
    live0 = [("a", ts(1)), ("b", ts(1)), ("b", ts(1)), (None, ts(1))]
    lost0 = [("c", ts(1), ts(2)), ("d", ts(1), ts(2)), ("d", ts(1), ts(3))]
    live, lost = live_df(spark, live0), lost_df(spark, lost0)
    snap = pairs_df(spark, [(9, "b"), (9, "c"), (9, "e"), (9, "f")])
    records = spark.createDataFrame([("e",), ("c",)], "url string")
    nxt_live, nxt_lost = lifecycle.advance_state(live, lost, snap, records, ts(9), STATUS)
    got = {(r["url"], r["state"], r["first_seen"], r["lost_date"]) for r in lifecycle.membership(nxt_live, nxt_lost).collect()}
    want = {(u, s, fs, ld) for _, u, s, fs, ld in fold_python(live0, lost0, [(9, ts(9), {"b", "c", "e", "f"}, {"e", "c"})])[0]}
    assert got == want
    assert {r["url"] for r in lifecycle.new_urls(snap, live).collect()} == {"c", "e", "f"}
    assert {r["url"] for r in lifecycle.lost_urls(snap, live).collect()} == {"a"}
    assert lifecycle.still_live(live, snap).count() == 2
    assert lifecycle.drop_reappeared(lost, snap).count() == 2
    stamped = lifecycle.stamp_lost(live, snap, ts(9), STATUS).collect()
    assert [(r["url"], r["lost_date"], r["status"]) for r in stamped] == [("a", ts(9), STATUS)]
    union = lifecycle.live_union(lifecycle.still_live(live, snap).select("url", "first_seen"),
                                 lifecycle.stamp_first_seen(snap, live, records, ts(9)).select("url", "first_seen"))
    assert sorted((r["url"], r["source"]) for r in union.collect()) == [("b", "carried"), ("b", "carried"),
                                                                        ("c", "new"), ("e", "new")]
    assert nxt_live.where(F.col("url") == "e").first()["first_seen"] == ts(9)


def test_keep_last_lost(spark):
    lost = lost_df(spark, [("a", ts(1), ts(2)), ("a", ts(2), ts(2)), ("a", ts(1), ts(1))])
    row = lifecycle.dedup_keep_last_lost(lost).first()
    assert (row["first_seen"], row["lost_date"]) == (ts(2), ts(2))
