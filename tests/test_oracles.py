import datetime as dt
import decimal
import os

import duckdb
import pytest

from rentscope.operators import catalog, geocode, history, lifecycle, transit
from rentscope.plans import jobs

TABLES = ["crawl_runs", "catalog", "search_pages", "listing_pages", "geocode_responses", "plan_responses",
          "live_state", "lost_state"]

CASES = [
    ("state_keys", lifecycle.STATE_KEYS_SQL),
    ("dedup_keep_last", lifecycle.DEDUP_KEEP_LAST_SQL),
    ("price_before_loss", history.PRICE_BEFORE_LOSS_SQL),
    ("search_filter", catalog.SEARCH_FILTER_SQL),
    ("search_page", catalog.SEARCH_PAGE_SQL),
    ("plan_dedup", transit.PLAN_DEDUP_SQL),
    ("itinerary_cap", transit.ITINERARY_CAP_SQL),
    ("geocode_cache", geocode.GEOCODE_CACHE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_check_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root), folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    df = getattr(jobs, name)(spark, d)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert got == expected
