"""Versions of advertised details, missing fields and reasons for losses, by hand and by plain Python."""

import os

from rentscope.operators import details
from rentscope.plans import jobs
from rentscope.sources.tables import Tables

SCHEMA = "run_id bigint, url string, raw_address string, price_text string, sqft_text string, included array<string>"


def test_versions_by_hand(spark):
    rows = [
        (1, "a", "x", "$5", None, ["Heat"]),
        (2, "a", "x", "$5", None, ["Heat"]),
        (4, "a", "x", "$6", "", ["Heat"]),  # run 3 was a failed fetch; '' is not NULL
        (5, "a", "x", "$5", None, ["Heat"]),  # the first details return
        (6, "a", "x", "$5", None, ["Heat", "Heat"]),
        (2, "b", None, None, None, []),
    ]
    got = {tuple(row)[:6] + (tuple(row.changed),) for row in details.listing_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("a", 1, 1, 2, 4, 2, ()),
        ("a", 2, 4, 4, 5, 1, ("price_text", "sqft_text")),
        ("a", 3, 5, 5, 6, 1, ("price_text", "sqft_text")),
        ("a", 4, 6, 6, None, 1, ("included",)),
        ("b", 1, 2, 2, None, 1, ()),
    }


def test_reports_on_stored_pages(spark, data_root):
    folder = os.path.join(data_root, "odd")
    fetches = jobs.Crawl(spark, folder).fetches()
    rows = sorted((tuple(row) for row in fetches.collect()), key=lambda row: (row[1], row[0]))
    versions, last = [], {}
    for run, url, *values in rows:
        if last.get(url) == values:
            versions[-1][3:5] = run, versions[-1][4] + 1
        else:
            versions.append([url, sum(one[0] == url for one in versions[-60:]) + 1, run, run, 1])
        last[url] = values
    got = details.listing_versions(fetches).select("url", "version_no", "first_run_id", "last_run_id", "fetches")
    assert sorted(map(list, got.collect())) == sorted(versions)

    for row in details.extraction_gaps(fetches).collect():
        at = details.DETAILS.index(row.field) + 2
        here = [not one[at] for one in rows if one[0] == row.run_id]
        earlier = [not one[at] for one in rows if one[0] < row.run_id]
        assert (row.records, row.missing, row.missing_share) == (len(here), sum(here), sum(here) / len(here))
        assert row.earlier_share == (sum(earlier) / len(earlier) if earlier else None)


def test_loss_reasons(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tables = Tables(spark, folder)
    index = {row.url: row for row in tables.catalog.collect()}
    matching = {row.url for row in jobs.search_filter(spark, folder).collect()}
    reasons = jobs.loss_reasons(spark, folder).collect()
    last = jobs.replay_state_history(spark, folder).toPandas()
    last = last[(last.run_id == last.run_id.max()) & (last.state == "lost")]
    assert {row.url for row in reasons} == set(last.url) and len(reasons) == len(last)
    for row in reasons:
        assert (row.reason == "removed") == (row.url not in index)
        assert (row.reason == "unexplained") == (row.url in matching)
        assert (row.reason == "status_changed") == ("availability" in row.failed_criteria)
