import tracemalloc

import pyarrow as pa

from rentscope.functions.html import Selector, first_text, labelled_cell_value, link_hrefs, page_hrefs, parse
from rentscope.functions.html import listing_fields_udf, section_items
from rentscope.operators import pages, search

# A made-up listing page with every field the extractor reads.
PAGE = (
    '<div class="addr"><h1>123 Main St 2F</h1></div>'
    '<div class="price"><h1><span>$2,300</span></h1></div>'
    '<table class="short-details"><tr><td>Beds<small>2</small></td><td>SqFt<small>700-799</small></td></tr></table>'
    '<section><span class="section-title"> Included </span><ul><li>Heat</li><li> </li><li>Water</li></ul></section>'
)


def test_listing_fields():
    doc = parse(PAGE)
    assert first_text(doc, Selector(".addr h1")) == "123 Main St 2F"
    assert first_text(doc, Selector(".price h1 span")) == "$2,300"
    assert labelled_cell_value(doc, "SqFt") == "700-799"
    assert section_items(doc, "INCLUDED") == ["Heat", "Water"]


def test_text_joins_stripped_nodes_without_separator():
    doc = parse('<div class="addr"><h1>12 Oak <b>Ave</b>&nbsp;</h1></div>')
    assert first_text(doc, Selector(".addr h1")) == "12 OakAve"


def test_scripts_comments_entities_and_void_tags():
    doc = parse(
        '<div class="addr"><script>var x = "<h1>no</h1>";</script><!-- <h1>no</h1> -->'
        "<h1>A &amp; B<br>C<style>p{}</style></h1></div>"
    )
    assert first_text(doc, Selector(".addr h1")) == "A & BC"


def test_missing_and_empty_elements():
    doc = parse('<div class="addr"><h1></h1></div>')
    assert first_text(doc, Selector(".addr h1")) == ""
    assert first_text(doc, Selector(".price h1 span")) is None


def test_first_sqft_cell_decides():
    doc = parse("<table><tr><td>SqFt</td><td>SqFt<small>9</small></td></tr></table>")
    assert labelled_cell_value(doc, "SqFt") is None


def test_nested_table_outer_cell_matches_first():
    doc = parse("<table><tr><td><table><tr><td>Beds<small>2</small></td><td>SqFt<small>700</small></td></tr>"
                "</table></td></tr></table>")
    assert labelled_cell_value(doc, "SqFt") == "2"


def test_included_title_rules():
    assert section_items(parse('<div><span class="section-title">Included:</span><li>x</li></div>'), "INCLUDED") == []
    doc = parse('<p><span class="section-title">included</span></p><ul><li>a</li><li>a</li></ul>')
    # No div or section ancestor: the span's parent is the container, which holds no items.
    assert section_items(doc, "INCLUDED") == []
    doc = parse('<div><p><span class="section-title">INCLUDED</span></p><ul><li>a</li><li>a</li></ul></div>')
    assert section_items(doc, "INCLUDED") == ["a", "a"]


def test_unclosed_and_stray_tags_do_not_fail():
    doc = parse("<div class='addr'><h1>1 Oak</p></h1></div></div><li>")
    assert first_text(doc, Selector(".addr h1")) == "1 Oak"
    assert parse(None) is None


def test_extract_listings_uses_latest_usable_page(spark):
    rows = [
        (1, "u", "2026-03-02 08:00:00", 200, PAGE.replace("123 Main St 2F", "1 Old St")),
        (1, "u", "2026-03-02 09:00:00", 200, PAGE),
        (1, "u", "2026-03-02 10:00:00", 500, PAGE.replace("123", "999")),
        (1, "v", "2026-03-02 10:00:00", None, None),
        (2, "u", "2026-03-03 10:00:00", 200, "<html><body>moved</body></html>"),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, url string, fetched_at string, http_status int, html string")
    df = df.selectExpr("run_id", "url", "cast(fetched_at as timestamp_ntz) fetched_at", "http_status", "html")
    out = {(r["run_id"], r["url"]): r for r in pages.extract_listings(df).collect()}
    assert set(out) == {(1, "u"), (2, "u")}
    r = out[(1, "u")]
    assert (r["raw_address"], r["address"], r["unit_details"]) == ("123 Main St 2F", "123 Main Street", "2F")
    assert (r["price_text"], r["sqft_text"], r["included"], r["included_count"]) == ("$2,300", "700-799", ["Heat", "Water"], 2)
    r = out[(2, "u")]
    assert (r["raw_address"], r["address"], r["unit_details"], r["included_count"]) == (None, "", "", 0)
    bad = {(r["run_id"], r["url"], r["reason"]) for r in pages.quarantine_bad_pages(df).collect()}
    assert bad == {(1, "u", "superseded"), (1, "u", "http_error"), (1, "v", "request_failed")}


def _search_rows(pages_spec):
    """(run, search, skip, status, links) -> stored rows; links become listing anchors."""
    rows = []
    for run, sid, skip, status, links in pages_spec:
        html = None
        if links is not None:
            anchors = "".join(f'<a href="/listings/LX-{x}">{x}</a>' for x in links)
            html = f'<html><a href="/about">about</a>{anchors}</html>'
        rows.append((run, sid, skip, "2026-03-02 08:00:00", status, html))
    return rows


def _search_df(spark, spec):
    df = spark.createDataFrame(
        _search_rows(spec), "run_id bigint, search_id bigint, skip int, fetched_at string, http_status int, html string"
    )
    return df.selectExpr("run_id", "search_id", "skip", "cast(fetched_at as timestamp_ntz) fetched_at", "http_status",
                         "html")


def test_pagination_stops_and_snapshot(spark):
    spec = [
        # run 1: {a,b}, {b}, {c}, {}, {d} -> a, b, c and complete
        (1, 1, 0, 200, ["a", "b"]), (1, 1, 2, 200, ["b"]), (1, 1, 4, 200, ["c"]), (1, 1, 6, 200, []),
        (1, 1, 8, 200, ["d"]),
        # run 2: {a}, a failed page, {c} -> a, incomplete
        (2, 1, 0, 200, ["a"]), (2, 1, 2, 500, ["x"]), (2, 1, 4, 200, ["c"]),
        # run 3: {a} then a missing offset
        (3, 1, 0, 200, ["a"]), (3, 1, 4, 200, ["c"]),
        # run 4: the page is stored twice, once failed; the fetched copy counts
        (4, 1, 0, 200, ["a"]), (4, 1, 2, None, None), (4, 1, 2, 200, ["b"]), (4, 1, 4, 200, []),
    ]
    df = _search_df(spark, spec)
    cut = {(r["run_id"], r["search_id"]): (r["pages_accepted"], r["stop_skip"], r["stop_reason"])
           for r in search.pagination_cutoff(df).collect()}
    assert cut == {(1, 1): (3, 6, "end"), (2, 1): (1, 2, "failed"), (3, 1): (1, 2, "missing"), (4, 1): (2, 4, "end")}
    snap = search.discover_snapshot(df).collect()
    base = "https://rentals.example.test/listings/LX-"
    got = {}
    for r in snap:
        got.setdefault(r["run_id"], (set(), r["complete"]))[0].add(r["url"])
    assert got[1] == ({base + "a", base + "b", base + "c"}, True)
    assert got[2] == ({base + "a"}, False)
    assert got[3] == ({base + "a"}, False)
    assert got[4] == ({base + "a", base + "b"}, True)
    prog = {(r["run_id"], r["skip"]): (r["page_links"], r["new_links"], r["running_total"])
            for r in search.discovery_progress(df).collect()}
    assert prog[(1, 0)] == (2, 2, 2) and prog[(1, 2)] == (1, 0, 2) and prog[(1, 4)] == (1, 1, 3)


def test_link_resolution(spark):
    html = ('<a href="https://rentals.example.test/listings/LX-1?x=1&amp;y=2">a</a>'
            '<a href="/listings/LX-2">b</a><a href="/Listings/LX-3">c</a><a>no href</a>')
    df = spark.createDataFrame([(1, 1, 0, None, 200, html)],
                               "run_id bigint, search_id bigint, skip int, fetched_at timestamp_ntz, "
                               "http_status int, html string")
    got = {r["href"]: r["url"] for r in search.url_resolve(df).collect()}
    assert got == {
        "https://rentals.example.test/listings/LX-1?x=1&y=2": "https://rentals.example.test/listings/LX-1?x=1&y=2",
        "/listings/LX-2": "https://rentals.example.test/listings/LX-2",
    }


def _python_peak(udf, pages: int) -> int:
    """Most bytes of Python objects while ``udf`` reads that many made-up pages of 20,000 characters."""
    html = pa.array([f'{PAGE}<a href="/listings/LX-{n}">x</a><p>{"y" * 20_000}</p>' for n in range(pages)])
    tracemalloc.start()
    try:
        assert len(udf.func(html)) == pages
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_of_links_does_not_grow_with_the_pages_read_together():
    assert _python_peak(page_hrefs, 1500) < 2_000_000


def test_memory_of_listing_fields_does_not_grow_with_the_pages_read_together():
    assert _python_peak(listing_fields_udf(".addr h1", ".price h1 span", "SqFt", "INCLUDED"), 1500) < 2_000_000


def test_links_are_those_of_the_whole_document():
    # Made-up broken markup.
    for html in (
        "", "<a", "<a href=/x>1<a href=/y>2", "<A HREF='/x' href='/y'>", "<a href>e</a><a name=n>", "<a href=/x/>",
        "<script><a href=/no></script><a href='/a&amp;b'>", "<!-- <a href=/no> --><a href=/x", "<![CDATA[<a href=/x>]]>",
        "<b><a href=/x></b></a></a><area href=/no><br/><a href=/s />", "<title><a href=/t></title><textarea><a href=/u>",
    ):
        assert link_hrefs(html) == parse(html).hrefs(), html
    assert link_hrefs(None) is None
