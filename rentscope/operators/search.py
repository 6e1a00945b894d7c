"""From stored search result pages to per-run listing snapshots.

A crawl run pages through each saved search at offsets 0, size, 2*size, ...
A page is *fetched* when one of its stored rows has a 2xx status and a body;
it is *accepted* when it is fetched and has at least one listing link. Paging
stops at the first offset that is missing, not fetched, or link-free; only
pages before it count. A run's snapshot is the set of listing URLs on its
accepted pages, and it is complete when every search stopped at a fetched
link-free page (the normal end of the results).

Plan shape: each stored row is parsed once, in the task that scans it, and
only its resolved listing links travel further. Pages are then reduced to one
row per (run, search, offset). The first missing offset is found with an
anti-join on ``(run, search, k + 1)`` and all stops with partial aggregates,
so a search with very many pages is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.arrays import explode_rows, spread
from rentscope.functions.html import page_hrefs
from rentscope.params import BASE_URL, LISTING_MARKER
from rentscope.sources.workspace import write_and_read

PAGE_KEY = ["run_id", "search_id", "skip"]


def is_success(status: Column) -> Column:
    return status.between(200, 299)


def resolve_url(href: Column, base: str = BASE_URL) -> Column:
    """An absolute listing URL: links starting with ``http`` are kept, others get ``base``."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(base), href))


def marker_hrefs(html: Column, marker: str = LISTING_MARKER) -> Column:
    """The ``href`` values of ``<a>`` elements on a page that contain ``marker``."""
    return F.filter(page_hrefs(html), lambda h: h.contains(marker))


def parse_search_pages(
    search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL
) -> DataFrame:
    """One row per stored row: page key, ``fetched`` and its resolved listing ``urls``.

    Only fetched rows are parsed; ``urls`` is NULL for the others.
    """
    fetched = is_success(F.col("http_status")) & F.col("html").isNotNull()
    rows = spread(search_pages).select(
        *PAGE_KEY,
        F.coalesce(fetched, F.lit(False)).alias("fetched"),
        F.when(fetched, F.col("html")).alias("html"),
    )
    urls = F.transform(marker_hrefs(F.col("html"), marker), lambda h: resolve_url(h, base))
    return rows.select(*PAGE_KEY, "fetched", F.when(F.col("fetched"), F.coalesce(urls, F.array().cast("array<string>"))).alias("urls"))


def page_sizes(search_pages: DataFrame) -> DataFrame:
    """Page size of each saved search: its smallest positive offset in any run."""
    return (
        search_pages.where(F.col("skip") > 0)
        .groupBy("search_id")
        .agg(F.min("skip").alias("page_size"))
    )


def page_table(parsed: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per stored page offset: ``k`` (page number), ``fetched`` and distinct ``urls``.

    Offsets that are not a multiple of the search's page size are not part of
    its paging sequence and are left out.
    """
    pages = parsed.groupBy(*PAGE_KEY).agg(
        F.bool_or("fetched").alias("fetched"),
        F.array_distinct(F.flatten(F.collect_list(F.coalesce("urls", F.array().cast("array<string>"))))).alias(
            "urls"
        ),
    )
    pages = pages.join(sizes, "search_id", "left")
    k = F.when(F.col("skip") == 0, F.lit(0)).when(
        (F.col("skip") > 0) & (F.col("skip") % F.col("page_size") == 0),
        (F.col("skip") / F.col("page_size")).cast("int"),
    )
    return pages.withColumn("k", k).where(F.col("k").isNotNull())


def cutoffs(pages: DataFrame) -> DataFrame:
    """Where paging stopped, per (run, search).

    ``stop_k`` is the first page number that is not accepted and
    ``stop_reason`` says why: ``end`` (fetched, no listing link), ``failed``
    (stored but never fetched) or ``missing`` (no row at that offset).
    """
    present = pages.select("run_id", "search_id", "k")
    after_gap = (
        present.select("run_id", "search_id", (F.col("k") + 1).alias("k"))
        .join(present, ["run_id", "search_id", "k"], "left_anti")
        .groupBy("run_id", "search_id")
        .agg(F.min("k").alias("gap_after"))
    )
    stops = pages.groupBy("run_id", "search_id").agg(
        F.first("page_size").alias("page_size"),
        F.min("k").alias("min_k"),
        F.min(F.when(~F.col("fetched"), F.col("k"))).alias("failed_k"),
        F.min(F.when(F.col("fetched") & (F.size("urls") == 0), F.col("k"))).alias("end_k"),
    )
    stops = stops.join(after_gap, ["run_id", "search_id"], "left")
    missing_k = F.when(F.col("min_k") > 0, F.lit(0)).otherwise(F.col("gap_after"))
    stops = stops.withColumn("missing_k", missing_k)
    stop_k = F.least("missing_k", "failed_k", "end_k")
    reason = (
        F.when(F.col("stop_k") == F.col("end_k"), F.lit("end"))
        .when(F.col("stop_k") == F.col("failed_k"), F.lit("failed"))
        .otherwise(F.lit("missing"))
    )
    return (
        stops.withColumn("stop_k", stop_k)
        .withColumn("stop_reason", reason)
        .select(
            "run_id",
            "search_id",
            "page_size",
            "stop_k",
            (F.col("stop_k") * F.col("page_size")).cast("int").alias("stop_skip"),
            "stop_reason",
        )
    )


def searches_of(search_pages: DataFrame) -> DataFrame:
    """Every (run, search) with at least one stored row, even without a usable offset."""
    return search_pages.select("run_id", "search_id").distinct()


def pagination_cutoff(search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL) -> DataFrame:
    """Per (run, search): pages accepted, the stopping offset and why paging stopped."""
    pages = page_table(parse_search_pages(search_pages, marker, base), page_sizes(search_pages))
    stops = cutoffs(pages)
    out = searches_of(search_pages).join(stops, ["run_id", "search_id"], "left")
    # A search whose rows all sit at offsets outside its paging sequence has
    # no page 0: it stops there as missing.
    return out.select(
        "run_id",
        "search_id",
        F.coalesce("stop_k", F.lit(0)).cast("int").alias("pages_accepted"),
        F.coalesce("stop_skip", F.lit(0)).cast("int").alias("stop_skip"),
        F.coalesce("stop_reason", F.lit("missing")).alias("stop_reason"),
    )


def skipped_runs(search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL) -> DataFrame:
    """Searches that stopped before their end: their runs are left out when state is advanced."""
    stops = pagination_cutoff(search_pages, marker, base).where("stop_reason <> 'end'")
    return stops.select("run_id", "search_id", "pages_accepted", "stop_reason")


class SearchCrawl:
    """The accepted pages of stored search results and what derives from them."""

    def __init__(
        self,
        search_pages: DataFrame,
        marker: str = LISTING_MARKER,
        base: str = BASE_URL,
        sizes: DataFrame | None = None,
        keep: bool = True,
        parsed: bool = False,
    ):
        """``sizes`` (search_id, page_size) must come from all runs when ``search_pages`` is a subset.

        Page-level rows (links only, no HTML) feed several branches; with
        ``keep`` they are written to a new folder and read back, so every page
        is parsed once. With ``parsed``, ``search_pages`` are rows that
        :func:`parse_search_pages` gave earlier.
        """
        self.search_pages = search_pages
        rows = search_pages if parsed else parse_search_pages(search_pages, marker, base)
        sizes = page_sizes(search_pages) if sizes is None else sizes
        self.pages = page_table(rows, sizes)
        if keep:
            self.pages = write_and_read(self.pages, "search-pages")
        self.stops = cutoffs(self.pages)

    def accepted_pages(self) -> DataFrame:
        """Accepted pages: run, search, skip, k and their distinct listing URLs."""
        return (
            self.pages.join(self.stops.select("run_id", "search_id", "stop_k"), ["run_id", "search_id"])
            .where(F.col("stop_k").isNull() | (F.col("k") < F.col("stop_k")))
            .select("run_id", "search_id", "skip", "k", "urls")
        )

    def accepted_links(self) -> DataFrame:
        """One row per (run, search, skip, url) on accepted pages."""
        return explode_rows(self.accepted_pages(), "urls", "url", "run_id", "search_id", "skip")

    def run_completeness(self) -> DataFrame:
        """Per run with stored pages: searches, searches that reached their end, complete."""
        per_search = searches_of(self.search_pages).join(
            self.stops.select("run_id", "search_id", "stop_reason"), ["run_id", "search_id"], "left"
        )
        return per_search.groupBy("run_id").agg(
            F.count("*").cast("int").alias("searches"),
            F.count_if(F.col("stop_reason") == "end").cast("int").alias("searches_complete"),
        ).withColumn(
            "complete",
            (F.col("searches") > 0) & (F.col("searches_complete") == F.col("searches")),
        )

    def snapshot(self) -> DataFrame:
        """Distinct (run_id, url) over accepted pages, with the run's ``complete`` flag."""
        urls = self.accepted_links().select("run_id", "url").distinct()
        return urls.join(self.run_completeness().select("run_id", "complete"), "run_id", "left").select(
            "run_id", "url", F.coalesce("complete", F.lit(False)).alias("complete")
        )


def link_extract(search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL) -> DataFrame:
    """Distinct resolved listing links of every fetched search page."""
    parsed = parse_search_pages(search_pages, marker, base)
    return explode_rows(parsed, "urls", "url", *PAGE_KEY).distinct()


def url_resolve(search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL) -> DataFrame:
    """Distinct listing hrefs on successful search pages, with the URL each resolves to."""
    pages = spread(search_pages.where(is_success(F.col("http_status")) & F.col("html").isNotNull()))
    hrefs = explode_rows(pages, marker_hrefs(F.col("html"), marker), "href").distinct()
    return hrefs.select("href", resolve_url(F.col("href"), base).alias("url"))


def discover_snapshot(search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL) -> DataFrame:
    """Listing URLs visible in each run, flagged by whether all the run's searches reached their end."""
    return SearchCrawl(search_pages, marker, base).snapshot()


def discovery_progress(search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL) -> DataFrame:
    """Per accepted page: links on it, links new to the run, and the run's running total.

    Pages of a run are ordered by (search_id, skip). A URL is new on the
    first page of the run that shows it.
    """
    crawl = SearchCrawl(search_pages, marker, base)
    links = crawl.accepted_links()
    first_page = links.groupBy("run_id", "url").agg(
        F.min(F.struct("search_id", "skip")).alias("first")
    )
    new_per_page = first_page.groupBy("run_id", F.col("first.search_id").alias("search_id"),
                                      F.col("first.skip").alias("skip")).agg(
        F.count("*").alias("new_links")
    )
    pages = crawl.accepted_pages().select(*PAGE_KEY, F.size("urls").cast("int").alias("page_links"))
    pages = pages.join(new_per_page, PAGE_KEY, "left").withColumn(
        "new_links", F.coalesce("new_links", F.lit(0)).cast("int")
    )
    # A run's total so far: that of its earlier searches, one row each, and that
    # within the search, so that a run's pages need not meet in one task.
    earlier = Window.partitionBy("run_id").orderBy("search_id").rowsBetween(Window.unboundedPreceding, -1)
    searches = pages.groupBy("run_id", "search_id").agg(F.sum("new_links").alias("found"))
    searches = searches.select("run_id", "search_id", F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("run_id", "search_id").orderBy("skip").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return pages.join(searches, ["run_id", "search_id"]).select(
        *PAGE_KEY,
        "page_links",
        "new_links",
        (F.col("before") + F.sum("new_links").over(within)).cast("bigint").alias("running_total"),
    )


def snapshot_urls(search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL) -> DataFrame:
    """Per run with stored pages: accepted pages, links on them and distinct URLs."""
    crawl = SearchCrawl(search_pages, marker, base)
    links = crawl.accepted_links()
    pages = crawl.accepted_pages().groupBy("run_id").agg(
        F.count("*").alias("pages_accepted"),
        F.sum(F.size("urls")).alias("links_total"),
    )
    urls = links.groupBy("run_id").agg(F.count_distinct("url").alias("url_count"))
    runs = search_pages.select("run_id").distinct()
    return (
        runs.join(pages, "run_id", "left")
        .join(urls, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("pages_accepted", F.lit(0)).cast("bigint").alias("pages_accepted"),
            F.coalesce("links_total", F.lit(0)).cast("bigint").alias("links_total"),
            F.coalesce("url_count", F.lit(0)).cast("bigint").alias("url_count"),
        )
    )


def snapshot_completeness(
    crawl_runs: DataFrame, search_pages: DataFrame, marker: str = LISTING_MARKER, base: str = BASE_URL
) -> DataFrame:
    """Per crawl run: searches, searches that reached their end, complete, stopped, snapshot size.

    A run is complete only when it has searches and all of them ended
    normally; state updates refuse incomplete runs unless partial runs are
    allowed.
    """
    crawl = SearchCrawl(search_pages, marker, base)
    sizes = crawl.accepted_links().groupBy("run_id").agg(F.count_distinct("url").alias("snapshot_urls"))
    return (
        crawl_runs.select("run_id", "finished_at")
        .join(crawl.run_completeness(), "run_id", "left")
        .join(sizes, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("searches", F.lit(0)).cast("int").alias("searches"),
            F.coalesce("searches_complete", F.lit(0)).cast("int").alias("searches_complete"),
            F.coalesce("complete", F.lit(False)).alias("complete"),
            F.col("finished_at").isNull().alias("stopped"),
            F.coalesce("snapshot_urls", F.lit(0)).cast("bigint").alias("snapshot_urls"),
        )
    )
