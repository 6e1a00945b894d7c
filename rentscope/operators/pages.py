"""From stored listing detail pages to typed listing records.

A detail page may be stored several times for one run (a retry, a late
fetch). The usable rows are those with a 2xx status and a body; per
(run_id, url) the latest fetched one is used. Failed rows are set aside with
a reason so they can be inspected and fetched again.

Plan shape: pages are parsed in the task that scans them and only the few
extracted fields are shuffled for the per-(run, url) choice; the page bodies
never cross the network. Superseded copies are parsed too, which costs a
little CPU for the rare repeat but saves shuffling every body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import address as addr
from rentscope.functions.arrays import spread
from rentscope.functions.html import listing_fields_udf
from rentscope.params import ADDRESS_SELECTOR, INCLUDED_TITLE, PRICE_SELECTOR, SQFT_LABEL
from rentscope.sources.workspace import write_and_read

PAIR = ["run_id", "url"]


def usable(listing_pages: DataFrame) -> Column:
    return F.col("http_status").between(200, 299) & F.col("html").isNotNull()


def page_scan(listing_pages: DataFrame) -> DataFrame:
    """One successful page per (run_id, url): the latest fetched usable row."""
    ok = listing_pages.where(usable(listing_pages))
    latest = Window.partitionBy(*PAIR).orderBy(F.col("fetched_at").desc())
    return (
        ok.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .select("run_id", "url", "fetched_at", "html")
    )


def quarantine_bad_pages(listing_pages: DataFrame) -> DataFrame:
    """Every stored row not used for extraction, with the reason.

    ``request_failed`` (no status), ``http_error`` (not 2xx), ``empty_body``
    (2xx without a body) or ``superseded`` (usable, but a later copy of the
    same run and URL was used). Page bodies are not shuffled.
    """
    rows = listing_pages.select(
        "run_id", "url", "fetched_at", "http_status", F.col("html").isNotNull().alias("has_body")
    )
    ok = F.col("http_status").between(200, 299) & F.col("has_body")
    latest = Window.partitionBy(*PAIR, "_ok").orderBy(F.col("fetched_at").desc())
    rows = rows.withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumn(
        "_rn", F.row_number().over(latest)
    )
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("request_failed"))
        .when(~F.col("http_status").between(200, 299), F.lit("http_error"))
        .when(~F.col("has_body"), F.lit("empty_body"))
        .otherwise(F.lit("superseded"))
    )
    return rows.where(~F.col("_ok") | (F.col("_rn") > 1)).select(
        "run_id", "url", "fetched_at", "http_status", reason.alias("reason")
    )


def failed_fetches_per_run(listing_pages: DataFrame) -> DataFrame:
    """Per run: stored detail-page rows that could not be used."""
    return (
        listing_pages.where(~F.coalesce(usable(listing_pages), F.lit(False)))
        .groupBy("run_id")
        .agg(F.count("*").alias("failed_fetches"))
    )


def parsed_pages(
    listing_pages: DataFrame,
    address_selector: str = ADDRESS_SELECTOR,
    price_selector: str = PRICE_SELECTOR,
    sqft_label: str = SQFT_LABEL,
    included_title: str = INCLUDED_TITLE,
    keep: bool = False,
) -> DataFrame:
    """The latest usable page per (run_id, url), reduced to its extracted fields.

    Columns: run_id, url, fetched_at, parsed, address_text, price_text,
    sqft_text, included. With ``keep`` the result (small: no page bodies)
    is written to a new folder and read back, so every page is parsed once.
    """
    fields = listing_fields_udf(address_selector, price_selector, sqft_label, included_title)
    ok = spread(listing_pages.where(usable(listing_pages)))
    extracted = ok.select("run_id", "url", "fetched_at", fields(F.col("html")).alias("f"))
    chosen = extracted.groupBy(*PAIR).agg(
        F.max_by(F.struct("fetched_at", "f"), F.col("fetched_at")).alias("c")
    )
    out = chosen.select(*PAIR, "c.fetched_at", "c.f.*")
    return write_and_read(out, "parsed-pages") if keep else out


def field_extract(listing_pages: DataFrame, **selectors) -> DataFrame:
    """Raw address text and price text of each chosen page (NULL when the element is absent)."""
    return parsed_pages(listing_pages, **selectors).select(*PAIR, "address_text", "price_text")


def labelled_cell_extract(listing_pages: DataFrame, **selectors) -> DataFrame:
    """Square-footage text of each chosen page."""
    return parsed_pages(listing_pages, **selectors).select(*PAIR, "sqft_text")


def section_list_extract(listing_pages: DataFrame, **selectors) -> DataFrame:
    """Items of the Included section of each chosen page, and their count."""
    pages = parsed_pages(listing_pages, **selectors)
    included = F.coalesce("included", F.array().cast("array<string>"))
    return pages.select(*PAIR, included.alias("included"), F.size(included).cast("int").alias("included_count"))


def records_from_parsed(pages: DataFrame) -> DataFrame:
    """Typed listing records from parsed pages; pages that failed to parse give no row."""
    pages = pages.where(F.col("parsed"))
    pages = addr.normalize(pages, "address_text", "address", "unit_details", keep_parts="unit_parts")
    included = F.coalesce("included", F.array().cast("array<string>"))
    return pages.select(
        *PAIR,
        F.col("address_text").alias("raw_address"),
        "address",
        "unit_details",
        "unit_parts",
        "price_text",
        "sqft_text",
        included.alias("included"),
        F.size(included).cast("int").alias("included_count"),
    )


def extract_listings(listing_pages: DataFrame, keep: bool = False, **selectors) -> DataFrame:
    """One typed listing record per (run_id, url) with a usable, parsable page.

    Columns: run_id, url, raw_address, address, unit_details, unit_parts,
    price_text, sqft_text, included, included_count.
    """
    return records_from_parsed(parsed_pages(listing_pages, keep=keep, **selectors))
