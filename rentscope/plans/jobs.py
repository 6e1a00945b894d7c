"""Named jobs over a folder of stored crawl tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; they are the
entry points a scheduler or notebook calls. Jobs about "the run" use the
earliest run of ``crawl_runs`` and its start time, and read that run's pages
only (the run filter reaches the Parquet scan). Jobs that write (state
versions, exports, stream progress) write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import address_match, addresses, catalog, details, display, enrich, geocode, history
from rentscope.operators import lifecycle, market, pages, places, replay, search, transit
from rentscope.params import LOST_STATUS
from rentscope.schemas import LIVE, LOST
from rentscope.sources import state as state_io
from rentscope.sources.tables import Tables, first_run, table_path
from rentscope.sources.workspace import new_job_dir


class Crawl:
    """The stored tables of one folder, and the pieces most jobs share."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.t = Tables(spark, tables_dir)
        self._all_runs: search.SearchCrawl | None = None

    # -- runs ------------------------------------------------------------
    @cached_property
    def first(self) -> tuple[int, object]:
        return first_run(self.t.crawl_runs)

    @property
    def run_id(self) -> int:
        return self.first[0]

    @property
    def run_ts(self):
        return self.first[1]

    # -- search pages ----------------------------------------------------
    def crawl(self, run_id: int | None = None) -> search.SearchCrawl:
        """Accepted search pages, of all runs or of one run (page sizes always from all runs)."""
        pages_all = self.t.search_pages
        if run_id is None:
            if self._all_runs is None:
                self._all_runs = search.SearchCrawl(pages_all)
            return self._all_runs
        sizes = search.page_sizes(pages_all.select("search_id", "skip"))
        return search.SearchCrawl(pages_all.where(F.col("run_id") == F.lit(run_id)), sizes=sizes)

    def snapshot(self, run_id: int | None = None) -> DataFrame:
        return self.crawl(run_id).snapshot()

    def completeness(self) -> DataFrame:
        return self.crawl().run_completeness()

    # -- listing pages ---------------------------------------------------
    def listing_pages(self, run_id: int | None = None) -> DataFrame:
        lp = self.t.listing_pages
        return lp if run_id is None else lp.where(F.col("run_id") == F.lit(run_id))

    def records(self, run_id: int | None = None) -> DataFrame:
        return pages.extract_listings(self.listing_pages(run_id), keep=True)

    def fetches(self) -> DataFrame:
        """Advertised details at all fetches: of new listings and of those visited again."""
        fetched = self.t.listing_pages.unionByName(self.t.recheck_pages)
        found = pages.parsed_pages(fetched, keep=True).where("parsed")
        included = F.coalesce("included", F.array().cast("array<string>")).alias("included")
        return found.select("run_id", "url", F.col("address_text").alias("raw_address"), "price_text", "sqft_text", included)

    def geocode_cache(self) -> DataFrame:
        return geocode.geocode_cache(self.t.geocode_responses)


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return addresses.catalog_raw_addresses(Tables(spark, d).catalog)


# -- address cleaning ------------------------------------------------------


def address_parentheticals(spark: SparkSession, d: str) -> DataFrame:
    return addresses.address_parentheticals(_raw(spark, d))


def address_unit_extract(spark: SparkSession, d: str) -> DataFrame:
    return addresses.address_unit_extract(_raw(spark, d))


def address_abbreviations(spark: SparkSession, d: str) -> DataFrame:
    return addresses.address_abbreviations(_raw(spark, d))


def address_tidy(spark: SparkSession, d: str) -> DataFrame:
    return addresses.address_tidy(_raw(spark, d))


def unit_dedup(spark: SparkSession, d: str) -> DataFrame:
    return addresses.unit_dedup(_raw(spark, d))


def normalize_addresses(spark: SparkSession, d: str) -> DataFrame:
    return addresses.normalize_addresses(_raw(spark, d))


# -- search pages ------------------------------------------------------------


def link_extract(spark: SparkSession, d: str) -> DataFrame:
    return search.link_extract(Tables(spark, d).search_pages)


def url_resolve(spark: SparkSession, d: str) -> DataFrame:
    return search.url_resolve(Tables(spark, d).search_pages)


def pagination_cutoff(spark: SparkSession, d: str) -> DataFrame:
    return search.pagination_cutoff(Tables(spark, d).search_pages)


def skipped_runs(spark: SparkSession, d: str) -> DataFrame:
    return search.skipped_runs(Tables(spark, d).search_pages)


def discover_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return search.discover_snapshot(Tables(spark, d).search_pages)


def discovery_progress(spark: SparkSession, d: str) -> DataFrame:
    return search.discovery_progress(Tables(spark, d).search_pages)


def snapshot_urls(spark: SparkSession, d: str) -> DataFrame:
    return search.snapshot_urls(Tables(spark, d).search_pages)


def snapshot_completeness(spark: SparkSession, d: str) -> DataFrame:
    t = Tables(spark, d)
    return search.snapshot_completeness(t.crawl_runs, t.search_pages)


# -- listing pages -------------------------------------------------------------


def page_scan(spark: SparkSession, d: str) -> DataFrame:
    return pages.page_scan(Tables(spark, d).listing_pages)


def quarantine_bad_pages(spark: SparkSession, d: str) -> DataFrame:
    """Writes the rows not used for extraction to their own table and returns it."""
    bad = pages.quarantine_bad_pages(Tables(spark, d).listing_pages)
    out = f"{new_job_dir(spark, 'quarantine')}/bad_pages"
    bad.write.partitionBy("reason").parquet(out)
    return spark.read.parquet(out).select("run_id", "url", "fetched_at", "http_status", "reason")


def field_extract(spark: SparkSession, d: str) -> DataFrame:
    return pages.field_extract(Tables(spark, d).listing_pages)


def labelled_cell_extract(spark: SparkSession, d: str) -> DataFrame:
    return pages.labelled_cell_extract(Tables(spark, d).listing_pages)


def section_list_extract(spark: SparkSession, d: str) -> DataFrame:
    return pages.section_list_extract(Tables(spark, d).listing_pages)


def extract_listings(spark: SparkSession, d: str) -> DataFrame:
    return Crawl(spark, d).records().drop("unit_parts")


# -- geocoding -------------------------------------------------------------------


def geocode_parse(spark: SparkSession, d: str) -> DataFrame:
    return geocode.geocode_parse(Tables(spark, d).geocode_responses)


def geocode_cache(spark: SparkSession, d: str) -> DataFrame:
    return Crawl(spark, d).geocode_cache()


def geocode_join(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return geocode.geocode_join(c.t.live_state, c.geocode_cache())


def _geocoded_records(c: Crawl) -> DataFrame:
    return geocode.geocode_listings(c.records().select("run_id", "url", "address"), c.geocode_cache())


def geocode_listings(spark: SparkSession, d: str) -> DataFrame:
    return _geocoded_records(Crawl(spark, d)).select("run_id", "url", "address", "lat", "lon", "geocoded")


# -- trip plans --------------------------------------------------------------------


def transit_status(spark: SparkSession, d: str) -> DataFrame:
    return transit.transit_status(Tables(spark, d).plan_responses)


def itinerary_flatten(spark: SparkSession, d: str) -> DataFrame:
    return transit.itinerary_flatten(Tables(spark, d).plan_responses)


def itinerary_cap(spark: SparkSession, d: str) -> DataFrame:
    return transit.itinerary_cap(Tables(spark, d).plan_responses)


def transit_leg_filter(spark: SparkSession, d: str) -> DataFrame:
    return transit.transit_leg_filter(transit.itinerary_flatten(Tables(spark, d).plan_responses))


def route_name(spark: SparkSession, d: str) -> DataFrame:
    legs = transit.transit_leg_filter(transit.itinerary_flatten(Tables(spark, d).plan_responses))
    return transit.route_names(legs)


def route_departures(spark: SparkSession, d: str) -> DataFrame:
    return transit.route_departures(Tables(spark, d).plan_responses)


def route_headway(spark: SparkSession, d: str) -> DataFrame:
    return transit.route_headway(Tables(spark, d).plan_responses)


def leg_headway(spark: SparkSession, d: str) -> DataFrame:
    return transit.leg_headway(Tables(spark, d).plan_responses)


def itinerary_summary(spark: SparkSession, d: str) -> DataFrame:
    return transit.itinerary_summary(Tables(spark, d).plan_responses)


def min_transfers_pick(spark: SparkSession, d: str) -> DataFrame:
    return transit.min_transfers_pick(Tables(spark, d).plan_responses)


def shortest_pick(spark: SparkSession, d: str) -> DataFrame:
    return transit.shortest_pick(Tables(spark, d).plan_responses)


def itinerary_display(spark: SparkSession, d: str) -> DataFrame:
    return display.itinerary_display(transit.itinerary_summary(Tables(spark, d).plan_responses))


def plan_dedup(spark: SparkSession, d: str) -> DataFrame:
    return transit.plan_dedup(Tables(spark, d).plan_responses)


def transit_metrics(spark: SparkSession, d: str) -> DataFrame:
    return transit.transit_metrics(Tables(spark, d).plan_responses).drop("run_id", "request_id")


def plan_outcomes_by_run(spark: SparkSession, d: str) -> DataFrame:
    return transit.plan_outcomes_by_run(Tables(spark, d).plan_responses)


def trip_keys(spark: SparkSession, d: str) -> DataFrame:
    return enrich.trip_keys(_geocoded_records(Crawl(spark, d)))


def transit_attach(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return enrich.transit_attach(enrich.trip_keys(_geocoded_records(c)), transit.transit_metrics(c.t.plan_responses))


def enrich_transit(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    out = enrich.enrich_transit(_geocoded_records(c), transit.transit_metrics(c.t.plan_responses))
    return out.select("run_id", "url", "lat", "lon", *transit.METRIC_COLUMNS)


# -- the saved search -------------------------------------------------------------------


def search_filter(spark: SparkSession, d: str) -> DataFrame:
    return catalog.search_filter(Tables(spark, d).catalog)


def search_page(spark: SparkSession, d: str) -> DataFrame:
    return catalog.search_page(Tables(spark, d).catalog)


# -- one run over the saved state ---------------------------------------------------------


def state_keys(spark: SparkSession, d: str) -> DataFrame:
    return lifecycle.state_keys(Tables(spark, d).live_state)


def new_urls(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return lifecycle.new_urls(c.snapshot(c.run_id), c.t.live_state)


def lost_urls(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return lifecycle.lost_urls(c.snapshot(c.run_id), c.t.live_state)


def still_live(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return lifecycle.still_live(c.t.live_state, c.snapshot(c.run_id)).select("url", "first_seen", "transit_status")


def newly_lost(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return lifecycle.newly_lost(c.t.live_state, c.snapshot(c.run_id)).select("url", "first_seen", "transit_status")


def drop_reappeared(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return lifecycle.drop_reappeared(c.t.lost_state, c.snapshot(c.run_id)).select("url", "first_seen", "lost_date")


def _stamped(c: Crawl) -> DataFrame:
    return lifecycle.stamp_first_seen(c.snapshot(c.run_id), c.t.live_state, c.records(c.run_id), c.run_ts)


def stamp_first_seen(spark: SparkSession, d: str) -> DataFrame:
    return _stamped(Crawl(spark, d)).select("url", "first_seen")


def stamp_lost(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    out = lifecycle.stamp_lost(c.t.live_state, c.snapshot(c.run_id), c.run_ts, LOST_STATUS)
    return out.select("url", "first_seen", "lost_date", "status")


def live_union(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    carried = lifecycle.still_live(c.t.live_state, c.snapshot(c.run_id)).select("url", "first_seen")
    return lifecycle.live_union(carried, _stamped(c).select("url", "first_seen")).select("url", "first_seen", "source")


def lost_union(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    s = c.snapshot(c.run_id)
    history_rows = lifecycle.drop_reappeared(c.t.lost_state, s).select("url", "first_seen", "lost_date", "status")
    new = lifecycle.stamp_lost(c.t.live_state, s, c.run_ts, LOST_STATUS).select(
        "url", "first_seen", "lost_date", "status"
    )
    return lifecycle.lost_union(history_rows, new).select("url", "first_seen", "lost_date", "status", "source")


def dedup_keep_last(spark: SparkSession, d: str) -> DataFrame:
    return lifecycle.dedup_keep_last_lost(Tables(spark, d).lost_state).select(
        "url", "first_seen", "lost_date", "status"
    )


def _advanced(c: Crawl) -> tuple[DataFrame, DataFrame]:
    records = c.records(c.run_id).drop("run_id", "unit_details")
    return lifecycle.advance_state(c.t.live_state, c.t.lost_state, c.snapshot(c.run_id), records, c.run_ts)


def advance_state(spark: SparkSession, d: str) -> DataFrame:
    return lifecycle.membership(*_advanced(Crawl(spark, d)))


def state_load(spark: SparkSession, d: str) -> DataFrame:
    """The saved tables read with their declared schema; a bad table fails the job."""
    live = state_io.load_table(spark, table_path(d, "live_state"), LIVE, "live_state")
    lost = state_io.load_table(spark, table_path(d, "lost_state"), LOST, "lost_state")
    return live.select("url", F.lit("live").alias("state"), "first_seen",
                       F.lit(None).cast("timestamp_ntz").alias("lost_date"), "transit_status").unionByName(
        lost.select("url", F.lit("lost").alias("state"), "first_seen", "lost_date", "transit_status")
    )


def state_save(spark: SparkSession, d: str) -> DataFrame:
    """Saves the run's next state as a new version after the saved one, and reads it back."""
    c = Crawl(spark, d)
    store = state_io.StateStore(spark, new_job_dir(spark, "state"))
    store.save(0, c.t.live_state, c.t.lost_state)
    live, lost = store.load(0)
    next_live, next_lost = lifecycle.advance_state(
        live, lost, c.snapshot(c.run_id), c.records(c.run_id).drop("run_id", "unit_details"), c.run_ts
    )
    store.save(c.run_id, next_live, next_lost)
    live, lost = store.load(c.run_id)
    return live.select(
        "url", F.lit("live").alias("state"), "first_seen", F.lit(None).cast("timestamp_ntz").alias("lost_date"),
        "transit_status",
    ).unionByName(lost.select("url", F.lit("lost").alias("state"), "first_seen", "lost_date", "transit_status"))


def listing_display(spark: SparkSession, d: str) -> DataFrame:
    return display.listing_display(Tables(spark, d).live_state)


def live_csv_export(spark: SparkSession, d: str) -> DataFrame:
    """Exports the saved Live table as CSV and returns the file read back."""
    shown = display.listing_display(Tables(spark, d).live_state)
    out = f"{new_job_dir(spark, 'export')}/live_csv"
    state_io.write_live_csv(shown, out)
    return state_io.read_live_csv(spark, out, shown.schema)


# -- history of the run snapshots ------------------------------------------------------------


def _spells(c: Crawl) -> history.Spells:
    return history.Spells(c.spark, c.snapshot(), c.completeness())


def listing_spells(spark: SparkSession, d: str) -> DataFrame:
    return _spells(Crawl(spark, d)).table()


def weekly_new(spark: SparkSession, d: str) -> DataFrame:
    return history.weekly_new(_spells(Crawl(spark, d)))


def time_active(spark: SparkSession, d: str) -> DataFrame:
    return history.time_active(_spells(Crawl(spark, d)))


def area_turnover(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return history.area_turnover(_spells(c), c.t.catalog)


def time_to_loss(spark: SparkSession, d: str) -> DataFrame:
    return history.time_to_loss(history.time_active(_spells(Crawl(spark, d))))


def time_to_loss_approx(spark: SparkSession, d: str) -> DataFrame:
    return history.time_to_loss_approx(history.time_active(_spells(Crawl(spark, d))))


def price_before_loss(spark: SparkSession, d: str) -> DataFrame:
    return history.price_before_loss(Tables(spark, d).lost_state)


def reappeared(spark: SparkSession, d: str) -> DataFrame:
    return history.reappeared(_spells(Crawl(spark, d)))


def run_transitions(spark: SparkSession, d: str) -> DataFrame:
    c = Crawl(spark, d)
    return history.run_transitions(spark, c.snapshot(), c.completeness())


def distinct_listings_approx(spark: SparkSession, d: str) -> DataFrame:
    return history.distinct_listings_approx(Crawl(spark, d).snapshot())


def listing_survival(spark: SparkSession, d: str) -> DataFrame:
    """How long listings stay on offer, those still listed included."""
    c = Crawl(spark, d)
    return history.listing_survival(_spells(c), c.t.catalog)


def turnover_nearby(spark: SparkSession, d: str) -> DataFrame:
    """Listing turnover within two kilometres of every place where a listing stood."""
    c = Crawl(spark, d)
    return places.turnover_nearby(_spells(c).table(), c.t.catalog)


def distinct_listings_by_period(spark: SparkSession, d: str) -> DataFrame:
    """Distinct listings of every period of runs, from one stored summary per run."""
    path = f"{new_job_dir(spark, 'run-sketches')}/sketches"
    history.store_run_sketches(Crawl(spark, d).snapshot(), path)
    return history.distinct_listings_by_period(spark.read.parquet(path))


def geocode_fallback(spark: SparkSession, d: str) -> DataFrame:
    """Coordinates of all listing addresses, also of those the geocoder knows in another spelling."""
    c = Crawl(spark, d)
    wanted = c.records().select("address").unionByName(c.t.live_state.select("address"))
    return address_match.geocode_fallback(wanted, c.geocode_cache())


# -- all runs folded over the saved state ------------------------------------------------------


def applied_runs(c: Crawl, allow_partial: bool = False) -> DataFrame:
    """Runs with stored search pages, in order, with their start time; incomplete ones skipped."""
    comp = c.completeness()
    present = c.t.search_pages.select("run_id").distinct()
    runs = comp.join(present, "run_id").join(c.t.crawl_runs.select("run_id", "started_at"), "run_id")
    if not allow_partial:
        runs = runs.where("complete")
    return runs.select("run_id", F.col("started_at").alias("run_ts"))


class Replay:
    """The fold of all applied runs over the saved state."""

    def __init__(self, c: Crawl, allow_partial: bool = False):
        self.c = c
        self.order = replay.RunOrder(c.spark, applied_runs(c, allow_partial))
        snap = c.snapshot()
        self.snapshots = snap.join(self.order.df.select("run_id"), "run_id", "left_semi")
        # Pages of skipped runs are left out before the costly parse.
        fetched = c.listing_pages().join(self.order.df.select("run_id"), "run_id", "left_semi")
        self.parsed = pages.parsed_pages(fetched, keep=True)
        self.extracted = self.parsed.where("parsed").select("run_id", "url")
        self.iv = replay.intervals(c.t.live_state, c.t.lost_state, self.snapshots, self.extracted, self.order)


def replay_state_history(spark: SparkSession, d: str) -> DataFrame:
    r = Replay(Crawl(spark, d))
    return replay.per_run(r.iv, r.order.df)


def _state_rows(c: Crawl) -> tuple[DataFrame, replay.RunOrder]:
    """Whole Live and Lost rows with the applied runs after which they held, and those runs."""
    from rentscope.plans.incremental import enriched_records

    r = Replay(c)
    added = pages.records_from_parsed(r.parsed)
    added = added.join(r.iv.select("url", F.col("origin_run").alias("run_id")), ["run_id", "url"], "left_semi")
    added = enriched_records(added, c.t.geocode_responses, c.t.plan_responses)
    return replay.interval_rows(r.iv, c.t.live_state, c.t.lost_state, added), r.order


def live_state_history(spark: SparkSession, d: str) -> DataFrame:
    """The whole Live and Lost tables, trip options included, as they stood after every applied run."""
    rows, order = _state_rows(Crawl(spark, d))
    return replay.full_rows_per_run(rows, order.df)


def _live_now(c: Crawl) -> DataFrame:
    """The Live rows after the last applied run; the saved ones if no run was applied."""
    rows, order = _state_rows(c)
    return rows.where((F.col("state") == "live") & (F.col("to_seq") == order.n)) if order.n else lifecycle.prior_live(
        c.t.live_state
    )


def rent_commute_frontier(spark: SparkSession, d: str) -> DataFrame:
    """Live listings that no other of their size beats on both rent and travel time."""
    c = Crawl(spark, d)
    return market.rent_commute_frontier(_live_now(c), c.t.catalog)


def loss_reasons(spark: SparkSession, d: str) -> DataFrame:
    """Why each listing that is lost after the last applied run is gone."""
    c = Crawl(spark, d)
    r = Replay(c)
    now = r.iv.where((F.col("state") == "lost") & (F.col("to_seq") == r.order.n))
    return catalog.loss_reasons(now if r.order.n else lifecycle.dedup_keep_last_lost(c.t.lost_state), c.t.catalog)


def listing_versions(spark: SparkSession, d: str) -> DataFrame:
    """Each listing's advertised details over time: one row per version."""
    return details.listing_versions(Crawl(spark, d).fetches())


def extraction_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Missing values per run and extracted field, against all earlier runs."""
    return details.extraction_gaps(Crawl(spark, d).fetches())


def price_changes(spark: SparkSession, d: str) -> DataFrame:
    """Later fetches of Live listings whose price differs from the one their Live row still shows."""
    c = Crawl(spark, d)
    r = Replay(c)
    added = r.parsed.where("parsed").select("run_id", "url", "price_text")
    rows = replay.interval_rows(r.iv, c.t.live_state, c.t.lost_state, added)
    return market.price_changes(rows, r.order, c.t.live_state, c.fetches())


def rent_trends(spark: SparkSession, d: str) -> DataFrame:
    """Listings on offer and their median rent, by week, area and bedrooms."""
    c = Crawl(spark, d)
    complete = c.snapshot().join(c.completeness().where("complete"), "run_id", "left_semi")
    return market.rent_trends(complete, c.fetches(), c.t.live_state, c.t.catalog)


def relisted_units(spark: SparkSession, d: str) -> DataFrame:
    """Units that vanished under one listing URL and came back under another."""
    c = Crawl(spark, d)
    return market.relisted_units(_spells(c), c.records(), c.t.live_state)


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    r = Replay(Crawl(spark, d))
    return replay.run_counts(r.iv, r.snapshots, r.order.df)


def run_incremental(spark: SparkSession, d: str) -> DataFrame:
    """One full run (the earliest) over the saved state; writes a state version and the Live export."""
    from rentscope.plans.incremental import run_incremental as run

    c = Crawl(spark, d)
    root = new_job_dir(spark, "run")
    result = run(spark, c.t, c, f"{root}/state", f"{root}/live_csv")
    return result.counts


# -- streams over the stored page tables ------------------------------------------------------


def fetch_health_windows(spark: SparkSession, d: str) -> DataFrame:
    from rentscope.streaming import streams

    return streams.fetch_health_windows(spark, table_path(d, "listing_pages"), new_job_dir(spark, "fetch_health"))


def page_ingest_stream(spark: SparkSession, d: str) -> DataFrame:
    from rentscope.streaming import streams

    return streams.page_ingest_stream(spark, table_path(d, "listing_pages"), new_job_dir(spark, "page_ingest"))


def listing_change_feed(spark: SparkSession, d: str) -> DataFrame:
    from rentscope.streaming import streams

    return streams.listing_change_feed(spark, table_path(d, "search_pages"), new_job_dir(spark, "change_feed"))


def lifecycle_stream(spark: SparkSession, d: str) -> DataFrame:
    from rentscope.streaming import streams

    t = Tables(spark, d)
    return streams.lifecycle_stream(
        spark,
        table_path(d, "search_pages"),
        table_path(d, "listing_pages"),
        new_job_dir(spark, "lifecycle"),
        t.crawl_runs,
        t.live_state,
        t.lost_state,
    )


def failed_fetches_by_run(spark: SparkSession, d: str) -> DataFrame:
    """Per run: stored detail-page rows that extraction could not use (no status, not 2xx, no body)."""
    return pages.failed_fetches_per_run(Tables(spark, d).listing_pages)
