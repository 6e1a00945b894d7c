"""Plan shape of every batch job: no pairwise joins, Python only where HTML is read."""

import pytest

from rentscope.plans import jobs

# Jobs whose plans read HTML through the pandas UDFs.
HTML_JOBS = {
    "link_extract", "url_resolve", "pagination_cutoff", "discover_snapshot", "discovery_progress", "snapshot_urls",
    "snapshot_completeness", "field_extract", "labelled_cell_extract", "section_list_extract", "extract_listings",
    "geocode_listings", "trip_keys", "transit_attach", "enrich_transit", "new_urls", "lost_urls", "still_live",
    "newly_lost", "drop_reappeared", "stamp_first_seen", "stamp_lost", "live_union", "lost_union", "advance_state",
    "listing_spells", "weekly_new", "time_active", "area_turnover", "time_to_loss", "time_to_loss_approx",
    "reappeared", "run_transitions", "distinct_listings_approx", "replay_state_history", "run_summary",
}

PLANNED = sorted(
    HTML_JOBS
    | {
        "address_parentheticals", "address_unit_extract", "address_abbreviations", "address_tidy", "unit_dedup",
        "normalize_addresses", "page_scan", "geocode_parse", "geocode_cache", "geocode_join", "transit_status",
        "itinerary_flatten", "itinerary_cap", "transit_leg_filter", "route_name", "route_departures",
        "route_headway", "leg_headway", "itinerary_summary", "min_transfers_pick", "shortest_pick",
        "itinerary_display", "plan_dedup", "transit_metrics", "plan_outcomes_by_run", "search_filter",
        "search_page", "state_keys", "dedup_keep_last", "listing_display", "price_before_loss",
        "failed_fetches_by_run",
    }
)


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    python_nodes = plan.count("ArrowEvalPython") + plan.count("BatchEvalPython")
    if name not in HTML_JOBS:
        assert python_nodes == 0


@pytest.mark.parametrize(
    "name", ["itinerary_summary", "route_departures", "route_headway", "leg_headway", "min_transfers_pick",
             "shortest_pick", "itinerary_flatten", "transit_metrics"]
)
def test_plan_bodies_are_parsed_once(spark, small_dir, name):
    # An inferred or pushed-down filter would copy the JSON parse into its condition.
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
