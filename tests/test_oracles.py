"""Reports compared with their reference SQL over the shared tables."""

import pytest

from listing_engine.plans import reports as r
from listing_engine.plans.oracles import ORACLE_SQL

from .compare import assert_same, duck

REPORTS = {
    "search_requests": r.search_requests_report,
    "stream_search_alerts": r.stream_search_alerts_report,
    "market_report": r.market_report,
    "time_on_market": r.time_on_market_report,
    "filter_area": r.filter_area_report,
    "filter_offering": r.filter_offering_report,
    "filter_price": r.filter_price_report,
    "filter_availability": r.filter_availability_report,
    "filter_construction_period": r.filter_construction_period_report,
    "filter_energy_label": r.filter_energy_label_report,
    "filter_object_type": r.filter_object_type_report,
    "filter_zoning": r.filter_zoning_report,
    "filter_listing_type": r.filter_listing_type_report,
    "filter_published": r.filter_published_report,
    "filter_text": r.filter_text_report,
    "search": r.search_report,
    "count_matches": r.count_matches_report,
    "facet_counts": r.facet_counts_report,
    "sort_results": r.sort_results_report,
    "page_results": r.page_results_report,
    "bucket_construction_year": r.bucket_construction_year_report,
    "require_listing_id": r.require_listing_id_report,
    "consolidate_price": r.consolidate_price_report,
    "hash_rows": r.hash_rows_report,
    "detect_changes_append": r.detect_changes_append_report,
    "latest_snapshot": r.latest_snapshot_report,
    "current_state": r.current_state_report,
    "link_current_snapshot": r.link_current_snapshot_report,
    "enqueue_active": r.enqueue_active_report,
    "evict_inactive": r.evict_inactive_report,
    "maintain_queue": r.maintain_queue_report,
    "claim_due": r.claim_due_report,
    "classify_responses": r.classify_responses_report,
    "backfill_listings": r.backfill_listings_report,
    "read_pages": r.read_pages_report,
    "flag_bad_captures": r.flag_bad_captures_report,
}


def test_every_oracle_has_a_report():
    assert set(ORACLE_SQL) == set(REPORTS)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(REPORTS[name](spark, root), duck(root), ORACLE_SQL[name], name)
