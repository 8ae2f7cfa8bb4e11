"""Every query that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from loket.plans import reports, streams, trends, writes
from oracle import diff, duck, rows_of_duck, rows_of_spark

# (query function, reference SQL) for every query plain SQL can state.
CASES = {
    name: (getattr(mod, name), getattr(sqlmod, sql))
    for mod, sqlmod, pairs in [
        (reports, reports, [(n, n.upper() + "_SQL") for n in [
            "organizer_order_summary", "order_summary", "order_details", "ticket_details", "category_details",
            "show_details", "seat_status", "filled_seats", "available_seats", "reassignable_seats",
            "resolve_promotions", "accounts_by_email", "order_list", "ticket_list", "category_list", "seat_list",
            "promotion_list", "artist_list", "artist_genres", "account_profiles", "show_list", "venue_list",
            "venue_options", "show_options", "category_options", "promotion_options", "order_options",
            "entity_labels", "order_display_fields", "order_price_quotes", "canonical_form_ids",
            "authorize_requests", "visible_orders", "seat_summary", "promotion_summary", "dashboard_counts",
            "show_quota", "show_sales", "category_sales", "promotion_performance", "organizer_daily_revenue",
            "integrity_audit", "rule_audit", "order_page_figures", "seat_page_figures", "promotion_page_figures",
            "show_occupancy", "viewer_order_figures",
        ]]),
        (trends, trends, [(n, n.upper() + "_SQL") for n in [
            "booking_curve", "customer_cohorts", "peak_demand", "fulfilment_gaps", "free_seat_blocks",
            "promotion_display_fields", "ticket_display_fields", "scoped_lookups", "shows_bought_together",
            "revenue_by_category", "order_status_history",
        ]]),
        (writes, writes, [(n, n.upper() + "_SQL") for n in [
            "load_snapshot", "ingest_request_logs", "place_orders", "order_outcome_daily", "update_orders",
            "delete_orders", "issue_tickets", "delete_tickets", "delete_categories", "create_seats", "delete_seats",
            "delete_promotions", "create_artists", "update_artists", "delete_artists", "update_profiles",
            "purge_account",
        ]]),
        (streams, writes, [(n, n.upper() + "_SQL") for n in [
            "stream_place_orders", "stream_issue_tickets", "stream_hourly_requests", "stream_order_updates",
        ]]),
    ]
    for name, sql in pairs
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert not diff(got, want), diff(got, want)
