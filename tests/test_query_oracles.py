"""Every query with reference SQL returns exactly the SQL's rows."""

import pytest

from compare import assert_same
from docmart.plans import (
    activity, business, capacity, catalog, copies, customers, loads, operations, quality, support,
)


ODD_SAFE = [
    (quality.check_table_constraints, quality.CHECK_TABLE_CONSTRAINTS_SQL),
    (quality.find_out_of_range_facts, quality.FIND_OUT_OF_RANGE_FACTS_SQL),
    (quality.route_facts_to_months, quality.ROUTE_FACTS_TO_MONTHS_SQL),
    (quality.duplicate_document_report, quality.DUPLICATE_DOCUMENT_REPORT_SQL),
    (quality.count_source_documents, quality.COUNT_SOURCE_DOCUMENTS_SQL),
    (quality.dedup_users_first, quality.DEDUP_USERS_FIRST_SQL),
    (quality.dedup_sessions_composite, quality.DEDUP_SESSIONS_COMPOSITE_SQL),
    (quality.session_duration_seconds, quality.SESSION_DURATION_SECONDS_SQL),
    (quality.ticket_resolution_hours, quality.TICKET_RESOLUTION_HOURS_SQL),
    (quality.flatten_event_documents, quality.FLATTEN_EVENT_DOCUMENTS_SQL),
    (quality.flatten_session_documents, quality.FLATTEN_SESSION_DOCUMENTS_SQL),
    (quality.conform_product_prices, quality.CONFORM_PRODUCT_PRICES_SQL),
    (activity.page_popularity_daily, activity.PAGE_POPULARITY_DAILY_SQL),
    (activity.top_pages, activity.TOP_PAGES_SQL),
    (activity.page_transition_counts, activity.PAGE_TRANSITION_COUNTS_SQL),
    (activity.action_funnel_daily, activity.ACTION_FUNNEL_DAILY_SQL),
    (activity.session_funnel_by_device, activity.SESSION_FUNNEL_BY_DEVICE_SQL),
    (activity.sessionize_event_logs, activity.SESSIONIZE_EVENT_LOGS_SQL),
    (activity.events_outside_sessions, activity.EVENTS_OUTSIDE_SESSIONS_SQL),
    (activity.events_by_type_daily, activity.EVENTS_BY_TYPE_DAILY_SQL),
    (activity.event_volume_anomalies, activity.EVENT_VOLUME_ANOMALIES_SQL),
    (support.ticket_first_response, support.TICKET_FIRST_RESPONSE_SQL),
    (support.ticket_message_stats, support.TICKET_MESSAGE_STATS_SQL),
    (catalog.product_price_changes, catalog.PRODUCT_PRICE_CHANGES_SQL),
    (operations.inject_duplicate_documents, operations.INJECT_DUPLICATE_DOCUMENTS_SQL),
    (operations.incremental_event_load, operations.INCREMENTAL_EVENT_LOAD_SQL),
    (business.revenue_by_landing_page, business.REVENUE_BY_LANDING_PAGE_SQL),
    (customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.abandoned_cart_reminders, customers.ABANDONED_CART_REMINDERS_SQL),
    (customers.tickets_after_purchase, customers.TICKETS_AFTER_PURCHASE_SQL),
    (capacity.concurrent_sessions_hourly, capacity.CONCURRENT_SESSIONS_HOURLY_SQL),
]


@pytest.mark.parametrize("query,sql", ODD_SAFE, ids=[q.__name__ for q, _ in ODD_SAFE])
def test_document_queries_match_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)
