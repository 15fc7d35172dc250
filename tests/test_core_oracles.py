"""The loads and marts match their reference SQL at two scales."""

import pytest

from compare import assert_same
from docmart.plans import loads, marts

CASES = [
    (loads.load_users, loads.USERS_TABLE_SQL),
    (loads.load_products, loads.PRODUCTS_TABLE_SQL),
    (loads.load_user_sessions, loads.SESSIONS_TABLE_SQL),
    (loads.load_event_logs, loads.EVENTS_TABLE_SQL),
    (loads.load_support_tickets, loads.TICKETS_TABLE_SQL),
    (loads.upsert_products_batch, loads.PRODUCTS_AFTER_UPDATE_SQL),
    (loads.upsert_ticket_updates, loads.TICKETS_AFTER_UPDATE_SQL),
    (marts.build_user_activity_daily, marts.USER_ACTIVITY_DAILY_SQL),
    (marts.build_support_efficiency_daily, marts.SUPPORT_EFFICIENCY_DAILY_SQL),
    (marts.refresh_support_mart_replace, marts.SUPPORT_MART_REPLACE_SQL),
    (marts.refresh_support_mart_upsert, marts.SUPPORT_MART_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "sf01"])
def test_matches_reference_sql(spark, request, scale, query, sql):
    source = request.getfixturevalue(scale)
    assert_same(query(spark, source), source, sql)
