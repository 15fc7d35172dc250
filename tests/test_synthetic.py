"""Generators: the same rows whatever the partitioning, and every value in its stated range."""

import datetime as dt

import pytest

from docmart.plans import synthetic as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fn", [S.generate_users, S.generate_products, S.generate_sessions,
                                S.generate_event_logs, S.generate_support_tickets])
def test_rows_do_not_depend_on_partition_count(spark, sf001, fn):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    a = _rows(fn(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
    b = _rows(fn(spark, sf001))
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert a == b


EPOCH = dt.datetime(2024, 1, 1)


def test_users_and_products_follow_their_ranges(spark, sf001):
    users = S.generate_users(spark, sf001, users_cnt=1234).collect()
    assert [u.user_id for u in sorted(users)][:2] == ["user_001", "user_002"]
    assert "user_1234" in {u.user_id for u in users}
    for u in users:
        assert u.name.strip() and u.email == u.user_id + "@example.com"
        delta = u.created_at - EPOCH
        assert dt.timedelta(0) <= delta <= dt.timedelta(days=20, minutes=1440)
        assert delta.seconds % 60 == 0
    products = S.generate_products(spark, sf001).collect()
    assert len(products) == 30
    for p in products:
        words = p.name.split(" ")
        assert len(words) == 2 and all(w[:1].isupper() for w in words)
        assert p.category in S.CATEGORIES
        assert 10 <= p.price <= 5000 and round(p.price, 2) == p.price
        assert (p.created_at - EPOCH).seconds == 0 and 0 <= (p.created_at - EPOCH).days <= 10


def test_sessions_events_and_tickets_follow_their_ranges(spark, sf001):
    sessions = S.generate_sessions(spark, sf001, days=10, users_cnt=50).collect()
    per_day = {}
    for s in sessions:
        day = int(s.session_id.split("_")[1])
        per_day[day] = per_day.get(day, 0) + 1
        assert 1000 <= int(s.session_id.split("_")[2]) <= 9999
        assert (s.start_time - EPOCH).days == day
        assert 2 <= (s.end_time - s.start_time).total_seconds() / 60 <= 90
        assert 2 <= len(s.pages_visited) <= 5 and len(set(s.pages_visited)) == len(s.pages_visited)
        assert set(s.pages_visited) <= set(S.PAGES) and set(s.actions) <= set(S.ACTIONS)
        assert 2 <= len(s.actions) <= 5 and len(set(s.actions)) == len(s.actions)
        assert s.device.type in S.DEVICES and 1 <= int(s.user_id[5:]) <= 50
    assert sorted(per_day) == list(range(10)) and all(20 <= n <= 50 for n in per_day.values())
    events = S.generate_event_logs(spark, sf001, days=10, users_cnt=50).collect()
    assert len(sessions) <= len(events) <= 4 * len(sessions)
    for e in events:
        assert e.event_type in S.EVENT_TYPES and 1 <= int(e.details.product_id[5:]) <= 30
        assert int(e.event_id.split("_")[3]) <= 3
    tickets = S.generate_support_tickets(spark, sf001, days=10).collect()
    for t in tickets:
        hours = (t.updated_at - t.created_at).total_seconds() / 3600
        assert 1 <= hours <= (24 if t.status == "open" else 72) and hours == int(hours)
        assert 2 <= len(t.messages) <= 6
        for i, m in enumerate(t.messages):
            assert m.sender == ("user" if i % 2 == 0 else "support")
            assert m.timestamp - t.created_at == dt.timedelta(hours=i) and m.message.strip()


def test_seeding_writes_nothing_when_sessions_exist(spark, sf001):
    counts = {r.collection: r.row_count for r in S.seed_sources_if_empty(spark, sf001).collect()}
    assert counts["user_sessions"] == spark.read.parquet(f"{sf001}/user_sessions.parquet").count()


def test_seeding_an_empty_folder_writes_all_five_collections(spark, tmp_path):
    counts = {r.collection: r.row_count
              for r in S.seed_sources_if_empty(spark, str(tmp_path), days=5, users_cnt=20, products_cnt=7).collect()}
    assert counts["users"] == 21 and counts["products"] == 8
    assert 5 * 20 + 1 <= counts["user_sessions"] <= 5 * 50 + 1
    assert counts["user_sessions"] <= counts["event_logs"]
    again = {r.collection: r.row_count for r in S.seed_sources_if_empty(spark, str(tmp_path)).collect()}
    assert again == counts
