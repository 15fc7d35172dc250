"""Golden cases for the loads, marts and the warehouse's staged publishing.

The documents are small rows made up for these tests: a first run, a second run with a changed
ticket, required fields missing, prices that overflow and stops in the middle of a publication.
"""

import datetime as dt

import pytest

from docmart.operators.validate import ConstraintViolation
from docmart.plans import loads, marts
from docmart.plans.operations import INCREMENTAL_EVENTS_TABLE, load_events_incrementally
from docmart.sources.collections import scan_collection
from docmart.sources.schemas import COLLECTIONS, SESSIONS_TABLE, USERS_TABLE
from docmart.sources.warehouse import Interrupted, Warehouse

UTC = dt.timezone.utc


def T(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, COLLECTIONS[name][0]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def run1(spark, tmp_path):
    src = str(tmp_path / "src")
    write(spark, src, "users", [
        ("user_001", "Анна", "a@example.com", T("2024-01-01 00:00:00"), 1),
        ("user_002", "Boris", "b@example.com", T("2024-01-02 00:00:00"), 2),
        ("user_001", "Later", None, T("2024-01-03 00:00:00"), 3),
    ])
    write(spark, src, "products", [
        ("prod_001", "Red Lamp", "home", 19.99, T("2024-01-01 00:00:00"), 1),
        ("prod_002", "Blue Book", "books", 1.005, T("2024-01-01 00:00:00"), 2),
        ("prod_001", "Red Lamp", "home", 5.0, T("2024-01-01 00:00:00"), 3),
    ])
    write(spark, src, "user_sessions", [
        ("s1", "user_001", T("2024-01-31 10:00:00"), T("2024-01-31 10:30:00"), ["/home", "/корзина"],
         ("mobile",), ["login", "search", "logout"], 1),
        ("s2", "user_001", T("2024-01-31 23:50:00"), T("2024-02-01 00:20:01"), ["/catalog"], None, None, 2),
        ("s1", "user_001", T("2024-01-31 10:00:00"), T("2024-01-31 11:00:00"), ["/home"], ("desktop",), ["login"], 3),
        ("s1", "user_002", T("2024-02-01 00:00:00"), T("2024-02-01 00:02:00"), [], (None,), ["login"], 4),
        ("s3", "user_001", T("2024-01-31 12:00:00.900000"), T("2024-01-31 12:00:02.100000"), ["/home"],
         ("tablet",), ["login"], 5),
    ])
    write(spark, src, "event_logs", [
        ("e1", T("2024-01-05 10:00:00"), "click", ("/home", None, "user_001"), 1),
        ("e1", T("2024-01-05 10:00:00"), "view", ("/cart", None, "user_001"), 2),
        ("e1", T("2024-01-05 10:01:00"), None, None, 3),
        ("e2", T("2024-01-05 10:02:00"), "search", (None, None, "user_001"), 4),
    ])
    created = T("2024-01-10 09:00:00")

    def ticket(tid, issue, status, secs, n, ord_):
        msgs = None if n is None else [("user" if i % 2 == 0 else "support", f"m{i}", created) for i in range(n)]
        return (tid, "user_001", status, issue, msgs, created, created + dt.timedelta(seconds=secs), ord_)

    write(spark, src, "support_tickets", [
        ticket("t1", "payment", "open", 3600, 2, 1), ticket("t2", "payment", "open", 3636, None, 2),
        ticket("t3", "bug", "in_progress", 9630, 3, 3), ticket("t4", "bug", "closed", 450, 1, 4),
        ticket("t1", "payment", "closed", 7200, 4, 5),
    ])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init_catalog()
    return spark, src, wh, ticket, tmp_path


def test_missing_required_field_fails_and_leaves_the_table_intact(run1):
    spark, src, wh, _, tmp_path = run1
    loads.load_collection(wh, src, "users")
    before = sorted(tuple(r) for r in wh.read("users").collect())
    bad = str(tmp_path / "bad")
    write(spark, bad, "users", [("user_003", "Vera", None, T("2024-01-05 00:00:00"), 1)])
    with pytest.raises(ConstraintViolation):
        loads.load_collection(wh, bad, "users")
    assert sorted(tuple(r) for r in wh.read("users").collect()) == before


def test_price_that_does_not_fit_fails_the_load(run1):
    spark, _, wh, _, tmp_path = run1
    bad = str(tmp_path / "bad")
    write(spark, bad, "products", [("prod_009", "Huge Safe", "home", 1e10, T("2024-01-01 00:00:00"), 1)])
    with pytest.raises(Exception):
        loads.load_collection(wh, bad, "products")
    assert wh.read("products").count() == 0


def test_a_later_broken_duplicate_never_fails_the_load(run1):
    spark, src, wh, _, _ = run1
    loads.load_collection(wh, src, "users")
    assert wh.read("users").count() == 2


def test_untouched_months_keep_their_files(run1):
    spark, src, wh, _, tmp_path = run1
    loads.load_collection(wh, src, "user_sessions")
    feb = f"{wh.table_dir(SESSIONS_TABLE)}/part_month=2024-02"
    files_before = sorted(p.name for p in (tmp_path / "wh" / "dds" / "user_sessions" / "part_month=2024-02").iterdir())
    jan_only = str(tmp_path / "jan")
    write(spark, jan_only, "user_sessions", [
        ("s9", "user_002", T("2024-01-20 10:00:00"), T("2024-01-20 10:10:00"), ["/home"], ("mobile",), ["login"], 1)])
    loads.load_collection(wh, jan_only, "user_sessions", loads.SECOND_LOADED_AT)
    files_after = sorted(p.name for p in (tmp_path / "wh" / "dds" / "user_sessions" / "part_month=2024-02").iterdir())
    assert files_before == files_after and wh.fs.exists(feb)
    assert wh.read(SESSIONS_TABLE).count() == 5


def test_an_empty_batch_changes_nothing(run1):
    spark, src, wh, _, tmp_path = run1
    loads.load_collection(wh, src, "user_sessions")
    empty = str(tmp_path / "empty")
    write(spark, empty, "user_sessions", [])
    loads.load_collection(wh, empty, "user_sessions")
    assert wh.read(SESSIONS_TABLE).count() == 4


@pytest.mark.parametrize("step", ["staged", "marked", "swapping:0"])
def test_a_stop_loses_no_row_of_an_unpartitioned_table(run1, step):
    spark, src, wh, _, tmp_path = run1
    loads.load_collection(wh, src, "users")
    more = str(tmp_path / "more")
    write(spark, more, "users", [("user_003", "Vera", "v@example.com", T("2024-02-01 00:00:00"), 9)])

    def stop(table, at):
        if at == step:
            raise Interrupted(at)

    with pytest.raises(Interrupted):
        loads.load_collection(Warehouse(spark, wh.root, stop_hook=stop), more, "users")
    resumed = Warehouse(spark, wh.root)
    resumed.init_catalog()
    known = {r.user_id for r in resumed.read("users").collect()}
    assert known == {"user_001", "user_002"} | (set() if step == "staged" else {"user_003"})
    loads.load_collection(resumed, more, "users")
    assert resumed.read("users").count() == 3


def test_a_stop_while_replacing_months_keeps_the_months_already_moved(run1):
    spark, src, wh, _, tmp_path = run1
    loads.load_collection(wh, src, "user_sessions")
    rows = wh.read(SESSIONS_TABLE)

    def stop(table, at):
        if at == "swapping:1":
            raise Interrupted(at)

    fresh = Warehouse(spark, str(tmp_path / "fresh"), stop_hook=stop)
    fresh.init_catalog()
    with pytest.raises(Interrupted):
        fresh.replace_months(SESSIONS_TABLE, ["2024-01", "2024-02"], rows)
    resumed = Warehouse(spark, fresh.root)
    resumed.init_catalog()
    assert resumed.read(SESSIONS_TABLE).count() == rows.count() == 4


def test_events_that_arrive_during_a_stop_are_loaded_once(spark, sf001, tmp_path):
    docs = scan_collection(spark, sf001, "event_logs").where("_ord <= 400").cache()
    source = f"{tmp_path}/source"
    docs.where("_ord <= 200").write.parquet(f"{source}/event_logs.parquet")
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    wh.init_catalog()
    with pytest.raises(Interrupted):
        load_events_incrementally(wh, source, 4, stop_after=2)
    docs.where("_ord > 200").write.mode("append").parquet(f"{source}/event_logs.parquet")
    assert load_events_incrementally(Warehouse(spark, wh.root), source, 4) == 5
    assert load_events_incrementally(Warehouse(spark, wh.root), source, 4) == 5
    rows = wh.read(INCREMENTAL_EVENTS_TABLE)
    assert rows.count() == docs.select("event_id", "timestamp").distinct().count()
    assert rows.where("last_increment = 5").count() == docs.where("_ord > 200").select("event_id", "timestamp").distinct().count()


def test_a_batch_that_replaces_all_rows_is_written_once(spark, tmp_path, monkeypatch):
    wh, written, write_rows = Warehouse(spark, str(tmp_path)), [], Warehouse._write
    monkeypatch.setattr(Warehouse, "_write", lambda self, df, spec, path, *mode: (written.append(path), write_rows(self, df, spec, path, *mode)))
    table = lambda ids: spark.createDataFrame([(f"u{i}", "Made up", "made-up@example.com", T("2024-01-01 00:00:00")) for i in ids], USERS_TABLE.schema)
    for ids in ([1, 2], [1, 2, 3], [3]):
        wh.load(USERS_TABLE, table(ids))
    assert [path.rsplit("/", 1)[1] for path in written] == ["batch", "batch", "batch", "merged"]
    assert sorted(r.user_id for r in wh.read(USERS_TABLE).collect()) == ["u1", "u2", "u3"]
