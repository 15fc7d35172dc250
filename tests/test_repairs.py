"""Selected tasks, undone loads, erased users, tables by name and reads after a stop; all rows are made up."""

from __future__ import annotations

import random

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from docmart.operators.intervals import latest_covering
from docmart.plans import history, loads, privacy
from docmart.sources.schemas import SUPPORT_EFFICIENCY_TABLE, TICKETS_TABLE
from docmart.sources.warehouse import Interrupted, Warehouse
from test_warehouse import T, run1, write


def rows(wh, name):
    return sorted(map(repr, wh.read(name).collect()))


def stop_at(table, step):
    def stop(name, at):
        if (name, at) == (table, step):
            raise Interrupted(at)
    return stop


def files(folder):
    return sorted(str(p) for p in folder.rglob("*.parquet"))


STOPS = [(None, None), ("support_tickets", "marked"), ("support_tickets", "swapping:0"), ("support_efficiency_daily", "swapping:0")]


@pytest.mark.parametrize("table, step", STOPS)
def test_an_undone_load_leaves_no_trace(run1, table, step):
    spark, src, wh, ticket, tmp_path = run1
    history.load_tickets_undoably(wh, src, "support_tickets")
    both = [TICKETS_TABLE, SUPPORT_EFFICIENCY_TABLE]
    before = [rows(wh, spec) for spec in both]
    later = list(ticket("t9", "bug", "open", 60, 1, 2))
    later[5], later[6] = T("2024-03-01 00:00:00"), T("2024-03-02 00:00:00")
    write(spark, f"{tmp_path}/later", "support_tickets", [ticket("t3", "bug", "closed", 18000, 3, 1), tuple(later)])
    history.load_tickets_undoably(wh, f"{tmp_path}/later", "support_tickets", loads.SECOND_LOADED_AT)
    assert all(rows(wh, spec) != old for spec, old in zip(both, before))
    if table:
        with pytest.raises(Interrupted):
            history.undo_ticket_load(Warehouse(spark, wh.root, stop_hook=stop_at(table, step)))
        assert [rows(Warehouse(spark, wh.root), spec) for spec in both] == before  # readers already see the earlier state
    history.undo_ticket_load(Warehouse(spark, wh.root))
    assert [rows(wh, spec) for spec in both] == before
    history.undo_ticket_load(wh)  # the first load can be undone as well
    assert rows(wh, TICKETS_TABLE) == []
    with pytest.raises(ValueError, match="nothing kept"):
        history.undo_ticket_load(wh)


def test_a_load_that_kept_nothing_cannot_be_undone(run1):
    _, src, wh, _, _ = run1
    history.load_tickets_undoably(wh, src, "support_tickets")
    loads.load_collection(wh, src, "support_tickets")
    with pytest.raises(ValueError, match="support_tickets"):
        history.undo_ticket_load(wh)
    assert wh.read(TICKETS_TABLE).count() == 4


def test_erasing_report(spark, sf001):
    got = {r.table_name: r for r in privacy.erase_users(spark, sf001).collect()}
    assert len(got) == 7 and all(r.rows_before - r.rows_after == r.rows_erased for r in got.values())
    assert got["users"].rows_erased == 2 and got["products"].rows_erased == 0 < got["event_logs"].rows_erased


@pytest.mark.parametrize("step", ["marked", "swapping:0"])
def test_readers_never_see_an_empty_table_after_a_stop(run1, step):
    spark, src, wh, _, tmp_path = run1
    loads.load_collection(wh, src, "users")
    write(spark, f"{tmp_path}/more", "users", [("user_003", "Vera", "v@example.com", T("2024-02-01 00:00:00"), 9)])
    with pytest.raises(Interrupted):
        loads.load_collection(Warehouse(spark, wh.root, stop_hook=stop_at("users", step)), f"{tmp_path}/more", "users")
    assert Warehouse(spark, wh.root).read("users").count() == 3


def test_latest_covering_interval_equals_comparing_all(spark):
    rng = random.Random(9)
    moment = lambda: rng.choice([rng.randrange(-5_000, 60_000), rng.randrange(0, 40) * 1_000])
    spans = [(rng.choice("ab"), f"s{i}", (x := moment()), x + rng.choice([-5, 0, 1, 999, 1_000, 7_001, 30_000])) for i in range(200)]
    spans += [(None, "none", 0, 60_000), ("b", "s1b", *spans[1][2:]), ("c", "wide", -10**14, 10**14)]
    points = [(i, rng.choice(["a", "b", "c", "d", None]), moment()) for i in range(400)]
    time = lambda df, *names: df.withColumns({n: F.timestamp_micros(n) for n in names})
    got = latest_covering(time(spark.createDataFrame(points, "id int, user string, t long"), "t"), ["id"],
                          time(spark.createDataFrame(spans, "user string, name string, start long, end long"), "start", "end"),
                          "user", "t", "start", "end", "name").collect()
    expected = {}
    for i, user, t in points:
        own = [(-s, name) for u, name, s, e in spans if u == user and u is not None and s <= t <= e]
        if own:
            expected[i] = min(own)[1]
    assert len(expected) > 150 and {r.id: r.name for r in got} == expected
