"""Export files, search terms and forecasts; lines and addresses are made up, some broken on purpose."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from docmart.plans.forecast import forecast_support_load
from docmart.plans.loads import load_export
from docmart.plans.search import search_term, search_term_report
from docmart.sources.schemas import TICKETS_TABLE
from docmart.sources.warehouse import Warehouse

LINE = ('{"_id": {"$oid": "1"}, "status": "closed ", "_ord": %d, "ticket_id": "t1", "user_id": "u", "issue_type": "bug", '
        '"created_at": {"$date": "2024-01-31T10:00:00.123456Z"}, "updated_at": {"$date": "2024-01-31T11:30:00Z"}, '
        '"messages": [{"sender": "user", "timestamp": {"$date": "%s"}}]}')


def test_tickets_from_export_lines(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    wh.init_catalog()
    for name, text in {"a": LINE % (2, "2024-01-31T10:00:00Z"), "b": LINE.replace("bug", "refund") % (1, "2024-01-31T10:00:00.5Z")}.items():
        (tmp_path / "export").mkdir(exist_ok=True)
        (tmp_path / "export" / f"{name}.json").write_text(text + "\n")
    load_export(wh, f"{tmp_path}/export", "support_tickets")
    [r] = wh.read(TICKETS_TABLE).collect()
    assert (r.issue_type, r.status, r.messages_count, r.created_at.microsecond, str(r.resolution_hours)) == ("refund", "closed ", 1, 123456, "1.50")
    for broken in ("{", LINE.replace("Z", "?") % (1, "x"), (LINE % (1, "x")).replace('{"$date": "2024-01-31T11:30:00Z"}', "5")):
        (tmp_path / "export" / "c.json").write_text(broken + "\n")
        with pytest.raises(Exception):
            load_export(wh, f"{tmp_path}/export", "support_tickets")
        assert wh.read(TICKETS_TABLE).count() == 1


@pytest.mark.parametrize("page, term", [
    ("/search?q=Red+Lamp", "red lamp"), ("/search?a=q&q=%D0%9B%D0%B0%D0%BC%D0%BF%D0%B0&q=other", "лампа"),
    ("/search?q=100%&x=1", "100%"), ("/search?q=%C3%28%ff%E2%82%ac%zz#q=1", "%c3(%ff€%zz"), ("/search?q=%20%C2%A0+a%0A%E3%80%80b", "a b"),
    ("/search?q=+", None), ("/search?x=1#&q=2", None), ("/search", None), ("/searches?q=1", None), (None, None), ("/search?q=%F0%9F%98%80%2B", "😀+"),
    ("/search?q=%ED%A0%80", "%ed%a0%80"),
])
def test_search_terms(spark, page, term):
    assert spark.createDataFrame([(page,)], "page string").select(search_term(F.col("page"))).first()[0] == term


def test_search_report_counts(spark, sf001):
    got = {r.term: tuple(r)[1:] for r in search_term_report(spark, sf001).collect()}
    rows = duckdb.connect().sql(f"""SELECT pages_visited, actions FROM '{sf001}/user_sessions.parquet'
        QUALIFY row_number() OVER (PARTITION BY session_id, start_time ORDER BY _ord) = 1""").fetchall()
    pages = sorted({p for own, _ in rows for p in own or [] if p and p.startswith("/search?")})
    frame = spark.createDataFrame([(p,) for p in pages], "page string")
    terms = {r.page: r.term for r in frame.select("page", search_term(F.col("page")).alias("term")).collect()}
    expected = [Counter() for _ in range(4)]
    for own, actions in rows:
        found = [(terms.get(p), (own[i + 1:] or [None])[0]) for i, p in enumerate(own or []) if terms.get(p)]
        expected[0].update(t for t, _ in found)
        expected[1].update({t for t, _ in found})
        expected[2].update(t for t, after in found if (after or "").startswith("/product/"))
        expected[3].update({t for t, _ in found if "purchase" in (actions or [])})
    assert len(got) > 5 and got == {t: tuple(c[t] for c in expected) for t in expected[0]}


@pytest.mark.parametrize("scale", ["sf001", "sf01"])
def test_forecast_is_no_worse_than_repeating_two_weeks(spark, request, scale):
    source = request.getfixturevalue(scale)
    got = forecast_support_load(spark, source).toPandas()
    counts = dict(duckdb.connect().execute("SET TimeZone = 'UTC'").sql(f"""SELECT (CAST(CAST(created_at AS DATE) AS VARCHAR), issue_type), count(*) FROM (
        SELECT * FROM '{source}/support_tickets.parquet' QUALIFY row_number() OVER (PARTITION BY ticket_id, created_at ORDER BY _ord) = 1)
        GROUP BY 1""").fetchall())
    repeated = [counts.get((str(d.fromordinal(d.toordinal() - 14)), t), 0) for d, t in zip(got.report_date, got.issue_type)]
    assert len(got) == 14 * got.issue_type.nunique() and (got.predicted >= 0).all() and (got.actual > 0).any()
    assert list(got.actual) == [counts.get((str(d), t), 0) for d, t in zip(got.report_date, got.issue_type)]
    assert (got.predicted - got.actual).abs().mean() <= 1.05 * (got.actual - repeated).abs().mean()
