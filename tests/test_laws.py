"""Queries without a fixed answer are checked against their stated laws or a brute force."""

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_rows
from docmart.plans import activity, graph, loads, models


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def _sql_pdf(source, sql):
    cols, rows = duckdb_rows(source, sql)
    return pd.DataFrame(rows, columns=cols)


@pytest.mark.parametrize("scale", ["sf001", "sf01"])
def test_distinct_users_estimate_within_five_percent_and_exact_when_small(spark, request, scale):
    source = request.getfixturevalue(scale)
    got = _pdf(activity.approx_daily_distinct_users(spark, source))
    exact = _sql_pdf(source, f"""SELECT CAST(timezone('UTC', start_time) AS DATE) AS activity_date, device_type,
        count(*) AS sessions, count(DISTINCT user_id) AS users FROM ({loads.SESSIONS_TABLE_SQL}) GROUP BY 1, 2""")
    m = got.merge(exact, on=["activity_date", "device_type"], how="outer", validate="one_to_one")
    assert len(m) == len(got) == len(exact)
    assert (m.sessions_x == m.sessions_y).all()
    small = m.users < 100
    assert (m.users_estimate[small] == m.users[small]).all()
    assert ((m.users_estimate - m.users).abs() <= 0.05 * m.users).all()


def test_duration_quantiles_are_observed_values_within_rank_bounds(spark, sf01):
    got = _pdf(activity.approx_session_duration_quantiles(spark, sf01))
    durations = _sql_pdf(sf01, f"SELECT device_type, session_duration_sec AS d FROM ({loads.SESSIONS_TABLE_SQL})")
    for _, row in got.iterrows():
        values = np.sort(durations[durations.device_type == row.device_type].d.to_numpy())
        n = len(values)
        assert row.sessions == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks), (col, v)
            assert any(abs(r - q * n) <= 0.01 * n + 1e-9 for r in ranks), (row.device_type, col)


def test_heavy_hitter_pages_obey_the_support_bounds(spark, sf01):
    got = _pdf(activity.approx_top_pages(spark, sf01)).set_index("page")
    true = _sql_pdf(sf01, f"SELECT unnest(pages_visited) AS page FROM ({loads.winners_sql('user_sessions')})")
    counts = true.page.value_counts()
    total = counts.sum()
    must = set(counts[counts >= 0.01 * total].index)
    assert must <= set(got.index)
    for page, row in got.iterrows():
        assert counts[page] >= 0.009 * total
        assert abs(row.visits_estimate - counts[page]) <= 0.001 * total


def test_pagerank_matches_a_dense_power_iteration(spark, sf001):
    got = _pdf(graph.page_rank(spark, sf001)).set_index("page").score
    w = _sql_pdf(sf001, f"""SELECT p[i] AS a, p[i + 1] AS b FROM (SELECT pages_visited AS p,
        unnest(range(1, len(pages_visited))) AS i FROM ({loads.winners_sql('user_sessions')})
        WHERE len(pages_visited) >= 2) WHERE p[i] <> p[i + 1]""")
    nodes = _sql_pdf(sf001, f"SELECT DISTINCT unnest(pages_visited) AS page FROM ({loads.winners_sql('user_sessions')})")
    pages = sorted(nodes.page)
    ix = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    m = np.zeros((n, n))
    for a, b in zip(w.a, w.b):
        m[ix[a], ix[b]] += 1
    out = m.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, 0.0, x).sum() / n
        flow = (x[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(axis=0)
        x = 0.15 / n + 0.85 * (flow + spread)
    assert set(got.index) == set(pages)
    assert abs(got.sum() - 1.0) < 1e-9
    assert np.allclose(got.loc[pages].to_numpy(), x, rtol=1e-6, atol=1e-9)


def test_resolution_model_beats_the_per_status_mean(spark, sf01):
    got = _pdf(models.predict_resolution_hours(spark, sf01))
    t = _sql_pdf(sf01, loads.TICKETS_TABLE_SQL)
    t["held"] = t.created_at.dt.day % 5 == 0
    t["h"] = t.resolution_hours.astype(float)
    means = t[~t.held].groupby("status").h.mean()
    test = t[t.held]
    baseline = (test.h - test.status.map(means).fillna(t[~t.held].h.mean())).abs().mean()
    assert len(got) == len(test)
    assert (got.actual - got.predicted).abs().mean() <= 1.05 * baseline


def test_issue_classifier_is_at_least_as_good_as_the_majority_label(spark, sf01):
    got = _pdf(models.predict_ticket_issue_type(spark, sf01))
    w = _sql_pdf(sf01, loads.winners_sql("support_tickets"))
    train = w[w.created_at.dt.day % 5 != 0]
    majority = train.issue_type.value_counts().idxmax()
    assert set(got.predicted) <= set(train.issue_type)
    assert len(got) == int((w.created_at.dt.day % 5 == 0).sum())
    assert (got.actual == got.predicted).mean() >= (got.actual == majority).mean()


def _auc(y, s):
    r = pd.Series(list(s)).rank().to_numpy()
    y = np.asarray(y)
    n1, n0 = y.sum(), len(y) - y.sum()
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_churn_scores_rank_at_least_nearly_as_well_as_session_counts(spark, sf01):
    got = _pdf(models.predict_user_churn(spark, sf01))
    frame = _pdf(models.churn_frame(loads.table_rows(spark, sf01, "users"),
                                    loads.table_rows(spark, sf01, "user_sessions")))
    m = got.merge(frame[["user_id", "sessions", "churned"]], on="user_id", suffixes=("", "_f"))
    assert len(m) == len(got)
    assert (m.churned == m.churned_f).all()
    assert m.score.between(0, 1).all()
    assert _auc(m.churned, m.score) >= 0.95 * _auc(m.churned, -m.sessions)


def test_behaviour_segments_cover_every_registered_user_once(spark, sf001):
    got = _pdf(models.user_behaviour_clusters(spark, sf001))
    users = _sql_pdf(sf001, loads.USERS_TABLE_SQL)
    assert sorted(got.user_id) == sorted(users.user_id)
    assert got.segment.between(0, 4).all()


def test_late_arrival_report_matches_a_plain_window_over_arrival_order(spark, sf01):
    from docmart.plans import quality
    got = _pdf(quality.late_arrival_report(spark, sf01))
    want = _sql_pdf(sf01, quality.LATE_ARRIVAL_REPORT_SQL)
    m = got.merge(want, on=["collection", "day"], suffixes=("", "_w"), validate="one_to_one")
    assert len(m) == len(got) == len(want)
    assert (m.documents == m.documents_w).all() and (m.late_documents == m.late_documents_w).all()
    assert np.allclose(m.max_delay_hours, m.max_delay_hours_w.astype(float))
    assert (m.p99_delay_hours <= m.max_delay_hours + 1e-12).all()
