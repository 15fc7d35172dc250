"""Visitor activity: pages, funnels, devices, visits, retention and active users.

Inputs are the published fact rows (derived lazily from the collections with the same code the
loads use) or the collections' winning documents.  All of it is built-in aggregation: partial
aggregation before every shuffle, and no per-user window over a whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.operators.timeline import prefix_max, sessionize
from docmart.plans.loads import loaded_table, winners_of
from docmart.session import prepare

VISIT_GAP_SECONDS = 30 * 60


def _sessions(spark, source_dir):
    return loaded_table(spark, source_dir, "user_sessions")


def _session_winners(spark, source_dir):
    prepare(spark)
    return winners_of(spark, source_dir, "user_sessions")


# ---------------------------------------------------------------- pages
def page_visits(winners: DataFrame) -> DataFrame:
    """One row per page visit: (session key, day, position, page)."""
    return winners.select(
        "session_id", "start_time", C.day_of("start_time").alias("activity_date"),
        F.posexplode("pages_visited").alias("pos", "page"))


def page_popularity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily visits and visiting sessions per page path, pages compared exactly."""
    visits = page_visits(_session_winners(spark, source_dir))
    per_session = (visits.groupBy("activity_date", "page", "session_id", "start_time")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_session.groupBy("activity_date", "page")
            .agg(F.sum("n").cast("long").alias("visits"), F.count(F.lit(1)).alias("sessions")))


def top_pages(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k pages found in the most sessions; ties by page in code-point order."""
    winners = _session_winners(spark, source_dir)
    per_page = (winners.select(F.explode(F.array_distinct("pages_visited")).alias("page"))
                .groupBy("page").agg(F.count(F.lit(1)).alias("sessions")))
    top = per_page.orderBy(F.col("sessions").desc(), F.col("page").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("sessions").desc(), F.col("page").asc())))
    return ranked.select(F.col("rank").cast("int"), "page", "sessions")


def page_transitions(winners: DataFrame) -> DataFrame:
    """Consecutive page pairs of each session in stored order, equal neighbours included."""
    pairs = F.expr("transform(sequence(1, size(pages_visited) - 1), "
                   "i -> named_struct('from_page', pages_visited[i - 1], 'to_page', pages_visited[i]))")
    return (winners.where(F.size("pages_visited") >= 2)
            .select("session_id", "start_time", F.explode(pairs).alias("t"))
            .select("session_id", "start_time", "t.from_page", "t.to_page"))


def page_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often visitors move directly from one page to another, and in how many sessions."""
    t = page_transitions(_session_winners(spark, source_dir))
    per_session = t.groupBy("from_page", "to_page", "session_id", "start_time").agg(
        F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("from_page", "to_page").agg(
        F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("sessions"))


def action_funnel(winners: DataFrame, *by) -> DataFrame:
    """Sessions per group that viewed a product, then also carted, checked out and purchased."""
    def has(action: str):
        return F.coalesce(F.array_contains("actions", action), F.lit(False))

    viewed = has("view_product")
    carted = viewed & has("add_to_cart")
    checkout = carted & has("checkout_start")
    purchased = checkout & has("purchase")
    return (winners.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(viewed).alias("viewed"), F.count_if(carted).alias("carted"),
                 F.count_if(checkout).alias("checkout"), F.count_if(purchased).alias("purchased")))


def action_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily purchase funnel: viewed, carted, checkout, purchased, each implying the previous."""
    return action_funnel(_session_winners(spark, source_dir), C.day_of("start_time").alias("activity_date"))


def session_funnel_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily purchase funnel per device type, to compare conversion across devices."""
    return action_funnel(_session_winners(spark, source_dir), C.day_of("start_time").alias("activity_date"),
                         F.coalesce(F.col("device.type"), F.lit("unknown")).alias("device_type"))


# ---------------------------------------------------------------- sessions table
def device_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sessions, distinct users and total duration per device type."""
    s = _sessions(spark, source_dir)
    return (s.groupBy(C.day_of("start_time").alias("activity_date"), "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("user_id").alias("users"),
                 F.sum(F.col("session_duration_sec").cast("long")).alias("duration_sec")))


def session_start_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions and mean duration by ISO weekday (1 Monday) and UTC hour of start."""
    s = _sessions(spark, source_dir)
    return (s.groupBy((F.weekday("start_time") + 1).cast("int").alias("weekday"),
                      F.hour("start_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg(F.col("session_duration_sec").cast("double")).alias("avg_duration_sec")))


def sessions_of_user(spark: SparkSession, source_dir: str, user_id: str = "user_007") -> DataFrame:
    """Every loaded session of one account, matched exactly."""
    s = _sessions(spark, source_dir)
    return (s.where(F.col("user_id") == F.lit(user_id))
            .select("session_id", "start_time", "end_time", "session_duration_sec", "device_type",
                    "part_month"))


def approx_daily_distinct_users(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per day and device from mergeable HLL sketches.

    The sketches keep exact coupon lists while a group is small, so small counts are exact;
    with ``lg_k = 14`` the relative standard error of large ones is under 1%.
    """
    s = _sessions(spark, source_dir)
    return (s.groupBy(C.day_of("start_time").alias("activity_date"), "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_estimate")))


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of session duration per device from mergeable rank sketches.

    ``percentile_approx`` returns observed values whose rank error is at most ``n / accuracy``.
    """
    s = _sessions(spark, source_dir)
    q = F.percentile_approx("session_duration_sec", [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("device_type", "sessions", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_top_pages(spark: SparkSession, source_dir: str, support: float = 0.01) -> DataFrame:
    """Pages taking at least ``support`` of all page visits, with their visit counts.

    One pass keeps a frequency sketch of bounded size for each partition and merges them, so the
    long tail of distinct pages is never shuffled.
    """
    w = _session_winners(spark, source_dir)
    visits = w.select(F.explode("pages_visited").alias("page")).where("page is not null")
    most = math.ceil(1.2 / support)
    top = visits.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(page, {most}, {max(10_000, 10 * most)})").alias("top"))
    return (top.select("n", F.inline("top").alias("page", "visits_estimate"))
            .where(F.col("visits_estimate") >= F.col("n") * support).drop("n"))


# ---------------------------------------------------------------- active users
def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for every day of the period.

    A user active on day d counts in the L-day window of every day from d up to (not including)
    the earlier of d + L and its next active day, so each user-day becomes one interval and the
    distinct counts are running sums of +1/-1 markers: no user list is ever expanded per day.
    """
    s = _sessions(spark, source_dir)
    ud = s.select("user_id", C.day_of("start_time").alias("d")).distinct()
    nxt = ud.withColumn("nx", F.lead("d").over(Window.partitionBy("user_id").orderBy("d")))
    markers = []
    for name, length in (("dau", 1), ("wau", 7), ("mau", 30)):
        end = F.least(F.date_add("d", length), F.coalesce(F.col("nx"), F.date_add("d", length)))
        markers.append(nxt.select(F.lit(name).alias("k"), F.col("d").alias("day"), F.lit(1).alias("delta")))
        markers.append(nxt.select(F.lit(name).alias("k"), end.alias("day"), F.lit(-1).alias("delta")))
    m = markers[0]
    for x in markers[1:]:
        m = m.unionByName(x)
    daily = m.groupBy("day").agg(*[F.sum(F.when(F.col("k") == n, F.col("delta")).otherwise(0)).alias(n)
                                   for n in ("dau", "wau", "mau")])
    bounds = ud.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))
    grid = days.join(daily, days.activity_date == daily.day, "left")
    run = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select("activity_date", *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(run).cast("long").alias(n)
                                          for n in ("dau", "wau", "mau")])


def weekly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of users created in a week (Monday-based, UTC), how many start a session k weeks later."""
    prepare(spark)
    users = loaded_table(spark, source_dir, "users").select(
        "user_id", F.to_date(F.date_trunc("week", "created_at")).alias("cohort_week"))
    sizes = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (_sessions(spark, source_dir)
              .select("user_id", F.to_date(F.date_trunc("week", "start_time")).alias("wk")).distinct())
    joined = active.join(users, "user_id")
    offs = joined.select("cohort_week", "user_id",
                         (F.datediff("wk", "cohort_week") / 7).cast("int").alias("week_offset"))
    counts = (offs.where(F.col("week_offset") >= 0)
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


def user_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per registered user: visits, time spent, active days and tickets."""
    prepare(spark)
    users = loaded_table(spark, source_dir, "users").select("user_id")
    s = (_sessions(spark, source_dir).groupBy("user_id")
         .agg(F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
              F.count(F.lit(1)).alias("sessions"),
              F.sum(F.col("session_duration_sec").cast("long")).alias("duration_sec"),
              F.count_distinct(C.day_of("start_time")).alias("active_days")))
    t = (loaded_table(spark, source_dir, "support_tickets").groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("tickets")))
    out = users.join(s, "user_id", "left").join(t, "user_id", "left")
    return out.select("user_id", "first_start", "last_start",
                      F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                      F.coalesce("duration_sec", F.lit(0)).cast("long").alias("duration_sec"),
                      F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
                      F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"))


def orphan_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded sessions whose user_id matches no loaded user exactly."""
    prepare(spark)
    users = loaded_table(spark, source_dir, "users").select("user_id")
    s = _sessions(spark, source_dir).select("session_id", "start_time", "user_id")
    return s.join(users, "user_id", "left_anti").select("session_id", "start_time", "user_id")


def sessions_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded sessions starting strictly before their user's recorded creation time."""
    prepare(spark)
    users = loaded_table(spark, source_dir, "users").select("user_id", "created_at")
    s = _sessions(spark, source_dir).select("session_id", "start_time", "user_id")
    j = s.join(users, "user_id").where(F.col("start_time") < F.col("created_at"))
    lead = C.int_div(C.micros("created_at") - C.micros("start_time"), F.lit(1_000_000))
    return j.select("session_id", "start_time", "user_id", "created_at", lead.alias("lead_sec"))


# ---------------------------------------------------------------- events
def _event_winners(spark, source_dir):
    prepare(spark)
    return winners_of(spark, source_dir, "event_logs")


def events_by_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily event counts per loaded event type, and how many carry a page."""
    e = loaded_table(spark, source_dir, "event_logs")
    return (e.groupBy(C.day_of("event_ts").alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count("page_url").alias("with_page")))


def event_volume_anomalies(spark: SparkSession, source_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Days whose event count departs more than ``z_limit`` deviations from the week before."""
    e = loaded_table(spark, source_dir, "event_logs")
    daily = e.groupBy(C.day_of("event_ts").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    bounds = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    grid = (days.join(daily, days.event_date == daily.d, "left")
            .select("event_date", F.coalesce("n", F.lit(0)).cast("long").alias("events")))
    prior = Window.orderBy("event_date").rowsBetween(-7, -1)
    n_prior = F.count(F.lit(1)).over(prior)
    mean = F.when(n_prior == 7, F.avg(F.col("events").cast("double")).over(prior))
    sd = F.when(n_prior == 7, F.stddev_pop(F.col("events").cast("double")).over(prior))
    out = grid.select("event_date", "events", mean.alias("baseline_mean"), sd.alias("baseline_sd"))
    z = F.when(F.col("baseline_sd") > 0, (F.col("events") - F.col("baseline_mean")) / F.col("baseline_sd"))
    out = out.withColumn("z", z)
    return out.withColumn("is_anomaly", F.coalesce(F.abs("z") > F.lit(z_limit), F.lit(False)))


def sessionize_event_logs(spark: SparkSession, source_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Rebuild visits from winning events: a user's visit ends after a silence over 30 minutes."""
    e = _event_winners(spark, source_dir)
    ev = e.select(F.col("details.user_id").alias("user_id"), "timestamp", "event_id", "_ord",
                  F.col("details.page").alias("page")).where(F.col("user_id").isNotNull())
    return visits_of(ev, gap_seconds)


def visits_of(ev: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of (user_id, timestamp, event_id, _ord, page) events."""
    tagged = sessionize(ev, "user_id", "timestamp", gap_seconds, tie=["event_id", "_ord"])
    return (tagged.groupBy("user_id", "visit_start")
            .agg(F.max("timestamp").alias("visit_end"), F.count(F.lit(1)).alias("events"),
                 F.count_distinct("page").alias("pages")))


def events_outside_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning events of a user that fall in none of that user's sessions.

    A session covers [start, end]; one without an end, or ending before it starts, covers only
    its start.  Sessions and events are merged into one timeline per user: an event is inside
    when the largest end among sessions started at or before it reaches it.
    """
    prepare(spark)
    sw = winners_of(spark, source_dir, "user_sessions")
    ew = _event_winners(spark, source_dir)
    cover_end = F.when(F.col("end_time").isNull() | (F.col("end_time") < F.col("start_time")),
                       F.col("start_time")).otherwise(F.col("end_time"))
    sessions = sw.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("start_time").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("event_id"), cover_end.alias("cover_end"),
        F.col("start_time").alias("s_start"))
    events = ew.where(F.col("details.user_id").isNotNull()).select(
        F.col("details.user_id").alias("user_id"), F.col("timestamp").alias("t"), F.lit(1).alias("kind"),
        "event_id", F.lit(None).cast("timestamp").alias("cover_end"),
        F.lit(None).cast("timestamp").alias("s_start"))
    line = sessions.unionByName(events)
    marked = prefix_max(line, ["user_id"], "t", ["kind", "event_id"],
                        {"max_end": F.col("cover_end"), "last_start": F.col("s_start")})
    out = marked.where((F.col("kind") == 1) &
                       (F.col("max_end").isNull() | (F.col("max_end") < F.col("t"))))
    minutes = C.int_div(C.micros("t") - C.micros("last_start"), F.lit(60_000_000))
    return out.select("event_id", F.col("t").alias("timestamp"), "user_id",
                      minutes.alias("minutes_after_last_start"))


def hot_account_share(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Share of sessions, events and tickets taken by the k busiest accounts of each source.

    Counting is a partial aggregate, so a hot account never lands whole in one task; the top-k
    per source is a group limit that Spark also applies before the shuffle.
    """
    prepare(spark)
    sources = {
        "sessions": loaded_table(spark, source_dir, "user_sessions").select("user_id"),
        "events": _event_winners(spark, source_dir).select(F.col("details.user_id").alias("user_id")),
        "tickets": loaded_table(spark, source_dir, "support_tickets").select("user_id"),
    }
    per_user = None
    for name, df in sources.items():
        part = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(name))
        per_user = part if per_user is None else per_user.unionByName(part)
    totals = per_user.groupBy("source").agg(F.sum("rows").alias("total"))
    w = Window.partitionBy("source").orderBy(F.col("rows").desc(), F.col("user_id").asc())
    top = (per_user.where(F.col("user_id").isNotNull())
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return (top.join(totals, "source")
            .select("source", F.col("rank").cast("int"), "user_id", F.col("rows").cast("long"),
                    (F.col("rows") / F.col("total")).cast("double").alias("share")))


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Brute-force forms: self-joins and per-user windows are fine here, at test scale.
def _w(collection: str) -> str:
    from docmart.plans.loads import winners_sql
    return winners_sql(collection)


def _s() -> str:
    from docmart.plans.loads import SESSIONS_TABLE_SQL
    return SESSIONS_TABLE_SQL


def _t(collection: str) -> str:
    from docmart.plans import loads
    return {"users": loads.USERS_TABLE_SQL, "events": loads.EVENTS_TABLE_SQL,
            "tickets": loads.TICKETS_TABLE_SQL}[collection]


_DAY = "CAST(timezone('UTC', {c}) AS DATE)"
_SKEY = "session_id || '|' || CAST(epoch_us(start_time) AS VARCHAR)"

PAGE_POPULARITY_DAILY_SQL = f"""
WITH v AS (SELECT {_SKEY} AS skey, {_DAY.format(c='start_time')} AS d, unnest(pages_visited) AS page
           FROM ({_w('user_sessions')}))
SELECT d AS activity_date, page, count(*) AS visits, count(DISTINCT skey) AS sessions FROM v GROUP BY 1, 2"""

TOP_PAGES_SQL = f"""
WITH v AS (SELECT DISTINCT {_SKEY} AS skey, unnest(pages_visited) AS page FROM ({_w('user_sessions')})),
c AS (SELECT page, count(*) AS sessions FROM v GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, page) AS INTEGER) AS rank, page, sessions
FROM c ORDER BY sessions DESC, page LIMIT 10"""

PAGE_TRANSITION_COUNTS_SQL = f"""
WITH p AS (SELECT {_SKEY} AS skey, pages_visited AS p, unnest(range(1, len(pages_visited))) AS i
           FROM ({_w('user_sessions')}) WHERE len(pages_visited) >= 2)
SELECT p[i] AS from_page, p[i + 1] AS to_page, count(*) AS transitions, count(DISTINCT skey) AS sessions
FROM p GROUP BY 1, 2"""

ACTION_FUNNEL_DAILY_SQL = f"""
WITH f AS (SELECT {_DAY.format(c='start_time')} AS d,
  coalesce(list_contains(actions, 'view_product'), false) AS v,
  coalesce(list_contains(actions, 'add_to_cart'), false) AS c,
  coalesce(list_contains(actions, 'checkout_start'), false) AS k,
  coalesce(list_contains(actions, 'purchase'), false) AS p FROM ({_w('user_sessions')}))
SELECT d AS activity_date, count(*) AS sessions, count(*) FILTER (WHERE v) AS viewed,
  count(*) FILTER (WHERE v AND c) AS carted, count(*) FILTER (WHERE v AND c AND k) AS checkout,
  count(*) FILTER (WHERE v AND c AND k AND p) AS purchased FROM f GROUP BY 1"""

DEVICE_MIX_DAILY_SQL = f"""
SELECT {_DAY.format(c='start_time')} AS activity_date, device_type, count(*) AS sessions,
  count(DISTINCT user_id) AS users, CAST(sum(session_duration_sec) AS BIGINT) AS duration_sec
FROM ({_s()}) GROUP BY 1, 2"""

SESSION_START_HEATMAP_SQL = f"""
SELECT CAST(isodow(timezone('UTC', start_time)) AS INTEGER) AS weekday,
  CAST(hour(timezone('UTC', start_time)) AS INTEGER) AS hour, count(*) AS sessions,
  avg(session_duration_sec) AS avg_duration_sec FROM ({_s()}) GROUP BY 1, 2"""

SESSIONS_OF_USER_SQL = f"""
SELECT session_id, start_time, end_time, session_duration_sec, device_type, part_month
FROM ({_s()}) WHERE user_id = 'user_007'"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, {_DAY.format(c='start_time')} AS d FROM ({_s()})),
g AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM ud)
SELECT g.d AS activity_date,
  count(DISTINCT ud.user_id) FILTER (WHERE ud.d = g.d) AS dau,
  count(DISTINCT ud.user_id) FILTER (WHERE ud.d > g.d - 7) AS wau,
  count(DISTINCT ud.user_id) AS mau
FROM g LEFT JOIN ud ON ud.d <= g.d AND ud.d > g.d - 30 GROUP BY 1"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH u AS (SELECT user_id, CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS cw FROM ({_t('users')})),
sz AS (SELECT cw, count(*) AS n FROM u GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE) AS wk FROM ({_s()}))
SELECT u.cw AS cohort_week, CAST((a.wk - u.cw) // 7 AS INTEGER) AS week_offset, sz.n AS cohort_size,
  count(DISTINCT u.user_id) AS active_users
FROM u JOIN a ON a.user_id = u.user_id JOIN sz ON sz.cw = u.cw WHERE a.wk >= u.cw GROUP BY 1, 2, 3"""

USER_LIFETIME_SUMMARY_SQL = f"""
WITH s AS ({_s()}), t AS ({_t('tickets')})
SELECT u.user_id,
  (SELECT min(start_time) FROM s WHERE s.user_id = u.user_id) AS first_start,
  (SELECT max(start_time) FROM s WHERE s.user_id = u.user_id) AS last_start,
  (SELECT count(*) FROM s WHERE s.user_id = u.user_id) AS sessions,
  CAST(coalesce((SELECT sum(session_duration_sec) FROM s WHERE s.user_id = u.user_id), 0) AS BIGINT) AS duration_sec,
  (SELECT count(DISTINCT {_DAY.format(c='start_time')}) FROM s WHERE s.user_id = u.user_id) AS active_days,
  (SELECT count(*) FROM t WHERE t.user_id = u.user_id) AS tickets
FROM ({_t('users')}) u"""

ORPHAN_SESSIONS_SQL = f"""
SELECT session_id, start_time, user_id FROM ({_s()}) s
WHERE NOT EXISTS (SELECT 1 FROM ({_t('users')}) u WHERE u.user_id = s.user_id)"""

SESSIONS_BEFORE_SIGNUP_SQL = f"""
SELECT s.session_id, s.start_time, s.user_id, u.created_at,
  (epoch_us(u.created_at) - epoch_us(s.start_time)) // 1000000 AS lead_sec
FROM ({_s()}) s JOIN ({_t('users')}) u ON u.user_id = s.user_id WHERE s.start_time < u.created_at"""

EVENTS_BY_TYPE_DAILY_SQL = f"""
SELECT {_DAY.format(c='event_ts')} AS event_date, event_type, count(*) AS events, count(page_url) AS with_page
FROM ({_t('events')}) GROUP BY 1, 2"""

EVENT_VOLUME_ANOMALIES_SQL = f"""
WITH d AS (SELECT {_DAY.format(c='event_ts')} AS d, count(*) AS n FROM ({_t('events')}) GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM d),
x AS (SELECT g.d AS event_date, CAST(coalesce(d.n, 0) AS BIGINT) AS events FROM g LEFT JOIN d ON d.d = g.d),
y AS (SELECT event_date, events,
  CASE WHEN count(*) OVER w = 7 THEN avg(events) OVER w END AS baseline_mean,
  CASE WHEN count(*) OVER w = 7 THEN stddev_pop(events) OVER w END AS baseline_sd
  FROM x WINDOW w AS (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN baseline_sd > 0 THEN (events - baseline_mean) / baseline_sd END AS z,
  coalesce(abs(CASE WHEN baseline_sd > 0 THEN (events - baseline_mean) / baseline_sd END) > 3, false) AS is_anomaly
FROM y"""

SESSIONIZE_EVENT_LOGS_SQL = f"""
WITH e AS (SELECT details.user_id AS user_id, "timestamp" AS ts, event_id, _ord, details.page AS page
           FROM ({_w('event_logs')}) WHERE details.user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id, _ord) IS NULL
      OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id, _ord)) > 1800000000
      THEN 1 ELSE 0 END AS new_visit FROM e),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY user_id ORDER BY ts, event_id, _ord ROWS UNBOUNDED PRECEDING) AS vid FROM f)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(DISTINCT page) AS pages
FROM v GROUP BY user_id, vid"""

EVENTS_OUTSIDE_SESSIONS_SQL = f"""
WITH s AS (SELECT user_id, start_time,
  CASE WHEN end_time IS NULL OR end_time < start_time THEN start_time ELSE end_time END AS cover_end
  FROM ({_w('user_sessions')}) WHERE user_id IS NOT NULL),
e AS (SELECT event_id, "timestamp" AS ts, details.user_id AS user_id FROM ({_w('event_logs')})
      WHERE details.user_id IS NOT NULL)
SELECT e.event_id, e.ts AS "timestamp", e.user_id,
  (epoch_us(e.ts) - epoch_us((SELECT max(s.start_time) FROM s WHERE s.user_id = e.user_id AND s.start_time <= e.ts)))
    // 60000000 AS minutes_after_last_start
FROM e WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = e.user_id AND s.start_time <= e.ts AND e.ts <= s.cover_end)"""

HOT_ACCOUNT_SHARE_SQL = f"""
WITH src AS (
  SELECT 'sessions' AS source, user_id FROM ({_s()})
  UNION ALL SELECT 'events', details.user_id FROM ({_w('event_logs')})
  UNION ALL SELECT 'tickets', user_id FROM ({_t('tickets')})),
c AS (SELECT source, user_id, count(*) AS rows FROM src GROUP BY 1, 2),
tot AS (SELECT source, sum(rows) AS total FROM c GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY rows DESC, user_id) AS rank FROM c
      WHERE user_id IS NOT NULL)
SELECT r.source, CAST(r.rank AS INTEGER) AS rank, r.user_id, r.rows, r.rows / tot.total AS share
FROM r JOIN tot USING (source) WHERE r.rank <= 10"""

SESSION_FUNNEL_BY_DEVICE_SQL = f"""
WITH f AS (SELECT {_DAY.format(c='start_time')} AS d, coalesce(device.type, 'unknown') AS device_type,
  coalesce(list_contains(actions, 'view_product'), false) AS v,
  coalesce(list_contains(actions, 'add_to_cart'), false) AS c,
  coalesce(list_contains(actions, 'checkout_start'), false) AS k,
  coalesce(list_contains(actions, 'purchase'), false) AS p FROM ({_w('user_sessions')}))
SELECT d AS activity_date, device_type, count(*) AS sessions, count(*) FILTER (WHERE v) AS viewed,
  count(*) FILTER (WHERE v AND c) AS carted, count(*) FILTER (WHERE v AND c AND k) AS checkout,
  count(*) FILTER (WHERE v AND c AND k AND p) AS purchased FROM f GROUP BY 1, 2"""
