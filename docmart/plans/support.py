"""Support desk analytics: backlog, first responses, message statistics and status moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.plans.loads import SECOND_LOADED_AT, loaded_table, table_rows, winners_of
from docmart.session import prepare


def _tickets(spark, source_dir):
    return loaded_table(spark, source_dir, "support_tickets")


def tickets_by_status(spark: SparkSession, source_dir: str, status: str = "open") -> DataFrame:
    """Loaded tickets whose status equals ``status`` exactly."""
    t = _tickets(spark, source_dir)
    return (t.where(F.col("status") == F.lit(status))
            .select("ticket_id", "created_at", "user_id", "issue_type", "updated_at", "resolution_hours"))


def ticket_backlog_daily(spark: SparkSession, source_dir: str, first_day: str = "2024-01-01",
                         last_day: str = "2024-04-30") -> DataFrame:
    """Open backlog at the end of every day of the period, per issue type, zeros included.

    A ticket is in the backlog from its creation day until the day its final 'closed' update
    lands (for good if it is not closed), so each ticket adds +1 and -1 markers and the backlog
    is a running sum per issue type over the days of the period.
    """
    t = _tickets(spark, source_dir).select(
        "issue_type", C.day_of("created_at").alias("c"), C.day_of("updated_at").alias("u"), "status")
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    closed = F.col("status") == "closed"
    opens = t.select("issue_type", F.greatest("c", lo).alias("day"), F.lit(1).alias("delta"))
    closes = (t.where(closed)
              .select("issue_type", F.greatest(F.greatest("u", "c"), lo).alias("day"), F.lit(-1).alias("delta")))
    deltas = (opens.unionByName(closes).where(F.col("day") <= hi)
              .groupBy("issue_type", "day").agg(F.sum("delta").alias("delta")))
    created = t.groupBy("issue_type", F.col("c").alias("day")).agg(F.count(F.lit(1)).alias("created"))
    types = t.select("issue_type").distinct()
    grid = types.select("issue_type", F.explode(F.sequence(lo, hi)).alias("day"))
    g = grid.join(deltas, ["issue_type", "day"], "left").join(created, ["issue_type", "day"], "left")
    run = Window.partitionBy("issue_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(F.col("day").alias("report_date"), "issue_type",
                    F.coalesce("created", F.lit(0)).cast("long").alias("created"),
                    F.sum(F.coalesce("delta", F.lit(0))).over(run).cast("long").alias("backlog"))


def ticket_first_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from creation to the first support reply, and messages per sender, per ticket.

    Messages without a timestamp are ignored throughout.
    """
    w = winners_of(prepare(spark), source_dir, "support_tickets")
    timed = F.filter(F.coalesce("messages", F.array()), lambda m: m["timestamp"].isNotNull())
    replies = F.filter(timed, lambda m: m["sender"] == "support")
    first = F.array_min(F.transform(replies, lambda m: m["timestamp"]))
    out = w.select("ticket_id", "created_at", first.alias("first_reply_at"),
                   F.size(F.filter(timed, lambda m: m["sender"] == "user")).cast("long").alias("user_messages"),
                   F.size(replies).cast("long").alias("support_messages"))
    minutes = C.int_div(C.micros("first_reply_at") - C.micros("created_at"), F.lit(60_000_000))
    return out.select("ticket_id", "created_at", "first_reply_at", minutes.alias("response_minutes"),
                      "user_messages", "support_messages")


def ticket_message_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages, empty texts and mean length in code points per issue type and sender."""
    w = winners_of(prepare(spark), source_dir, "support_tickets")
    m = w.select("issue_type", F.explode("messages").alias("m"))
    return (m.groupBy("issue_type", F.col("m.sender").alias("sender"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("m.message").isNull()).alias("empty_texts"),
                 F.avg(F.char_length("m.message").cast("double")).alias("avg_chars")))


def support_contact_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly share of active users who also opened a ticket that week (Monday weeks, UTC)."""
    prepare(spark)

    def week(c: str):
        return F.to_date(F.date_trunc("week", c))

    a = (loaded_table(spark, source_dir, "user_sessions")
         .select(week("start_time").alias("week_start"), "user_id").distinct()
         .withColumn("a", F.lit(1)))
    t = (_tickets(spark, source_dir)
         .select(week("created_at").alias("week_start"), "user_id").distinct()
         .withColumn("t", F.lit(1)))
    j = a.join(t, ["week_start", "user_id"], "full_outer")
    agg = j.groupBy("week_start").agg(
        F.count_if(F.col("a").isNotNull() & F.col("user_id").isNotNull()).alias("active_users"),
        F.count_if(F.col("t").isNotNull() & F.col("user_id").isNotNull()).alias("ticket_users"),
        F.count_if(F.col("a").isNotNull() & F.col("t").isNotNull() & F.col("user_id").isNotNull()).alias("both_users"))
    rate = F.when(F.col("active_users") > 0, F.col("both_users") / F.col("active_users"))
    return agg.select("week_start", "active_users", "ticket_users", "both_users",
                      rate.cast("double").alias("contact_rate"))


def ticket_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How statuses moved between the first load and the merge of the later ticket batch.

    A ticket that the batch does not hold keeps its status.
    """
    before = _tickets(spark, source_dir).select("ticket_id", "created_at", "status", "updated_at")
    batch = table_rows(spark, source_dir, "ticket_updates", SECOND_LOADED_AT, table_collection="support_tickets")
    newer = batch.select("ticket_id", "created_at", F.struct("status", "updated_at").alias("new"))
    merged = before.join(newer, ["ticket_id", "created_at"], "left")
    after = F.coalesce("new", F.struct("status", "updated_at"))
    return merged.groupBy(F.col("status").alias("from_status"), after["status"].alias("to_status")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(after["updated_at"] < F.col("updated_at")).alias("older_update"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
def _sql(name: str) -> str:
    from docmart.plans import loads
    return {"tickets": loads.TICKETS_TABLE_SQL, "after": loads.TICKETS_AFTER_UPDATE_SQL,
            "winners": loads.winners_sql("support_tickets"), "sessions": loads.SESSIONS_TABLE_SQL}[name]


TICKETS_BY_STATUS_SQL = f"""
SELECT ticket_id, created_at, user_id, issue_type, updated_at, resolution_hours FROM ({_sql('tickets')})
WHERE status = 'open'"""

TICKET_BACKLOG_DAILY_SQL = f"""
WITH t AS ({_sql('tickets')}),
g AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS d),
ty AS (SELECT DISTINCT issue_type FROM t)
SELECT g.d AS report_date, ty.issue_type,
  (SELECT count(*) FROM t WHERE t.issue_type = ty.issue_type
     AND CAST(timezone('UTC', t.created_at) AS DATE) = g.d) AS created,
  (SELECT count(*) FROM t WHERE t.issue_type = ty.issue_type
     AND timezone('UTC', t.created_at) < g.d + 1
     AND NOT (t.status = 'closed' AND timezone('UTC', t.updated_at) < g.d + 1)) AS backlog
FROM g, ty"""

TICKET_FIRST_RESPONSE_SQL = f"""
WITH w AS (SELECT ticket_id, created_at,
  list_filter(coalesce(messages, []), lambda m: m."timestamp" IS NOT NULL) AS ms FROM ({_sql('winners')})),
x AS (SELECT ticket_id, created_at,
  list_min(list_transform(list_filter(ms, lambda m: m.sender = 'support'), lambda m: m."timestamp")) AS first_reply_at,
  CAST(len(list_filter(ms, lambda m: m.sender = 'user')) AS BIGINT) AS user_messages,
  CAST(len(list_filter(ms, lambda m: m.sender = 'support')) AS BIGINT) AS support_messages FROM w)
SELECT ticket_id, created_at, first_reply_at,
  (epoch_us(first_reply_at) - epoch_us(created_at)) // 60000000 AS response_minutes,
  user_messages, support_messages FROM x"""

TICKET_MESSAGE_STATS_SQL = f"""
WITH m AS (SELECT issue_type, unnest(messages) AS m FROM ({_sql('winners')}))
SELECT issue_type, m.sender AS sender, count(*) AS messages,
  count(*) FILTER (WHERE m.message IS NULL) AS empty_texts, avg(length(m.message)) AS avg_chars
FROM m GROUP BY 1, 2"""

SUPPORT_CONTACT_RATE_SQL = f"""
WITH a AS (SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE) AS wk, user_id
           FROM ({_sql('sessions')})),
t AS (SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS wk, user_id
      FROM ({_sql('tickets')})),
w AS (SELECT wk FROM a UNION SELECT wk FROM t)
SELECT w.wk AS week_start,
  (SELECT count(*) FROM a WHERE a.wk = w.wk) AS active_users,
  (SELECT count(*) FROM t WHERE t.wk = w.wk) AS ticket_users,
  (SELECT count(*) FROM a JOIN t ON a.user_id = t.user_id AND a.wk = t.wk WHERE a.wk = w.wk) AS both_users,
  CASE WHEN (SELECT count(*) FROM a WHERE a.wk = w.wk) > 0 THEN
    (SELECT count(*) FROM a JOIN t ON a.user_id = t.user_id AND a.wk = t.wk WHERE a.wk = w.wk)
      / (SELECT count(*) FROM a WHERE a.wk = w.wk) END AS contact_rate
FROM w"""

TICKET_STATUS_CHANGES_SQL = f"""
SELECT b.status AS from_status, a.status AS to_status, count(*) AS tickets,
  count(*) FILTER (WHERE a.updated_at < b.updated_at) AS older_update
FROM ({_sql('tickets')}) b JOIN ({_sql('after')}) a ON a.ticket_id = b.ticket_id AND a.created_at = b.created_at
GROUP BY 1, 2"""
