"""Management reports: the daily figures of the whole shop, and which entry pages bring revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.operators.dedup import dedup_first
from docmart.operators.intervals import latest_covering
from docmart.plans.loads import (
    EVENTS_TABLE_SQL, USERS_TABLE_SQL, fresh_warehouse, winners_of, winners_sql,
)
from docmart.plans.marts import SUPPORT_EFFICIENCY_DAILY_SQL, USER_ACTIVITY_DAILY_SQL
from docmart.plans.pipeline import run_pipeline
from docmart.session import prepare, scratch_dir
from docmart.sources.collections import scan_collection
from docmart.sources.schemas import COLLECTIONS, ORDER_COL

#: One row for each day; works on the declared warehouse tables in Spark.
DAILY_REPORT = """
SELECT report_date, sum(new_users) AS new_users, sum(active_users) AS active_users, sum(sessions) AS sessions,
  sum(duration_sec) AS duration_sec, sum(events) AS events, sum(tickets) AS tickets, sum(open_tickets) AS open_tickets
FROM (
  SELECT to_date(created_at) AS report_date, count(*) AS new_users, 0L AS active_users, 0L AS sessions, 0L AS duration_sec,
    0L AS events, 0L AS tickets, 0L AS open_tickets FROM dds.users GROUP BY 1
  UNION ALL
  SELECT activity_date, 0, count(*), sum(sessions_cnt), sum(total_session_duration_sec), 0, 0, 0
  FROM mart.user_activity_daily GROUP BY 1
  UNION ALL
  SELECT to_date(event_ts), 0, 0, 0, 0, count(*), 0, 0 FROM dds.event_logs GROUP BY 1
  UNION ALL
  SELECT report_date, 0, 0, 0, 0, 0, sum(tickets_cnt), sum(open_tickets_cnt) FROM mart.support_efficiency_daily GROUP BY 1)
GROUP BY report_date"""


def daily_business_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily job, then report each day from the stored tables and marts by their names."""
    wh = fresh_warehouse(spark)
    run_pipeline(wh, source_dir)
    wh.declare_tables()
    return spark.sql(DAILY_REPORT)


def revenue_by_landing_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, purchases and revenue by the sessions' first page and device.

    A purchase belongs to the latest session of its user that was open at the time.  Those without one make a
    row of their own, with neither page nor device.
    """
    prepare(spark)
    docs = scan_collection(spark, source_dir, "user_sessions").select(
        "session_id", "user_id", "start_time", "end_time", F.get("pages_visited", F.lit(0)).alias("landing_page"),
        F.coalesce(F.col("device.type"), F.lit("unknown")).alias("device_type"), ORDER_COL)
    path = scratch_dir(spark, "visits")
    dedup_first(docs, COLLECTIONS["user_sessions"][1]).drop(ORDER_COL).write.parquet(path)
    visits = spark.read.parquet(path)

    events = scan_collection(spark, source_dir, "event_logs").select(
        "event_id", "timestamp", "event_type", F.col("details.product_id").alias("product_id"), F.col("details.user_id").alias("user_id"), ORDER_COL)
    fits = F.abs("price") < 9_999_999_999.995
    prices = winners_of(spark, source_dir, "products").where(fits).select("product_id", C.to_price("price").alias("price"))
    bought = dedup_first(events, COLLECTIONS["event_logs"][1]).where("event_type = 'purchase'").join(prices, "product_id")
    path = scratch_dir(spark, "purchases")
    bought.select("event_id", "timestamp", "user_id", "price").write.parquet(path)
    bought = spark.read.parquet(path)

    key = ["event_id", "timestamp"]
    owner = latest_covering(bought, key, visits, "user_id", "timestamp", "start_time", "end_time", "session_id")
    sums = (bought.join(owner, key, "left").groupBy("session_id", "start_time")
            .agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue")))
    sums = sums.withColumn("revenue", F.col("revenue").cast("decimal(22,2)"))
    by_page = visits.join(sums, ["session_id", "start_time"], "left").groupBy("landing_page", "device_type").agg(
        F.count("*").alias("sessions"), F.count("purchases").alias("buying_sessions"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    nowhere = sums.where("session_id is null").select(
        F.lit(None).cast("string").alias("landing_page"), F.lit(None).cast("string").alias("device_type"),
        F.lit(0).cast("long").alias("sessions"), F.lit(0).cast("long").alias("buying_sessions"), "purchases", "revenue")
    return by_page.unionByName(nowhere)


# ------------------------------------------------------------------ reference SQL (DuckDB)
DAILY_BUSINESS_REPORT_SQL = f"""
WITH d AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date, 1 AS new_users, 0 AS active_users, 0 AS sessions,
    0 AS duration_sec, 0 AS events, 0 AS tickets, 0 AS open_tickets FROM ({USERS_TABLE_SQL})
  UNION ALL SELECT activity_date, 0, 1, sessions_cnt, total_session_duration_sec, 0, 0, 0 FROM ({USER_ACTIVITY_DAILY_SQL})
  UNION ALL SELECT CAST(timezone('UTC', event_ts) AS DATE), 0, 0, 0, 0, 1, 0, 0 FROM ({EVENTS_TABLE_SQL})
  UNION ALL SELECT report_date, 0, 0, 0, 0, 0, tickets_cnt, open_tickets_cnt FROM ({SUPPORT_EFFICIENCY_DAILY_SQL}))
SELECT report_date, CAST(sum(new_users) AS BIGINT) AS new_users, CAST(sum(active_users) AS BIGINT) AS active_users,
  CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(duration_sec) AS BIGINT) AS duration_sec, CAST(sum(events) AS BIGINT) AS events,
  CAST(sum(tickets) AS BIGINT) AS tickets, CAST(sum(open_tickets) AS BIGINT) AS open_tickets
FROM d GROUP BY 1"""

REVENUE_BY_LANDING_PAGE_SQL = f"""
WITH s AS (SELECT session_id, user_id, start_time, end_time, pages_visited[1] AS landing_page,
    coalesce(device.type, 'unknown') AS device_type FROM ({winners_sql('user_sessions')})),
p AS (SELECT e.event_id, e."timestamp" AS t, e.details.user_id AS user_id, CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2)) AS price
  FROM ({winners_sql('event_logs')}) e JOIN ({winners_sql('products')}) q ON e.details.product_id = q.product_id
  WHERE event_type = 'purchase' AND abs(price) < 9999999999.995),
o AS (SELECT p.*, s.session_id, s.start_time FROM p LEFT JOIN s ON s.user_id = p.user_id AND p.t BETWEEN s.start_time AND s.end_time
  QUALIFY row_number() OVER (PARTITION BY event_id, t ORDER BY s.start_time DESC NULLS LAST, s.session_id) = 1),
b AS (SELECT session_id, start_time, count(*) AS n, sum(price) AS r FROM o GROUP BY 1, 2)
SELECT landing_page, device_type, count(*) AS sessions, count(n) AS buying_sessions, CAST(coalesce(sum(n), 0) AS BIGINT) AS purchases,
  CAST(coalesce(sum(r), 0) AS DECIMAL(22,2)) AS revenue FROM s LEFT JOIN b USING (session_id, start_time) GROUP BY 1, 2
UNION ALL SELECT NULL, NULL, 0, 0, n, CAST(r AS DECIMAL(22,2)) FROM b WHERE session_id IS NULL"""
