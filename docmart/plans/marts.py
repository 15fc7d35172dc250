"""The two daily marts and their refresh.

Both are one partial-then-final hash aggregate over a few narrow columns of a fact table.  Means
are exact: integer totals and counts are combined once, so nothing is rounded twice.  Sums are
cast back to int and fail the job on overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.plans.loads import (
    SECOND_LOADED_AT, SESSIONS_TABLE_SQL, TICKETS_AFTER_UPDATE_SQL, TICKETS_TABLE_SQL, fresh_warehouse,
    load_collection,
)
from docmart.sources.schemas import (
    SESSIONS_TABLE, SUPPORT_EFFICIENCY_TABLE, TICKETS_TABLE, USER_ACTIVITY_TABLE,
)
from docmart.sources.warehouse import Warehouse


def user_activity_daily(sessions: DataFrame) -> DataFrame:
    """Per UTC start day and user: sessions, total and mean duration, pages and actions.

    A session crossing midnight counts wholly on its start day.
    """
    agg = (sessions
           .groupBy(C.day_of("start_time").alias("activity_date"), "user_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.col("session_duration_sec").cast("long")).alias("dur"),
                F.sum(F.col("pages_visited_count").cast("long")).alias("pages"),
                F.sum(F.col("actions_count").cast("long")).alias("actions")))
    return agg.select(
        "activity_date", "user_id",
        C.checked_int("n", "sessions_cnt").alias("sessions_cnt"),
        C.checked_int("dur", "total_session_duration_sec").alias("total_session_duration_sec"),
        C.rounded_mean("dur", "n", 100).alias("avg_session_duration_sec"),
        C.checked_int("pages", "pages_visited_total").alias("pages_visited_total"),
        C.checked_int("actions", "actions_total").alias("actions_total"),
    )


def support_efficiency_daily(tickets: DataFrame) -> DataFrame:
    """Per UTC creation day, issue type and status (as stored): count, mean hours, open count.

    "Open" means any status other than exactly 'closed'; since status is a grouping key the open
    count is either 0 or the ticket count.
    """
    hundredths = (F.col("resolution_hours") * 100).cast("long")
    agg = (tickets
           .groupBy(C.day_of("created_at").alias("report_date"), "issue_type", "status")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(hundredths).alias("h"),
                F.count_if(F.col("status") != "closed").alias("open")))
    return agg.select(
        "report_date", "issue_type", "status",
        C.checked_int("n", "tickets_cnt").alias("tickets_cnt"),
        C.rounded_mean("h", "n", 1).alias("avg_resolution_hours"),
        C.checked_int("open", "open_tickets_cnt").alias("open_tickets_cnt"),
    )


def refresh_mart(wh: Warehouse, mart: str, mode: str = "upsert", keep: bool = False) -> dict:
    """Recompute a mart from the warehouse's fact table and store it.

    ``upsert`` overwrites recomputed groups and keeps groups that no longer exist, as the daily
    job always has; ``replace`` stores only current groups.  ``keep`` allows the refresh to be undone.
    """
    if mart == USER_ACTIVITY_TABLE.name:
        fresh, spec = user_activity_daily(wh.read(SESSIONS_TABLE)), USER_ACTIVITY_TABLE
    else:
        fresh, spec = support_efficiency_daily(wh.read(TICKETS_TABLE)), SUPPORT_EFFICIENCY_TABLE
    return wh.load(spec, fresh, mode=mode, keep=keep)


def build_user_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sessions, then build and store the activity mart; returns the stored mart."""
    wh = fresh_warehouse(spark)
    load_collection(wh, source_dir, "user_sessions")
    refresh_mart(wh, USER_ACTIVITY_TABLE.name)
    return wh.read(USER_ACTIVITY_TABLE)


def build_support_efficiency_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the tickets, then build and store the support mart; returns the stored mart."""
    wh = fresh_warehouse(spark)
    load_collection(wh, source_dir, "support_tickets")
    refresh_mart(wh, SUPPORT_EFFICIENCY_TABLE.name)
    return wh.read(SUPPORT_EFFICIENCY_TABLE)


def _two_run_support_mart(spark: SparkSession, source_dir: str, mode: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    load_collection(wh, source_dir, "support_tickets")
    refresh_mart(wh, SUPPORT_EFFICIENCY_TABLE.name)
    load_collection(wh, source_dir, "ticket_updates", SECOND_LOADED_AT, table_collection="support_tickets")
    refresh_mart(wh, SUPPORT_EFFICIENCY_TABLE.name, mode=mode)
    return wh.read(SUPPORT_EFFICIENCY_TABLE)


def refresh_support_mart_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support mart after the second ticket batch, groups that emptied kept from run 1."""
    return _two_run_support_mart(spark, source_dir, "upsert")


def refresh_support_mart_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support mart after the second ticket batch, holding only current groups."""
    return _two_run_support_mart(spark, source_dir, "replace")


# ------------------------------------------------------------------ reference SQL (DuckDB)
def _rounded_mean_sql(total: str, n: str, scale: int) -> str:
    """Integer mean in hundredths, half away from zero, as a two-place decimal."""
    return (f"CAST(sign({total}) * ((2 * abs({total}) * {scale} + {n}) // (2 * {n})) / 100 "
            f"AS DECIMAL(12,2))")


def user_activity_daily_sql(sessions_sql: str) -> str:
    return f"""
SELECT CAST(timezone('UTC', start_time) AS DATE) AS activity_date, user_id,
  CAST(count(*) AS INTEGER) AS sessions_cnt,
  CAST(sum(session_duration_sec) AS INTEGER) AS total_session_duration_sec,
  {_rounded_mean_sql('CAST(sum(session_duration_sec) AS BIGINT)', 'count(*)', 100)} AS avg_session_duration_sec,
  CAST(sum(pages_visited_count) AS INTEGER) AS pages_visited_total,
  CAST(sum(actions_count) AS INTEGER) AS actions_total
FROM ({sessions_sql}) GROUP BY 1, 2"""


def support_efficiency_daily_sql(tickets_sql: str) -> str:
    return f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date, issue_type, status,
  CAST(count(*) AS INTEGER) AS tickets_cnt,
  {_rounded_mean_sql('CAST(sum(CAST(resolution_hours * 100 AS BIGINT)) AS BIGINT)', 'count(*)', 1)}
    AS avg_resolution_hours,
  CAST(count(*) FILTER (WHERE status <> 'closed') AS INTEGER) AS open_tickets_cnt
FROM ({tickets_sql}) GROUP BY 1, 2, 3"""


USER_ACTIVITY_DAILY_SQL = user_activity_daily_sql(SESSIONS_TABLE_SQL)
SUPPORT_EFFICIENCY_DAILY_SQL = support_efficiency_daily_sql(TICKETS_TABLE_SQL)
SUPPORT_MART_REPLACE_SQL = support_efficiency_daily_sql(TICKETS_AFTER_UPDATE_SQL)
SUPPORT_MART_UPSERT_SQL = f"""
WITH m1 AS ({SUPPORT_EFFICIENCY_DAILY_SQL}), m2 AS ({SUPPORT_MART_REPLACE_SQL})
SELECT * FROM m1 WHERE NOT EXISTS (SELECT 1 FROM m2 WHERE m2.report_date = m1.report_date
  AND m2.issue_type = m1.issue_type AND m2.status = m1.status)
UNION ALL SELECT * FROM m2"""
