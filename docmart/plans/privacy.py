"""Erase users for good: from all tables and marts, and from whatever earlier loads left behind.

First the users go on a list that every later load respects, so a stopped job is completed by running it
again.  Then each table is published anew without their rows; only months that hold such rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.dedup import dedup_first
from docmart.plans.loads import fresh_warehouse
from docmart.plans.marts import refresh_mart
from docmart.plans.pipeline import run_pipeline, table_counts
from docmart.session import scratch_dir
from docmart.sources.collections import scan_collection
from docmart.sources.schemas import (
    EVENTS_TABLE, ORDER_COL, PARTITION_COL, SESSIONS_TABLE, SUPPORT_EFFICIENCY_TABLE, TICKETS_TABLE,
    USER_ACTIVITY_TABLE, USERS_TABLE,
)
from docmart.sources.warehouse import Warehouse

DEFAULT_USERS = ("user_007", "user_003")


def erased_events(wh: Warehouse, source_dir: str) -> DataFrame:
    """Keys of the event rows that belong to erased users.

    The event table has no user, so the winning source documents tell.
    """
    docs = scan_collection(wh.spark, source_dir, "event_logs").select(
        "event_id", F.col("timestamp").alias("event_ts"), F.col("details.user_id").alias("_user"), ORDER_COL)
    found = wh.without_erased(dedup_first(docs, EVENTS_TABLE.key), F.col("_user"), erased=True).select(*EVENTS_TABLE.key)
    path = scratch_dir(wh.spark, "erased-events")
    found.write.parquet(path)
    return wh.spark.read.schema(found.schema).parquet(path)


def erase(wh: Warehouse, source_dir: str, user_ids: Sequence[str]) -> None:
    """Erase users, matched exactly, from the warehouse, staged and replaced folders included.

    Afterwards the support mart holds only the groups of the tickets that remain.
    """
    wh.erase_from_now_on(list(user_ids))
    events = erased_events(wh, source_dir)
    by_user = lambda rows: wh.without_erased(rows, F.col("user_id"))
    by_event = lambda rows: rows.join(events, list(EVENTS_TABLE.key), "left_anti")
    for spec, kept in ((SESSIONS_TABLE, by_user), (TICKETS_TABLE, by_user), (EVENTS_TABLE, by_event)):
        wh.recover(spec)
        rows = wh.read(spec)
        gone = (rows.join(events, list(spec.key), "left_semi") if spec is EVENTS_TABLE
                else wh.without_erased(rows, F.col("user_id"), erased=True))
        months = [r[0] for r in gone.select(PARTITION_COL).distinct().collect()]
        if months:
            wh.replace_months(spec, months, kept(wh.read_months(spec, months)))
        wh.rewrite_leftovers(spec, kept)
    for spec in (USERS_TABLE, USER_ACTIVITY_TABLE):
        wh.recover(spec)
        wh.load(spec, wh.read(spec), mode="replace")  # loads leave out erased users
        wh.rewrite_leftovers(spec, by_user)
    refresh_mart(wh, SUPPORT_EFFICIENCY_TABLE.name, mode="replace")


def erase_users(spark: SparkSession, source_dir: str, user_ids: Sequence[str] = DEFAULT_USERS) -> DataFrame:
    """Rows per table before and after users were erased from a freshly filled warehouse."""
    wh = fresh_warehouse(spark)
    run_pipeline(wh, source_dir)
    before = {r.table_name: r.row_count for r in table_counts(wh).collect()}
    erase(wh, source_dir, user_ids)
    after = table_counts(wh)
    known = spark.createDataFrame(list(before.items()), "table_name string, rows_before long")
    return known.join(after, "table_name").select(
        "table_name", "rows_before", F.col("row_count").alias("rows_after"), (F.col("rows_before") - F.col("row_count")).alias("rows_erased"))
