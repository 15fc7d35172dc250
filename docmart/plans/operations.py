"""Warehouse operations around the daily loads: catalog, partial reads, backfills, quarantine,
exports, incremental loads with a checkpoint, and reconciliation of marts with their facts."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators.dedup import dedup_first
from docmart.plans.loads import (
    DEFAULT_LOADED_AT, SECOND_LOADED_AT, event_rows, fresh_warehouse, load_collection, loaded_table,
    session_rows, winners_of,
)
from docmart.plans.marts import refresh_mart, support_efficiency_daily, user_activity_daily
from docmart.session import checkpoint_root, prepare, scratch_dir
from docmart.sources.collections import collection_path, scan_collection
from docmart.sources.schemas import COLLECTIONS, EVENTS_TABLE, ORDER_COL, PARTITION_COL, SESSIONS_TABLE
from docmart.sources.warehouse import Interrupted, Warehouse

WAREHOUSE_BOUNDS = ("2024-01-01", "2024-05-01")


# ---------------------------------------------------------------- catalog
def init_warehouse_catalog(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Declare the layers and seven tables by name (twice, to show it is safe to repeat) and list them.

    The source collections' column types are read from their file footers (no rows) and must
    match the declared document schemas the loads read them with.
    """
    prepare(spark)
    for name in ("users", "products", "user_sessions", "event_logs", "support_tickets"):
        found = spark.read.parquet(collection_path(source_dir, name)).schema
        declared = {f.name: f.dataType for f in COLLECTIONS[name][0].fields}
        have = {f.name: f.dataType for f in found.fields}
        missing = [c for c in declared if c not in have]
        if missing:
            raise ValueError(f"{name}: missing columns {missing}")
        wrong = {c: have[c].simpleString() for c, t in declared.items() if have[c].simpleString() != t.simpleString()}
        if wrong:
            raise ValueError(f"{name}: columns of other types than declared: {wrong}")
    wh = Warehouse(spark, root or scratch_dir(spark, "warehouse"))
    wh.declare_tables()
    wh.declare_tables()
    specs = wh.init_catalog()
    rows = [(s.layer, s.name, ",".join(s.data_columns), ",".join(s.key),
             PARTITION_COL if s.partitioned else None) for s in specs]
    schema = "layer string, table_name string, columns string, key_columns string, partition_column string"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- partial reads and backfill
def read_sessions_months(spark: SparkSession, source_dir: str, months=("2024-02", "2024-03")) -> DataFrame:
    """Load the sessions table, then read back only the requested month partitions."""
    wh = fresh_warehouse(spark)
    load_collection(wh, source_dir, "user_sessions")
    return wh.read_months(SESSIONS_TABLE, list(months))


def backfill_session_month(spark: SparkSession, source_dir: str, month: str = "2024-03",
                           loaded_at_1=None, loaded_at_2=None) -> DataFrame:
    """Load all sessions, then reload one month's winners; only that month's folder is rewritten."""
    wh = fresh_warehouse(spark)
    load_collection(wh, source_dir, "user_sessions", loaded_at_1 or DEFAULT_LOADED_AT)
    rows = session_rows(winners_of(spark, source_dir, "user_sessions"), loaded_at_2 or SECOND_LOADED_AT)
    first = F.lit(f"{month}-01").cast("timestamp")  # a range of the key, which reaches the scan
    wh.load(SESSIONS_TABLE, rows.where((F.col("start_time") >= first) & (F.col("start_time") < F.add_months(first, 1).cast("timestamp"))))
    return wh.read(SESSIONS_TABLE)


# ---------------------------------------------------------------- quarantine
def quarantine_reasons(winners: DataFrame, bounds=WAREHOUSE_BOUNDS) -> DataFrame:
    """Tag each winning session with why it cannot load, or NULL when it can."""
    lo, hi = F.lit(bounds[0]).cast("timestamp"), F.lit(bounds[1]).cast("timestamp")
    ts = F.col("start_time")
    reason = (F.when((ts < lo) | (ts >= hi), F.lit("out_of_range"))
              .when(F.col("user_id").isNull() | F.col("end_time").isNull(), F.lit("missing_required")))
    return winners.withColumn("reason", reason)


def load_sessions_with_quarantine(wh: Warehouse, source_dir: str, loaded_at=None,
                                  bounds=WAREHOUSE_BOUNDS) -> dict:
    """Load loadable winning sessions; write the others to a quarantine table instead of failing.

    Winners are computed once and staged with their reason, so the quarantine and the load read
    the same rows.
    """
    spark = wh.spark
    tagged = quarantine_reasons(winners_of(spark, source_dir, "user_sessions"), bounds)
    staged_path = f"{wh.root}/staging/user_sessions_tagged-{id(tagged):x}"
    tagged.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    q_path = f"{wh.root}/staging/quarantine/user_sessions"
    rejected = staged.where(F.col("reason").isNotNull()).select("session_id", "start_time", ORDER_COL, "reason")
    if wh.fs.has_files(q_path):  # a repeated load adds only keys that are not there yet
        known = spark.read.parquet(q_path)
        same = [rejected[c].eqNullSafe(known[c]) for c in ("session_id", "start_time")]
        rejected = rejected.join(known, same, "left_anti")
    rejected.write.mode("append").parquet(q_path)
    ok = staged.where(F.col("reason").isNull()).drop("reason")
    wh.load(SESSIONS_TABLE, session_rows(ok, loaded_at or DEFAULT_LOADED_AT))
    counts = staged.groupBy(F.col("reason").isNull().alias("loaded")).count().collect()
    wh.fs.delete(staged_path)
    by = {r["loaded"]: r["count"] for r in counts}
    return {"loaded": by.get(True, 0), "quarantined": by.get(False, 0), "quarantine_path": q_path}


def load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine of a bounded sessions load: out-of-range or incomplete winners."""
    wh = fresh_warehouse(spark)
    report = load_sessions_with_quarantine(wh, source_dir)
    return spark.read.parquet(report["quarantine_path"])


# ---------------------------------------------------------------- export
def export_marts(marts: dict[str, tuple[DataFrame, str]], folder: str) -> DataFrame:
    """Write each mart to ``folder/<mart>`` partitioned by its date, replacing an earlier export.

    Returns ``(mart, rows, partitions)`` read back from the written folders.
    """
    parts = []
    spark = None
    for name, (df, date_col) in marts.items():
        spark = df.sparkSession
        path = f"{folder.rstrip('/')}/{name}"
        df.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(path)
        back = spark.read.parquet(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(date_col).alias("partitions"))
                     .select(F.lit(name).alias("mart"), "rows", "partitions"))
    return reduce(DataFrame.unionByName, parts)


def export_marts_to_folder(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Export both marts, built from the loaded tables, as date-partitioned folders."""
    prepare(spark)
    folder = folder or scratch_dir(spark, "export")
    marts = {
        "user_activity_daily": (user_activity_daily(loaded_table(spark, source_dir, "user_sessions")), "activity_date"),
        "support_efficiency_daily": (support_efficiency_daily(loaded_table(spark, source_dir, "support_tickets")),
                                     "report_date"),
    }
    return export_marts(marts, folder)


# ---------------------------------------------------------------- incremental loads
INCREMENTAL_EVENTS_TABLE = replace(
    EVENTS_TABLE, name="event_logs_incremental",
    schema=T.StructType([*EVENTS_TABLE.schema.fields[:4], T.StructField("last_increment", T.IntegerType()),
                         *EVENTS_TABLE.schema.fields[4:]]),
)


def increment_bounds(docs: DataFrame, increments: int = 4) -> list[tuple[int | None, int | None]]:
    """Cut the distinct ``_ord`` values, ascending, into consecutive increments.

    The first ``increments - 1`` hold ``floor(n / increments)`` values each and the last the
    rest; rows sharing an ``_ord`` go together.  Returns ``(exclusive low, inclusive high)``
    bounds.  After a distributed sort, the partitions' sizes tell where the cuts lie; only these
    sizes and the cut values reach the driver.
    """
    checkpoint_root(docs.sparkSession)
    ranked = (docs.select(ORDER_COL).distinct().orderBy(ORDER_COL)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    starts = (ranked.groupBy(F.shiftright("place", 33).alias("part"))  # the id's upper bits number the partition
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).orderBy("part").collect())
    size = sum(r.n for r in starts) // increments
    if size == 0:
        return [(None, None)] * increments
    places, before = [], 0
    for r in starts:
        places += [r["first"] + k * size - 1 - before for k in range(1, increments)
                   if before < k * size <= before + r.n]
        before += r.n
    cuts = sorted(r[0] for r in ranked.where(F.col("place").isin(places)).select(ORDER_COL).collect())
    return list(zip([None, *cuts], [*cuts, None]))


def _planned_increments(wh: Warehouse, path: str, docs: DataFrame, increments: int) -> dict:
    """The saved position and cuts of an incremental load, with a further increment for later arrivals."""
    newest = docs.agg(F.max(ORDER_COL)).first()[0]
    if wh.fs.exists(path):
        state = json.loads(wh.fs.read_text(path))
    else:
        cuts = [high for _, high in increment_bounds(docs, increments)]
        state = {"increment": 0, "last_ord": None, "cuts": [*cuts[:-1], newest]}
    if newest is not None and (state["cuts"][-1] is None or newest > state["cuts"][-1]):
        state["cuts"].append(newest)
    wh.fs.write_text(path, json.dumps(state))
    return state


def load_events_incrementally(wh: Warehouse, source_dir: str, increments: int = 4,
                              stop_after: int | None = None, loaded_at=None) -> int:
    """Load event documents increment by increment, resuming after the last completed one.

    The cuts are saved before the first increment, and the last loaded ``_ord`` after each.  A
    restart goes on above it with the same cuts; documents that arrived since the cuts were made
    form a further increment.  So none is skipped or loaded twice.  Returns the last increment.
    """
    docs = scan_collection(wh.spark, source_dir, "event_logs")
    ckpt = f"{wh.root}/staging/{INCREMENTAL_EVENTS_TABLE.name}.checkpoint.json"
    state = _planned_increments(wh, ckpt, docs, increments)
    for i in range(state["increment"] + 1, len(state["cuts"]) + 1):
        low, high = state["last_ord"], state["cuts"][i - 1]
        if high is not None:
            arrived = F.col(ORDER_COL) <= high
            arrived = arrived if low is None else arrived & (F.col(ORDER_COL) > low)
            batch = dedup_first(docs.where(arrived), COLLECTIONS["event_logs"][1])
            rows = event_rows(batch, loaded_at or DEFAULT_LOADED_AT).withColumn("last_increment", F.lit(i))
            wh.load(INCREMENTAL_EVENTS_TABLE, rows)
            state["last_ord"] = high
        state["increment"] = i
        wh.fs.write_text(ckpt, json.dumps(state))
        if stop_after == i:
            raise Interrupted(f"stopped after increment {i}")
    return state["increment"]


def incremental_event_load(spark: SparkSession, source_dir: str, increments: int = 4,
                           stop_after: int = 2) -> DataFrame:
    """Load events in four arrival-ordered increments, stopping after one and resuming."""
    prepare(spark)
    wh = Warehouse(spark, scratch_dir(spark, "warehouse"))
    wh.init_catalog()
    try:
        load_events_incrementally(wh, source_dir, increments, stop_after=stop_after)
    except Interrupted:
        pass
    load_events_incrementally(Warehouse(spark, wh.root), source_dir, increments)
    return wh.read(INCREMENTAL_EVENTS_TABLE).select("event_id", "event_ts", "event_type", "page_url",
                                                    "last_increment")


# ---------------------------------------------------------------- planted duplicates
def inject_duplicates(df: DataFrame, n: int = 1) -> DataFrame:
    """Append copies of the n earliest documents, renumbered after the largest ``_ord``.

    The n earliest distinct ``_ord`` values are a top-n (a bounded sort per partition), so only
    n rows travel; the copies keep every field but ``_ord``.
    """
    first = df.select(ORDER_COL).distinct().orderBy(ORDER_COL).limit(n)
    originals = dedup_first(df.join(first, ORDER_COL, "left_semi"), [ORDER_COL])
    top = df.agg(F.max(ORDER_COL)).first()[0]
    if top is None:
        return df
    numbered = originals.withColumn(
        ORDER_COL, F.lit(top) + F.row_number().over(Window.orderBy(ORDER_COL)))
    return df.unionByName(numbered.select(*df.columns))


def inject_duplicate_documents(spark: SparkSession, source_dir: str, n: int = 1) -> DataFrame:
    """The sessions collection with a planted copy of its first document."""
    return inject_duplicates(scan_collection(prepare(spark), source_dir, "user_sessions"), n)


# ---------------------------------------------------------------- reconciliation
def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the stored marts of a fresh warehouse add up to its facts."""
    wh = fresh_warehouse(spark)
    for collection, mart in (("user_sessions", "user_activity_daily"), ("support_tickets", "support_efficiency_daily")):
        load_collection(wh, source_dir, collection)
        refresh_mart(wh, mart)
    s, t = wh.read("user_sessions"), wh.read("support_tickets")
    m1, m2 = wh.read("user_activity_daily"), wh.read("support_efficiency_daily")
    f1 = s.agg(F.count(F.lit(1)).alias("sessions"), F.sum("session_duration_sec").alias("duration"),
               F.sum("pages_visited_count").alias("pages"), F.sum("actions_count").alias("actions"))
    f2 = t.agg(F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("status") != "closed").alias("open"))
    a1 = m1.agg(F.sum("sessions_cnt").alias("sessions"), F.sum("total_session_duration_sec").alias("duration"),
                F.sum("pages_visited_total").alias("pages"), F.sum("actions_total").alias("actions"))
    a2 = m2.agg(F.sum("tickets_cnt").alias("tickets"), F.sum("open_tickets_cnt").alias("open"))

    def long_form(df: DataFrame, side: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            df.select(F.lit(c).alias("check"), F.lit(side).alias("side"),
                      F.coalesce(F.col(c), F.lit(0)).cast("long").alias("v")) for c in df.columns])

    lf = reduce(DataFrame.unionByName, [long_form(f1, "expected"), long_form(f2, "expected"),
                                        long_form(a1, "actual"), long_form(a2, "actual")])
    wide = lf.groupBy("check").agg(F.max(F.when(F.col("side") == "expected", F.col("v"))).alias("expected"),
                                   F.max(F.when(F.col("side") == "actual", F.col("v"))).alias("actual"))
    return wide.withColumn("ok", F.col("expected") == F.col("actual"))




# ------------------------------------------------------------------ reference SQL (DuckDB)
def _sql(name: str) -> str:
    from docmart.plans import loads, marts
    return {"sessions": loads.SESSIONS_TABLE_SQL, "tickets": loads.TICKETS_TABLE_SQL,
            "session_winners": loads.winners_sql("user_sessions"),
            "users": loads.USERS_TABLE_SQL, "products": loads.PRODUCTS_TABLE_SQL,
            "events": loads.EVENTS_TABLE_SQL,
            "activity": marts.USER_ACTIVITY_DAILY_SQL, "support": marts.SUPPORT_EFFICIENCY_DAILY_SQL,
            "backfill": loads.sessions_table_sql(loaded_at=loads.SECOND_LOADED_AT_SQL)}[name]


READ_SESSIONS_MONTHS_SQL = f"SELECT * FROM ({_sql('sessions')}) WHERE part_month IN ('2024-02', '2024-03')"

BACKFILL_SESSION_MONTH_SQL = f"""
SELECT * FROM ({_sql('sessions')}) WHERE part_month <> '2024-03'
UNION ALL SELECT * FROM ({_sql('backfill')}) WHERE part_month = '2024-03'"""

LOAD_WITH_QUARANTINE_SQL = f"""
SELECT session_id, start_time, _ord,
  CASE WHEN start_time < TIMESTAMPTZ '2024-01-01 00:00:00+00' OR start_time >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
       THEN 'out_of_range' ELSE 'missing_required' END AS reason
FROM ({_sql('session_winners')})
WHERE start_time < TIMESTAMPTZ '2024-01-01 00:00:00+00' OR start_time >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
   OR user_id IS NULL OR end_time IS NULL"""

EXPORT_MARTS_TO_FOLDER_SQL = f"""
SELECT 'user_activity_daily' AS mart, count(*) AS rows, count(DISTINCT activity_date) AS partitions
FROM ({_sql('activity')})
UNION ALL SELECT 'support_efficiency_daily', count(*), count(DISTINCT report_date) FROM ({_sql('support')})"""

RUN_DAILY_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM ({_sql(k)})"
    for n, k in (("users", "users"), ("products", "products"), ("user_sessions", "sessions"),
                 ("event_logs", "events"), ("support_tickets", "tickets"),
                 ("user_activity_daily", "activity"), ("support_efficiency_daily", "support")))

MART_RECONCILIATION_SQL = f"""
SELECT *, expected = actual AS ok FROM (
WITH s AS ({_sql('sessions')}), t AS ({_sql('tickets')}), a AS ({_sql('activity')}), b AS ({_sql('support')})
SELECT 'sessions' AS "check", (SELECT count(*) FROM s) AS expected, (SELECT CAST(sum(sessions_cnt) AS BIGINT) FROM a) AS actual
UNION ALL SELECT 'duration', (SELECT CAST(sum(session_duration_sec) AS BIGINT) FROM s),
  (SELECT CAST(sum(total_session_duration_sec) AS BIGINT) FROM a)
UNION ALL SELECT 'pages', (SELECT CAST(sum(pages_visited_count) AS BIGINT) FROM s),
  (SELECT CAST(sum(pages_visited_total) AS BIGINT) FROM a)
UNION ALL SELECT 'actions', (SELECT CAST(sum(actions_count) AS BIGINT) FROM s),
  (SELECT CAST(sum(actions_total) AS BIGINT) FROM a)
UNION ALL SELECT 'tickets', (SELECT count(*) FROM t), (SELECT CAST(sum(tickets_cnt) AS BIGINT) FROM b)
UNION ALL SELECT 'open', (SELECT count(*) FROM t WHERE status <> 'closed'), (SELECT CAST(sum(open_tickets_cnt) AS BIGINT) FROM b))"""

INJECT_DUPLICATE_DOCUMENTS_SQL = """
SELECT * FROM user_sessions
UNION ALL SELECT * EXCLUDE (_ord), (SELECT max(_ord) FROM user_sessions) + 1 AS _ord FROM (
  SELECT * FROM user_sessions WHERE _ord = (SELECT min(_ord) FROM user_sessions) LIMIT 1)"""

INCREMENTAL_EVENT_LOAD_SQL = """
WITH o AS (SELECT _ord, dense_rank() OVER (ORDER BY _ord) AS r, count(*) OVER () AS n
           FROM (SELECT DISTINCT _ord FROM event_logs)),
i AS (SELECT _ord, CASE WHEN n // 4 = 0 THEN 4 ELSE least(4, (r - 1) // (n // 4) + 1) END AS inc FROM o),
e AS (SELECT e.*, i.inc FROM event_logs e JOIN i USING (_ord)),
k AS (SELECT *, row_number() OVER (PARTITION BY event_id, "timestamp" ORDER BY inc DESC, _ord) AS rn FROM e)
SELECT event_id, "timestamp" AS event_ts, coalesce(event_type, 'unknown') AS event_type, details.page AS page_url,
  CAST(inc AS INTEGER) AS last_increment FROM k WHERE rn = 1"""

INIT_WAREHOUSE_CATALOG_SQL = """
SELECT * FROM (VALUES
  ('dds', 'users', 'user_id,name,email,created_at', 'user_id', NULL),
  ('dds', 'products', 'product_id,name,category,price,created_at', 'product_id', NULL),
  ('dds', 'user_sessions', 'session_id,user_id,start_time,end_time,session_duration_sec,pages_visited_count,'
   || 'actions_count,device_type,pages_visited,actions,source_loaded_at', 'session_id,start_time', 'part_month'),
  ('dds', 'event_logs', 'event_id,event_ts,event_type,page_url,source_loaded_at', 'event_id,event_ts', 'part_month'),
  ('dds', 'support_tickets', 'ticket_id,user_id,status,issue_type,messages_count,created_at,updated_at,'
   || 'resolution_hours,source_loaded_at', 'ticket_id,created_at', 'part_month'),
  ('mart', 'user_activity_daily', 'activity_date,user_id,sessions_cnt,total_session_duration_sec,'
   || 'avg_session_duration_sec,pages_visited_total,actions_total', 'activity_date,user_id', NULL),
  ('mart', 'support_efficiency_daily', 'report_date,issue_type,status,tickets_cnt,avg_resolution_hours,'
   || 'open_tickets_cnt', 'report_date,issue_type,status', NULL)
) AS t(layer, table_name, columns, key_columns, partition_column)"""
