"""Document-level checks and reports: what a load would keep, reject, route or repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.operators.timeline import prefix_max
from docmart.operators.validate import constraint_violations, out_of_range
from docmart.plans.loads import winners_of
from docmart.session import prepare
from docmart.sources.collections import count_documents, scan_collection
from docmart.sources.schemas import COLLECTIONS, ORDER_COL

# Required (non-key) fields of each collection's winners.
REQUIRED = {
    "users": ("name", "email", "created_at"),
    "products": ("name", "category", "price", "created_at"),
    "user_sessions": ("user_id", "end_time"),
    "event_logs": (),
    "support_tickets": ("user_id", "status", "issue_type", "updated_at"),
}
FACT_TIME = {"user_sessions": "start_time", "event_logs": "timestamp", "support_tickets": "created_at"}
FACT_ID = {"user_sessions": "session_id", "event_logs": "event_id", "support_tickets": "ticket_id"}
DEFAULT_BOUNDS = ("2024-01-01", "2024-05-01")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_table_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts among each collection's winners: NULL required fields, repeated keys."""
    prepare(spark)
    parts = []
    for name, required in REQUIRED.items():
        w = winners_of(spark, source_dir, name)
        v = constraint_violations(w, required, COLLECTIONS[name][1])
        parts.append(v.select(F.lit(name).alias("collection"), "check", "violations"))
    return _union(parts)


def find_out_of_range_facts(spark: SparkSession, source_dir: str, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Winning fact documents whose partition time lies outside the declared months."""
    prepare(spark)
    parts = []
    for name, ts in FACT_TIME.items():
        w = winners_of(spark, source_dir, name)
        bad = out_of_range(w, ts, *bounds)
        parts.append(bad.select(F.lit(name).alias("collection"), F.col(FACT_ID[name]).alias("id"),
                                F.col(ts).alias("ts"), "side"))
    return _union(parts)


def route_facts_to_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning fact rows per UTC month partition, with no date bounds."""
    prepare(spark)
    parts = []
    for name, ts in FACT_TIME.items():
        w = winners_of(spark, source_dir, name)
        parts.append(w.groupBy(C.month_of(ts).alias("part_month"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("collection"), "part_month", "rows"))
    return _union(parts)


def duplicate_document_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection: stored rows, winners, redeliveries, later versions and reused ids.

    One scan per collection: first the distinct documents (distinct ``_ord`` with its key), then
    per key the number of versions; ids reused at several times come from a second, partial
    aggregate on the id alone.
    """
    prepare(spark)
    parts = []
    for name in REQUIRED:
        keys = list(COLLECTIONS[name][1])
        docs = scan_collection(spark, source_dir, name).select(*keys, ORDER_COL)
        distinct_docs = docs.dropDuplicates([ORDER_COL])
        per_key = distinct_docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
        stored = docs.agg(F.count(F.lit(1)).alias("v"))
        dist = distinct_docs.agg(F.count(F.lit(1)).alias("v"))
        win = per_key.agg(F.count(F.lit(1)).alias("v"))
        if name in FACT_ID:
            reused = (per_key.groupBy(keys[0]).agg(F.count(F.lit(1)).alias("times"))
                      .agg(F.count_if(F.col("times") >= 2).alias("v")))
        else:
            reused = stored.select(F.lit(0).cast("long").alias("v"))
        metrics = {"stored_rows": stored, "distinct": dist, "winners": win, "ids": reused}
        long_form = _union([df.select(F.lit(m).alias("m"), F.col("v").cast("long").alias("v"))
                            for m, df in metrics.items()])
        wide = long_form.groupBy().agg(*[F.max(F.when(F.col("m") == m, F.col("v"))).alias(m) for m in metrics])
        parts.append(wide.select(
            F.lit(name).alias("collection"), "stored_rows", "winners",
            (F.col("stored_rows") - F.col("distinct")).alias("redelivered_rows"),
            (F.col("distinct") - F.col("winners")).alias("later_versions"),
            F.col("ids").alias("ids_with_several_times")))
    return _union(parts)


def count_source_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored documents of every source collection, repeats included."""
    prepare(spark)
    parts = [count_documents(scan_collection(spark, source_dir, name))
             .select(F.lit(name).alias("collection"), "documents") for name in COLLECTIONS]
    return _union(parts).withColumn("is_empty", F.col("documents") == 0)


def dedup_users_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-arrived document of each user, whole."""
    return winners_of(prepare(spark), source_dir, "users")


def dedup_sessions_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-arrived document per (session_id, start_time), nested fields included."""
    return winners_of(prepare(spark), source_dir, "user_sessions")


def session_duration_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole seconds of each winning session, the exact difference truncated toward zero."""
    w = winners_of(prepare(spark), source_dir, "user_sessions")
    return w.select("session_id", "start_time", C.duration_seconds("start_time", "end_time").alias("duration_sec"))


def ticket_resolution_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds and hours (rounded as the warehouse rounds them) of each winning ticket."""
    w = winners_of(prepare(spark), source_dir, "support_tickets")
    return w.select("ticket_id", "created_at",
                    C.elapsed_seconds("created_at", "updated_at").alias("seconds"),
                    C.elapsed_hours("created_at", "updated_at").alias("resolution_hours"))


def flatten_event_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored event, flattened: time renamed, type defaulted, page lifted, no dedup."""
    e = scan_collection(prepare(spark), source_dir, "event_logs")
    return e.select("event_id", F.col("timestamp").alias("event_ts"),
                    F.coalesce("event_type", F.lit("unknown")).alias("event_type"),
                    F.col("details.page").alias("page_url"), ORDER_COL)


def flatten_session_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored session, flattened: device with default, list counts, lists as JSON text."""
    s = scan_collection(prepare(spark), source_dir, "user_sessions")
    return s.select("session_id", "start_time", ORDER_COL,
                    F.coalesce(F.col("device.type"), F.lit("unknown")).alias("device_type"),
                    C.array_count("pages_visited").alias("pages_visited_count"),
                    C.array_count("actions").alias("actions_count"),
                    C.array_to_json("pages_visited").alias("pages_json"),
                    C.array_to_json("actions").alias("actions_json"))


def conform_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored product price as the warehouse's two-place decimal."""
    p = scan_collection(prepare(spark), source_dir, "products")
    return p.select("product_id", ORDER_COL, "price", C.to_price("price").alias("price_decimal"))


def scan_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw session documents with their declared schema and arrival order."""
    return scan_collection(prepare(spark), source_dir, "user_sessions")



def late_arrivals(winners: DataFrame, ts: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Each winning document's delay: how far its time lies behind the latest time seen earlier.

    "Earlier" is arrival order (``_ord``); the running maximum over it is computed per range of
    ``rows_per_bucket`` arrival numbers plus a carry from earlier ranges, so the whole arrival
    order never sits in one task.  Delay is 0 for a document that is not behind.
    """
    marked = prefix_max(winners.withColumn("_one", F.lit(1)), ["_one"], ORDER_COL, [],
                        {"_seen": F.col(ts)}, inclusive=False,
                        bucket_col=F.floor(F.col(ORDER_COL) / F.lit(rows_per_bucket)))
    behind = C.micros("_seen") - C.micros(ts)
    return marked.withColumn("delay_us", F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0))).drop("_one", "_seen")


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact collection and UTC day of the document time: how many winners arrived late, how late.

    A document is late when a document with a later time arrived before it.  Useful to choose
    how long streaming jobs must keep state and how far back a daily backfill must reach.
    """
    prepare(spark)
    parts = []
    for name, ts in FACT_TIME.items():
        d = late_arrivals(winners_of(spark, source_dir, name).select(ts, ORDER_COL), ts)
        hours = F.col("delay_us") / F.lit(3_600_000_000.0)
        parts.append(d.groupBy(C.day_of(ts).alias("day")).agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(F.col("delay_us") > 0).alias("late_documents"),
            F.max(hours).alias("max_delay_hours"),
            F.percentile_approx(hours, 0.99, 10_000).alias("p99_delay_hours"))
            .select(F.lit(name).alias("collection"), "day", "documents", "late_documents",
                    "max_delay_hours", "p99_delay_hours"))
    return _union(parts)


# ------------------------------------------------------------------ reference SQL (DuckDB)
def _winners(collection: str) -> str:
    from docmart.plans.loads import winners_sql
    return winners_sql(collection)


def _check_sql(name: str, required: tuple[str, ...]) -> str:
    key = ", ".join(COLLECTIONS[name][1])
    parts = [f"SELECT '{name}' AS collection, 'null:{c}' AS \"check\", "
             f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM ({_winners(name)})"
             for c in required]
    parts.append(f"SELECT '{name}', 'duplicate_key', CAST(count(*) - (SELECT count(*) FROM "
                 f"(SELECT DISTINCT {key} FROM ({_winners(name)}))) AS BIGINT) FROM ({_winners(name)})")
    return " UNION ALL ".join(parts)


CHECK_TABLE_CONSTRAINTS_SQL = " UNION ALL ".join(_check_sql(n, r) for n, r in REQUIRED.items())

FIND_OUT_OF_RANGE_FACTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS collection, {FACT_ID[name]} AS id, \"{ts}\" AS ts, "
    f"CASE WHEN \"{ts}\" < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'before' ELSE 'after' END AS side "
    f"FROM ({_winners(name)}) WHERE \"{ts}\" < TIMESTAMPTZ '2024-01-01 00:00:00+00' "
    f"OR \"{ts}\" >= TIMESTAMPTZ '2024-05-01 00:00:00+00'"
    for name, ts in FACT_TIME.items())

ROUTE_FACTS_TO_MONTHS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS collection, strftime(timezone('UTC', \"{ts}\"), '%Y-%m') AS part_month, "
    f"count(*) AS rows FROM ({_winners(name)}) GROUP BY 2"
    for name, ts in FACT_TIME.items())


def _report_sql(name: str) -> str:
    keys = COLLECTIONS[name][1]
    key = ", ".join(keys)
    reused = (f"(SELECT count(*) FROM (SELECT {keys[0]} FROM (SELECT DISTINCT {key} FROM {name}) "
              f"GROUP BY 1 HAVING count(*) >= 2))" if name in FACT_ID else "0")
    return (f"SELECT '{name}' AS collection, count(*) AS stored_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {name})) AS winners, "
            f"count(*) - count(DISTINCT _ord) AS redelivered_rows, "
            f"count(DISTINCT _ord) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {name})) AS later_versions, "
            f"CAST({reused} AS BIGINT) AS ids_with_several_times FROM {name}")


DUPLICATE_DOCUMENT_REPORT_SQL = " UNION ALL ".join(_report_sql(n) for n in REQUIRED)

COUNT_SOURCE_DOCUMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS collection, count(*) AS documents, count(*) = 0 AS is_empty FROM {n}"
    for n in COLLECTIONS)

DEDUP_USERS_FIRST_SQL = _winners("users")
DEDUP_SESSIONS_COMPOSITE_SQL = _winners("user_sessions")

SESSION_DURATION_SECONDS_SQL = (
    "SELECT session_id, start_time, CAST((epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS INTEGER) "
    f"AS duration_sec FROM ({_winners('user_sessions')})")

TICKET_RESOLUTION_HOURS_SQL = (
    "SELECT ticket_id, created_at, (epoch_us(updated_at) - epoch_us(created_at)) / 1e6 AS seconds, "
    "CAST(printf('%.2f', (epoch_us(updated_at) - epoch_us(created_at)) / 1e6 / 3600) AS DECIMAL(10,2)) "
    f"AS resolution_hours FROM ({_winners('support_tickets')})")

FLATTEN_EVENT_DOCUMENTS_SQL = (
    "SELECT event_id, \"timestamp\" AS event_ts, coalesce(event_type, 'unknown') AS event_type, "
    "details.page AS page_url, _ord FROM event_logs")

FLATTEN_SESSION_DOCUMENTS_SQL = (
    "SELECT session_id, start_time, _ord, coalesce(device.type, 'unknown') AS device_type, "
    "CAST(coalesce(len(pages_visited), 0) AS INTEGER) AS pages_visited_count, "
    "CAST(coalesce(len(actions), 0) AS INTEGER) AS actions_count, "
    "coalesce(CAST(to_json(pages_visited) AS VARCHAR), '[]') AS pages_json, "
    "coalesce(CAST(to_json(actions) AS VARCHAR), '[]') AS actions_json FROM user_sessions")

CONFORM_PRODUCT_PRICES_SQL = (
    "SELECT product_id, _ord, price, CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2)) AS price_decimal FROM products")

SCAN_USER_SESSIONS_SQL = "SELECT * FROM user_sessions"

LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS collection, CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS documents,
      count(*) FILTER (WHERE delay_us > 0) AS late_documents, max(delay_us / 3600000000.0) AS max_delay_hours
    FROM (SELECT "{ts}" AS t, greatest(coalesce(epoch_us(max("{ts}") OVER (ORDER BY _ord ROWS BETWEEN UNBOUNDED
          PRECEDING AND 1 PRECEDING)) - epoch_us("{ts}"), 0), 0) AS delay_us FROM ({_winners(name)}))
    GROUP BY 2"""
    for name, ts in FACT_TIME.items())
