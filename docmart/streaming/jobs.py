"""Structured Streaming jobs over arriving documents.

* ``FirstArrivals`` passes on each key's first arrival in a ``foreachBatch`` sink, so that jobs can
  continue with the new rows in the same micro-batch.  Within a micro-batch the smallest
  ``_ord`` per key wins; keys accepted in earlier micro-batches live in a state table under the
  checkpoint folder, partitioned by batch and month, so each micro-batch reads only the months it
  touches.  Output for a micro-batch is written under its batch id, so a replayed batch after a
  restart rewrites the same folder instead of adding rows twice.
* Windowed counts and visits are native streaming aggregations (``window``, ``session_window``)
  over the accepted documents, with state checkpointed by Spark and no watermark, so no event is
  ever dropped as late; changed rows are upserted into warehouse tables each micro-batch.
* Ticket upserts and the activity mart apply each micro-batch to the warehouse with the same
  staged upsert the daily job uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions import columns as C
from docmart.operators.dedup import dedup_first
from docmart.plans.loads import session_rows, ticket_rows
from docmart.plans.marts import user_activity_daily
from docmart.session import prepare, scratch_dir
from docmart.sources.filesystem import FileSystem
from docmart.sources.schemas import (
    ORDER_COL, PARTITION_COL, SESSIONS_TABLE, TICKETS_TABLE, USER_ACTIVITY_TABLE, TableSpec,
)
from docmart.sources.warehouse import Warehouse


def through_files(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    Results that a micro-batch uses several times go through files: a cached one keeps every shuffle partition,
    however small, and each later step then runs that many tasks.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class FirstArrivals:
    """``foreachBatch`` handler that keeps only the first arrival of every key."""

    def __init__(self, spark: SparkSession, state_dir: str, keys: Sequence[str], time_col: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.keys = list(keys)
        self.time_col = time_col
        self.fs = FileSystem(spark)

    @property
    def accepted_dir(self) -> str:
        return f"{self.state_dir}/accepted"

    def _seen(self, batch_id: int, months: list[str]) -> DataFrame | None:
        if not self.fs.has_files(self.accepted_dir):
            return None
        seen = self.spark.read.parquet(self.accepted_dir)
        return (seen.where((F.col("batch_id") < batch_id) & F.col(PARTITION_COL).isin(months))
                .select(*self.keys))

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Winners of this micro-batch whose key was never accepted before.

        The months are those of all its documents, so the winners are picked only once, when they are written.
        """
        batch = batch.withColumn(PARTITION_COL, C.month_of(self.time_col))
        months = [r[0] for r in batch.select(PARTITION_COL).distinct().collect()]
        winners = dedup_first(batch, self.keys)
        seen = self._seen(batch_id, months)
        return winners if seen is None else winners.join(seen, self.keys, "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.accepted_dir}/batch_id={batch_id}"
        if not self.fs.exists(f"{target}/_SUCCESS"):
            self.new_rows(batch, batch_id).write.mode("overwrite").partitionBy(PARTITION_COL).parquet(target)

    def accepted(self, schema: T.StructType | None = None) -> DataFrame:
        """Every accepted document (all batches), without the bookkeeping columns."""
        if not self.fs.has_files(self.accepted_dir):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(self.accepted_dir).drop("batch_id", PARTITION_COL)
        return df if schema is None else df.select(*[f.name for f in schema.fields])

    def accepted_stream(self, schema: T.StructType) -> DataFrame:
        """The accepted documents as a stream, for downstream streaming aggregations."""
        return (self.spark.readStream.schema(schema).option("basePath", self.accepted_dir)
                .parquet(f"{self.accepted_dir}/batch_id=*/*")
                .select(*[f.name for f in schema.fields]))


def run_available(query_builder, checkpoint: str):
    """Run a streaming query over everything available now, then stop (resumable)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_continuously(query_builder, checkpoint: str, every: str = "1 minute"):
    """Start a streaming query on a processing-time trigger; returns the running query.

    The same builders the replayed jobs use work on a folder that receives new files, e.g.
    ``spark.readStream.schema(EVENT_LOGS).parquet(incoming).writeStream.foreachBatch(first)``.
    """
    return query_builder.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


# ---------------------------------------------------------------- windowed counts
COUNTS_TABLE = TableSpec(
    "mart", "event_counts_10min",
    T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("event_type", T.StringType()),
                  T.StructField("events", T.LongType())]),
    key=("window_start", "event_type"),
)


def windowed_counts(events: DataFrame, minutes: int = 10) -> DataFrame:
    """Events per type in tumbling event-time windows aligned to UTC midnight."""
    return (events.groupBy(F.window("timestamp", f"{minutes} minutes").alias("w"),
                           F.coalesce("event_type", F.lit("unknown")).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), "event_type", "events"))


def upsert_sink(wh: Warehouse, spec: TableSpec):
    """``foreachBatch`` sink that upserts the changed rows of a streaming aggregate."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.load(spec, batch)
    return sink


# ---------------------------------------------------------------- visits
VISITS_TABLE = TableSpec(
    "mart", "event_visits",
    T.StructType([T.StructField("user_id", T.StringType()), T.StructField("visit_start", T.TimestampType()),
                  T.StructField("visit_end", T.TimestampType()), T.StructField("events", T.LongType()),
                  T.StructField("pages", T.LongType()), T.StructField(PARTITION_COL, T.StringType())]),
    key=("user_id", "visit_start"), partition_time="visit_start",
)


GAP_MICROS = 30 * 60 * 1_000_000


def update_visits(wh: Warehouse, fresh: DataFrame, events_store: DataFrame) -> None:
    """Fold newly accepted events into the stored visits.

    Per touched user, stored visits within 30 minutes of the new events (before or after) are
    replaced by visits recomputed from all stored events in the range they and the new events
    span.  Visits outside that range are more than 30 minutes away, so they cannot change.  Only
    month partitions holding replaced or new visits are rewritten.  Visits may last any time: those
    that a late event can extend are found by their end, which the files' statistics narrow down.
    """
    from docmart.plans.activity import visits_of
    ev = (fresh.where(F.col("details.user_id").isNotNull())
          .select(F.col("details.user_id").alias("user_id"), "timestamp", "event_id", ORDER_COL,
                  F.col("details.page").alias("page")))
    scratch = scratch_dir(wh.spark, "visits-update")
    try:
        rng = through_files(ev.groupBy("user_id").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")), f"{scratch}/ranges")
        bounds = rng.agg(F.min("lo"), F.max("hi")).first()
        if bounds[0] is None:
            return
        gap = F.expr("INTERVAL 30 MINUTES")
        visits = wh.read(VISITS_TABLE).where((F.col("visit_end") >= F.lit(bounds[0]) - gap)
                                             & (F.col("visit_start") <= F.lit(bounds[1]) + gap))
        near = through_files(visits.join(rng, "user_id")
                             .where((F.col("visit_end") >= F.col("lo") - gap) & (F.col("visit_start") <= F.col("hi") + gap))
                             .select("user_id", "visit_start", "visit_end", PARTITION_COL), f"{scratch}/near")
        region = (near.select("user_id", F.col("visit_start").alias("lo"), F.col("visit_end").alias("hi"))
                  .unionByName(rng).groupBy("user_id").agg(F.min("lo").alias("r_lo"), F.max("hi").alias("r_hi")))
        r_bounds = region.agg(F.min("r_lo"), F.max("r_hi")).first()
        ev_months = _months_between(r_bounds[0], r_bounds[1])
        stored = (events_store.where(F.col(PARTITION_COL).isin(ev_months) & F.col("details.user_id").isNotNull())
                  .select(F.col("details.user_id").alias("user_id"), "timestamp", "event_id", ORDER_COL,
                          F.col("details.page").alias("page")))
        in_region = (stored.join(region, "user_id")
                     .where((F.col("timestamp") >= F.col("r_lo")) & (F.col("timestamp") <= F.col("r_hi")))
                     .drop("r_lo", "r_hi"))
        rebuilt = through_files(visits_of(in_region).withColumn(PARTITION_COL, C.month_of("visit_start")), f"{scratch}/rebuilt")
        touched = sorted({r[0] for r in near.select(PARTITION_COL).unionByName(rebuilt.select(PARTITION_COL))
                          .distinct().collect()})
        kept = (wh.read_months(VISITS_TABLE, touched)
                .join(near.select("user_id", "visit_start"), ["user_id", "visit_start"], "left_anti"))
        wh.replace_months(VISITS_TABLE, touched, kept.unionByName(rebuilt.select(*VISITS_TABLE.columns)))
    finally:
        wh.fs.delete(scratch)


def _months_between(lo, hi) -> list[str]:
    out, y, m = [], lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def visits_sink(wh: Warehouse, first: FirstArrivals):
    """``foreachBatch`` sink: accept first arrivals, then fold them into the stored visits."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        target = f"{first.accepted_dir}/batch_id={batch_id}"
        first(batch, batch_id)
        if not first.fs.has_files(target):
            return
        fresh = first.spark.read.parquet(target)
        store = first.spark.read.parquet(first.accepted_dir).where(F.col("batch_id") <= batch_id)
        update_visits(wh, fresh, store)
    return sink


# ---------------------------------------------------------------- queries
def _prepared(spark: SparkSession, name: str):
    prepare(spark)
    return scratch_dir(spark, name)


def _range_by_range(replay, runs) -> None:
    """Deliver one range, run every query over it until it stops, and restart them for the next.

    Each range is one micro-batch, however many files it has, so the number of micro-batches does not grow with
    the collection.
    """
    while replay.written < len(replay.bounds):
        replay.write_next()
        for run in runs:
            run()


def _dedup_stage(spark: SparkSession, root: str, source_dir: str, chunks: int, schema: T.StructType):
    """Replay event documents and keep the fields in ``schema`` of each key's first arrival."""
    from docmart.sources.collections import scan_collection
    from docmart.sources.schemas import EVENT_LOGS
    from docmart.streaming.replay import Replay
    replay = Replay(spark, scan_collection(spark, source_dir, "event_logs"), f"{root}/incoming", chunks)
    first = FirstArrivals(spark, f"{root}/state", ["event_id", "timestamp"], "timestamp")

    def run():
        events = replay.read_stream(EVENT_LOGS, files_per_trigger=None).select(*schema.names)
        run_available(events.writeStream.foreachBatch(first), f"{root}/checkpoint/dedup")
    return replay, first, run


def stream_dedup_events(spark: SparkSession, source_dir: str, chunks: int = 4) -> DataFrame:
    """Stream event documents in arrival order and pass on each key's first arrival only."""
    from docmart.sources.schemas import EVENT_LOGS
    root = _prepared(spark, "stream-dedup")
    replay, first, run = _dedup_stage(spark, root, source_dir, chunks, EVENT_LOGS)
    _range_by_range(replay, [run])
    return first.accepted(EVENT_LOGS)


def stream_event_counts_windowed(spark: SparkSession, source_dir: str, chunks: int = 4) -> DataFrame:
    """Streaming counts of first-arrival events per type in 10-minute event-time windows."""
    from docmart.sources.schemas import EVENT_LOGS
    root = _prepared(spark, "stream-counts")
    counted = T.StructType([EVENT_LOGS[c] for c in ("event_id", "timestamp", "event_type", ORDER_COL)])
    replay, first, run_dedup = _dedup_stage(spark, root, source_dir, chunks, counted)
    wh = Warehouse(spark, f"{root}/warehouse")

    def run_counts():
        q = (windowed_counts(first.accepted_stream(counted)).writeStream.outputMode("update")
             .foreachBatch(upsert_sink(wh, COUNTS_TABLE)))
        run_available(q, f"{root}/checkpoint/counts")

    _range_by_range(replay, [run_dedup, run_counts])
    return wh.read(COUNTS_TABLE)


def stream_sessionize_events(spark: SparkSession, source_dir: str, chunks: int = 4) -> DataFrame:
    """Streaming visits: a user's visit closes after 30 minutes without events; late events merge."""
    from docmart.sources.collections import scan_collection
    from docmart.sources.schemas import EVENT_LOGS
    from docmart.streaming.replay import Replay
    root = _prepared(spark, "stream-visits")
    replay = Replay(spark, scan_collection(spark, source_dir, "event_logs"), f"{root}/incoming", chunks)
    first = FirstArrivals(spark, f"{root}/state", ["event_id", "timestamp"], "timestamp")
    wh = Warehouse(spark, f"{root}/warehouse")

    def run():
        q = replay.read_stream(EVENT_LOGS, files_per_trigger=None).writeStream.foreachBatch(visits_sink(wh, first))
        run_available(q, f"{root}/checkpoint/visits")

    _range_by_range(replay, [run])
    return wh.read(VISITS_TABLE).select("user_id", "visit_start", "visit_end", "events", "pages")


QUARANTINE_SCHEMA = "ticket_id string, created_at timestamp, _ord bigint, batch_id bigint"


def ticket_upsert_sink(wh: Warehouse, quarantine_dir: str):
    """Apply each micro-batch of ticket documents as a load batch.

    As in the daily load, the first arrival per key within the batch wins and later batches
    overwrite earlier ones; winners missing a required field are set aside in the quarantine
    folder instead of stopping the stream.
    """
    required = ["user_id", "status", "issue_type", "updated_at"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        scratch = scratch_dir(wh.spark, "ticket-winners")
        try:
            winners = through_files(dedup_first(batch, ["ticket_id", "created_at"]), scratch)
            bad = F.lit(False)
            for c in required:
                bad = bad | F.col(c).isNull()
            (winners.where(bad).select("ticket_id", "created_at", ORDER_COL, F.lit(batch_id).alias("batch_id"))
             .write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}"))
            wh.load(TICKETS_TABLE, ticket_rows(winners.where(~bad)))
        finally:
            wh.fs.delete(scratch)
    return sink


def stream_ticket_upserts(spark: SparkSession, source_dir: str, chunks: int = 6) -> DataFrame:
    """Apply ticket documents (the collection, then the later batch) continuously as upserts."""
    from docmart.sources.collections import append_documents, scan_collection
    from docmart.sources.schemas import SUPPORT_TICKETS
    from docmart.streaming.replay import Replay
    root = _prepared(spark, "stream-tickets")
    docs = append_documents(scan_collection(spark, source_dir, "support_tickets"),
                            scan_collection(spark, source_dir, "ticket_updates"))
    replay = Replay(spark, docs, f"{root}/incoming", chunks)
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.init_catalog()

    def run():
        q = replay.read_stream(SUPPORT_TICKETS, files_per_trigger=None).writeStream.foreachBatch(
            ticket_upsert_sink(wh, f"{root}/quarantine"))
        run_available(q, f"{root}/checkpoint/tickets")

    _range_by_range(replay, [run])
    return wh.read(TICKETS_TABLE)


def activity_mart_sink(wh: Warehouse, first: FirstArrivals):
    """Insert first-arrival sessions, then recompute and upsert the mart rows they touch.

    Only the months holding touched days are read back, and only touched (day, user) groups are
    recomputed, so each micro-batch costs what it changes.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        target = f"{first.accepted_dir}/batch_id={batch_id}"
        first(batch, batch_id)
        if not first.fs.has_files(target):
            return
        fresh = first.spark.read.parquet(target).drop("batch_id", PARTITION_COL)
        rows = session_rows(fresh)
        wh.load(SESSIONS_TABLE, rows)
        touched = rows.select(C.day_of("start_time").alias("activity_date"), "user_id", PARTITION_COL).distinct()
        months = [r[0] for r in touched.select(PARTITION_COL).distinct().collect()]
        sessions = wh.read_months(SESSIONS_TABLE, months)
        groups = touched.select("activity_date", "user_id")
        affected = (sessions.withColumn("activity_date", C.day_of("start_time"))
                    .join(groups, ["activity_date", "user_id"], "left_semi").drop("activity_date"))
        wh.load(USER_ACTIVITY_TABLE, user_activity_daily(affected))
    return sink


def stream_user_activity_mart(spark: SparkSession, source_dir: str, chunks: int = 4) -> DataFrame:
    """Keep the daily user-activity mart current while session documents stream in."""
    from docmart.sources.collections import scan_collection
    from docmart.sources.schemas import USER_SESSIONS
    from docmart.streaming.replay import Replay
    root = _prepared(spark, "stream-activity")
    replay = Replay(spark, scan_collection(spark, source_dir, "user_sessions"), f"{root}/incoming", chunks)
    first = FirstArrivals(spark, f"{root}/state", ["session_id", "start_time"], "start_time")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.init_catalog()

    def run():
        q = replay.read_stream(USER_SESSIONS, files_per_trigger=None).writeStream.foreachBatch(activity_mart_sink(wh, first))
        run_available(q, f"{root}/checkpoint/activity")

    _range_by_range(replay, [run])
    return wh.read(USER_ACTIVITY_TABLE)


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Once the whole stream is processed, each streaming job equals a batch result.
def _batch_sql(name: str) -> str:
    from docmart.plans import activity, loads, marts
    return {"winners": loads.winners_sql("event_logs"), "visits": activity.SESSIONIZE_EVENT_LOGS_SQL,
            "activity": marts.USER_ACTIVITY_DAILY_SQL}[name]


STREAM_DEDUP_EVENTS_SQL = _batch_sql("winners")
STREAM_EVENT_COUNTS_WINDOWED_SQL = (
    "SELECT time_bucket(INTERVAL 10 MINUTE, \"timestamp\") AS window_start, "
    "coalesce(event_type, 'unknown') AS event_type, count(*) AS events FROM ("
    + _batch_sql("winners") + ") GROUP BY 1, 2")
STREAM_SESSIONIZE_EVENTS_SQL = _batch_sql("visits")
STREAM_USER_ACTIVITY_MART_SQL = _batch_sql("activity")
