"""Streaming jobs reach exactly the batch results, across a restart in the middle of the stream."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_rows
from docmart.operators.dedup import dedup_first
from docmart.plans import loads
from docmart.plans.operations import increment_bounds
from docmart.session import checkpoint_root
from docmart.sources.collections import append_documents, scan_collection
from docmart.sources.warehouse import Warehouse
from docmart.streaming import jobs


def test_stream_dedup_emits_exactly_the_winners(spark, sf001):
    assert_same(jobs.stream_dedup_events(spark, sf001), sf001, jobs.STREAM_DEDUP_EVENTS_SQL)


def test_stream_windowed_counts_equal_batch_counts(spark, sf001):
    assert_same(jobs.stream_event_counts_windowed(spark, sf001), sf001, jobs.STREAM_EVENT_COUNTS_WINDOWED_SQL)


def test_stream_visits_equal_batch_visits(spark, sf001):
    assert_same(jobs.stream_sessionize_events(spark, sf001), sf001, jobs.STREAM_SESSIONIZE_EVENTS_SQL)


def test_stream_activity_mart_equals_the_batch_mart(spark, sf001):
    assert_same(jobs.stream_user_activity_mart(spark, sf001), sf001, jobs.STREAM_USER_ACTIVITY_MART_SQL)


def test_stream_ticket_upserts_equal_applying_each_range_in_order(spark, sf001):
    got = jobs.stream_ticket_upserts(spark, sf001, chunks=6).toPandas()
    docs = append_documents(scan_collection(spark, sf001, "support_tickets"),
                            scan_collection(spark, sf001, "ticket_updates"))
    bounds = increment_bounds(docs, 6)
    _, rows = duckdb_rows(sf001, "SELECT ticket_id, created_at, user_id, status, issue_type, updated_at, _ord "
                                 "FROM support_tickets")
    base = pd.DataFrame(rows, columns=["ticket_id", "created_at", "user_id", "status", "issue_type", "updated_at", "_ord"])
    _, rows = duckdb_rows(sf001, "SELECT ticket_id, created_at, user_id, status, issue_type, updated_at, _ord "
                                 "FROM ticket_updates")
    upd = pd.DataFrame(rows, columns=base.columns)
    upd["_ord"] = upd["_ord"] - upd["_ord"].min() + 1 + base["_ord"].max()
    allrows = pd.concat([base, upd])
    table = {}
    for lo, hi in bounds:
        part = allrows[((allrows._ord > lo) if lo is not None else True) & ((allrows._ord <= hi) if hi is not None else True)]
        for _, r in part.sort_values("_ord").drop_duplicates(["ticket_id", "created_at"]).iterrows():
            if r[["user_id", "status", "issue_type", "updated_at"]].isna().any():
                continue
            table[(r.ticket_id, r.created_at)] = (r.status, r.user_id)
    got_map = {(r.ticket_id, pd.Timestamp(r.created_at, tz="UTC")): (r.status, r.user_id) for r in got.itertuples()}
    want = {(k[0], pd.Timestamp(k[1]).tz_convert("UTC")): v for k, v in table.items()}
    assert got_map == want


def test_a_batch_replayed_after_a_crash_adds_nothing_twice(spark, sf001, tmp_path):
    from docmart.sources.schemas import EVENT_LOGS
    from docmart.streaming.replay import Replay

    root = str(tmp_path)
    replay = Replay(spark, scan_collection(spark, sf001, "event_logs"), f"{root}/incoming", 4)
    first = jobs.FirstArrivals(spark, f"{root}/state", ["event_id", "timestamp"], "timestamp")
    crashed = []

    def crash_after_writing(batch, batch_id):
        first(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made-up crash after the batch was written, before it was committed")

    replay.write_all()
    query = replay.read_stream(EVENT_LOGS).writeStream.foreachBatch(crash_after_writing)
    try:
        jobs.run_available(query, f"{root}/checkpoint")
    except Exception:
        pass
    assert crashed == [1]
    jobs.run_available(replay.read_stream(EVENT_LOGS).writeStream.foreachBatch(first), f"{root}/checkpoint")
    assert_same(first.accepted(EVENT_LOGS), sf001, loads.winners_sql("event_logs"))


def test_a_continuous_query_accepts_arriving_files(spark, sf001, tmp_path):
    from docmart.sources.schemas import EVENT_LOGS
    from docmart.streaming.replay import Replay

    root = str(tmp_path)
    replay = Replay(spark, scan_collection(spark, sf001, "event_logs"), f"{root}/incoming", 3)
    first = jobs.FirstArrivals(spark, f"{root}/state", ["event_id", "timestamp"], "timestamp")
    replay.write_next(1)
    query = jobs.run_continuously(replay.read_stream(EVENT_LOGS).writeStream.foreachBatch(first),
                                  f"{root}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
        replay.write_all()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(first.accepted(EVENT_LOGS), sf001, loads.winners_sql("event_logs"))


@pytest.mark.parametrize("stream, sql", [
    (jobs.stream_dedup_events, jobs.STREAM_DEDUP_EVENTS_SQL),
    (jobs.stream_event_counts_windowed, jobs.STREAM_EVENT_COUNTS_WINDOWED_SQL),
])
def test_files_that_mix_arrival_order_do_not_change_the_winners(spark, sf001, tmp_path, stream, sql):
    docs = scan_collection(spark, sf001, "event_logs")
    docs.repartition(5, F.hash("_ord", "event_type")).write.parquet(f"{tmp_path}/event_logs.parquet")
    assert_same(stream(spark, str(tmp_path)), sf001, sql)


def test_a_late_event_extends_a_visit_of_more_than_two_months(spark, tmp_path):
    # Made-up events: one every 20 minutes for 80 days, so that they are a single visit.
    n = 80 * 72
    events = spark.range(n + 1).select(
        F.format_string("e%d", "id").alias("event_id"), F.col("id").alias("_ord"),
        F.timestamp_seconds(F.lit(1_704_100_000) + F.col("id") * 1200).alias("timestamp"),
        F.struct(F.lit("/home").alias("page"), F.lit("u1").alias("user_id")).alias("details"))
    events = events.withColumn("part_month", F.date_format("timestamp", "yyyy-MM"))
    wh = Warehouse(spark, str(tmp_path))
    jobs.update_visits(wh, events.where(F.col("_ord") < n), events.where(F.col("_ord") < n))
    jobs.update_visits(wh, events.where(F.col("_ord") == n), events)
    assert [r.events for r in wh.read(jobs.VISITS_TABLE).collect()] == [n + 1]


@pytest.mark.parametrize("stream, checkpoint, batches", [
    (jobs.stream_sessionize_events, "stream-visits-*/checkpoint/visits", 4),
    (jobs.stream_ticket_upserts, "stream-tickets-*/checkpoint/tickets", 6),
    (jobs.stream_user_activity_mart, "stream-activity-*/checkpoint/activity", 4),
    (jobs.stream_dedup_events, "stream-dedup-*/checkpoint/dedup", 4),
    (jobs.stream_event_counts_windowed, "stream-counts-*/checkpoint/dedup", 4),
])
def test_more_files_make_no_more_micro_batches(spark, sf001, stream, checkpoint, batches):
    root = Path(checkpoint_root(spark))
    before = set(root.glob(checkpoint))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that each range has several files
    try:
        stream(spark, sf001)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (new,) = set(root.glob(checkpoint)) - before
    assert len(list(new.glob("commits/[0-9]*"))) == batches
    assert len(list(new.parent.parent.glob("incoming/*/part-*"))) > batches


def test_counted_events_are_kept_without_the_fields_that_no_count_needs(spark, sf001):
    root = Path(checkpoint_root(spark))
    before = set(root.glob("stream-counts-*"))
    jobs.stream_event_counts_windowed(spark, sf001)
    (new,) = set(root.glob("stream-counts-*")) - before
    kept = spark.read.parquet(f"{new}/state/accepted")
    assert set(kept.columns) == {"event_id", "timestamp", "event_type", "_ord", "batch_id", "part_month"}


def test_first_arrivals_are_picked_once_for_each_micro_batch(spark, sf001, tmp_path, monkeypatch):
    first = jobs.FirstArrivals(spark, str(tmp_path), ["event_id", "timestamp"], "timestamp")
    picked = spark.sparkContext.accumulator(0)

    def counting(batch, keys):
        def count(rows):
            for row in rows:
                picked.add(row.num_rows)
                yield row
        return dedup_first(batch, keys).mapInArrow(count, batch.schema)

    monkeypatch.setattr(jobs, "dedup_first", counting)
    first(scan_collection(spark, sf001, "event_logs"), 0)
    assert picked.value == first.accepted().count() > 0
