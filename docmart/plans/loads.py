"""The five collection loads: first-arrival dedup, flattening and derivation, then a staged upsert.

Each ``*_rows`` function turns raw documents into rows of a warehouse table, lazily; each
``load_*`` query runs the load into an empty warehouse and returns the published table.
Dedup runs before any non-key field is derived, so a broken later duplicate can never fail a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.operators.dedup import dedup_first
from docmart.session import prepare, scratch_dir
from docmart.sources.collections import scan_collection, scan_export
from docmart.sources.schemas import (
    COLLECTIONS, EVENTS_TABLE, ORDER_COL, PARTITION_COL, PRODUCTS_TABLE, SESSIONS_TABLE, TICKETS_TABLE,
    USERS_TABLE,
)
from docmart.sources.warehouse import Warehouse

DEFAULT_LOADED_AT = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)
SECOND_LOADED_AT = dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc)


def winners_of(spark: SparkSession, source_dir: str, collection: str, fmt: str = "parquet") -> DataFrame:
    """Scan a collection with its declared schema and keep the first arrival of every key."""
    return dedup_first(scan_collection(spark, source_dir, collection, fmt), COLLECTIONS[collection][1])


# ------------------------------------------------------------------ row derivations
# Each fact derivation has two halves.  The per-document half only computes values that cannot
# fail (list sizes, JSON text, raw differences), so it can run before the dedup shuffle and keep
# message texts and page lists out of it; the checked half (casts that fail on overflow) runs on
# winners only, so a broken later duplicate can never fail a load.
def user_rows(winners: DataFrame) -> DataFrame:
    """Users copied unchanged: no trimming, case folding or normalisation."""
    return winners.select("user_id", "name", "email", "created_at")


def product_rows(winners: DataFrame) -> DataFrame:
    return winners.select("product_id", "name", "category", C.to_price("price").alias("price"),
                          "created_at")


def _session_docs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "session_id", "user_id", "start_time", "end_time",
        (C.micros("end_time") - C.micros("start_time")).alias("_elapsed_us"),
        C.array_count("pages_visited").alias("pages_visited_count"),
        C.array_count("actions").alias("actions_count"),
        F.coalesce(F.col("device.type"), F.lit("unknown")).alias("device_type"),
        C.array_to_json("pages_visited").alias("pages_visited"),
        C.array_to_json("actions").alias("actions"),
        ORDER_COL)


def _session_checked(rows: DataFrame, loaded_at=None) -> DataFrame:
    return rows.select(
        "session_id", "user_id", "start_time", "end_time",
        C.checked_seconds("_elapsed_us").alias("session_duration_sec"),
        "pages_visited_count", "actions_count", "device_type", "pages_visited", "actions",
        C.month_of("start_time").alias(PARTITION_COL),
        C.load_timestamp(loaded_at or DEFAULT_LOADED_AT).alias("source_loaded_at"),
    )


def session_rows(winners: DataFrame, loaded_at=None) -> DataFrame:
    """Sessions table rows from winning session documents."""
    return _session_checked(_session_docs(winners), loaded_at)


def _event_docs(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(
        "event_id", "timestamp",
        F.coalesce(F.col("event_type"), F.lit("unknown")).alias("event_type"),
        F.col("details.page").alias("page_url"), ORDER_COL, *more)


def event_rows_without_erased(wh: Warehouse, docs: DataFrame, loaded_at=None) -> DataFrame:
    """Event table rows from all event documents, without those whose winner belongs to an erased user."""
    winners = dedup_first(_event_docs(docs, F.col("details.user_id").alias("_user")), COLLECTIONS["event_logs"][1])
    return _event_checked(wh.without_erased(winners, F.col("_user")), loaded_at)


def _event_checked(rows: DataFrame, loaded_at=None) -> DataFrame:
    return rows.select(
        "event_id", F.col("timestamp").alias("event_ts"), "event_type", "page_url",
        C.month_of("timestamp").alias(PARTITION_COL),
        C.load_timestamp(loaded_at or DEFAULT_LOADED_AT).alias("source_loaded_at"),
    )


def event_rows(winners: DataFrame, loaded_at=None) -> DataFrame:
    """Event table rows from winning event documents."""
    return _event_checked(_event_docs(winners), loaded_at)


def _ticket_docs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "ticket_id", "user_id", "status", "issue_type",
        C.array_count("messages").alias("messages_count"),
        "created_at", "updated_at",
        C.elapsed_hundredths("created_at", "updated_at").alias("_hundredths"),
        ORDER_COL)


def _ticket_checked(rows: DataFrame, loaded_at=None) -> DataFrame:
    return rows.select(
        "ticket_id", "user_id", "status", "issue_type", "messages_count", "created_at", "updated_at",
        C.hundredths_to_decimal("_hundredths").alias("resolution_hours"),
        C.month_of("created_at").alias(PARTITION_COL),
        C.load_timestamp(loaded_at or DEFAULT_LOADED_AT).alias("source_loaded_at"),
    )


def ticket_rows(winners: DataFrame, loaded_at=None) -> DataFrame:
    """Ticket table rows from winning ticket documents."""
    return _ticket_checked(_ticket_docs(winners), loaded_at)


def _identity(df: DataFrame) -> DataFrame:
    return df


# collection -> (table, per-document half, checked half)
ROWS = {
    "users": (USERS_TABLE, _identity, lambda w, at: user_rows(w)),
    "products": (PRODUCTS_TABLE, _identity, lambda w, at: product_rows(w)),
    "user_sessions": (SESSIONS_TABLE, _session_docs, _session_checked),
    "event_logs": (EVENTS_TABLE, _event_docs, _event_checked),
    "support_tickets": (TICKETS_TABLE, _ticket_docs, _ticket_checked),
}


def table_rows(spark: SparkSession, source_dir: str, collection: str, loaded_at=None,
               table_collection: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows a load of ``collection`` would publish, computed lazily without storing them.

    ``table_collection`` names the table when a later batch (``product_updates``,
    ``ticket_updates``) is loaded into its base collection's table.
    """
    return rows_of_documents(scan_collection(spark, source_dir, collection, fmt), table_collection or collection, loaded_at)


def rows_of_documents(docs: DataFrame, collection: str, loaded_at=None) -> DataFrame:
    """Rows of the collection's table from all its documents."""
    _, per_document, checked = ROWS[collection]
    return checked(dedup_first(per_document(docs), COLLECTIONS[collection][1]), loaded_at)


def load_export(wh: Warehouse, location: str, collection: str, loaded_at=None, fmt: str = "json", **options) -> dict:
    """Load a collection from its database's own export files; ``fmt`` and ``options`` go to the reader."""
    docs = scan_export(wh.spark, location, collection, fmt, **options)
    rows = (event_rows_without_erased(wh, docs, loaded_at) if collection == "event_logs" and wh.fs.exists(f"{wh.root}/erased_users")
            else rows_of_documents(docs, collection, loaded_at))
    return wh.load(ROWS[collection][0], rows)


def load_collection(wh: Warehouse, source_dir: str, collection: str, loaded_at=None,
                    table_collection: str | None = None, fmt: str = "parquet", keep: bool = False) -> dict:
    """Load one collection (or a later batch of it) into its warehouse table by upsert.

    ``keep`` keeps what the load replaces, so that it can be undone.  Erased users stay out.  ``fmt`` is the collections' file format: Parquet, or JSON lines as document stores export
    them (read with the declared schema, failing on malformed records).
    """
    spec = ROWS[table_collection or collection][0]
    if spec is EVENTS_TABLE and wh.fs.exists(f"{wh.root}/erased_users"):
        rows = event_rows_without_erased(wh, scan_collection(wh.spark, source_dir, collection, fmt), loaded_at)
    else:
        rows = table_rows(wh.spark, source_dir, collection, loaded_at, table_collection, fmt)
    return wh.load(spec, rows, keep=keep)


def fresh_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    prepare(spark)
    wh = Warehouse(spark, scratch_dir(spark, name))
    wh.init_catalog()
    return wh


_PUBLISHED: dict[tuple, str] = {}


def loaded_table(spark: SparkSession, source_dir: str, collection: str, loaded_at=None) -> DataFrame:
    """The table a load of ``collection`` publishes, loaded once per application and source state.

    Analytics defined over a loaded table read it from the warehouse, where it is deduplicated,
    narrow and month-partitioned, instead of deduplicating the raw documents again.  The load
    is repeated when the collection's files change.  A collection whose winners break a table
    constraint has no table, and the load's ``ConstraintViolation`` is raised.
    """
    from docmart.sources.collections import collection_path
    from docmart.sources.filesystem import FileSystem
    prepare(spark)
    spec = ROWS[collection][0]
    at = loaded_at or DEFAULT_LOADED_AT
    fs = FileSystem(spark)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), collection,
           fs.fingerprint(collection_path(source_dir, collection)), str(at))
    root = _PUBLISHED.get(key)
    if root is not None and fs.exists(f"{root}/{spec.layer}/{spec.name}"):
        wh = Warehouse(spark, root)
    else:
        wh = fresh_warehouse(spark, f"loaded-{collection}")
        load_collection(wh, source_dir, collection, at)
        _PUBLISHED[key] = wh.root
    return wh.read(spec)


def _load_query(spark: SparkSession, source_dir: str, collection: str, loaded_at=None) -> DataFrame:
    wh = fresh_warehouse(spark)
    load_collection(wh, source_dir, collection, loaded_at)
    return wh.read(ROWS[collection][0])


# ------------------------------------------------------------------ queries
def load_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users dimension after loading the users collection into an empty warehouse."""
    return _load_query(spark, source_dir, "users")


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The products dimension, prices as two-place decimals."""
    return _load_query(spark, source_dir, "products")


def load_user_sessions(spark: SparkSession, source_dir: str, loaded_at=None) -> DataFrame:
    """The month-partitioned sessions fact table after one load."""
    return _load_query(spark, source_dir, "user_sessions", loaded_at)


def load_event_logs(spark: SparkSession, source_dir: str, loaded_at=None) -> DataFrame:
    """The month-partitioned event fact table after one load."""
    return _load_query(spark, source_dir, "event_logs", loaded_at)


def load_support_tickets(spark: SparkSession, source_dir: str, loaded_at=None) -> DataFrame:
    """The month-partitioned ticket fact table after one load."""
    return _load_query(spark, source_dir, "support_tickets", loaded_at)


def upsert_products_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products after loading ``products`` and then the later snapshot ``product_updates``."""
    wh = fresh_warehouse(spark)
    load_collection(wh, source_dir, "products")
    load_collection(wh, source_dir, "product_updates", table_collection="products")
    return wh.read(PRODUCTS_TABLE)


def merged_ticket_warehouse(spark: SparkSession, source_dir: str, loaded_at_1=None,
                            loaded_at_2=None) -> Warehouse:
    """A warehouse holding tickets loaded from ``support_tickets``, then ``ticket_updates``."""
    wh = fresh_warehouse(spark)
    load_collection(wh, source_dir, "support_tickets", loaded_at_1 or DEFAULT_LOADED_AT)
    load_collection(wh, source_dir, "ticket_updates", loaded_at_2 or SECOND_LOADED_AT,
                    table_collection="support_tickets")
    return wh


def upsert_ticket_updates(spark: SparkSession, source_dir: str, loaded_at_1=None,
                          loaded_at_2=None) -> DataFrame:
    """Tickets after merging the later batch: matched keys overwritten and restamped."""
    return merged_ticket_warehouse(spark, source_dir, loaded_at_1, loaded_at_2).read(TICKETS_TABLE)


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each collection is a view under its own name.  Timestamps are zoned; days and months are UTC.
def winners_sql(collection: str) -> str:
    """First arrival per key of a collection, as SQL."""
    key = ", ".join(COLLECTIONS[collection][1])
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY _ord) AS _rn FROM {collection}) WHERE _rn = 1")


LOADED_AT_SQL = "TIMESTAMPTZ '2024-05-02 00:00:00+00'"
SECOND_LOADED_AT_SQL = "TIMESTAMPTZ '2024-05-03 00:00:00+00'"

USERS_TABLE_SQL = f"SELECT user_id, name, email, created_at FROM ({winners_sql('users')})"

PRODUCTS_TABLE_SQL = (
    "SELECT product_id, name, category, CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2)) AS price, created_at "
    f"FROM ({winners_sql('products')})")


def sessions_table_sql(collection: str = "user_sessions", loaded_at: str = LOADED_AT_SQL) -> str:
    return f"""
SELECT session_id, user_id, start_time, end_time,
  CAST((epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS INTEGER) AS session_duration_sec,
  CAST(coalesce(len(pages_visited), 0) AS INTEGER) AS pages_visited_count,
  CAST(coalesce(len(actions), 0) AS INTEGER) AS actions_count,
  coalesce(device.type, 'unknown') AS device_type,
  coalesce(CAST(to_json(pages_visited) AS VARCHAR), '[]') AS pages_visited,
  coalesce(CAST(to_json(actions) AS VARCHAR), '[]') AS actions,
  strftime(timezone('UTC', start_time), '%Y-%m') AS part_month,
  {loaded_at} AS source_loaded_at
FROM ({winners_sql(collection)})"""


def events_table_sql(loaded_at: str = LOADED_AT_SQL) -> str:
    return f"""
SELECT event_id, "timestamp" AS event_ts, coalesce(event_type, 'unknown') AS event_type,
  details.page AS page_url, strftime(timezone('UTC', "timestamp"), '%Y-%m') AS part_month,
  {loaded_at} AS source_loaded_at
FROM ({winners_sql('event_logs')})"""


def tickets_table_sql(collection: str = "support_tickets", loaded_at: str = LOADED_AT_SQL) -> str:
    return f"""
SELECT ticket_id, user_id, status, issue_type,
  CAST(coalesce(len(messages), 0) AS INTEGER) AS messages_count, created_at, updated_at,
  CAST(printf('%.2f', (epoch_us(updated_at) - epoch_us(created_at)) / 1e6 / 3600) AS DECIMAL(10,2))
    AS resolution_hours,
  strftime(timezone('UTC', created_at), '%Y-%m') AS part_month,
  {loaded_at} AS source_loaded_at
FROM ({winners_sql(collection)})"""


SESSIONS_TABLE_SQL = sessions_table_sql()
EVENTS_TABLE_SQL = events_table_sql()
TICKETS_TABLE_SQL = tickets_table_sql()

PRODUCTS_AFTER_UPDATE_SQL = f"""
WITH a AS ({PRODUCTS_TABLE_SQL}),
b AS (SELECT product_id, name, category, CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2)) AS price, created_at
      FROM ({winners_sql('product_updates')}))
SELECT * FROM a WHERE product_id NOT IN (SELECT product_id FROM b)
UNION ALL SELECT * FROM b"""

TICKETS_AFTER_UPDATE_SQL = f"""
WITH a AS ({TICKETS_TABLE_SQL}),
b AS ({tickets_table_sql('ticket_updates', SECOND_LOADED_AT_SQL)})
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ticket_id = a.ticket_id AND b.created_at = a.created_at)
UNION ALL SELECT * FROM b"""
