"""Earlier states: undoing a bad load, and every version of a product with its period of validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions import columns as C
from docmart.plans.loads import DEFAULT_LOADED_AT, PRODUCTS_AFTER_UPDATE_SQL, PRODUCTS_TABLE_SQL, SECOND_LOADED_AT
from docmart.plans.loads import fresh_warehouse, load_collection, table_rows
from docmart.plans.marts import refresh_mart
from docmart.sources.schemas import PRODUCTS_TABLE, SUPPORT_EFFICIENCY_TABLE, TICKETS_TABLE, TableSpec
from docmart.sources.warehouse import Warehouse

FIRST_VALID = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SECOND_VALID = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

PRODUCT_HISTORY_TABLE = TableSpec(
    "dds", "product_history",
    T.StructType([PRODUCTS_TABLE.schema["product_id"], T.StructField("valid_from", T.TimestampType()),
                  T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType()),
                  *(f for f in PRODUCTS_TABLE.schema if f.name != "product_id")]),
    key=("product_id", "valid_from"), required=("valid_from", "is_current", *PRODUCTS_TABLE.required),
)


def load_tickets_undoably(wh: Warehouse, source_dir: str, collection: str, loaded_at=None) -> None:
    """Merge a ticket batch and refresh the support mart, keeping what both replace."""
    load_collection(wh, source_dir, collection, loaded_at, table_collection="support_tickets", keep=True)
    refresh_mart(wh, SUPPORT_EFFICIENCY_TABLE.name, keep=True)


def undo_ticket_load(wh: Warehouse) -> None:
    """Bring the ticket table and the support mart back to their state before the last ticket load.

    Both change together.  A stopped undo is completed by the next call.
    """
    wh.undo([TICKETS_TABLE, SUPPORT_EFFICIENCY_TABLE])


def undo_last_load(spark: SparkSession, source_dir: str, loaded_at_1=None, loaded_at_2=None) -> DataFrame:
    """The ticket table after a second batch was merged and then undone."""
    wh = fresh_warehouse(spark)
    load_tickets_undoably(wh, source_dir, "support_tickets", loaded_at_1 or DEFAULT_LOADED_AT)
    load_tickets_undoably(wh, source_dir, "ticket_updates", loaded_at_2 or SECOND_LOADED_AT)
    undo_ticket_load(wh)
    return wh.read(TICKETS_TABLE)


def extend_history(history: DataFrame, batch: DataFrame, valid_from: dt.datetime) -> DataFrame:
    """The versions that a batch of product rows adds or closes, to be merged into ``history``.

    A product that differs from its open version in any column closes it and opens another.  Products
    that are equal or missing from the batch give no row, and neither do those whose open version began with
    this batch or later: a batch can be applied again.
    """
    start = C.load_timestamp(valid_from)
    values = [c for c in PRODUCTS_TABLE.columns if c != "product_id"]
    current = history.where("is_current").select("product_id", F.struct(*history.columns).alias("old"))
    both = batch.select("product_id", F.struct(*values).alias("new")).join(current, "product_id", "left")
    same = F.struct(*(F.col(f"old.{c}") for c in values)).eqNullSafe(F.col("new"))
    changed = both.where(F.col("old").isNull() | (~same & (F.col("old.valid_from") < start)))
    closed = F.col("old").withField("valid_to", start).withField("is_current", F.lit(False))
    opened = F.struct("product_id", start.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                      F.lit(True).alias("is_current"), *(F.col(f"new.{c}").alias(c) for c in values))
    versions = F.filter(F.array(closed, opened), lambda v: v.isNotNull())
    return changed.select(F.explode(versions).alias("version")).select("version.*")


def load_product_versions(wh: Warehouse, source_dir: str, collection: str, valid_from: dt.datetime) -> None:
    """Apply a product collection to the stored history."""
    rows = table_rows(wh.spark, source_dir, collection, table_collection="products")
    wh.recover(PRODUCT_HISTORY_TABLE)
    wh.load(PRODUCT_HISTORY_TABLE, extend_history(wh.read(PRODUCT_HISTORY_TABLE), rows, valid_from))


def build_product_history(spark: SparkSession, source_dir: str, valid_from_1: dt.datetime = FIRST_VALID,
                          valid_from_2: dt.datetime = SECOND_VALID) -> DataFrame:
    """Every version of every product after the first collection and the later snapshot."""
    wh = fresh_warehouse(spark)
    load_product_versions(wh, source_dir, "products", valid_from_1)
    load_product_versions(wh, source_dir, "product_updates", valid_from_2)
    return wh.read(PRODUCT_HISTORY_TABLE)


# ------------------------------------------------------------------ reference SQL (DuckDB)
PRODUCT_HISTORY_SQL = f"""
WITH a AS ({PRODUCTS_TABLE_SQL}), b AS ({PRODUCTS_AFTER_UPDATE_SQL}),
j AS (SELECT b.*, a.product_id IS NULL AS fresh, a.product_id IS NOT NULL AND (a.name, a.category, a.price, a.created_at)
        IS DISTINCT FROM (b.name, b.category, b.price, b.created_at) AS changed FROM b LEFT JOIN a USING (product_id))
SELECT product_id, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS valid_from,
  CASE WHEN changed THEN TIMESTAMPTZ '2024-05-01 00:00:00+00' END AS valid_to, NOT changed AS is_current,
  a.name, a.category, a.price, a.created_at FROM a JOIN (SELECT product_id, changed FROM j) USING (product_id)
UNION ALL
SELECT product_id, TIMESTAMPTZ '2024-05-01 00:00:00+00', NULL, true, name, category, price, created_at FROM j WHERE fresh OR changed"""
