"""Copies of a whole warehouse: without personal data for analysts and tests, and compared with each other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.plans.loads import (
    EVENTS_TABLE_SQL, PRODUCTS_AFTER_UPDATE_SQL, PRODUCTS_TABLE_SQL, SECOND_LOADED_AT, SESSIONS_TABLE_SQL, TICKETS_AFTER_UPDATE_SQL,
    TICKETS_TABLE_SQL, USERS_TABLE_SQL, fresh_warehouse, load_collection,
)
from docmart.plans.marts import SUPPORT_EFFICIENCY_DAILY_SQL, SUPPORT_MART_UPSERT_SQL, USER_ACTIVITY_DAILY_SQL, refresh_mart
from docmart.plans.pipeline import run_pipeline
from docmart.session import scratch_dir
from docmart.sources.schemas import SUPPORT_EFFICIENCY_TABLE, TABLES, TableSpec
from docmart.sources.warehouse import Warehouse

#: Text columns that hold a JSON list; these are compared by value.
JSON_LISTS = ("pages_visited", "actions")
#: When a row was loaded says nothing about the row.
NOT_COMPARED = ("source_loaded_at",)


def copy_warehouse(wh: Warehouse, location: str, change: Callable[[TableSpec, DataFrame], DataFrame] = lambda spec, rows: rows) -> Warehouse:
    """Copy all tables to ``location``, which must hold no rows yet, with ``change`` applied to each."""
    copy = Warehouse(wh.spark, location)
    copy.init_catalog()
    filled = [name for name in TABLES if not copy.read(name).isEmpty()]
    if filled:
        raise ValueError(f"{location} already holds rows of {', '.join(filled)}")
    for spec in TABLES.values():
        copy.load(spec, change(spec, wh.read(spec)), mode="replace")
    return copy


def pseudonymise(wh: Warehouse, location: str, secret: str) -> Warehouse:
    """Copy a warehouse with a pseudonym in place of each user's id, name and email address.

    The pseudonym is a digest of the secret and the id, the same in all tables, so joins still work.  Whoever
    knows the secret can find the pseudonym of a known id, so keep it from the copy's readers.
    """
    def change(spec: TableSpec, rows: DataFrame) -> DataFrame:
        if "user_id" in spec.columns:
            rows = rows.withColumn("user_id", F.sha2(F.concat(F.lit(secret), "user_id"), 256))
        if spec.name == "users":
            rows = rows.withColumn("name", F.col("user_id")).withColumn("email", F.concat("user_id", F.lit("@example.invalid")))
        return rows

    return copy_warehouse(wh, location, change)


def pseudonymise_warehouse(spark: SparkSession, source_dir: str, location: str | None = None, secret: str = "secret") -> DataFrame:
    """Every user of a pseudonymised copy of the warehouse, with their sessions and tickets."""
    wh = fresh_warehouse(spark)
    run_pipeline(wh, source_dir)
    copy = pseudonymise(wh, location or scratch_dir(spark, "pseudonymised"), secret)
    count = lambda name, column: copy.read(name).groupBy("user_id").agg(F.count("*").alias(column))
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (copy.read("users").join(count("user_sessions", "sessions"), "user_id", "full").join(count("support_tickets", "tickets"), "user_id", "full")
            .select("user_id", "name", "email", "created_at", number("sessions"), number("tickets")))


def _differs(column: str) -> Column:
    a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
    if column not in JSON_LISTS:
        return ~a.eqNullSafe(b)
    return ~a.eqNullSafe(b) & ~F.coalesce(F.from_json(a, "array<string>") == F.from_json(b, "array<string>"), F.lit(False))


def compare(first: Warehouse, second: Warehouse, report: str) -> DataFrame:
    """Count each table's equal, differing and unmatched rows, matched by key.

    Every row that is not equal is written to ``report/<table>``, a new folder: ``a`` and ``b`` are its two versions (null
    where a warehouse has none), ``differing`` the columns that differ.
    """
    spark, found = first.spark, []
    for spec in TABLES.values():
        a, b = (wh.read(spec).select(F.struct("*").alias(side)) for wh, side in ((first, "a"), (second, "b")))
        same_key = F.lit(True)
        for name in spec.key:
            same_key = same_key & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
        compared = [c for c in spec.columns if c not in (*spec.key, *NOT_COMPARED)]
        matched = F.col("a").isNotNull() & F.col("b").isNotNull()
        differing = F.when(matched, F.array_compact(F.array(*(F.when(_differs(c), F.lit(c)) for c in compared))))
        a.join(b, same_key, "full").withColumn("differing", differing).where("differing is null or size(differing) > 0").write.parquet(f"{report}/{spec.name}")
        unequal = spark.read.parquet(f"{report}/{spec.name}").agg(
            F.count("differing").alias("both"), F.count_if(F.col("b").isNull()).alias("a"), F.count_if(F.col("a").isNull()).alias("b"),
            *(F.count_if(F.array_contains("differing", c)).alias(f"in_{c}") for c in compared)).first()
        found.append((spec.name, first.read(spec).count() - unequal.both - unequal.a, unequal.both, unequal.a, unequal.b,
                      ",".join(c for c in compared if unequal[f"in_{c}"])))
    return spark.createDataFrame(found, "table_name string, equal_rows long, differing_rows long, only_a long, only_b long, differing_columns string")


def compare_warehouses(spark: SparkSession, source_dir: str, report: str | None = None) -> DataFrame:
    """What the later batches of products and tickets change in the warehouse."""
    before = fresh_warehouse(spark)
    run_pipeline(before, source_dir)
    after = copy_warehouse(before, scratch_dir(spark, "copy"))
    load_collection(after, source_dir, "product_updates", table_collection="products")
    load_collection(after, source_dir, "ticket_updates", SECOND_LOADED_AT, table_collection="support_tickets")
    refresh_mart(after, SUPPORT_EFFICIENCY_TABLE.name)
    return compare(before, after, report or scratch_dir(spark, "differences"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
PSEUDONYMISED_USERS_SQL = f"""
WITH s AS (SELECT user_id, count(*) AS n FROM ({SESSIONS_TABLE_SQL}) GROUP BY 1), t AS (SELECT user_id, count(*) AS n FROM ({TICKETS_TABLE_SQL}) GROUP BY 1),
u AS (SELECT user_id, created_at, true AS known FROM ({USERS_TABLE_SQL})),
i AS (SELECT user_id, sha256('secret' || user_id) AS p FROM (SELECT user_id FROM s UNION SELECT user_id FROM t UNION SELECT user_id FROM u))
SELECT p AS user_id, CASE WHEN known THEN p END AS name, CASE WHEN known THEN p || '@example.invalid' END AS email, created_at,
  coalesce(s.n, 0) AS sessions, coalesce(t.n, 0) AS tickets
FROM i LEFT JOIN u USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN t USING (user_id)"""


def _compared_sql(name: str, before: str, after: str) -> str:
    spec = TABLES[name]
    compared = [c for c in spec.columns if c not in (*spec.key, *NOT_COMPARED)]
    differ = {c: f"a.{c} IS DISTINCT FROM b.{c}" for c in compared}
    both, any_differs = "a.here AND b.here", " OR ".join(differ.values())
    names = ", ".join(f"CASE WHEN bool_or({both} AND {d}) THEN '{c}' END" for c, d in differ.items()) or "''"
    return f"""SELECT '{name}' AS table_name, count(*) FILTER ({both} AND NOT ({any_differs or 'false'})) AS equal_rows,
  count(*) FILTER ({both} AND ({any_differs or 'false'})) AS differing_rows, count(*) FILTER (b.here IS NULL) AS only_a,
  count(*) FILTER (a.here IS NULL) AS only_b, concat_ws(',', {names}) AS differing_columns
FROM (SELECT *, true AS here FROM ({before})) a FULL JOIN (SELECT *, true AS here FROM ({after})) b
ON {" AND ".join(f"a.{k} = b.{k}" for k in spec.key)}"""


CHANGES_BY_LATER_BATCHES_SQL = " UNION ALL ".join(_compared_sql(*tables) for tables in (
    ("users", USERS_TABLE_SQL, USERS_TABLE_SQL), ("products", PRODUCTS_TABLE_SQL, PRODUCTS_AFTER_UPDATE_SQL),
    ("user_sessions", SESSIONS_TABLE_SQL, SESSIONS_TABLE_SQL), ("event_logs", EVENTS_TABLE_SQL, EVENTS_TABLE_SQL),
    ("support_tickets", TICKETS_TABLE_SQL, TICKETS_AFTER_UPDATE_SQL),
    ("user_activity_daily", USER_ACTIVITY_DAILY_SQL, USER_ACTIVITY_DAILY_SQL),
    ("support_efficiency_daily", SUPPORT_EFFICIENCY_DAILY_SQL, SUPPORT_MART_UPSERT_SQL)))
