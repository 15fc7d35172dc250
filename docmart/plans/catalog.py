"""Product and user dimension queries, purchases and views priced with the products dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.plans.loads import loaded_table, table_rows, winners_of
from docmart.session import prepare

DEFAULT_EMAILS = ("user_007@example.com", "USER_001@EXAMPLE.COM")


def _normal_email(c):
    """Lower-cased, without leading or trailing white space of any kind."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def user_by_email(spark: SparkSession, source_dir: str, emails=DEFAULT_EMAILS) -> DataFrame:
    """Loaded users whose email equals a requested address, ignoring case and outer spaces.

    The planner knows the size of the requested list and broadcasts it only while it is small.
    """
    prepare(spark)
    users = loaded_table(spark, source_dir, "users")
    req = spark.createDataFrame([(e,) for e in emails], "requested_email string")
    req = req.withColumn("_k", _normal_email(F.col("requested_email")))
    j = users.withColumn("_k", _normal_email(F.col("email"))).join(req, "_k")
    return j.select("requested_email", "user_id", "name", "email", "created_at")


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product count and decimal price range per category as stored; mean rounded once."""
    p = loaded_table(spark, source_dir, "products")
    agg = p.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum((F.col("price") * 100).cast("long")).alias("_h"))
    return agg.select("category", "products", "min_price", "max_price",
                      C.rounded_mean("_h", "products", 1).alias("avg_price"))


def _products(spark, source_dir):
    return loaded_table(spark, source_dir, "products").select("product_id", "category", "price")


def purchase_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily purchases, buyers and revenue per category, pricing purchases with the products.

    The join is a plain equi-join: AQE broadcasts the products side only when it measures it
    under its threshold and otherwise keeps a sort-merge join, splitting a skewed product.
    """
    prepare(spark)
    e = winners_of(spark, source_dir, "event_logs").where(F.col("event_type") == "purchase")
    ev = e.select(C.day_of("timestamp").alias("purchase_date"),
                  F.col("details.product_id").alias("product_id"),
                  F.col("details.user_id").alias("buyer"))
    j = ev.join(_products(spark, source_dir), "product_id")
    return (j.groupBy("purchase_date", "category")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("buyer").alias("buyers"),
                 F.sum("price").cast("decimal(22,2)").alias("revenue")))


def product_views_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily views per category, distinct products viewed and the most viewed product's share."""
    prepare(spark)
    e = winners_of(spark, source_dir, "event_logs").where(F.col("event_type") == "view")
    ev = e.select(C.day_of("timestamp").alias("view_date"), F.col("details.product_id").alias("product_id"))
    j = ev.join(_products(spark, source_dir).select("product_id", "category"), "product_id")
    per_product = j.groupBy("view_date", "category", "product_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_product.groupBy("view_date", "category").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("products"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("product_id"))).alias("top"))
    return agg.select("view_date", "category", F.col("views").cast("long"), F.col("products").cast("long"),
                      F.col("top.product_id").alias("top_product"),
                      ((-F.col("top.neg")) / F.col("views")).cast("double").alias("top_share"))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the two product snapshots: price change, renamed or recategorised, or new."""
    prepare(spark)
    old = table_rows(spark, source_dir, "products").select(
        "product_id", F.col("price").alias("old_price"), F.col("name").alias("old_name"),
        F.col("category").alias("old_category"), F.lit(True).alias("_known"))
    new = table_rows(spark, source_dir, "product_updates", table_collection="products")
    j = new.join(old, "product_id", "left")
    pct = F.when(F.col("old_price").isNotNull() & (F.col("old_price") != 0),
                 ((F.col("price") - F.col("old_price")) / F.col("old_price") * 100).cast("double"))
    known = F.col("_known").isNotNull()
    return j.select("product_id", "old_price", F.col("price").alias("new_price"), pct.alias("change_pct"),
                    F.when(known, ~F.col("name").eqNullSafe(F.col("old_name"))).alias("name_changed"),
                    F.when(known, ~F.col("category").eqNullSafe(F.col("old_category"))).alias("category_changed"),
                    (~known).alias("is_new"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
def _sql(name: str) -> str:
    from docmart.plans import loads
    return {"users": loads.USERS_TABLE_SQL, "products": loads.PRODUCTS_TABLE_SQL,
            "events": loads.winners_sql("event_logs"), "updates": loads.winners_sql("product_updates")}[name]


USER_BY_EMAIL_SQL = f"""
WITH r(requested_email) AS (VALUES ('user_007@example.com'), ('USER_001@EXAMPLE.COM'))
SELECT r.requested_email, u.user_id, u.name, u.email, u.created_at
FROM r JOIN ({_sql('users')}) u
  ON lower(regexp_replace(u.email, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(r.requested_email, '^\\s+|\\s+$', '', 'g'))"""

PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS products, min(price) AS min_price, max(price) AS max_price,
  CAST(sign(sum(CAST(price * 100 AS BIGINT))) * ((2 * abs(sum(CAST(price * 100 AS BIGINT))) + count(*))
       // (2 * count(*))) / 100 AS DECIMAL(12,2)) AS avg_price
FROM ({_sql('products')}) GROUP BY 1"""

PURCHASE_REVENUE_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', e."timestamp") AS DATE) AS purchase_date, p.category, count(*) AS purchases,
  count(DISTINCT e.details.user_id) AS buyers, CAST(sum(p.price) AS DECIMAL(22,2)) AS revenue
FROM ({_sql('events')}) e JOIN ({_sql('products')}) p ON p.product_id = e.details.product_id
WHERE e.event_type = 'purchase' GROUP BY 1, 2"""

PRODUCT_VIEWS_BY_CATEGORY_SQL = f"""
WITH v AS (SELECT CAST(timezone('UTC', e."timestamp") AS DATE) AS d, p.category, p.product_id
           FROM ({_sql('events')}) e JOIN ({_sql('products')}) p ON p.product_id = e.details.product_id
           WHERE e.event_type = 'view'),
c AS (SELECT d, category, product_id, count(*) AS n FROM v GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY d, category ORDER BY n DESC, product_id) AS rk,
      sum(n) OVER (PARTITION BY d, category) AS views, count(*) OVER (PARTITION BY d, category) AS products FROM c)
SELECT d AS view_date, category, CAST(views AS BIGINT) AS views, products, product_id AS top_product,
  n / views AS top_share FROM r WHERE rk = 1"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH o AS ({_sql('products')}),
n AS (SELECT product_id, name, category, CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2)) AS price
      FROM ({_sql('updates')}))
SELECT n.product_id, o.price AS old_price, n.price AS new_price,
  CASE WHEN o.price IS NOT NULL AND o.price <> 0 THEN CAST((n.price - o.price) AS DOUBLE) / CAST(o.price AS DOUBLE) * 100 END
    AS change_pct,
  CASE WHEN o.product_id IS NOT NULL THEN n.name IS DISTINCT FROM o.name END AS name_changed,
  CASE WHEN o.product_id IS NOT NULL THEN n.category IS DISTINCT FROM o.category END AS category_changed,
  o.product_id IS NULL AS is_new
FROM n LEFT JOIN o ON o.product_id = n.product_id"""
