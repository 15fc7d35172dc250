"""What customers buy together, leave in their carts and need help with afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.dedup import dedup_first
from docmart.operators.timeline import prefix_max
from docmart.plans.loads import winners_of, winners_sql
from docmart.session import prepare, scratch_dir
from docmart.sources.collections import scan_collection
from docmart.sources.schemas import COLLECTIONS, ORDER_COL

#: A ticket belongs to a purchase of at most this many hours before it.
TICKET_HOURS = 336


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = scan_collection(spark, source_dir, "event_logs").select(
        "event_id", "timestamp", "event_type", F.col("details.user_id").alias("user_id"),
        F.col("details.product_id").alias("product_id"), ORDER_COL)
    return dedup_first(docs, COLLECTIONS["event_logs"][1]).drop(ORDER_COL)


def products_bought_together(spark: SparkSession, source_dir: str, min_buyers: int = 2) -> DataFrame:
    """Pairs of products with at least ``min_buyers`` common buyers, and how far that exceeds chance.

    The ``min_buyers - 1`` users with the most products are set aside: alone they make no pair, so every pair
    also has another common buyer.  They are added to the pairs that the others make.  A user who has
    bought nearly everything thus never makes all pairs of products.
    """
    prepare(spark)
    path = scratch_dir(spark, "buyers")
    (_events(spark, source_dir).where("event_type = 'purchase' and user_id is not null and product_id is not null")
     .select("user_id", "product_id").distinct().write.parquet(path))
    bought = spark.read.parquet(path)
    everyone = bought.select("user_id").distinct().count()
    most = [r.user_id for r in bought.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(min_buyers - 1).collect()]
    aside = F.col("user_id").isin(most)
    products = bought.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.collect_list(F.when(aside, F.col("user_id"))).alias("aside"))
    end = lambda x: products.select(F.col("product_id").alias(f"product_{x}"), F.col("buyers").alias(f"buyers_{x}"),
                                    F.col("aside").alias(f"aside_{x}"))
    others = bought.where(~aside)
    pairs = (others.withColumnRenamed("product_id", "product_a").join(others.withColumnRenamed("product_id", "product_b"), "user_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("n")))
    both = F.col("n") + F.size(F.array_intersect("aside_a", "aside_b"))
    pairs = pairs.join(end("a"), "product_a").join(end("b"), "product_b").withColumn("buyers_both", both)
    lift = F.col("buyers_both") * F.lit(everyone) / (F.col("buyers_a") * F.col("buyers_b"))
    return pairs.where(F.col("buyers_both") >= min_buyers).select(
        "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))


def abandoned_cart_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose latest filled cart was left without a purchase then or since, with the products seen."""
    prepare(spark)
    docs = scan_collection(spark, source_dir, "user_sessions").select(
        "session_id", "user_id", "start_time", "end_time", F.array_contains("actions", "purchase").alias("bought"),
        F.arrays_overlap("actions", F.array(F.lit("add_to_cart"), F.lit("purchase"))).alias("cart"), ORDER_COL)
    visits = dedup_first(docs, COLLECTIONS["user_sessions"][1]).where("cart and user_id is not null")
    latest = F.min(F.struct((-F.unix_micros("start_time")).alias("order"), "session_id", "start_time", "end_time", "bought"))
    carts = visits.groupBy("user_id").agg(latest.alias("s")).select("user_id", "s.*").where("not coalesce(bought, false)")

    path = scratch_dir(spark, "customer_events")
    _events(spark, source_dir).where("user_id is not null").write.parquet(path)
    events = spark.read.parquet(path)
    last = events.where("event_type = 'purchase'").groupBy("user_id").agg(F.max("timestamp").alias("last"))
    carts = carts.join(last, "user_id", "left").where("last is null or last < start_time")
    users = winners_of(spark, source_dir, "users").where("email is not null").select("user_id", "email")
    carts = carts.join(users, "user_id").select("user_id", "email", "session_id", "start_time", "end_time")
    seen = (events.where("product_id is not null").join(carts, "user_id").where("timestamp between start_time and end_time")
            .groupBy("user_id").agg(F.sort_array(F.collect_set("product_id")).alias("seen")))
    return carts.join(seen, "user_id", "left").select(
        "user_id", "email", "session_id", F.col("start_time").alias("cart_time"),
        F.coalesce("seen", F.array().cast("array<string>")).alias("products"))


def tickets_after_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases of each product, and the tickets their buyers opened within two weeks.

    A ticket belongs to its user's latest purchase before it.  Tickets without one make a row without a product.
    """
    prepare(spark)
    path = scratch_dir(spark, "purchases")
    _events(spark, source_dir).where("event_type = 'purchase' and product_id is not null").drop("event_type").write.parquet(path)
    bought = spark.read.parquet(path)
    docs = scan_collection(spark, source_dir, "support_tickets").select(
        "ticket_id", "created_at", "user_id", F.coalesce(F.size("messages"), F.lit(0)).alias("messages"), ORDER_COL)
    messages = F.greatest("messages", F.lit(0)).cast("long")  # the size of a null list may be -1
    tickets = dedup_first(docs, COLLECTIONS["support_tickets"][1]).withColumn("messages", messages)

    purchase = F.struct(F.col("timestamp"), F.col("event_id"), F.col("product_id"))
    at_once = bought.where("user_id is not null").groupBy("user_id", "timestamp").agg(F.min(purchase).alias("purchase"))
    moments = at_once.select("user_id", F.col("timestamp").alias("at"), F.lit(0).alias("is_ticket"), "purchase",
                             F.lit(None).cast("long").alias("messages"))
    moments = moments.union(tickets.select("user_id", "created_at", F.lit(1), F.lit(None).cast(at_once.schema["purchase"].dataType), "messages"))
    found = prefix_max(moments, ["user_id"], "at", ["is_ticket"], {"latest": F.when(F.col("user_id").isNotNull(), F.col("purchase"))})
    recent = F.unix_micros("at") - F.unix_micros("latest.timestamp") <= TICKET_HOURS * 3_600_000_000
    owned = found.where("is_ticket = 1").select(F.when(recent, F.col("latest")).alias("latest"), "messages")
    by_purchase = owned.groupBy("latest").agg(F.count("*").alias("tickets"), F.sum("messages").alias("messages"))
    helped = by_purchase.groupBy("latest.product_id").agg(
        F.count("latest").alias("purchases_with_ticket"), F.sum("tickets").alias("tickets"), F.sum("messages").alias("messages"))
    counts = bought.groupBy("product_id").agg(F.count("*").alias("purchases"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return counts.join(helped, "product_id", "full").select(
        "product_id", *map(number, ("purchases", "purchases_with_ticket", "tickets", "messages")))


# ------------------------------------------------------------------ reference SQL (DuckDB)
_EVENTS_SQL = (f'SELECT event_id, "timestamp" AS t, event_type, details.user_id AS user_id, details.product_id AS product_id '
               f"FROM ({winners_sql('event_logs')})")

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, product_id FROM ({_EVENTS_SQL})
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, any_value(p.n) AS buyers_a, any_value(q.n) AS buyers_b,
  count(*) AS buyers_both, count(*) * (SELECT count(DISTINCT user_id) FROM b) / (any_value(p.n) * any_value(q.n)) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id < y.product_id
JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

ABANDONED_CART_REMINDERS_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
s AS (SELECT * FROM ({winners_sql('user_sessions')}) WHERE user_id IS NOT NULL
    AND (list_contains(actions, 'add_to_cart') OR list_contains(actions, 'purchase'))
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, session_id) = 1)
SELECT s.user_id, u.email, s.session_id, s.start_time AS cart_time,
  coalesce((SELECT list(DISTINCT product_id ORDER BY product_id) FROM e WHERE e.user_id = s.user_id AND product_id IS NOT NULL
    AND t BETWEEN s.start_time AND s.end_time), []) AS products
FROM s JOIN ({winners_sql('users')}) u ON u.user_id = s.user_id
WHERE email IS NOT NULL AND NOT list_contains(actions, 'purchase')
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = s.user_id AND event_type = 'purchase' AND t >= s.start_time)"""

TICKETS_AFTER_PURCHASE_SQL = f"""
WITH p AS (SELECT * FROM ({_EVENTS_SQL}) WHERE event_type = 'purchase' AND product_id IS NOT NULL),
o AS (SELECT k.ticket_id, k.created_at, coalesce(len(k.messages), 0) AS m, p.event_id, p.t, p.product_id
  FROM ({winners_sql('support_tickets')}) k LEFT JOIN p ON p.user_id = k.user_id AND p.t <= k.created_at
    AND p.t >= k.created_at - INTERVAL 336 HOURS
  QUALIFY row_number() OVER (PARTITION BY k.ticket_id, k.created_at ORDER BY p.t DESC NULLS LAST, p.event_id) = 1),
h AS (SELECT product_id, count(DISTINCT CASE WHEN event_id IS NOT NULL THEN (event_id, t) END) AS w, count(*) AS n, sum(m) AS m
  FROM o GROUP BY 1),
c AS (SELECT product_id, count(*) AS n FROM p GROUP BY 1)
SELECT coalesce(c.product_id, h.product_id) AS product_id, coalesce(c.n, 0) AS purchases, coalesce(w, 0) AS purchases_with_ticket,
  coalesce(h.n, 0) AS tickets, CAST(coalesce(m, 0) AS BIGINT) AS messages
FROM c FULL JOIN h ON c.product_id = h.product_id"""
