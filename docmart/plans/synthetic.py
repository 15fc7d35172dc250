"""Distributed generators of synthetic source collections for load tests, and seeding.

Every random draw is ``lo + pmod(xxhash64(seed, field, row key), hi - lo + 1)``, a pure function
of the parameters and the row's key, so the same parameters give the same rows whatever the
number of partitions or executors.  Rows come from ``spark.range`` over (day, slot) pairs and are
filtered to each day's drawn count, so a day's documents spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.plans.operations import inject_duplicates
from docmart.session import prepare
from docmart.sources.collections import collection_path, scan_collection
from docmart.sources.schemas import COLLECTIONS, ORDER_COL, without_order

# Vocabularies the generated documents draw from: devices, event types, issue types, statuses,
# pages, actions and product categories, each in its customary order.
DEVICES = ["mobile", "desktop", "tablet"]
EVENT_TYPES = ["click", "view", "purchase", "login", "logout", "search"]
ISSUE_TYPES = ["payment", "delivery", "account", "refund", "bug"]
STATUSES = ["open", "in_progress", "closed"]
PAGES = ["/home", "/catalog", "/product/101", "/product/205", "/cart", "/checkout", "/profile"]
ACTIONS = ["login", "view_product", "search", "add_to_cart", "checkout_start", "purchase", "logout"]
CATEGORIES = ["electronics", "books", "clothes", "home", "sport"]

# Syllables that invented names and sentences are built from.
SYLLABLES = ["an", "bo", "ka", "li", "mi", "ra", "to", "ve", "zo", "du", "ne", "sa", "pe", "ju", "go"]

EPOCH = "2024-01-01 00:00:00"


def _draw(seed: int, field: str, lo, hi, *keys) -> Column:
    """A deterministic integer in [lo, hi] from the seed, the field name and the row key."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    h = F.xxhash64(F.lit(seed), F.lit(field), *keys)
    return (lo_c + F.pmod(h, (hi_c - lo_c + 1).cast("long"))).cast("long")


def _pick(seed: int, field: str, vocab: list[str], *keys) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in vocab]), _draw(seed, field, 1, len(vocab), *keys).cast("int"))


def _word(seed: int, field: str, *keys, syllables: int = 3) -> Column:
    parts = [_pick(seed, f"{field}:{i}", SYLLABLES, *keys) for i in range(syllables)]
    return F.concat(*parts)


def _epoch() -> Column:
    return F.lit(EPOCH).cast("timestamp")


def _plus(ts: Column, days=None, hours=None, minutes=None) -> Column:
    out = ts
    if days is not None:
        out = F.timestamp_add("DAY", days, out)
    if hours is not None:
        out = F.timestamp_add("HOUR", hours, out)
    if minutes is not None:
        out = F.timestamp_add("MINUTE", minutes, out)
    return out


def _sample(seed: int, field: str, vocab: list[str], k: Column, *keys) -> Column:
    """k distinct vocabulary items in a random order: sort by a per-item hash, keep the first k."""
    tagged = F.array(*[F.struct(F.xxhash64(F.lit(seed), F.lit(field), F.lit(v), *keys).alias("h"),
                                F.lit(v).alias("v")) for v in vocab])
    return F.transform(F.slice(F.array_sort(tagged), 1, k.cast("int")), lambda x: x["v"])


def _schema_of(spark: SparkSession, source_dir: str, name: str):
    """The collection's declared columns and types, read from file metadata only."""
    found = spark.read.parquet(collection_path(source_dir, name)).schema
    declared = without_order(COLLECTIONS[name][0])
    have = {f.name for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise ValueError(f"{name} lacks columns {missing}")
    return declared


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- collections
def users_frame(spark: SparkSession, users_cnt: int = 100, seed: int = 42) -> DataFrame:
    k = F.col("id")
    name = F.concat_ws(" ", F.initcap(_word(seed, "first", k, syllables=2)), F.initcap(_word(seed, "last", k)))
    uid = F.format_string("user_%03d", k)
    created = _plus(_epoch(), days=_draw(seed, "created_day", 0, 20, k),
                    minutes=_draw(seed, "created_min", 0, 1440, k))
    return spark.range(1, users_cnt + 1).select(
        uid.alias("user_id"), name.alias("name"), F.concat(uid, F.lit("@example.com")).alias("email"),
        created.alias("created_at"), k.alias(ORDER_COL))


def products_frame(spark: SparkSession, products_cnt: int = 30, seed: int = 42) -> DataFrame:
    k = F.col("id")
    name = F.concat_ws(" ", F.initcap(_word(seed, "name1", k)), F.initcap(_word(seed, "name2", k)))
    price = (_draw(seed, "price", 1000, 500000, k) / F.lit(100.0)).cast("double")
    return spark.range(1, products_cnt + 1).select(
        F.format_string("prod_%03d", k).alias("product_id"), name.alias("name"),
        _pick(seed, "category", CATEGORIES, k).alias("category"), price.alias("price"),
        _plus(_epoch(), days=_draw(seed, "created_day", 0, 10, k)).alias("created_at"), k.alias(ORDER_COL))


def _day_slots(spark: SparkSession, days: int, lo: int, hi: int, seed: int, field: str) -> DataFrame:
    """(d, j, id) for every day d and slot j up to that day's drawn count in [lo, hi]."""
    slots = spark.range(0, days * hi).select(
        F.col("id"), (F.col("id") / hi).cast("long").alias("d"), (F.col("id") % hi + 1).alias("j"))
    return slots.where(F.col("j") <= _draw(seed, field, lo, hi, F.col("d")))


def sessions_frame(spark: SparkSession, days: int = 60, users_cnt: int = 100, per_day=(20, 50),
                   seed: int = 42) -> DataFrame:
    s = _day_slots(spark, days, per_day[0], per_day[1], seed, "sessions_per_day")
    d, j = F.col("d"), F.col("j")
    start = _plus(_epoch(), days=d, minutes=_draw(seed, "start_min", 0, 1439, d, j))
    end = _plus(start, minutes=_draw(seed, "length_min", 2, 90, d, j))
    return s.select(
        F.format_string("sess_%03d_%d", d, _draw(seed, "sid", 1000, 9999, d, j)).alias("session_id"),
        F.format_string("user_%03d", _draw(seed, "user", 1, users_cnt, d, j)).alias("user_id"),
        start.alias("start_time"), end.alias("end_time"),
        _sample(seed, "pages", PAGES, _draw(seed, "n_pages", 2, 5, d, j), d, j).alias("pages_visited"),
        F.struct(_pick(seed, "device", DEVICES, d, j).alias("type")).alias("device"),
        _sample(seed, "actions", ACTIONS, _draw(seed, "n_actions", 2, 5, d, j), d, j).alias("actions"),
        (F.col("id") + 1).alias(ORDER_COL))


def events_frame(sessions: DataFrame, products_cnt: int = 30, seed: int = 42) -> DataFrame:
    """One to four events per session, on its user and pages, numbered i from 0."""
    key = [F.col("session_id"), F.col("start_time").cast("long")]
    n = _draw(seed, "n_events", 1, 4, *key)
    e = sessions.select("*", F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))).alias("i"))
    ekey = [*key, F.col("i")]
    day = F.datediff(F.to_date("start_time"), F.to_date(_epoch()))
    ts = _plus(F.col("start_time"), minutes=F.col("i") * _draw(seed, "step_min", 1, 10, *key))
    page = F.element_at("pages_visited", _draw(seed, "page", 1, F.size("pages_visited"), *ekey).cast("int"))
    details = F.struct(page.alias("page"),
                       F.format_string("prod_%03d", _draw(seed, "product", 1, products_cnt, *ekey)).alias("product_id"),
                       F.col("user_id").alias("user_id"))
    return e.select(
        F.format_string("evt_%03d_%d_%d", day, _draw(seed, "eid", 10000, 99999, *key), F.col("i")).alias("event_id"),
        ts.alias("timestamp"), _pick(seed, "event_type", EVENT_TYPES, *ekey).alias("event_type"),
        details.alias("details"), (F.col(ORDER_COL) * 4 + F.col("i")).alias(ORDER_COL))


def tickets_frame(spark: SparkSession, days: int = 60, users_cnt: int = 100, per_day=(5, 15),
                  seed: int = 42) -> DataFrame:
    s = _day_slots(spark, days, per_day[0], per_day[1], seed, "tickets_per_day")
    d, j = F.col("d"), F.col("j")
    status = _pick(seed, "status", STATUSES, d, j)
    created = _plus(_epoch(), days=d, minutes=_draw(seed, "created_min", 0, 1439, d, j))
    age = F.when(status == "open", _draw(seed, "age_open", 1, 24, d, j)).otherwise(_draw(seed, "age", 1, 72, d, j))
    n = _draw(seed, "n_messages", 2, 6, d, j)

    def message(i):
        sender = F.when(i % 2 == 0, F.lit("user")).otherwise(F.lit("support"))
        text = F.concat(F.initcap(_word(seed, "w1", d, j, i)), F.lit(" "), _word(seed, "w2", d, j, i),
                        F.lit(" "), _word(seed, "w3", d, j, i), F.lit("."))
        return F.struct(sender.alias("sender"), text.alias("message"),
                        _plus(created, hours=i).alias("timestamp"))

    return s.select(
        F.format_string("ticket_%03d_%d", d, _draw(seed, "tid", 1000, 9999, d, j)).alias("ticket_id"),
        F.format_string("user_%03d", _draw(seed, "user", 1, users_cnt, d, j)).alias("user_id"),
        status.alias("status"), _pick(seed, "issue_type", ISSUE_TYPES, d, j).alias("issue_type"),
        F.transform(F.sequence(F.lit(0), (n - 1).cast("int")), message).alias("messages"),
        created.alias("created_at"), _plus(created, hours=age).alias("updated_at"),
        (F.col("id") + 1).alias(ORDER_COL))


# ---------------------------------------------------------------- queries
def generate_users(spark: SparkSession, source_dir: str, users_cnt: int = 100, seed: int = 42) -> DataFrame:
    """Numbered synthetic users shaped like the users collection."""
    schema = _schema_of(prepare(spark), source_dir, "users")
    return _conform(users_frame(spark, users_cnt, seed), schema)


def generate_products(spark: SparkSession, source_dir: str, products_cnt: int = 30, seed: int = 42) -> DataFrame:
    """Numbered synthetic products shaped like the products collection."""
    schema = _schema_of(prepare(spark), source_dir, "products")
    return _conform(products_frame(spark, products_cnt, seed), schema)


def generate_sessions(spark: SparkSession, source_dir: str, days: int = 60, users_cnt: int = 100,
                      seed: int = 42) -> DataFrame:
    """Synthetic session documents, 20 to 50 a day."""
    schema = _schema_of(prepare(spark), source_dir, "user_sessions")
    return _conform(sessions_frame(spark, days, users_cnt, seed=seed), schema)


def generate_event_logs(spark: SparkSession, source_dir: str, days: int = 60, users_cnt: int = 100,
                        products_cnt: int = 30, seed: int = 42) -> DataFrame:
    """One to four synthetic events per generated session."""
    schema = _schema_of(prepare(spark), source_dir, "event_logs")
    return _conform(events_frame(sessions_frame(spark, days, users_cnt, seed=seed), products_cnt, seed), schema)


def generate_support_tickets(spark: SparkSession, source_dir: str, days: int = 60, users_cnt: int = 100,
                             seed: int = 42) -> DataFrame:
    """Synthetic tickets, 5 to 15 a day, with status-dependent ages and alternating threads."""
    schema = _schema_of(prepare(spark), source_dir, "support_tickets")
    return _conform(tickets_frame(spark, days, users_cnt, seed=seed), schema)


# ---------------------------------------------------------------- seeding

def seed_frames(spark: SparkSession, users_cnt: int, products_cnt: int, days: int, seed: int) -> dict[str, DataFrame]:
    """All five collections with one planted copy of each first document, sessions last."""
    sessions = sessions_frame(spark, days, users_cnt, seed=seed)
    frames = {
        "users": users_frame(spark, users_cnt, seed),
        "products": products_frame(spark, products_cnt, seed),
        "event_logs": events_frame(sessions, products_cnt, seed),
        "support_tickets": tickets_frame(spark, days, users_cnt, seed=seed),
        "user_sessions": sessions,
    }
    return {name: inject_duplicates(df.select(*[f.name for f in COLLECTIONS[name][0].fields]), 1)
            for name, df in frames.items()}


def seed_sources_if_empty(spark: SparkSession, source_dir: str, users_cnt: int = 100, products_cnt: int = 30,
                          days: int = 60, seed: int = 42) -> DataFrame:
    """Seed the five collections only when the sessions collection holds no document.

    Sessions are written last, so a crash midway leaves sessions empty and the next run seeds
    again; first-arrival dedup absorbs whatever a retry repeats.  Returns document counts.
    """
    prepare(spark)
    sessions_path = collection_path(source_dir, "user_sessions")
    from docmart.sources.filesystem import FileSystem
    fs = FileSystem(spark)
    empty = not fs.exists(sessions_path) or scan_collection(spark, source_dir, "user_sessions").isEmpty()
    if empty:
        for name, df in seed_frames(spark, users_cnt, products_cnt, days, seed).items():
            df.write.mode("append").parquet(collection_path(source_dir, name))
    parts = [scan_collection(spark, source_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("collection"), "row_count")
             for n in ("users", "products", "user_sessions", "event_logs", "support_tickets")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# ------------------------------------------------------------------ reference SQL (DuckDB)
# On collections whose sessions are not empty nothing is written: the counts are the current ones.
SEED_SOURCES_IF_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS collection, count(*) AS row_count FROM {n}"
    for n in ("users", "products", "user_sessions", "event_logs", "support_tickets"))
