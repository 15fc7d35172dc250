"""Declared shapes of the source collections and of the warehouse tables.

Documents are read with these schemas, never inferred.  One ``TableSpec`` per warehouse table
drives validation, upserts and publishing, in place of five hand-written loaders.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ORDER_COL = "_ord"
PARTITION_COL = "part_month"

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField(ORDER_COL, T.LongType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField(ORDER_COL, T.LongType()),
])

USER_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("pages_visited", T.ArrayType(T.StringType())),
    T.StructField("device", T.StructType([T.StructField("type", T.StringType())])),
    T.StructField("actions", T.ArrayType(T.StringType())),
    T.StructField(ORDER_COL, T.LongType()),
])

EVENT_LOGS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("details", T.StructType([
        T.StructField("page", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ])),
    T.StructField(ORDER_COL, T.LongType()),
])

MESSAGE = T.StructType([
    T.StructField("sender", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

SUPPORT_TICKETS = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("messages", T.ArrayType(MESSAGE)),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField(ORDER_COL, T.LongType()),
])

# Collection name -> (schema, dedup key).  Snapshots and later batches share their base shape.
COLLECTIONS: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "users": (USERS, ("user_id",)),
    "products": (PRODUCTS, ("product_id",)),
    "product_updates": (PRODUCTS, ("product_id",)),
    "user_sessions": (USER_SESSIONS, ("session_id", "start_time")),
    "event_logs": (EVENT_LOGS, ("event_id", "timestamp")),
    "support_tickets": (SUPPORT_TICKETS, ("ticket_id", "created_at")),
    "ticket_updates": (SUPPORT_TICKETS, ("ticket_id", "created_at")),
}


def without_order(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != ORDER_COL])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its layer, typed columns, key and optional month partitioning."""

    layer: str
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_time: str | None = None
    required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def partitioned(self) -> bool:
        return self.partition_time is not None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.columns if c != PARTITION_COL]


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


S, TS, I, D = T.StringType(), T.TimestampType(), T.IntegerType(), T.DateType()

USERS_TABLE = TableSpec(
    "dds", "users",
    _fields(("user_id", S), ("name", S), ("email", S), ("created_at", TS)),
    key=("user_id",), required=("user_id", "name", "email", "created_at"),
)
PRODUCTS_TABLE = TableSpec(
    "dds", "products",
    _fields(("product_id", S), ("name", S), ("category", S), ("price", T.DecimalType(12, 2)),
            ("created_at", TS)),
    key=("product_id",), required=("product_id", "name", "category", "price", "created_at"),
)
SESSIONS_TABLE = TableSpec(
    "dds", "user_sessions",
    _fields(("session_id", S), ("user_id", S), ("start_time", TS), ("end_time", TS),
            ("session_duration_sec", I), ("pages_visited_count", I), ("actions_count", I),
            ("device_type", S), ("pages_visited", S), ("actions", S), (PARTITION_COL, S),
            ("source_loaded_at", TS)),
    key=("session_id", "start_time"), partition_time="start_time",
    required=("session_id", "start_time", "user_id", "end_time"),
)
EVENTS_TABLE = TableSpec(
    "dds", "event_logs",
    _fields(("event_id", S), ("event_ts", TS), ("event_type", S), ("page_url", S),
            (PARTITION_COL, S), ("source_loaded_at", TS)),
    key=("event_id", "event_ts"), partition_time="event_ts",
    required=("event_id", "event_ts"),
)
TICKETS_TABLE = TableSpec(
    "dds", "support_tickets",
    _fields(("ticket_id", S), ("user_id", S), ("status", S), ("issue_type", S),
            ("messages_count", I), ("created_at", TS), ("updated_at", TS),
            ("resolution_hours", T.DecimalType(10, 2)), (PARTITION_COL, S),
            ("source_loaded_at", TS)),
    key=("ticket_id", "created_at"), partition_time="created_at",
    required=("ticket_id", "created_at", "user_id", "status", "issue_type", "updated_at"),
)
USER_ACTIVITY_TABLE = TableSpec(
    "mart", "user_activity_daily",
    _fields(("activity_date", D), ("user_id", S), ("sessions_cnt", I),
            ("total_session_duration_sec", I), ("avg_session_duration_sec", T.DecimalType(12, 2)),
            ("pages_visited_total", I), ("actions_total", I)),
    key=("activity_date", "user_id"),
)
SUPPORT_EFFICIENCY_TABLE = TableSpec(
    "mart", "support_efficiency_daily",
    _fields(("report_date", D), ("issue_type", S), ("status", S), ("tickets_cnt", I),
            ("avg_resolution_hours", T.DecimalType(12, 2)), ("open_tickets_cnt", I)),
    key=("report_date", "issue_type", "status"),
)

TABLES: dict[str, TableSpec] = {
    t.name: t for t in (USERS_TABLE, PRODUCTS_TABLE, SESSIONS_TABLE, EVENTS_TABLE, TICKETS_TABLE,
                        USER_ACTIVITY_TABLE, SUPPORT_EFFICIENCY_TABLE)
}
LAYERS = ("staging", "dds", "mart")
