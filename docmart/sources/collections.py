"""Reading and appending raw document collections.

A collection is one Parquet file or folder (or JSON lines) per name under a source folder.  It is
always read with its declared nested schema, so a record that does not fit fails the read rather
than turning into a row of NULLs, and ``_ord`` carries arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.sources.schemas import COLLECTIONS, ORDER_COL


def collection_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "json": ".json"}.get(fmt, "")
    return f"{source_dir.rstrip('/')}/{name}{suffix}"


def scan_collection(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
                    schema=None, **options) -> DataFrame:
    """Full, unfiltered read of a collection with its declared schema and arrival order.

    ``options`` go to the reader, such as the address and credentials of a connector.
    """
    schema = schema or COLLECTIONS[name][0]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.options(**options).load(collection_path(source_dir, name, fmt))


def _wrapped(kind: T.DataType) -> T.DataType:
    """A type as a document store exports it: times are objects with the single field ``$date``."""
    if isinstance(kind, T.TimestampType):
        return T.StructType([T.StructField("$date", T.StringType())])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_wrapped(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _wrapped(f.dataType)) for f in kind])
    return kind


def _unwrapped(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType):
        text = value["$date"]
        wrong = F.raise_error(F.concat(F.lit("not a time: "), F.to_json(F.struct(value)))).cast("timestamp")
        return F.when(value.isNotNull(), F.coalesce(text.try_cast("timestamp"), wrong))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _unwrapped(x, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = F.struct(*(_unwrapped(value[f.name], f.dataType).alias(f.name) for f in kind))
        return F.when(value.isNotNull(), fields)
    return value


def scan_export(spark: SparkSession, location: str, name: str, fmt: str = "json", **options) -> DataFrame:
    """A collection from its database's export files, one document a line, with times as ``{"$date": "..."}``.

    ``location``, ``fmt`` and ``options`` are the reader's.  Fields are read as declared, further ones such as
    ``_id`` are left out.  A line that is no valid document, or a time that is none, fails the job.
    """
    schema = COLLECTIONS[name][0]
    docs = spark.read.schema(_wrapped(schema)).format(fmt).options(**{"mode": "FAILFAST", **options}).load(location)
    return docs.select(*(_unwrapped(F.col(f.name), f.dataType).alias(f.name) for f in schema))


def scan_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw session documents, nothing dropped or defaulted."""
    return scan_collection(spark, source_dir, "user_sessions")


def count_documents(df: DataFrame) -> DataFrame:
    """One-row count of a collection."""
    return df.agg(F.count(F.lit(1)).alias("documents"))


def append_documents(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The collection after appending ``batch``, duplicates included.

    Appended rows are renumbered above every existing ``_ord`` by a constant shift, which keeps
    their relative order and keeps rows that shared an ``_ord`` (one document delivered twice)
    sharing one.  The shift needs only two scalar aggregates; nothing is ranked or sorted.
    """
    low = batch.agg(F.min(ORDER_COL)).first()[0]
    if low is None:
        return existing
    top = existing.agg(F.max(ORDER_COL)).first()[0]
    shift = (top if top is not None else 0) - low + 1
    shifted = batch.withColumn(ORDER_COL, F.col(ORDER_COL) + F.lit(shift))
    return existing.unionByName(shifted.select(*existing.columns))


def append_to_collection(spark: SparkSession, source_dir: str, name: str, batch: DataFrame,
                         fmt: str = "parquet") -> int:
    """Append documents to a stored collection, adding files and never rewriting existing ones.

    The batch is renumbered above the collection's arrival numbers (see ``append_documents``).
    Returns the shift applied to the batch's ``_ord``.
    """
    existing = scan_collection(spark, source_dir, name, fmt)
    low = batch.agg(F.min(ORDER_COL)).first()[0]
    if low is None:
        return 0
    top = existing.agg(F.max(ORDER_COL)).first()[0]
    shift = (top if top is not None else 0) - low + 1
    out = batch.withColumn(ORDER_COL, F.col(ORDER_COL) + F.lit(shift)).select(*existing.columns)
    out.write.mode("append").format(fmt).save(collection_path(source_dir, name, fmt))
    return shift
