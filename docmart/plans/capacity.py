"""How many sessions are open at the same time, to size the shop's servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.operators.dedup import dedup_first
from docmart.plans.loads import winners_sql
from docmart.session import prepare
from docmart.sources.collections import scan_collection
from docmart.sources.schemas import COLLECTIONS, ORDER_COL


def concurrent_sessions_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most sessions open at once in every hour, since when, and how many on average.

    A session counts from its start up to, but not including, its end.  Starts and ends are summed for each
    moment, then counted up within each minute.  What a minute takes over comes from the sums of the minutes before it, so only
    one row a minute is ever ordered in one task.
    """
    prepare(spark)
    docs = scan_collection(spark, source_dir, "user_sessions").select("session_id", "start_time", "end_time", ORDER_COL)
    visits = dedup_first(docs, COLLECTIONS["user_sessions"][1]).where("end_time > start_time")
    moment = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    # Every hour in which the session is open has a row at its start, so that the count there is known.
    hours = F.sequence(F.date_trunc("hour", "start_time"), F.date_trunc("hour", F.col("end_time") - F.expr("interval 1 microsecond")),
                       F.expr("interval 1 hour"))
    changes = F.concat(F.array(moment(F.col("start_time"), 1), moment(F.col("end_time"), -1)), F.transform(hours, lambda h: moment(h, 0)))
    moments = (visits.select(F.inline(changes)).groupBy("at").agg(F.sum("change").alias("change"))
               .withColumn("minute", F.date_trunc("minute", "at")))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.sum("change").alias("change")).select(
        "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("open_before"))
    within = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (moments.withColumn("so_far", F.sum("change").over(within)).join(minutes, "minute")
               .withColumn("open", F.col("open_before") + F.col("so_far")).withColumn("hour", F.date_trunc("hour", "at")))
    # Open time: sessions open at the hour's start last all of it, each change counts from then on.
    left = 3_600_000_000 - (F.unix_micros("at") - F.unix_micros("hour"))
    at_start = F.when(F.col("at") == F.col("hour"), F.col("open") * 3_600_000_000).otherwise(F.col("change") * left)
    peak = F.max(F.struct("open", (-F.unix_micros("at")).alias("back"))).alias("peak")
    return counted.groupBy("hour").agg(peak, F.sum(at_start).alias("time")).where("peak.open > 0").select(
        "hour", F.col("peak.open").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.back")).alias("peak_at"),
        (F.col("time") / 3_600_000_000).alias("average_sessions"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
CONCURRENT_SESSIONS_HOURLY_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS i, start_time AS a, end_time AS b FROM ({winners_sql('user_sessions')}) WHERE end_time > start_time),
h AS (SELECT i, a, b, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM s),
m AS (SELECT DISTINCT hour, greatest(a, hour) AS t FROM h),
c AS (SELECT m.hour, m.t, count(*) AS n FROM m JOIN h ON h.hour = m.hour AND h.a <= m.t AND h.b > m.t GROUP BY 1, 2),
o AS (SELECT hour, sum(epoch_us(least(b, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour))) / 3600000000 AS average FROM h GROUP BY 1)
SELECT hour, n AS peak_sessions, c.t AS peak_at, average AS average_sessions FROM c JOIN o USING (hour)
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, c.t) = 1"""
