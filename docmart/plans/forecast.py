"""Forecast support load with a seasonal model for each issue type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.operators.dedup import dedup_first
from docmart.session import prepare
from docmart.sources.collections import scan_collection
from docmart.sources.schemas import COLLECTIONS, ORDER_COL

#: Weeks that the level and the shares of the weekdays are taken from, the last ones counting most.
WEEKS = 8


def forecast_daily(history: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """Forecast the ``days`` after ``last`` for each ``series`` from its daily counts ``n``.

    ``history`` has ``series``, ``day`` and ``n``; days without a row count 0.  A straight line through the weekly
    totals of the last weeks gives the level of the weeks to come, and all series together give the
    weekdays' shares of a week.  Returns ``series``, ``day`` and ``predicted``.
    """
    start = max(first, last - dt.timedelta(days=7 * WEEKS - 1))
    weeks = ((last - start).days + 1) // 7
    if not weeks:
        raise ValueError("less than a week to learn from")
    start = last - dt.timedelta(days=7 * weeks - 1)
    known = history.where(F.col("day").between(F.lit(first), F.lit(last)))
    recent = known.where(F.col("day") >= F.lit(start)).withColumn("age", F.datediff("day", F.lit(start)))
    # Least squares over the weeks 0 to weeks - 1; missing weeks count 0.
    middle, spread = (weeks - 1) / 2, sum((w - (weeks - 1) / 2) ** 2 for w in range(weeks)) or 1.0
    week = F.floor(F.col("age") / 7)
    lines = recent.groupBy("series").agg((F.sum("n") / weeks).alias("level"), (F.sum(F.col("n") * (week - middle)) / spread).alias("slope"))
    lines = known.select("series").distinct().join(lines, "series", "left").fillna(0.0, ["level", "slope"])
    shares = recent.groupBy((F.col("age") % 7).alias("weekday")).agg(F.sum("n").alias("n"))
    shares = shares.select("weekday", (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1)))).alias("share"))  # seven rows
    ahead = lines.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("weekday", F.col("ahead") % 7)
    level = F.col("level") + F.col("slope") * (weeks + F.floor(F.col("ahead") / 7) - middle)
    return ahead.join(shares, "weekday", "left").select(
        "series", F.date_add(F.lit(last), F.col("ahead") + 1).alias("day"),
        (F.greatest(level, F.lit(0.0)) * F.coalesce("share", F.lit(0.0))).alias("predicted"))


def forecast_support_load(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2024, 1, 1),
                          last: dt.date = dt.date(2024, 4, 16), days: int = 14) -> DataFrame:
    """New tickets per day and issue type after ``last``: the forecast beside what really came."""
    prepare(spark)
    docs = scan_collection(spark, source_dir, "support_tickets").select("ticket_id", "created_at", "issue_type", ORDER_COL)
    daily = (dedup_first(docs, COLLECTIONS["support_tickets"][1]).where("issue_type is not null")
             .groupBy(F.col("issue_type").alias("series"), C.day_of("created_at").alias("day")).agg(F.count("*").alias("n")))
    return forecast_daily(daily, first, last, days).join(daily, ["series", "day"], "left").select(
        F.col("day").alias("report_date"), F.col("series").alias("issue_type"), F.coalesce("n", F.lit(0)).cast("long").alias("actual"), "predicted")
