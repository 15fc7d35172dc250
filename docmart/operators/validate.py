"""Constraint checks run as their own action before anything is published.

Spark's file readers ignore NOT NULL in a supplied schema, and a guard expression inside a column
is pruned when the column goes unused, so the checks are explicit aggregates whose few numbers
are the only thing that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """A batch broke a table constraint; nothing of it was published."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        bad = ", ".join(f"{k}={v}" for k, v in violations.items() if v)
        super().__init__(f"{table}: {bad}")


def constraint_violations(df: DataFrame, required: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Long form ``(check, violations)``: ``null:<col>`` per required column and ``duplicate_key``.

    One scan and one shuffle: per key, the row count and the NULL counts (partially aggregated
    before the exchange), then their totals.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(required)]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
    totals = per_key.agg(
        *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).cast("long").alias(f"n{i}") for i in range(len(required))],
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("dup"))
    pairs = [f"'null:{c}', n{i}" for i, c in enumerate(required)] + ["'duplicate_key', dup"]
    return totals.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) as (check, violations)")


def out_of_range(df: DataFrame, ts_col: str, lo: str, hi: str) -> DataFrame:
    """Rows whose partition time lies outside ``[lo, hi)`` (UTC), with the side they fall on."""
    ts = F.col(ts_col)
    lo_ts, hi_ts = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    return (df.where((ts < lo_ts) | (ts >= hi_ts))
            .withColumn("side", F.when(ts < lo_ts, F.lit("before")).otherwise(F.lit("after"))))
