"""Per-key running aggregates over time that stay balanced when one key is hot.

A window partitioned by user alone puts a whole account's history in one task; one load-test
account can hold a third of all rows.  Here rows are windowed per (key, time bucket) instead,
and what a bucket inherits from earlier buckets comes from a per-(key, bucket) summary whose
size is bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "hour"


def prefix_max(df: DataFrame, key: Sequence[str], ts: str, tie: Sequence[str],
               values: dict[str, object], inclusive: bool = True, bucket: str = BUCKET,
               bucket_col=None) -> DataFrame:
    """Add, for each row, the max of each value over earlier rows of the same key.

    Rows are ordered by ``ts`` then ``tie``; ``inclusive`` also counts the row itself.  Each
    value is a column expression (NULL to contribute nothing).  Rows are grouped into buckets of
    the order (``ts`` truncated to ``bucket``, or ``bucket_col`` when the order is not a time);
    buckets must be non-decreasing along the order.  The result equals a window over the whole
    key's history, computed in two balanced steps.
    """
    key = list(key)
    b = "_bucket"
    base = df.withColumn(b, bucket_col if bucket_col is not None else F.date_trunc(bucket, F.col(ts)))
    for name, expr in values.items():
        base = base.withColumn(f"_v_{name}", expr)
    upper = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*key, b).orderBy(F.col(ts), *[F.col(t) for t in tie])
              .rowsBetween(Window.unboundedPreceding, upper))
    for name in values:
        base = base.withColumn(f"_in_{name}", F.max(f"_v_{name}").over(within))
    summary = base.groupBy(*key, b).agg(*[F.max(f"_v_{n}").alias(f"_s_{n}") for n in values])
    before = Window.partitionBy(*key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*key, b, *[F.max(f"_s_{n}").over(before).alias(f"_c_{n}") for n in values])
    out = base.join(carry, [*key, b], "left")
    for name in values:
        out = out.withColumn(name, F.greatest(F.col(f"_in_{name}"), F.col(f"_c_{name}")))
    drop = [b] + [f"_{p}_{n}" for n in values for p in ("v", "in", "c")]
    return out.drop(*drop)


def sessionize(events: DataFrame, user: str, ts: str, gap_seconds: int, tie: Sequence[str]) -> DataFrame:
    """Tag each event with the start of its visit: a new visit after a silence over the gap.

    Equal timestamps stay in one visit.  Returns the input columns plus ``visit_start``.
    """
    prev = prefix_max(events, [user], ts, tie, {"_prev_ts": F.col(ts)}, inclusive=False)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev_ts"))
    flagged = prev.withColumn(
        "_starts", F.when(F.col("_prev_ts").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col(ts)))
    tagged = prefix_max(flagged, [user], ts, tie, {"visit_start": F.col("_starts")}, inclusive=True)
    return tagged.drop("_prev_ts", "_starts")
