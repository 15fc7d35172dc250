"""Find, for points in time, the latest interval of the same key that covers them.

An interval is cut into the fewest blocks of 1, 2, 4, ... seconds that each start at a multiple of
their length.  A point lies in one block of each length, so covering becomes equality of blocks.  A block
keeps only the best interval that fills it: neither many nested intervals nor a hot key makes pairs.
What is left of an interval's first and last second is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds(us: str) -> Column:
    """Whole seconds before a time in microseconds, also for times before 1970."""
    return F.expr(f"(({us}) - pmod({us}, 1000000)) div 1000000")


def latest_covering(points: DataFrame, point_key: list[str], intervals: DataFrame, key: str, at: str, start: str, end: str,
                    name: str) -> DataFrame:
    """``point_key`` of every covered point, with ``start`` and ``name`` of the interval that covers it.

    An interval covers its ends.  Of several, the latest start wins, then the smallest ``name``.  Null keys
    match nothing, and neither do intervals that end before they start.  ``intervals`` is read several times.
    """
    own = intervals.where(F.col(key).isNotNull()).select(
        key, F.struct((-F.unix_micros(start)).alias("order"), F.col(name), F.col(start)).alias("best"),
        F.unix_micros(start).alias("s"), F.unix_micros(end).alias("e")).where("s <= e")
    longest = own.agg(F.max(F.expr("(e - s) div 1000000"))).first()[0] or 0
    levels = longest.bit_length() + 1

    # The whole seconds from a to before b, as blocks of 2^k of them.
    whole = own.withColumn("a", _seconds("s + 999999")).withColumn("b", _seconds("e + 1"))
    blocks = F.expr(f"""filter(flatten(transform(sequence(0, {levels - 1}), k -> array(
        if(shiftright(a + shiftleft(1L, k) - 1, k) < shiftright(b, k) and shiftright(a + shiftleft(1L, k) - 1, k) & 1 = 1,
           struct(k as level, shiftright(a + shiftleft(1L, k) - 1, k) as block), null),
        if(shiftright(a + shiftleft(1L, k) - 1, k) < shiftright(b, k) and shiftright(b, k) & 1 = 1,
           struct(k as level, shiftright(b, k) - 1 as block), null)))), x -> x is not null)""")
    filled = (whole.select(key, "best", F.explode(blocks).alias("place")).groupBy(key, "place.level", "place.block")
              .agg(F.min("best").alias("best")))

    wanted = points.where(F.col(key).isNotNull()).select(*point_key, key, F.unix_micros(at).alias("t"))
    wanted = wanted.withColumn("second", _seconds("t"))
    places = wanted.select(*point_key, key, F.posexplode(F.expr(
        f"transform(sequence(0, {levels - 1}), k -> shiftright(second, k))")).alias("level", "block"))
    inside = places.join(filled, [key, "level", "block"]).select(*point_key, "best")

    ends = F.array_distinct(F.array(_seconds("s"), _seconds("e")))
    partly = own.select(key, "best", "s", "e", F.explode(ends).alias("second"))
    at_ends = wanted.join(partly, [key, "second"]).where("t between s and e").select(*point_key, "best")
    return inside.union(at_ends).groupBy(*point_key).agg(F.min("best").alias("best")).select(*point_key, f"best.{name}", f"best.{start}")
