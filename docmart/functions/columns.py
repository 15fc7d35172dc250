"""Column expressions shared by the loads and the marts.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation;
no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HUNDREDTH_HOUR = 36_000_000
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(_c(ts).cast("timestamp"))


def checked_int(c, what: str = "value") -> Column:
    """Cast a whole number to int, failing the job on overflow whatever the ANSI setting."""
    c = _c(c)
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(c.between(INT_MIN, INT_MAX), c.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"integer overflow in {what}: "),
                                              c.cast("string"))).cast("int")))


def int_div(a, b) -> Column:
    """Integral quotient truncated toward zero, exact for any long operands."""
    return F.call_function("div", _c(a).cast("long"), _c(b).cast("long"))


def duration_seconds(start, end) -> Column:
    """Whole seconds from start to end, the exact difference truncated toward zero.

    From 00:00:00.9 to 00:00:02.1 is 1 second and the reverse is -1: the difference is truncated,
    not the endpoints.  NULL when either end is NULL.
    """
    return checked_int(int_div(micros(end) - micros(start), F.lit(MICROS_PER_SECOND)), "duration")


def elapsed_seconds(start, end) -> Column:
    """Elapsed seconds with microseconds, as a double."""
    return (micros(end) - micros(start)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def elapsed_hundredths(start, end) -> Column:
    """Elapsed hours in whole hundredths, rounded exactly as binary floating point rounds them.

    The hour count is the double ``(micros / 1e6) / 3600``; the result is that double's exact
    binary value rounded to the nearest hundredth, an exact tie going to the even hundredth
    (9,630 s is 267, 450 s is 12).  It is computed without a UDF and cannot fail:

    * the exact rational ``a / 36e6`` hundredths (``a`` = |micros|) decides every case except a
      rational tie, because the double lies far closer to it than the distance to any tie;
    * on a rational tie, the sign of ``x - (q + 1/2) / 100`` for the double ``x`` is computed
      without rounding error by splitting ``x`` into a 24-bit head and its exact remainder;
    * an exact tie goes to the even hundredth.
    """
    d = micros(end) - micros(start)
    a = F.abs(d)
    q = int_div(a, F.lit(MICROS_PER_HUNDREDTH_HOUR))
    r = a % F.lit(MICROS_PER_HUNDREDTH_HOUR)
    half = MICROS_PER_HUNDREDTH_HOUR // 2
    x = a.cast("double") / F.lit(1e6) / F.lit(3600.0)
    head = x.cast("float").cast("double")
    err = (head * F.lit(200.0) - (q * 2 + 1).cast("double")) + (x - head) * F.lit(200.0)
    tie_up = F.when(err > 0, 1).when(err < 0, 0).otherwise(q % 2)
    up = F.when(r > half, 1).when(r < half, 0).otherwise(tie_up)
    return (q + up) * F.signum(d).cast("long")


def hundredths_to_decimal(h, precision: int = 10) -> Column:
    """Whole hundredths as a two-place decimal; a value that does not fit fails the job."""
    h = _c(h)
    limit = 10 ** precision
    return (F.when(h.isNull(), F.lit(None).cast(f"decimal({precision},2)"))
            .when(F.abs(h) < F.lit(limit), (h.cast("decimal(38,0)") * F.lit(Decimal("0.01")))
                  .cast(f"decimal({precision},2)"))
            .otherwise(F.raise_error(F.concat(F.lit("hundredths do not fit: "), h.cast("string")))
                       .cast(f"decimal({precision},2)")))


def elapsed_hours(start, end) -> Column:
    """Elapsed hours as decimal(10,2), rounded as binary floating point rounds (see above)."""
    return hundredths_to_decimal(elapsed_hundredths(start, end))


def checked_seconds(elapsed_micros) -> Column:
    """Whole seconds, truncated toward zero, of a microsecond difference, as a checked int."""
    return checked_int(int_div(elapsed_micros, F.lit(MICROS_PER_SECOND)), "duration")


def array_count(arr) -> Column:
    """Number of list elements, repeats included; a missing list counts 0."""
    return F.coalesce(F.array_size(_c(arr)), F.lit(0)).cast("int")


def array_to_json(arr) -> Column:
    """The list as compact JSON text in element order, non-ASCII unescaped; missing is ``[]``."""
    arr = _c(arr)
    return F.when(arr.isNull(), F.lit("[]")).otherwise(F.to_json(arr))


def day_of(ts) -> Column:
    """UTC calendar day of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(_c(ts))


def month_of(ts) -> Column:
    """``yyyy-MM`` of a timestamp in UTC: the month partition it is routed to."""
    return F.date_format(_c(ts), "yyyy-MM")


def load_timestamp(at: dt.datetime | str | None = None) -> Column:
    """One fixed load time for a whole table's load; the current time when not given."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc)
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    us = (at - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(us))


def to_price(c) -> Column:
    """A double price as decimal(12,2), half away from zero on its shortest decimal text.

    Spark's cast from double to decimal goes through the shortest text of the double, so 1.005
    becomes 1.01 and 2.675 becomes 2.68.  A value that does not fit fails the job, whatever the
    ANSI setting; the bound is compared as a double, which preserves the order of shortest texts.
    """
    c = _c(c)
    return (F.when(c.isNull(), F.lit(None).cast("decimal(12,2)"))
            .when(F.abs(c) < F.lit(9999999999.995), c.cast("decimal(12,2)"))
            .otherwise(F.raise_error(F.concat(F.lit("price does not fit decimal(12,2): "),
                                              c.cast("string"))).cast("decimal(12,2)")))


def rounded_mean(total, n, scale_factor: int = 1) -> Column:
    """Exact mean of integers ``total / n`` rounded once to two places, half away from zero.

    ``total`` is a sum of whole units, ``scale_factor`` how many hundredths one unit is (100 for
    seconds, 1 for values already in hundredths).  The arithmetic is integral, so the mean is
    never rounded twice.
    """
    t = _c(total).cast("long") * F.lit(scale_factor)
    n = _c(n).cast("long")
    hundredths = int_div(F.abs(t) * 2 + n, n * 2) * F.signum(t).cast("long")
    return (hundredths.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast("decimal(12,2)")
