"""Column functions agree with Python's arithmetic on every case that matters."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmart.functions import columns as C

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 10, 9, 0, tzinfo=UTC)


def test_elapsed_hours_rounds_like_python_on_every_second_to_72_hours(spark):
    df = spark.range(-72 * 3600, 72 * 3600 + 1).select(
        F.col("id"), C.elapsed_hours(F.lit(BASE), F.timestamp_add("SECOND", F.col("id"), F.lit(BASE))).alias("h"))
    got = {r.id: r.h for r in df.collect()}
    for secs, h in got.items():
        assert h == Decimal(str(round(secs / 3600, 2))).quantize(Decimal("0.01")), secs


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-10 ** 12, max_value=10 ** 12), min_size=1, max_size=30))
def test_elapsed_hours_on_microsecond_durations(spark, values):
    rows = [(v,) for v in values]
    df = spark.createDataFrame(rows, "us long").select(
        "us", C.elapsed_hours(F.lit(BASE), F.timestamp_add("MICROSECOND", F.col("us"), F.lit(BASE))).alias("h"))
    for r in df.collect():
        expected = round((r.us / 1e6) / 3600, 2)
        assert r.h == Decimal(repr(expected)).quantize(Decimal("0.01")), r.us


def test_known_ticket_hours(spark):
    cases = {3600: "1.00", 3636: "1.01", 9630: "2.67", 450: "0.12", 18000: "5.00", -450: "-0.12"}
    df = spark.createDataFrame([(k,) for k in cases], "s long").select(
        "s", C.elapsed_hours(F.lit(BASE), F.timestamp_add("SECOND", F.col("s"), F.lit(BASE))).alias("h"))
    assert {r.s: str(r.h) for r in df.collect()} == cases


def test_durations_truncate_the_difference(spark):
    start = dt.datetime(2024, 1, 31, 12, 0, 0, 900000, tzinfo=UTC)
    end = dt.datetime(2024, 1, 31, 12, 0, 2, 100000, tzinfo=UTC)
    df = spark.createDataFrame([(start, end), (end, start), (start, start), (start, None)], "a timestamp, b timestamp")
    got = [r.d for r in df.select(C.duration_seconds("a", "b").alias("d")).collect()]
    assert got == [1, -1, 0, None]


def test_prices_round_half_away_from_zero_on_their_shortest_text(spark):
    values = [1.005, 2.675, 0.995, 19.99, 10.0, 4999.995, 0.004]
    df = spark.createDataFrame([(v,) for v in values], "p double").select("p", C.to_price("p").alias("d"))
    for r in df.collect():
        assert r.d == Decimal(repr(r.p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_rounded_mean_is_exact_and_half_away_from_zero(spark):
    rows = [(3602, 3), (120, 1), (-5, 2), (1, 200), (-1, 200), (2, 3), (10 ** 9, 7)]
    df = spark.createDataFrame(rows, "t long, n long").select("t", "n", C.rounded_mean("t", "n", 100).alias("m"))
    for r in df.collect():
        exact = Decimal(r.t) / Decimal(r.n)
        assert r.m == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (r.t, r.n)


def test_json_lists_keep_order_and_non_ascii(spark):
    df = spark.createDataFrame([(["/home", "/корзина", "a\"b"],), (None,), ([],)], "p array<string>")
    got = [r.j for r in df.select(C.array_to_json("p").alias("j")).collect()]
    assert got == ['["/home","/корзина","a\\"b"]', "[]", "[]"]
