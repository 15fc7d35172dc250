"""Recommendations against brute force, and their hits against the most popular products."""

from __future__ import annotations

import datetime as dt

import duckdb

from docmart.plans.recommend import first_unlinked, recommend, recommend_products

UTC = dt.timezone.utc


def test_first_unlinked_equals_brute_force(spark):
    links = {"none": [], "start": [1, 2, 3], "gaps": [2, 4, 5, 9], "all": range(1, 15), "all but one": [i for i in range(1, 15) if i != 13], "end": [13, 14]}
    ranking = spark.createDataFrame([(s, f"p{(i * (5, 3)[s]) % 17}", i) for s in (0, 1) for i in range(1, 15)], "segment int, product_id string, place int")
    place = {(r.segment, r.place): r.product_id for r in ranking.collect()}
    segments = {u: n % 2 for n, u in enumerate(links)}
    rows = [(u, place[segments[u], i]) for u, own in links.items() for i in own]
    got = first_unlinked(spark.createDataFrame(rows, "user_id string, product_id string"),
                         spark.createDataFrame(list(segments.items()), "user_id string, segment int"), ranking, 4)
    expected = {(u, n, place[segments[u], i]) for u, own in links.items()
                for n, i in enumerate([i for i in range(1, 15) if i not in own][:4], 1)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_users_with_a_taste_of_their_own_get_products_of_that_kind(spark):
    # Made up: two kinds of users, each with products that the other kind never looks at.
    start = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for u in range(400):
        for j in range(12):
            n = (u * 7 + j * 11) % 40
            rows.append((f"u{u}", f"{'ab'[u % 2]}{n}", start + dt.timedelta(days=(j * 5) % 60)))
    links = spark.createDataFrame(rows, "user_id string, product_id string, first timestamp")
    got = recommend(links, start + dt.timedelta(days=45)).collect()
    alike = sum(r.product_id[0] == "ab"[int(r.user_id[1:]) % 2] for r in got)
    assert len(got) == 4000 and alike > 0.9 * len(got)
    assert recommend(links.limit(0), start).count() == 0


def test_recommendations_find_as_much_as_the_most_popular_products(spark, sf01):
    got = recommend_products(spark, sf01).toPandas()
    con = duckdb.connect()
    con.register("got", got)
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"""CREATE TABLE links AS SELECT DISTINCT details.user_id AS u, details.product_id AS p, t < TIMESTAMPTZ '2024-04-03 00:00:00+00' AS learned
        FROM (SELECT *, "timestamp" AS t FROM '{sf01}/event_logs.parquet' QUALIFY row_number() OVER (PARTITION BY event_id, "timestamp" ORDER BY _ord) = 1)
        WHERE details.user_id IS NOT NULL AND details.product_id IS NOT NULL""")
    con.execute("""CREATE TABLE popular AS WITH n AS (SELECT p, count(*) AS n FROM links WHERE learned GROUP BY 1)
        SELECT u, p AS product_id FROM (SELECT DISTINCT u FROM links WHERE learned), n WHERE (u, p) NOT IN (SELECT (u, p) FROM links WHERE learned)
        QUALIFY row_number() OVER (PARTITION BY u ORDER BY n DESC, p) <= 10""")
    hits = lambda table, user: con.execute(
        f"SELECT count(DISTINCT l.u) FROM links l JOIN {table} r ON r.{user} = l.u AND r.product_id = p WHERE NOT learned").fetchone()[0]
    assert hits("got", "user_id") >= 0.95 * hits("popular", "u") > 0
    assert len(got) == con.execute("SELECT count(*) FROM popular").fetchone()[0]
    assert not got.duplicated(["user_id", "rank"]).any() and not got.duplicated(["user_id", "product_id"]).any()
    assert got["rank"].between(1, 10).all()
    known = con.execute("SELECT count(*) FROM got JOIN links ON user_id = u AND product_id = p AND learned").fetchone()[0]
    assert known == 0
