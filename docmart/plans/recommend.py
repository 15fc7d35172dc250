"""Product recommendations from what all users view and buy.

Users whose links to products are alike form segments (k-means).  Each segment ranks every product by the
share of its users that are linked to it, blended with the share of all users.  A user gets the first
products of their segment's ranking that they are not linked to.  These are found from the gaps between the
places of the user's own products, so no user is ever paired with the whole catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.operators.dedup import dedup_first
from docmart.session import prepare, scratch_dir
from docmart.sources.collections import scan_collection
from docmart.sources.schemas import COLLECTIONS, ORDER_COL

LEARN_UNTIL = dt.datetime(2024, 4, 3, tzinfo=dt.timezone.utc)
#: The last part of the learning period, on which the weight of a segment's own ranking is chosen.
VALIDATION = dt.timedelta(days=28)
WEIGHTS = (0.2, 0.5)
SEGMENTS, FEATURES = 8, 64


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def user_segments(links: DataFrame) -> DataFrame:
    """``user_id`` and ``segment`` of every linked user; products share features by their hash."""
    counts = links.groupBy("user_id", F.pmod(F.xxhash64("product_id"), F.lit(FEATURES)).alias("feature")).count()
    own = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("feature", "count"))).alias("own"))
    length = F.sqrt(F.aggregate(F.map_values("own"), F.lit(0.0), lambda total, n: total + n * n))
    features = F.transform(F.sequence(F.lit(0), F.lit(FEATURES - 1)),
                           lambda i: F.coalesce(F.element_at("own", i.cast("long")), F.lit(0)) / length)
    rows = _saved(own.select("user_id", features.alias("values")), "user_features").select(
        "user_id", array_to_vector("values").alias("features"))
    if rows.isEmpty():
        return rows.select("user_id", F.lit(0).alias("segment"))
    model = KMeans(k=SEGMENTS, seed=7, maxIter=10, predictionCol="segment").fit(rows)
    return _saved(model.transform(rows).select("user_id", "segment"), "user_segments")


def ranked_products(links: DataFrame, segments: DataFrame, weight: float) -> DataFrame:
    """Every product's ``place``, from 1, in every segment; at weight 0 by the number of its users alone."""
    sizes = segments.groupBy("segment").agg(F.count("*").alias("size"))
    everyone = segments.count()
    overall = links.groupBy("product_id").agg((F.count("*") / F.lit(everyone)).alias("share"))
    own = links.join(segments, "user_id").groupBy("segment", "product_id").agg(F.count("*").alias("n"))
    # At most SEGMENTS rows on one side: every segment ranks the whole catalogue.
    rows = overall.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))).join(sizes, "segment")
    rows = rows.join(own, ["segment", "product_id"], "left")
    score = (1 - weight) * F.col("share") + weight * F.coalesce("n", F.lit(0)) / F.col("size")
    order = Window.partitionBy("segment").orderBy(F.desc("score"), "product_id")
    return _saved(rows.withColumn("score", score).select("segment", "product_id", F.row_number().over(order).alias("place")),
                  "ranked_products")


def first_unlinked(links: DataFrame, segments: DataFrame, ranking: DataFrame, wanted: int = 10) -> DataFrame:
    """For every user the first ``wanted`` products of their segment's ranking without a link to them."""
    products = ranking.agg(F.max("place")).first()[0] or 0
    taken = links.join(segments, "user_id").join(ranking, ["segment", "product_id"]).select("user_id", "segment", "place")
    taken = taken.union(segments.select("user_id", "segment", F.lit(products + 1)))  # the end of the ranking
    by_place = Window.partitionBy("user_id").orderBy("place")
    gaps = taken.select("user_id", "segment", "place", F.lag("place", 1, 0).over(by_place).alias("last"),
                        (F.row_number().over(by_place) - 1).alias("skipped"))
    # Of the places up to ``last``, ``skipped`` are the user's own, so the next free one has rank last + 1 - skipped.
    gaps = gaps.where(f"place > last + 1 and last - skipped < {wanted}")
    free = F.sequence(F.col("last") + 1, F.least(F.col("place") - 1, F.col("skipped") + wanted))
    places = gaps.select("user_id", "segment", "skipped", F.explode(free).alias("place"))
    return places.join(ranking, ["segment", "place"]).select(
        "user_id", (F.col("place") - F.col("skipped")).alias("rank"), "product_id")


def hits(recommended: DataFrame, later: DataFrame) -> int:
    """Users with a recommended product among their later links."""
    return recommended.join(later, ["user_id", "product_id"], "left_semi").select("user_id").distinct().count()


def recommend(links: DataFrame, until: dt.datetime, wanted: int = 10) -> DataFrame:
    """Products for every user with links (``user_id``, ``product_id``, ``first``, the time of the first one) before ``until``.

    A segment's own ranking counts only where it finds clearly more of the products that users turned to in the
    last weeks before ``until`` than the products with the most users do: by two standard errors.
    """
    links = links.where(F.col("first") < F.lit(until))
    is_new = F.col("first") >= F.lit(until - VALIDATION)
    earlier, later = links.where(~is_new), links.where(is_new)
    segments = user_segments(earlier)
    found = {w: hits(first_unlinked(earlier, segments, ranked_products(earlier, segments, w), wanted), later) for w in (0.0, *WEIGHTS)}
    best = max(WEIGHTS, key=found.get)
    weight = best if found[best] > found[0.0] + 2 * found[0.0] ** 0.5 else 0.0
    segments = user_segments(links)
    return first_unlinked(links, segments, ranked_products(links, segments, weight), wanted)


def product_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which user has had to do with which product, and since when."""
    events = scan_collection(spark, source_dir, "event_logs").select(
        "event_id", "timestamp", F.col("details.user_id").alias("user_id"), F.col("details.product_id").alias("product_id"), ORDER_COL)
    events = dedup_first(events, COLLECTIONS["event_logs"][1]).where("user_id is not null and product_id is not null")
    return _saved(events.groupBy("user_id", "product_id").agg(F.min("timestamp").alias("first")), "product_links")


def recommend_products(spark: SparkSession, source_dir: str, until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """Ten products for every user that they have not looked at before ``until``."""
    prepare(spark)
    return recommend(product_links(spark, source_dir), until)
