"""What several corpus operators share: saved intermediate tables, row keys and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.session import scratch_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

#: Largest table, in rows, that is sent whole to every executor.
BROADCAST_ROWS = 500_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: executors lost later cost no recomputation, and the planner knows
    the table's real size.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast of a saved table, but only when its counted rows are within the bound."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_key() -> Column:
    """With ``doc_id`` this tells rows apart; rows equal in both are repeats of one document."""
    return F.xxhash64("text")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the whole row as ``row``, so that columns of any name stay as they are."""
    return docs.select("doc_id", text_key().alias("text_key"), F.struct("*").alias("row"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given by its links ``a``, ``b`` (long, not null).

    Returns ``node`` and ``root``: one arbitrary but fixed node for each component.  Every round,
    each node points to the lowest-ranked node among itself and its neighbours under an order that
    is shuffled anew each round, and each group of nodes so joined shrinks to one.  The graph loses
    a constant share of its nodes a round even where it is one long chain.  No round gathers a
    node's neighbours: minima are taken before the shuffle.  Nodes without a link to another node
    are not returned.
    """
    a, b = F.least("a", "b"), F.greatest("a", "b")
    links = saved(links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        ends = links.select("a", "b").union(links.select("b", "a"))
        lowest = ends.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("low"))
        step = saved(lowest.select("node", F.least("low", rank("node"))["node"].alias("root")), "step")
        up = step.select(F.col("node").alias("root"), F.col("root").alias("top"))
        step = saved(step.join(up, "root").select("node", F.col("top").alias("root")), "step")
        to = lambda end: step.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        joined = links.join(to("a"), "a").join(to("b"), "b").where("a_root <> b_root")
        links = saved(joined.select(F.least("a_root", "b_root").alias("a"),
                                    F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
        if roots is None:
            roots = step
        else:
            up = step.select(F.col("node").alias("root"), F.col("root").alias("top"))
            roots = roots.join(up, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        turn += 1
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


def word_hashes(column: str) -> Column:
    """Hashes of a text's lower-case words without punctuation, in order."""
    words = F.split(F.lower(column), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(words, lambda word: F.xxhash64(word))
