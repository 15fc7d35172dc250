"""PageRank over the graph of direct page-to-page moves within sessions.

Nodes are every page seen in a winning session; an edge a -> b weighs the consecutive pairs
a, b (self-moves left out).  Each iteration is a join of the scores with the normalised edges
and an aggregate by target, with the mass of pages without out-edges spread evenly.  Scores are
cached each iteration and checkpointed every few iterations to cut lineage; only two sums per
iteration reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.plans.activity import page_transitions
from docmart.plans.loads import winners_of
from docmart.session import checkpoint_root, prepare


def page_graph(winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): pages, and weighted moves ``(src, dst, w)`` without self-moves."""
    nodes = winners.select(F.explode("pages_visited").alias("page")).distinct()
    edges = (page_transitions(winners).where(F.col("from_page") != F.col("to_page"))
             .groupBy(F.col("from_page").alias("src"), F.col("to_page").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")))
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, checkpoint_every: int = 10) -> DataFrame:
    """Fixed point of PageRank with uniform teleport and dangling mass spread over all nodes."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_total"))
    probs = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p"))
             .checkpoint())
    flagged = (nodes.join(out_w.select(F.col("src").alias("page"), F.lit(False).alias("dangling")), "page", "left")
               .select("page", F.coalesce("dangling", F.lit(True)).alias("dangling"))
               .checkpoint())
    ranks = flagged.withColumn("score", F.lit(1.0 / n)).cache()
    dangling_mass = flagged.agg(F.count_if("dangling")).first()[0] / n
    base = (1.0 - damping) / n
    for step in range(1, max_iter + 1):
        contrib = (ranks.join(probs, ranks.page == probs.src)
                   .groupBy(F.col("dst").alias("page")).agg(F.sum(F.col("score") * F.col("p")).alias("c")))
        new = (flagged.join(contrib, "page", "left")
               .select("page", "dangling",
                       (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n)))
                       .alias("score")))
        new = new.checkpoint() if step % checkpoint_every == 0 else new.cache()
        stats = (new.join(ranks.select("page", F.col("score").alias("old")), "page")
                 .agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("diff"),
                      F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dm"))
                 .first())
        ranks.unpersist()
        ranks, dangling_mass = new, stats["dm"] or 0.0
        if stats["diff"] < tol:
            return ranks.select("page", "score")
    raise RuntimeError(f"PageRank still changed by {stats['diff']:.3g} after {max_iter} iterations")


def page_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every page over direct moves in winning sessions."""
    nodes, edges = page_graph(winners_of(prepare(spark), source_dir, "user_sessions"))
    return pagerank(nodes, edges)
