"""Mix the sources of a corpus to target weights by fitting word budgets exactly.

Every source gets a budget of words.  Whole passes over the source are taken first.  What remains is
filled from the counts of documents by exact length: every length gives its share, and dynamic
programming over the few words still missing (a bounded knapsack) picks the last lengths.  Which
documents of a length are taken depends on a seeded hash of the document alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.llm.common import WORD, keyed, same_document, saved, table, text_key

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_PASSES = 3
#: Words left to the knapsack after all lengths gave their share.
ROOM = 10_000


def budgets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Share all words among the sources by weight; what exceeds a source's passes is shared again."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    target, rest, open_ = {}, float(sum(sizes.values())), names
    while open_:
        unit = rest / sum(weight[x] for x in open_)
        full = [x for x in open_ if unit * weight[x] > MOST_PASSES * sizes[x]]
        if not full:
            return target | {x: unit * weight[x] for x in open_}
        for x in full:
            target[x] = float(MOST_PASSES * sizes[x])
            rest -= target[x]
        open_ = [x for x in open_ if x not in full]
    return target


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size to take, at most ``counts``, so that the sum comes as near below ``budget`` as it can."""
    taken, by = np.zeros(len(sizes), np.int64), np.full(budget + 1, -1)
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    for i in np.flatnonzero((sizes > 0) & (sizes <= budget) & (counts > 0)):
        for _ in range(min(counts[i], budget // sizes[i])):
            new = np.flatnonzero(reached[:-sizes[i]] & ~reached[sizes[i]:]) + sizes[i]
            if not new.size or reached[budget]:
                break
            reached[new], by[new] = True, i
        if reached[budget]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        taken[by[at]] += 1
        at -= sizes[by[at]]
    return taken


def counts_for(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each size so that their words add up to ``budget``, with each size's share in it."""
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(sizes), np.int64)
    exact = counts * (budget / total)
    taken = np.minimum(np.floor(exact).astype(np.int64), counts)
    left = budget - int((taken * sizes).sum())
    for i in np.argsort(taken - exact, kind="stable"):
        if taken[i] < counts[i] and left - sizes[i] >= ROOM:
            taken[i] += 1
            left -= int(sizes[i])
    return taken + knapsack(sizes, counts - taken, left)


def _per_length(lengths: pd.DataFrame) -> pd.DataFrame:
    lengths = lengths.sort_values("size")
    extra = counts_for(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["budget"].iloc[0]))
    return lengths[["source_id", "size"]].assign(extra=extra)


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How often each document is taken so that each source meets its budget of words.

    Returns one row per input row: ``doc_id``, ``text_key``, ``size`` (words; 0 for null), ``source_size``,
    ``target`` and ``passes``.  A null source is one source.  Rows that repeat both id and text may be
    taken a different number of times.
    """
    rows = saved(docs.select("doc_id", text_key().alias("text_key"), "source",
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = {r.source: r.words for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    plan = []
    for i, (source, target) in enumerate(budgets(sizes, weights).items()):
        passes = min(MOST_PASSES, int(target // sizes[source])) if sizes[source] else 0
        plan.append((i, source, sizes[source], target, passes, round(target - passes * sizes[source])))
    plan = docs.sparkSession.createDataFrame(
        plan, "source_id int, name string, source_size long, target double, whole int, budget long")
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    rows = (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
            .withColumn("order", hashed).withColumn("part", F.shiftright("order", 52)))

    # The place of a document among those of its length: first by 4096 parts of the hash, then within one.
    length, part = ["source_id", "size"], ["source_id", "size", "part"]
    parts = saved(rows.groupBy(*part, "budget").agg(F.count("*").alias("n")), "parts")
    extra = (parts.groupBy(*length, "budget").agg(F.sum("n").alias("n")).groupBy("source_id")
             .applyInPandas(_per_length, "source_id int, size long, extra long"))
    before = F.sum("n").over(Window.partitionBy(length).orderBy("part")) - F.col("n")
    parts = saved(parts.select(*part, before.alias("before")).join(saved(extra, "extra"), length), "places")
    place = F.row_number().over(Window.partitionBy(part).orderBy("order"))
    return rows.withColumn("place", place).join(parts, part).select(
        "doc_id", "text_key", "size", "source_size", "target",
        (F.col("whole") + (F.col("before") + F.col("place") <= F.col("extra")).cast("int")).alias("passes"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix with ``passes``, the number of times each is to be read.

    A column of that name in ``docs`` is replaced.
    """
    taken = (mixed(docs, weights).groupBy("doc_id", "text_key").agg(F.max("passes").alias("passes"))
             .where("passes > 0"))
    rows = keyed(docs.drop("passes"))
    return rows.join(taken, same_document(rows, taken)).select("row.*", "passes")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length, its source's size and target, and the words that the mix takes of it."""
    return mixed(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))
