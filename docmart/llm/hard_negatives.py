"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

Vectors are searched by threshold joins on an inverted index.  An anchor starts with a high threshold.  By
Cauchy-Schwarz, the last dimensions of a vector add at most the product of both remaining norms, so the
index leaves out those that cannot reach the threshold alone.  Partial scores grow dimension by
dimension, and vectors go as soon as their remaining norm cannot lift them over it.  The threshold is
lowered until all windows of the anchor are full or the windows end.

Anchors meet all vectors block by block, and each block's best are merged afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.common import saved

#: Vectors and anchors that meet in one task, and anchors searched at once there.
BLOCK, ANCHORS, TOGETHER = 8_192, 4_096, 256
#: Dimensions added to the partial scores between two prunings.
STEP = 8
#: How far the threshold falls from the top of an anchor's lowest window to the bottom of its lowest one.
FALL = (0.1, 0.25, 0.5, 1.0)
#: Largest integer component; inner products of up to 2,047 dimensions then fit 64 bits.
LARGEST = 1 << 26


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _rest(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector from each dimension on, and a zero at the end."""
    squares = np.cumsum(np.square(vectors[:, ::-1], dtype=np.float64), axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))) * (1 + 1e-9)


def above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of an anchor and a row whose inner product is at least the anchor's ``least``, with the product."""
    width = rows.shape[1]
    rest, anchor_rest = _rest(rows), _rest(anchors)
    # A dimension is indexed for a row if what is left from there on could reach some anchor's threshold alone.
    indexed = np.array([(rest[:, j] * (anchor_rest[:, j].max()) >= least.min()) for j in range(width)]).sum(axis=0)
    covered = np.minimum(-(-indexed // STEP) * STEP, width)
    alive = np.argsort(-indexed, kind="stable")[:np.count_nonzero(indexed)]
    scores = np.zeros((len(anchors), len(alive)), rows.dtype)
    for j in range(0, width, STEP):
        listed = np.searchsorted(-indexed[alive], -j)  # the rows in the lists of these dimensions come first
        scores[:, :listed] += anchors[:, j:j + STEP] @ rows[alive[:listed], j:j + STEP].T
        missing = np.minimum(j + STEP, covered[alive])  # the norms from there on bound what is not added yet
        bound = scores + rest[alive, missing] * anchor_rest[:, missing]
        reach = (bound >= least[:, None]).any(axis=0)
        alive, scores = alive[reach], scores[:, reach]
    short = np.flatnonzero(covered[alive] < width)  # complete the rows that were not indexed to the end
    scores[:, short] = anchors @ rows[alive[short]].T
    anchor, at = np.nonzero(scores >= least[:, None])
    return anchor, alive[at], scores[anchor, at]


def fill_windows(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray, low: np.ndarray,
                 high: np.ndarray, take: int) -> tuple[np.ndarray, ...]:
    """The ``take`` best allowed rows of each window ``low`` to ``high``: anchor, window, row and score.

    ``low`` and ``high`` have a row for each anchor; windows that do not exist have NaN.
    """
    most = np.linalg.norm(anchors.astype(float), axis=1) * np.linalg.norm(rows.astype(float), axis=1).max() + 1
    top, bottom = np.minimum(np.nanmin(high, axis=1), most), np.maximum(np.nanmin(low, axis=1), -most)
    left, found = np.arange(len(anchors)), []
    for fall in FALL:
        least = bottom[left] if fall == 1 else top[left] - fall * (top[left] - bottom[left])
        a, row, score = above(anchors[left], rows, least)
        a = left[a]
        fits = allowed[a, row]
        a, row, score = a[fits], row[fits], score[fits]
        order = np.lexsort((ids[row], -score, a))
        a, row, score = a[order], row[order], score[order]
        full = np.ones(len(anchors), bool)
        best = []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[a, w]) & (score <= high[a, w]))
            own = a[inside]
            place = np.arange(len(own)) - np.searchsorted(own, own)
            full &= (np.bincount(own, minlength=len(anchors)) >= take) | np.isnan(low[:, w])
            inside = inside[place < take]
            best.append((a[inside], np.full(len(inside), w), row[inside], score[inside]))
        done = full | (fall == 1)
        found += [tuple(x[done[part[0]]] for x in part) for part in best]
        left = left[~done[left]]
        if not left.size:
            break
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(take: int, same_label: bool):
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(anchors) and len(rows):
            width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
            every, all_ = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
            if width * float(np.abs(every).max()) * float(np.abs(all_).max()) < 2**53:  # then doubles are exact, and faster
                every, all_ = every.astype(float), all_.astype(float)
            strongest = np.argsort(-np.square(all_.astype(float)).sum(axis=0), kind="stable")
            every, all_ = every[:, strongest], all_[:, strongest]
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            windows = anchors["windows"].map(len).max()
            limits = np.full((2, len(anchors), windows), np.nan)
            for i, own in enumerate(anchors["windows"]):
                for w, x in enumerate(own):
                    limits[:, i, w] = x["low"], x["high"]
            for i in range(0, len(anchors), TOGETHER):
                part = slice(i, i + TOGETHER)
                names = anchors["vec_id"].to_numpy()[part]
                allowed = (anchors["label"].to_numpy()[part, None] == labels) == same_label
                a, w, row, score = fill_windows(every[part], all_, ids, allowed & (names[:, None] != ids), *limits[:, part], take)
                out.append(pd.DataFrame({"anchor_id": names[a], "window": w, "vec_id": ids[row], "score": score.astype("int64")}))
        return pd.concat(out)

    return run


def _best(anchors: DataFrame, rows: DataFrame, keys: list[str], take: int, same_label: bool) -> DataFrame:
    """Search the anchors' windows in the rows that share ``keys``, and merge what the blocks found."""
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))  # both sides stem from one table
    found = anchors.groupBy(keys).cogroup(rows.groupBy(keys)).applyInPandas(
        _search(take, same_label), "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def _spread(blocks: Column | str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(1)) - 1))


def _share(percent: int, up: bool) -> Column:
    """``percent`` of the score as an integer, without leaving 64 bits."""
    return F.expr(f"score div 100 * {percent} + (score % 100 * {percent} + {99 if up else 0}) div 100")


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label that score in a window below it.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Components become ``floor(scale * x)``, and a score is
    the integer inner product with the anchor.  Equal scores are ordered by ``vec_id``.  Anchors are the
    rows whose id ``every`` divides, positives their best rows of the same label.  A negative scores between
    ``low`` and ``high`` percent of the positive.

    Rows with a null id or label, or a vector that is null, holds null or non-finite numbers or components
    beyond ``LARGEST``, take no part.  Shorter vectors count as if they ended in zeros.  Of rows that repeat an id,
    the one with the smallest label and vector counts.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("string").alias("label"), whole.alias("vector")).alias("own"))
            .groupBy("vec_id").agg(F.min("own").alias("own")).select("vec_id", "own.*"))
    rows = saved(rows.withColumn("anchor", F.col("vec_id") % every == 0), "whole_vectors")
    # Positives: a label's rows and anchors are cut into blocks of their own.
    sizes = saved(rows.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"),
                                            F.ceil(F.count_if("anchor") / ANCHORS).alias("turns")), "label_sizes")
    by_label = rows.join(sizes, "label").where("turns > 0")
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), blocks)
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    anchors = by_label.where("anchor").withColumn("turn", deal("turns")).withColumn("windows", everything)
    best = saved(_best(anchors.withColumn("block", _spread("blocks")),
                       by_label.withColumn("block", deal("blocks")).withColumn("turn", _spread("turns")),
                       ["label", "block", "turn"], positives, True), "positives")

    # Negatives: the anchors meet all rows.
    n, turns = -(-rows.count() // BLOCK) or 1, -(-rows.where("anchor").count() // ANCHORS) or 1
    limits = F.struct((F.col("rank") - 1).alias("place"), _share(low, True).alias("low"), _share(high, False).alias("high"),
                      F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = saved(best.withColumn("limits", limits).where("limits.low <= limits.high").groupBy("anchor_id").agg(
        F.sort_array(F.collect_list("limits")).alias("windows")), "windows")  # at most ``positives`` each
    anchors = rows.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("turn", deal(F.lit(turns)))
    found = _best(anchors.withColumn("block", _spread(F.lit(n))), rows.withColumn("block", deal(F.lit(n))).withColumn("turn", _spread(F.lit(turns))),
                  ["block", "turn"], negatives, False)
    return found.join(windows, "anchor_id").withColumn("positive", F.get("windows", F.col("window").cast("int"))).select(
        "anchor_id", "positive.positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive.positive_score", F.col("score").alias("negative_score"))
