"""Near-duplicate vectors by an exact join in metric space.

Unit vectors with a cosine of c are sqrt(2 - 2c) apart.  Pivots cut the space into cells, and the vectors of
a cell are packed into blocks, each with its centre and the distance of its farthest vector.  By the triangle
inequality, two blocks can only hold a link if their centres are within both distances and that one.  All other
pairs of blocks are compared whole.  A block is stored once and read again for each comparison, so the disk
taken grows with the table and not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.llm.common import connected_components, saved, table

#: Vectors of a label for one pivot, and the most pivots.  More pivots than that would make finding the home dear.
PER_PIVOT, MOST_PIVOTS = 5_000, 4_096
#: Vectors packed into one block, and pairs of blocks sent to Python at once.
BLOCK, PAIRS = 2_048, 4

_BLOCK = "label string, ids binary, copies binary, width int, vectors binary, centre array<double>, reach double, alone boolean"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision."""
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _assign(pivots: dict[str, np.ndarray]):
    """Place each vector in the cell of its nearest pivot; a label without pivots is one cell."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, own in batch.groupby("label"):
                cell = (_unit(np.stack(own["vector"].to_numpy())) @ pivots[label].T).argmax(axis=1) if label in pivots else 0
                yield own.assign(cell=np.int32(0) + cell)

    return run


def _packed(block: pd.DataFrame) -> pd.DataFrame:
    """The vectors of a block as one row; they keep their type."""
    vectors = np.stack(block["vector"].to_numpy())
    unit = _unit(vectors)
    centre = unit.mean(axis=0)
    return pd.DataFrame([{
        "label": block["label"].iloc[0], "ids": block["class_id"].to_numpy("int64").tobytes(),
        "copies": block["copies"].to_numpy("int64").tobytes(), "width": vectors.shape[1], "vectors": vectors.tobytes(),
        "centre": centre, "reach": np.linalg.norm(unit - centre, axis=1).max(), "alone": block["alone"].iloc[0]}])


def _unpacked(ids: bytes, copies: bytes, width: int, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "int64")
    kind = np.float32 if len(vectors) == 4 * width * len(ids) else np.float64
    return ids, np.frombuffer(copies, "int64"), _unit(np.frombuffer(vectors, kind).reshape(-1, width))


def _roots(row: np.ndarray, column: np.ndarray, n: int) -> np.ndarray:
    """The smallest place that each of ``n`` places reaches over the links (row, column)."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, row, root[column])
        np.minimum.at(new, column, root[row])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each vector of two blocks, or of a single one, its links there and one vector it is connected with."""
        for batch in batches:
            for pair in batch.itertuples(index=False):
                ids, copies, unit = _unpacked(pair.ids, pair.copies, pair.width, pair.vectors)
                if pair.other_ids is None:
                    row, column = np.nonzero(unit @ unit.T >= cosine)
                    row, column = row[row < column], column[row < column]
                else:
                    more = _unpacked(pair.other_ids, pair.other_copies, pair.width, pair.other_vectors)
                    row, column = np.nonzero(unit @ more[2].T >= cosine)
                    column = column + len(ids)
                    ids, copies = np.concatenate([ids, more[0]]), np.concatenate([copies, more[1]])
                n = np.bincount(row, copies[column], len(ids)) + np.bincount(column, copies[row], len(ids))
                out = pd.DataFrame({"a": ids, "b": ids[_roots(row, column, len(ids))], "n": n.astype("int64")})
                yield out[out["n"] > 0]

    return links


def linked_classes(classes: DataFrame, cosine: float) -> DataFrame:
    """Links between different vectors of a label: ``a``, a vector ``b`` it is connected with and ``n``, copies linked to a.

    A vector may come in several rows; its counts add up.
    """
    spark = classes.sparkSession
    each = max(PER_PIVOT, -(-classes.count() // MOST_PIVOTS))
    sizes = classes.groupBy("label").agg(F.expr(f"count(*) div {each}").alias("pivots")).where("pivots > 1")
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("class_id")))
    some = (classes.select("label", "class_id").withColumn("place", place).where(F.col("place") <= MOST_PIVOTS)
            .join(sizes, "label").where("place <= pivots").select("class_id"))  # at most MOST_PIVOTS
    some = classes.join(F.broadcast(some), "class_id").select("label", "vector").toPandas()
    pivots = {label: _unit(np.stack(own["vector"].to_numpy())) for label, own in some.groupby("label")}
    kind = classes.schema["vector"].dataType.simpleString()
    homes = classes.select("class_id", "label", "vector", "copies").mapInPandas(
        _assign(pivots), f"class_id long, label string, vector {kind}, copies long, cell int")
    cells = saved(homes.select("class_id", "label", "cell"), "cells") if pivots else classes.select("class_id", "label", F.lit(0).alias("cell"))
    sizes = cells.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    sizes = saved(sizes.withColumn("alone", F.sum("blocks").over(Window.partitionBy("label")) == 1), "cell_sizes")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).alias("own")
    members = (homes if pivots else classes.withColumn("cell", F.lit(0))).join(sizes, ["label", "cell"])
    packed = members.select("class_id", "label", "vector", "copies", "cell", "alone", own).groupBy("label", "cell", "own").applyInPandas(_packed, _BLOCK)
    packed = saved(packed.withColumn("block", F.monotonically_increasing_id()), "blocks")

    several = packed.where("not alone")  # most labels may be small: only those of more than a block meet other blocks
    other = several.select(*[F.col(c).alias(f"other_{c}") for c in packed.columns])
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    near = apart <= F.col("reach") + F.col("other_reach") + float(np.sqrt(2 - 2 * cosine)) + 1e-6
    pairs = several.join(other.hint("shuffle_replicate_nl"), (F.col("label") == F.col("other_label")) & (F.col("block") < F.col("other_block")) & near)
    one, two = ["ids", "copies", "width", "vectors"], ["other_ids", "other_copies", "other_vectors"]
    pairs = packed.select(*one, *[F.lit(None).cast("binary").alias(c) for c in two]).union(pairs.select(*one, *two))
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, PAIRS)  # a row holds two whole blocks
    try:
        return saved(pairs.mapInPandas(_compare(cosine), "a long, b long, n long"), "vector_links")
    finally:
        spark.conf.set(BATCH_ROWS, usual)


def _same_vector() -> list[Column]:
    """128 bits that tell vectors apart, so that equal ones are found without moving whole vectors."""
    return [F.xxhash64(F.lit(seed), "vector").alias(f"key_{seed}") for seed in (1, 2)]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group what is linked.

    Adds ``n_links`` (other rows linked directly), ``component_id`` (the smallest ``vec_id`` reachable, itself
    included) and ``kept``.  A null label, and a vector that is null, zero or holds null or non-finite numbers,
    links with nothing.  Only vectors of equal length are compared, and equal ones only once.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("named") & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.concat_ws(" ", F.size("embedding"), "label").alias("label"), F.col("embedding").alias("vector"),
                          F.col("label").isNotNull().alias("named")).withColumn("usable", usable).select("*", *_same_vector())
    key = ["label", "key_1", "key_2"]
    classes = saved(rows.where("usable").groupBy(key).agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("vector").alias("vector"))
                    .withColumn("class_id", F.monotonically_increasing_id()), "classes")
    links = linked_classes(classes.select("class_id", "label", "vector", "copies"), cosine)
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "class_id")
    counts = links.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("n"))
    known = saved(classes.drop("vector").join(roots, "class_id", "left").join(counts, "class_id", "left").select(
        *key, "first", F.coalesce("root", "class_id").alias("root"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked_classes")
    firsts = known.groupBy("root").agg(F.min("first").alias("component_id"))
    known = saved(known.join(firsts, "root").select(*key, "n_links", "component_id", F.lit(True).alias("usable")), "class_results")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "usable", *key).join(known, [*key, "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of links and its group of near duplicates."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
