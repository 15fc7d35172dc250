"""Near-duplicate documents by SimHash, found with a covering code as anchor points.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 1 bit in one of their two
32-bit halves.  The anchors of a half are the words of a covering code: a Hamming code of length 31
with one free bit.  Every half lies within 1 bit of an anchor (the covering radius), so two halves
1 bit apart both lie within 2 bits of the first one's nearest anchor.  Each fingerprint is copied to
the at most 17 anchors within 2 bits of each half, and fingerprints are compared anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import connected_components, keyed, same_document, saved, table, text_key

#: Fingerprints compared in one piece; an anchor with more is cut into blocks that meet in pairs.
BLOCK = 4096
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; zero if it has no words."""
    words = (text or "").encode().lower().split()  # bytes: both calls know ASCII only
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, rows), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i:i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def near_anchors(half: np.ndarray) -> np.ndarray:
    """For each 32-bit half, the code words within 2 bits of it: a row of 17, with repeats."""
    half, syndrome = half.astype(np.int64), np.zeros(len(half), np.int64)
    for bit in range(1, 32):
        syndrome ^= np.where(half >> (bit - 1) & 1, bit, 0)
    flip = lambda bit: np.where(bit > 0, np.int64(1) << np.maximum(bit - 1, 0), 0)
    nearest = half ^ flip(syndrome)
    found = [nearest, nearest ^ (1 << 31)]
    for bit in range(1, 32):  # two flips reach a code word if the positions' XOR is the syndrome
        other = syndrome ^ bit
        found.append(np.where((syndrome > 0) & (bit < other), half ^ flip(np.int64(bit)) ^ flip(other), nearest))
    found = np.sort(np.stack(found, axis=1), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for side in (0, 1):
            anchors = near_anchors(prints.view(np.uint64) >> np.uint64(32 * side) & np.uint64(0xFFFFFFFF))
            row, column = np.nonzero(anchors >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[row, column] | side << 32), pa.array(prints[row])], ["anchor", "print"])


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join the same fingerprints as all pairs within ``distance`` do, one per fingerprint at most."""
    rest, reached = prints, []
    while rest.size:
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        x = reached.pop()
        near = np.bitwise_count((rest ^ x).view(np.uint64)) <= distance
        if near.any():
            yield x, rest[near]
            reached.extend(rest[near])
            rest = rest[~near]


def _compare(distance: int):
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        starts, ends = np.r_[0, starts], np.r_[starts, len(keys)]
        two = starts[ends - starts == 2]
        two = two[np.bitwise_count((prints[two] ^ prints[two + 1]).view(np.uint64)) <= distance]
        a, b = [prints[two]], [prints[two + 1]]
        for i in np.flatnonzero(ends - starts > 2):
            for x, near in spanning_links(prints[starts[i]:ends[i]], distance):
                a.append(np.full(len(near), x))
                b.append(near)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; the last key of a batch may go on in the next."""
        keys, prints = np.empty((0, 3), np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            keys, prints = np.concatenate([keys, np.stack(new[:3], axis=1)]), np.concatenate([prints, new[3]])
            differs = np.flatnonzero(np.any(keys != keys[-1:], axis=1))
            cut = differs[-1] + 1 if differs.size else 0
            if cut:
                yield links(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            yield links(keys, prints)

    return run


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``print`` as all pairs within ``distance`` bits do."""
    if not 0 <= distance <= 3:
        raise ValueError("anchors cover distances of 0 to 3 bits")
    near = prints.mapInArrow(_to_anchors, "anchor long, print long")
    large = saved(near.groupBy("anchor").count().where(F.col("count") > BLOCK)
                  .select("anchor", F.ceil(F.col("count") / BLOCK).alias("blocks")), "large_anchors")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks)
    met = near.join(large, "anchor", "left").select("anchor", "print", own.alias("own"), F.explode(
        F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    met = met.select("anchor", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
    keys = ["anchor", "i", "j"]
    return (met.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_compare(distance), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``text_key``, ``print`` and ``first``, a struct whose
    ``doc_id`` is the group's smallest.  Null ids come last; a group that has only those has a null
    one.  A null text counts as an empty one, and all texts without words form one group.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    rows = saved(docs.select("doc_id", text_key().alias("text_key"), simhash("text").alias("print")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    prints = saved(rows.groupBy("print").agg(F.min(order).alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(prints.select("print"), distance))
    rooted = saved(prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
                   .select("print", "first", F.coalesce("root", "print").alias("root")), "rooted")
    firsts = saved(rooted.groupBy("root").agg(F.min("first").alias("first")), "group_firsts")
    groups = saved(rooted.drop("first").join(firsts, "root").select("print", "first"), "groups")
    return rows.join(groups, "print").select("doc_id", "text_key", "print", "first")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of each group: the one with the smallest ``doc_id``.

    Columns stay as they are.  Of rows that repeat both id and text one stays.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                        & (F.col("text_key") == F.col("first.text_key"))).select("doc_id", "text_key").distinct()
    rows = keyed(docs)
    return (rows.join(kept, same_document(rows, kept), "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select("row.*"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("first.doc_id").alias("component_id"))
