"""Remove passages that repeat across documents, line by line, with a suffix array.

Each document is a sequence of line ids.  Prefix doubling sorts all suffixes of these sequences by
their first 1, 2, 4, ... lines.  Suffixes that agree so far share a rank: together they are an
interval of common prefix in the suffix array.  The shortest runs of enough words that start or end
at a line are each covered by two overlapping blocks whose ranks are known, and these two ranks tell
which runs are equal.  The first of equal runs stays and the lines of the others go.  The runs that
start in a maximal repeated run cover it up to the last start with enough words after it, and the
run that ends with it covers the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.llm.common import keyed, same_document, saved, table, text_key

DOC = ["doc_id", "text_key"]


def run_lengths(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the least and the most lines of the runs from there; 0 if the text ends before ``min_words`` words.

    The first is the shortest run from this line.  The longer ones are the shortest that end at their
    last line: from the next line on, too few words would be left.
    """
    upto, lines = np.cumsum(words), np.arange(len(words))
    end = np.searchsorted(upto, upto - words + min_words)
    most = np.maximum(end + 1, np.append(end[1:], len(words)))
    return np.where(end < len(words), end + 1 - lines, 0), np.where(end < len(words), most - lines, 0)


def _lines(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x or "").encode().split(b"\n") for x in batch.column(2).to_pylist()]
            sizes = [len(x) for x in texts]
            rows = np.repeat(np.arange(len(texts)), sizes)
            counts = [np.fromiter((len(x.split()) for x in lines), np.int64, len(lines)) for lines in texts]
            ids = np.fromiter((xxhash.xxh64_intdigest(x.strip()) for lines in texts for x in lines), np.uint64)
            least, most = zip(*(run_lengths(x, min_words) for x in counts))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                pa.array(np.concatenate([np.arange(n) for n in sizes])), pa.array(ids.view(np.int64)),
                pa.array(np.concatenate(least)), pa.array(np.concatenate(most)),
            ], ["doc_id", "text_key", "line", "id", "least", "most"])

    return run


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` that occur more than once, with a ``rank`` that follows their sort order."""
    return saved(rows.groupBy(keys).count().where("count > 1").orderBy(keys)
                 .select(*keys, F.monotonically_increasing_id().alias("rank")), "ranks")


def _with_rank_at(rows: DataFrame, ranks: DataFrame, name: str) -> DataFrame:
    """Add the rank of the block that starts at line ``at`` of the same document; rows without one go."""
    other = ranks.select(*DOC, F.col("line").alias("at"), F.col("rank").alias(name))
    same = same_document(rows, other) & (rows["at"] == other["at"])
    return rows.join(other, same).select(*(rows[c] for c in rows.columns), name)


def equal_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The shortest runs with ``min_words`` words that start or end at a line, if their blocks occur elsewhere.

    Returns ``doc_id``, ``text_key``, ``line``, ``length`` (in lines), ``first`` and ``last``.  Runs
    are equal where the last three are.  Rows that repeat both id and text count as one document.
    """
    lines = (docs.select("doc_id", text_key().alias("text_key"), "text")
             .mapInArrow(_lines(min_words), "doc_id long, text_key long, line long, id long, least long, most long"))
    lines = saved(lines.dropDuplicates([*DOC, "line"]), "lines")
    ranks = saved(lines.join(_ranked(lines, ["id"]), "id").select(*DOC, "line", "least", "most", "rank"), "suffixes")
    size, runs = 1, []
    while True:
        lengths = F.sequence(F.greatest("least", F.lit(size)), F.least("most", F.lit(2 * size - 1)))
        own = ranks.where((F.col("least") < 2 * size) & (F.col("most") >= size)).select(
            *DOC, "line", F.explode(lengths).alias("length"), F.col("rank").alias("first"))
        own = own.withColumn("at", F.col("line") + F.col("length") - size)
        runs.append(saved(_with_rank_at(own, ranks, "last").drop("at"), "runs"))
        if ranks.where(F.col("most") >= 2 * size).isEmpty():
            return reduce(DataFrame.union, runs)
        pairs = _with_rank_at(ranks.withColumn("at", F.col("line") + size).withColumnRenamed("rank", "head"), ranks, "tail")
        pairs = saved(pairs.drop("at"), "pairs")
        ranks = saved(pairs.join(_ranked(pairs, ["head", "tail"]), ["head", "tail"])
                      .select(*DOC, "line", "least", "most", "rank"), "suffixes")
        size *= 2


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The numbers of the lines to delete, as an array ``repeated`` for each document that has any.

    The first of equal runs is that of the smallest ``doc_id`` (null last), and there the earliest.
    A run that overlaps this first one is no copy of it.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC, "line")
    runs, content = equal_runs(docs, min_words), ["length", "first", "last"]
    origins = saved(runs.groupBy(content).agg(F.min(place).alias("origin"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "origins")
    overlaps = (F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("text_key") == F.col("origin.text_key"))
                & (F.col("line") < F.col("origin.line") + F.col("length")))
    copies = runs.join(origins, content).where(~overlaps)
    # Runs overlap: each adds only the lines after the end of those that start before it.
    ends = copies.groupBy(*DOC, "line").agg(F.max(F.col("line") + F.col("length")).alias("end"))
    before = F.max("end").over(Window.partitionBy(DOC).orderBy("line").rowsBetween(Window.unboundedPreceding, -1))
    new = ends.withColumn("line", F.greatest("line", before)).where("line < end")
    return (new.select(*DOC, F.explode(F.sequence("line", F.col("end") - 1)).alias("line"))
            .groupBy(DOC).agg(F.collect_list("line").alias("repeated")))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of repeated passages; adds ``repeated``, the deleted lines' numbers (or null).

    A document of which nothing is left has an empty text.  Texts without a repeated passage stay
    as they are, null ones included.  A column ``repeated`` in ``docs`` is replaced.
    """
    rows = keyed(docs.drop("repeated"))
    found = saved(repeated_lines(docs, min_words), "repeated_lines").hint("merge")  # it grows with the corpus
    rest = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("repeated", i.cast("long"))), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(rest)
    return (rows.join(found, same_document(rows, found), "left")
            .select(F.col("row").withField("text", text).alias("row"), "repeated").select("row.*", "repeated"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after the deletion and the number of deleted lines."""
    cleaned = without_repeated_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", F.coalesce(F.size("repeated"), F.lit(0)).alias("removed_lines"))
