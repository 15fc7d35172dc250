"""Replay a stored collection as an arriving stream of files, in arrival order.

Backfills and tests drive the streaming jobs from history: the collection is cut into
consecutive ``_ord`` ranges and each range is written as its own files, which follow each other in
``_ord`` and have rising modification times, so a file stream source reads them in arrival order.  Writing only some
ranges, starting the stream, and writing the rest later is how a stream that arrives over time
(and a restart in between) is exercised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.sources.schemas import ORDER_COL


def arrival_ranges(docs: DataFrame, chunks: int) -> list[tuple[int | None, int | None]]:
    """``(exclusive low, inclusive high)`` ``_ord`` bounds of consecutive arrival ranges."""
    from docmart.plans.operations import increment_bounds
    return increment_bounds(docs, chunks)


def _in_range(low, high):
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(ORDER_COL) > F.lit(low))
    if high is not None:
        cond = cond & (F.col(ORDER_COL) <= F.lit(high))
    return cond


class Replay:
    """Write arrival ranges of ``docs`` into ``folder`` on demand, oldest first."""

    def __init__(self, spark: SparkSession, docs: DataFrame, folder: str, chunks: int = 4):
        self.spark = spark
        self.docs = docs
        self.folder = folder.rstrip("/")
        self.bounds = arrival_ranges(docs, chunks)
        self.written = 0
        self.clock = 1_700_000_000_000

    def write_next(self, n: int = 1) -> int:
        """Append the next ``n`` ranges; returns how many ranges are written in total."""
        from docmart.sources.filesystem import FileSystem
        fs = FileSystem(self.spark)
        for _ in range(n):
            if self.written >= len(self.bounds):
                break
            low, high = self.bounds[self.written]
            if self.written < len(self.bounds) - 1 and high is None:
                self.written += 1
                continue
            part = f"{self.folder}/range-{self.written:05d}"
            in_order = self.docs.where(_in_range(low, high)).repartitionByRange(ORDER_COL)
            in_order.write.mode("errorifexists").parquet(part)
            for name in fs.list_files(part):
                self.clock += 1_000
                fs.set_mtime(f"{part}/{name}", self.clock)
            self.written += 1
        return self.written

    def write_all(self) -> int:
        return self.write_next(len(self.bounds))

    def read_stream(self, schema, files_per_trigger: int | None = 1) -> DataFrame:
        """The replayed files as a stream, oldest first: a few files per micro-batch, or with None all that are there."""
        reader = self.spark.readStream.schema(schema)
        if files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(f"{self.folder}/*")
