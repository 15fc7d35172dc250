"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

Every stage works on all documents that the one before kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import SPACES, saved, table
from docmart.llm.contamination import drop_contaminated
from docmart.llm.line_dedup import without_repeated_lines
from docmart.llm.simhash_dedup import drop_near_duplicates
from docmart.llm.source_mix import mix_documents
from docmart.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier scores 0.5 or more."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of passages of 50 words or more, and documents that mostly consisted of them.

    A document that loses more than half of its words is a changed copy of earlier ones.  What is left of it
    would no longer resemble them, so the stage after this one could not tell.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")  # of any name
    words = lambda text: F.size(F.array_remove(F.split(text, SPACES), ""))
    size = words("text").alias("size")
    cleaned = without_repeated_lines(docs.select("doc_id", "text", size, others))
    columns = {c: F.col("text") if c == "text" else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("repeated").isNull(), columns["n_chars"]).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType)
    kept = F.col("repeated").isNull() | (2 * words("text") >= F.greatest("size", F.lit(1)))
    return cleaned.where(kept).select(*(x.alias(c) for c, x in columns.items()))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles are at most 3 bits apart."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources meet their target shares; ``passes`` says how often each is read."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
