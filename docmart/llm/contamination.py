"""Find benchmark passages in training documents, also where single words were replaced.

Spaced seeds are fixed masks over a few neighbouring words.  A mask hashes only the words it
selects, so a replaced word it ignores does not hide a passage.  Equal hashes of the benchmark and
the documents are hits.  Around each hit the two texts are laid over each other word by word, and a
stretch counts as an overlap if enough of its words agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import keyed, same_document, saved, sent_if_small, table, text_key, word_hashes

#: Masks over 8 words; 1 selects a word.  One weight, so that no mask hits by chance more than others.
#: Wherever up to a fifth of 8 to 25 words are replaced, one of the masks fits between them at some word.
SEEDS = ("11100110", "01011011", "10011101", "11100011")
SPAN = len(SEEDS[0])
#: Longest stretch, in words, that is compared around a hit.
STRETCH = 25


def _seed_hashes(words: str) -> Column:
    """All masks' hashes from every word on: those of the first mask, then of the next."""
    def masked(number: int):
        chosen = [k for k, bit in enumerate(SEEDS[number]) if bit == "1"]
        return lambda i: F.xxhash64(F.lit(number), *(F.get(words, i + k) for k in chosen))

    starts = F.sequence(F.lit(0), F.size(words) - SPAN)
    return F.when(F.size(words) >= SPAN, F.concat(*(F.transform(starts, masked(n)) for n in range(len(SEEDS)))))


def _hits(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row for each hash: ``seed`` and the word where it starts."""
    per_mask = F.size("words") - SPAN + 1
    found = df.select(*keys, per_mask.alias("per_mask"), _seed_hashes("words").alias("seeds"))
    # The outer form: for the inner one the planner would hash every text twice, to skip empty arrays.
    return (found.select(*keys, "per_mask", F.posexplode_outer("seeds").alias("i", "seed"))
            .select(*keys, "seed", (F.col("i") % F.col("per_mask")).alias(name)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a stretch of a benchmark item.

    A stretch is the whole item, or 25 words around a hit where the item is longer.  At least the
    share ``similarity`` of its words must stand in the document at the same places.  Case and
    punctuation do not matter.  Returns ``doc_id``, ``text_key``, ``item_id``, ``doc_word`` (where the stretch
    begins) and ``share``, the best for each document and item.  Null texts and items of under 8
    words overlap with nothing.  From a ``similarity`` of 0.8 on, no copy of an item of 8 to 25 words is missed.
    """
    items = benchmark.select("item_id", F.filter(word_hashes("text"), lambda w: w != F.xxhash64(F.lit(""))).alias("words")).distinct()
    items = saved(items.withColumn("item_key", F.xxhash64("words")), "items")
    seeds = saved(_hits(items.dropDuplicates(["item_key"]), ["item_key"], "item_word").distinct(), "benchmark_seeds")
    texts = docs.select("doc_id", text_key().alias("text_key"), word_hashes("text").alias("words"))
    hits = _hits(texts, ["doc_id", "text_key"], "doc_word").join(sent_if_small(seeds), "seed")

    hits = saved(hits.select("doc_id", "text_key", "item_key", "item_word",
                             (F.col("doc_word") - F.col("item_word")).alias("shift")).distinct(), "hits")
    texts = sent_if_small(saved(items.select("item_key", F.col("words").alias("item_words")).distinct(), "item_words"))
    length = F.least(F.size("item_words"), F.lit(STRETCH))
    start = F.greatest(F.lit(0), F.least(F.col("item_word") - (STRETCH - SPAN) // 2, F.size("item_words") - length))
    places = saved(hits.join(texts, "item_key").select(
        "doc_id", "text_key", "item_key", (start + F.col("shift")).alias("doc_word"),
        F.slice("item_words", start + 1, length).alias("stretch")).distinct(), "places")
    plain = docs.select("doc_id", text_key().alias("text_key"), "text")
    hit_docs = sent_if_small(saved(places.select("doc_id", "text_key").distinct(), "hit_ids"))
    words = saved(plain.join(hit_docs, same_document(plain, hit_docs), "left_semi").distinct()
                  .select("doc_id", "text_key", word_hashes("text").alias("words")), "hit_documents")
    agree = F.filter("stretch", lambda w, i: w == F.get("words", F.col("doc_word") + i))
    share = (places.join(words, same_document(places, words))
             .select(places["doc_id"], places["text_key"], "item_key", "doc_word",
                     (F.size(agree) / F.size("stretch")).alias("share")).where(F.col("share") >= similarity))
    best = share.groupBy("doc_id", "text_key", "item_key").agg(F.max(F.struct("share", (-F.col("doc_word")).alias("back"))).alias("best"))
    return best.join(items.select("item_key", "item_id"), "item_key").select(
        "doc_id", "text_key", "item_id", (-F.col("best.back")).alias("doc_word"), F.col("best.share").alias("share"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents without a benchmark passage; columns stay as they are."""
    found = sent_if_small(saved(
        benchmark_overlaps(docs, benchmark, similarity).select("doc_id", "text_key").distinct(), "contaminated"))
    rows = keyed(docs)
    return rows.join(found, same_document(rows, found), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    found = benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "doc_word", "share")
