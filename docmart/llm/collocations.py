"""Find collocations: phrases whose words occur together far more often than apart.

Phrases are counted by prefix-free parsing.  Wherever three words have a hash divisible by 32, a new chunk
begins, so the same passage falls into the same chunks in every document.  A chunk also holds the words
that follow it, as far as a phrase from inside may reach; phrases that begin there belong to the next
chunk.  Equal chunks are counted once with their number: copied texts cost nothing more.

In the chunks, hashes of words and word pairs are added up first.  Only phrases made of frequent pairs
are then counted by their own text.  What comes out is exact: hashes only leave out what is too rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.llm.common import saved, table
from docmart.llm.words import joined, mixed, small_batches, spans, summed, word_hashes

#: One chunk in this many words begins anew.
CHUNK = 32
#: Bits of the filter for each frequent hash, and the most bits in all (256 MB).
BITS_EACH, MOST_BITS = 16, 31
#: Bits of the filter that one task puts together.
SLICE = 19

#: A-Z in lower case, what ends a piece as a newline, and tabs as spaces.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[list(b".,;:!?\n\v\f\r")] = 10
FOLD[9] = 32


def _begins_piece(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a newline comes between each word and the one before."""
    return np.diff(np.searchsorted(np.flatnonzero(data == 10), starts), prepend=-1) > 0


def chunks(data: np.ndarray, texts: np.ndarray, longest: int) -> tuple[list[bytes], np.ndarray]:
    """Parse joined texts that start at ``texts`` into chunks; also returns the text each belongs to.

    In a chunk, one space or newline separates words.  A tab comes before the words of the next chunk.
    """
    data = FOLD[data]
    starts, ends = spans(data, b" \n")
    if not len(starts):
        return [], np.empty(0, np.int64)
    text, fresh = np.searchsorted(texts, starts, side="right") - 1, _begins_piece(data, starts)
    hashes = word_hashes(data, starts, ends)
    begins = np.diff(text, prepend=-1) > 0
    if len(starts) > 2:
        window = mixed(mixed(hashes[:-2], hashes[1:-1]), hashes[2:])
        begins[:-2] |= (window % np.uint64(CHUNK) == 0) & (text[:-2] == text[2:])

    data[ends] = np.where(np.append(fresh[1:], True), 10, 32)
    begin = np.flatnonzero(begins)
    following = np.append(begin[1:], len(starts))
    shared = ~np.append(fresh, True)[following]  # the next chunk goes on in the same piece
    data[ends[following[shared] - 1]] = 9
    keep = np.zeros(len(data), bool)
    keep[ends] = True
    clean = data[keep | ((data != 32) & (data != 10) & (data != 9))].tobytes()
    place = np.append(0, np.cumsum(ends - starts + 1))
    pieces = np.append(np.flatnonzero(fresh), len(starts))
    reach = np.where(shared, np.minimum(following + longest - 1, pieces[np.searchsorted(pieces, following, side="right") % len(pieces)]),
                     following)
    return [clean[a:b] for a, b in zip(place[begin].tolist(), (place[reach] - 1).tolist())], text[begin]


def _parse(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found, text = chunks(*joined(batch.column(1)), longest)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(found, pa.string())], ["lang", "chunk"])

    return run


class Phrases:
    """The words of many chunks, and the phrases that begin in them."""

    def __init__(self, batch: pa.RecordBatch):
        """``batch`` has the columns lang, chunk and times."""
        self.data, rows = joined(batch.column(1))
        self.starts, self.ends = spans(self.data, b" \n\t")
        self.row = np.searchsorted(rows, self.starts, side="right") - 1
        tabs = np.flatnonzero(self.data == 9)
        tabs_before = np.searchsorted(tabs, self.starts)
        self.own = tabs_before == np.searchsorted(tabs, rows)[self.row]
        self.fresh = _begins_piece(self.data, self.starts)
        self.times = batch.column(2).to_numpy(zero_copy_only=False)[self.row]
        self.langs = batch.column(0).to_pylist()

    def hashes(self, seed: int) -> np.ndarray:
        """Hashes of all words; the same word has another one in each language."""
        known = {x: xxhash.xxh64_intdigest(x, seed) for x in set(self.langs)}
        lang = np.array([known[x] for x in self.langs], np.uint64)
        return mixed(word_hashes(self.data, self.starts, self.ends, seed), lang[self.row])

    def whole(self, words: int) -> np.ndarray:
        """The places where a phrase of so many words begins, among those with enough words after them."""
        n = max(len(self.starts) - words + 1, 0)
        good = self.own[:n].copy()
        for i in range(1, words):
            good &= ~self.fresh[i:n + i]
        return good


def _longer(hashes: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of phrases of ``n`` words from those of one word less."""
    return mixed(hashes[:-1], words[n - 1:])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        phrases = Phrases(batch)
        if not len(phrases.starts):
            continue
        words = phrases.hashes(0)
        for n, hashes in ((1, words), (2, _longer(words, words, 2))):
            good = phrases.whole(n)
            hashes, times = hashes[good], phrases.times[:len(good)][good]
            place, total = summed(hashes, times)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[place].view(np.int64)), pa.array(total)], ["hash", "n"])


def frequent_filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap in which the leading bits of each ``hash`` are set.

    Its size follows the number of hashes up to 256 MB.  Beyond that it lets more rare phrases through, which
    are counted and then dropped.
    """
    bits = min(max((BITS_EACH * pairs.count()).bit_length(), SLICE), MOST_BITS)
    places = pairs.select(F.shiftrightunsigned("hash", 64 - bits).alias("place")).distinct()

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(1 << SLICE, bool)
        own[rows["place"].to_numpy() & ((1 << SLICE) - 1)] = True
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(own, bitorder="little").tobytes()]})

    found = np.zeros((1 << bits - SLICE, 1 << SLICE - 3), np.uint8)
    slices = places.groupBy(F.shiftright("place", SLICE).alias("slice")).applyInPandas(fill, "slice long, bits binary")
    for r in slices.toLocalIterator():
        found[r.slice] = np.frombuffer(r.bits, np.uint8)
    return found.ravel()


def _count_phrases(known, longest: int):
    def frequent(hashes: np.ndarray) -> np.ndarray:
        bitmap = known.value
        place = hashes >> np.uint64(64 - (len(bitmap).bit_length() + 2))
        return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            phrases = Phrases(batch)
            if not len(phrases.starts):
                continue
            text, langs = phrases.data.tobytes(), np.array(phrases.langs, object)
            words, checks = phrases.hashes(0), phrases.hashes(1)
            hashes, second, pairs = words, checks, np.empty(0, bool)
            for n in range(1, longest + 1):
                if n > 1:
                    hashes, second = _longer(hashes, words, n), _longer(second, checks, n)
                good = phrases.whole(n)
                if n == 1:
                    good &= frequent(hashes)
                elif n == 2:
                    pairs = frequent(hashes)
                for i in range(n - 1):  # every pair in a frequent phrase is frequent
                    good &= pairs[i:len(good) + i]
                at = np.flatnonzero(good)
                place, total = summed(hashes[at], phrases.times[at], second[at])
                at = at[place]
                found = [text[a:b].replace(b"\t", b" ") for a, b in
                         zip(phrases.starts[at].tolist(), phrases.ends[at + n - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs[phrases.row[at]], pa.string()), pa.array(found, pa.string()), pa.array(total)], ["lang", "phrase", "n"])
            all_words = pd.Series(phrases.times * phrases.own).groupby(langs[phrases.row]).sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(all_words.index, pa.string()), pa.array([""] * len(all_words)), pa.array(all_words.to_numpy())], ["lang", "phrase", "n"])

    return run


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """How often (``n``) each phrase of up to ``longest`` words occurs in each ``lang``, if at least ``least`` times.

    The empty phrase stands for all words of the language.  Null languages are called ``und``; null texts
    count as empty.  Every row counts, repeated ones too.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    parsed = texts.mapInArrow(_parse(longest), "lang string, chunk string")
    parsed = saved(parsed.groupBy("lang", "chunk").agg(F.count("*").alias("times")), "chunks")
    pairs = parsed.mapInArrow(_count_pairs, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    known = docs.sparkSession.sparkContext.broadcast(
        frequent_filter(saved(pairs.where(F.col("n") >= least).select("hash"), "frequent_pairs")))
    counts = parsed.mapInArrow(_count_phrases(known, longest), "lang string, phrase string, n long")
    counts = saved(counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")
    known.unpersist()
    return counts


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, share: int = 80, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how strongly their parts attract each other.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times in all; its ``score`` is
    the millionfold Dice coefficient 2a / (l + r) of its weakest cut, rounded down.  A phrase is left out
    if a longer one holds it and accounts for ``share`` percent of its occurrences.  Equal scores are ordered by
    ``a`` (highest first) and then by the phrase.  ``n`` is the number of words of the language.
    """
    counts = phrase_counts(docs, least, longest)
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase <> ''").withColumn("words", words).where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.size("words")).alias("right"))
    of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("dice", exact("a") * 2_000_000).withColumn("both", exact("l") + exact("r"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("dice div both").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform("
                   "sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    held = (phrases.where(F.size("words") > 2).select("lang", F.col("n").alias("longer"), F.explode(inner).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = weakest.join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * share))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                             "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(table(spark, folder, "documents"))
