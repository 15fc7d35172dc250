"""Score texts with a hidden Markov language model trained on the corpus.

A text is a chain of hidden states, each of which emits a word by its own word frequencies.  Baum-Welch
training repeats two steps: every partition counts how often each state is expected to emit each word and
to follow each other state, and the sums over all partitions are the next parameters.  Scoring runs the
scaled forward recursion, which gives a text's exact probability under the model.

Only words with at least one in ``OWN`` of all occurrences have parameters of their own, so their number is
bounded.  The other words of equal ending share them, and divide their probability by their counts, which are
gathered for every word of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import saved, table
from docmart.llm.words import joined, small_batches, spans, summed, word_hashes

SPACE = b" \t\n\v\f\r"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words with at least this share of all occurrences are sent to every task with their counts, or have own parameters.
COMMON, OWN = 1_000_000, 50_000
#: Groups of words with equal last letters.
ENDINGS = 1_024
#: Words in a row that are worked on together, and bytes of word classes (two for each word) at once.
STRETCH, PIECE = 128, 1 << 20
#: Training passes: each reads one text in so many.
PASSES = (8, 8, 8, 8, 8, 8, 1, 1, 1)
#: So many occurrences' worth of the general word frequencies is added to each state's own.
PRIOR = 500.0


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case bytes, the start and end of each word, and the number of the first word of each text."""
    data, begin = joined(texts)
    data = LOWER[data]
    starts, ends = spans(data, SPACE)
    return data, starts, ends, np.searchsorted(starts, begin)


def _endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (word_hashes(data, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 0):
        data, starts, ends, _ = _words(batch.column(0))
        hashes = word_hashes(data, starts, ends)
        place, n = summed(hashes, np.ones(len(hashes), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[place].view(np.int64)), pa.array(_endings(data, starts[place], ends[place])),
                                          pa.array(n)], ["word", "ending", "n"])


class Vocabulary:
    """Counts of the common words, and the classes that have parameters: own words, endings and the end of a text."""

    def __init__(self, words: DataFrame, texts: int):
        """``words`` has ``word``, ``ending`` and ``n`` for every word of the ``texts`` learned from."""
        total = words.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
        self.texts, self.tokens, self.distinct = texts, (total.n or 0) + texts, total.words + (texts > 0)
        common = words.where(F.col("n") * COMMON >= self.tokens).toPandas()  # at most COMMON rows
        common = common.assign(word=common["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
        self.word, self.n = common["word"].to_numpy(), common["n"].to_numpy(np.int64)
        own = self.n * OWN >= self.tokens
        self.place = np.where(own, np.cumsum(own) - 1, -1)
        self.own = int(own.sum())
        self.end = self.own + ENDINGS
        # A class weighs the counts of its words, plus one for each; an ending has one more for words not seen yet.
        self.weight = np.ones(self.end + 1)
        self.weight[:self.own] += self.n[own]
        rest = words.where(F.col("n") * OWN < self.tokens).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n"))
        for r in rest.collect():  # at most ENDINGS rows
            self.weight[self.own + r.ending] += r.n
        self.weight[self.end] += texts


def _classify(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn texts into word classes, and add up the logarithms of the common words' counts."""
        v = shared.value
        for batch in small_batches(batches, 3):
            data, starts, ends, first = _words(batch.column(3))
            hashes, last = word_hashes(data, starts, ends), np.append(first[1:], len(starts))
            at = np.minimum(np.searchsorted(v.word, hashes), max(len(v.word) - 1, 0))
            common = v.word[at] == hashes if len(v.word) else np.zeros(len(hashes), bool)
            classes = np.where(common, v.place[at] if len(v.word) else 0, -1)
            other = np.flatnonzero(classes < 0)
            classes[other] = v.own + _endings(data, starts[other], ends[other])
            logs = np.zeros((2, len(hashes)))
            logs[:, common] = np.log10(v.n[at[common]] + 1)
            logs[1, classes < v.own] = 0
            logs[1, other] -= np.log10(v.weight[classes[other]])
            sums = np.diff(np.pad(np.cumsum(logs, axis=1), ((0, 0), (1, 0)))[:, np.append(first, len(starts))], axis=1)
            known = np.append(0, np.cumsum(common))
            rare = np.append(0, np.cumsum(~common))
            with_end = np.insert(classes.astype("<u2"), last, v.end)
            ends_at = 2 * np.append(0, last + np.arange(1, len(last) + 1))
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.array(last - first + 1), pa.array(known[last] - known[first]), pa.array(sums[0]), pa.array(sums[1]),
                pa.ListArray.from_arrays(pa.array(np.append(0, rare[last]), pa.int32()), pa.array(hashes[~common].view(np.int64))),
                pa.Array.from_buffers(pa.binary(), len(last), [None, pa.py_buffer(ends_at.astype(np.int32)), pa.py_buffer(with_end)]),
            ], ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_log", "word_log", "rare", "classes"])

    return run


class Stretches:
    """The classes of many texts, cut into stretches that are worked on side by side, longest first."""

    def __init__(self, classes: pa.Array):
        sizes = pc.binary_length(classes).to_numpy(zero_copy_only=False) // 2
        own = np.frombuffer(b"".join(classes.to_pylist()), "<u2")
        self.count = -(-sizes // STRETCH)  # for each text
        text = np.repeat(np.arange(len(sizes)), self.count)
        self.turn = np.arange(len(text)) - (np.cumsum(self.count) - self.count)[text]
        begin = (np.cumsum(sizes) - sizes)[text] + self.turn * STRETCH
        length = np.minimum(sizes[text] - self.turn * STRETCH, STRETCH)
        self.order = np.argsort(-length, kind="stable")
        begin, length = begin[self.order], length[self.order]
        self.alive = np.searchsorted(-length, -np.arange(1, length.max() + 1), side="right")  # longer than 0, 1, ...
        self.classes = [own[begin[:n] + t] for t, n in enumerate(self.alive)]


class Model:
    """Start, transition and emission probabilities; ``follow`` are the states in the midst of a text."""

    def __init__(self, states: int, vocabulary: Vocabulary):
        noise = np.random.default_rng(1)
        self.general = vocabulary.weight / vocabulary.weight.sum()
        self.start = self.follow = np.full(states, 1 / states)
        self.move = 0.9 * np.eye(states) + 0.1 / states
        emit = self.general[:, None] * np.exp(noise.normal(size=(len(self.general), states)))
        self.emit = emit / emit.sum(axis=0)

    def learn(self, counts: np.ndarray) -> None:
        """Take over expected counts: a row for each class, then each state's transitions, then the start states."""
        n, k = self.emit.shape
        emit = counts[:n] + PRIOR * self.general[:, None]
        self.emit = emit / emit.sum(axis=0)
        move = counts[n:n + k] + 1 / k
        self.move = move / move.sum(axis=1, keepdims=True)
        self.start = (counts[n + k] + 1 / k) / (counts[n + k] + 1 / k).sum()
        self.follow = (counts[:n].sum(axis=0) + 1) / (counts[:n].sum(axis=0) + 1).sum()

    def expect(self, stretches: Stretches, counts: np.ndarray) -> None:
        """Add one batch's expected counts by the forward-backward recursion.

        Stretches in the midst of a text start from ``follow``: only here the model forgets what came before.
        """
        n, k = self.emit.shape
        move, emit = self.move.astype(np.float32), self.emit.astype(np.float32)
        first = stretches.turn[stretches.order] == 0
        before = start = np.where(first[:, None], self.start, self.follow).astype(np.float32)
        forward, scales = [], []
        for own in stretches.classes:
            now = (before[:len(own)] @ move) * emit[own]
            scale = now.sum(axis=1, keepdims=True)
            now /= scale
            forward.append(now)
            scales.append(scale)
            before = now
        after = np.ones((0, k), np.float32)
        moved = np.zeros((k, k))
        for t in range(len(forward) - 1, -1, -1):
            own = stretches.classes[t]
            after = np.concatenate([after, np.ones((len(own) - len(after), k), np.float32)])
            previous = forward[t - 1][:len(own)] if t else start[:len(own)]
            forward[t] *= after  # now the chance of each state, given the whole stretch
            coming = emit[own] * after / scales[t]
            moved += previous.T @ coming
            after = coming @ move.T
        counts[n:n + k] += moved * self.move
        counts[n + k] += (start * after)[first].sum(axis=0)
        own, chances = np.concatenate(stretches.classes), np.concatenate(forward)
        order = np.argsort(own, kind="stable")
        own = own[order]
        begin = np.append(0, np.flatnonzero(own[1:] != own[:-1]) + 1)
        counts[own[begin]] += np.add.reduceat(chances[order], begin)

    def log_likelihood(self, stretches: Stretches) -> np.ndarray:
        """The exact log10 probability of each text's classes.

        The forward recursion runs through each stretch from every state at once.  That makes a matrix
        for each stretch, and the matrices of a text are then applied one after the other.
        """
        k = len(self.start)
        through = np.broadcast_to(np.eye(k), (len(stretches.order), k, k)).copy()
        logs = np.zeros(len(stretches.order))
        for own in stretches.classes:
            now = (through[:len(own)].reshape(-1, k) @ self.move).reshape(-1, k, k) * self.emit[own][:, None]
            scale = now.sum(axis=(1, 2))
            through[:len(own)] = now / scale[:, None, None]
            logs[:len(own)] += np.log10(scale)
        place = np.empty_like(stretches.order)
        place[stretches.order] = np.arange(len(place))
        first = np.cumsum(stretches.count) - stretches.count
        total, state = np.zeros(len(first)), np.tile(self.start, (len(first), 1))
        texts = np.arange(len(first))
        for turn in range(stretches.count.max()):
            texts = texts[stretches.count[texts] > turn]
            at = place[first[texts] + turn]
            now = (state[texts][:, None] @ through[at])[:, 0]
            scale = now.sum(axis=1)
            state[texts] = now / scale[:, None]
            total[texts] += np.log10(scale) + logs[at]
        return total


def _expect(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        n, k = model.emit.shape
        counts = np.zeros((n + k + 1, k))
        for batch in small_batches(batches, 0, PIECE):
            model.expect(Stretches(batch.column(0)), counts)
        found = np.flatnonzero(counts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(x) for x in counts[found].T)], ["place", *(f"s{i}" for i in range(k))])

    return run


def _likelihood(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, PIECE):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.log_likelihood(Stretches(batch.column(1))))], ["row", "log"])

    return run


def train(classes: DataFrame, vocabulary: Vocabulary, states: int) -> Model:
    """Baum-Welch training on the ``classes`` of texts with a number ``row``."""
    model, send = Model(states, vocabulary), classes.sparkSession.sparkContext.broadcast
    names = [f"s{i}" for i in range(states)]
    for share in PASSES:
        shared = send(model)
        some = classes.where(F.pmod(F.xxhash64("row"), F.lit(share)) == 0).select("classes")
        sums = some.mapInArrow(_expect(shared), ", ".join(["place long", *(f"{s} double" for s in names)])).groupBy("place").agg(
            *(F.sum(s).alias(s) for s in names)).toPandas()  # a row for each class and state
        counts = np.zeros((len(model.general) + states + 1, states))
        counts[sums["place"]] = sums[names]
        model.learn(counts)
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, held_out: Column, states: int = 8) -> DataFrame:
    """Score every text with a model that learns from all texts that are not ``held_out``.

    Tokens are lower-case words (A-Z only) and the end of the text.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that were learned), ``train_tokens``, ``base_score`` (log10 probability by word counts alone,
    one added to each) and ``score`` (by the model).  Null texts count as empty, a null ``held_out`` as false.
    Every row is scored, repeated ones too.  Words are told apart by 64-bit hashes.
    """
    held = F.coalesce(held_out, F.lit(False))
    texts = docs.where(~held).select(F.col("text"))
    words = saved(texts.mapInArrow(_count, "word long, ending long, n long").groupBy("word").agg(
        F.max("ending").alias("ending"), F.sum("n").alias("n")), "words")
    vocabulary = Vocabulary(words, texts.count())
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"), "text")
    rows = saved(rows.mapInArrow(_classify(shared), "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                                 "base_log double, word_log double, rare array<long>, classes binary"), "classes")
    shared.unpersist()
    model = docs.sparkSession.sparkContext.broadcast(train(rows.where("not held_out"), vocabulary, states))
    scores = rows.select("row", "classes").mapInArrow(_likelihood(model), "row long, log double")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") * COMMON < vocabulary.tokens), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count("*").alias("rare_known")))
    base = F.lit(float(np.log10(vocabulary.texts + 1))) - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return rows.drop("classes", "rare").join(scores, "row").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(vocabulary.texts > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base_log") + rare_log + base).alias("base_score"),
        (F.col("log") + F.col("word_log") + rare_log).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; one in seven is held out from training."""
    return score_texts(table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
