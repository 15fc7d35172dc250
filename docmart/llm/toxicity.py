"""Score documents for toxicity by weak supervision.

Many simple voters look for one word (lexicon) or one beginning of words (pattern) each.  They are
found in labelled documents.  A generative label model then estimates from all documents, without
labels, how accurate the voters are and which of them are correlated: given the true class,
independent voters' covariances have rank one.  Its posterior labels train a linear classifier over a larger set of
words and beginnings, and the classifier scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import saved, table

#: Labelled documents used at most; they are chosen by a hash of their id.
LABELLED = 20_000
VOTERS, FEATURES = 64, 512
#: A term is considered if this many of the sampled toxic documents hold it, and one in so many of them.
LEAST_COUNT, LEAST_ONE_IN = 3, 200
#: Terms considered at most, the most frequent ones in sampled toxic documents.
CONSIDERED = 40 * FEATURES
BEGINNINGS = (4, 5, 6)
WORDS = re.compile(r"[^\W\d_]+")


def held_out() -> Column:
    """One document in five is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def terms(text: str | None) -> set[str]:
    """A text's words, and the beginnings of longer words marked with ``*``."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for n in BEGINNINGS for w in words if len(w) > n}


def _count_terms(known: set[str] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(terms(text) if known is None else terms(text) & known)
        if counts:  # columns made of empty lists have no text type
            yield pd.DataFrame({"term": list(counts), "n": list(counts.values())})

    return run


def find_terms(sample: DataFrame) -> tuple[list[str], list[int]]:
    """Terms that are more frequent in toxic documents, and the places of those that serve as voters."""
    of = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = of.get(1, 0), of.get(0, 0)
    count = lambda rows, known: rows.select("text").mapInPandas(_count_terms(known), "term string, n long").groupBy("term").agg(
        F.sum("n").alias("n"))
    least = max(LEAST_COUNT, toxic // LEAST_ONE_IN)
    often = {r.term: r.n for r in count(sample.where("toxic = 1"), None).where(F.col("n") >= least)
             .orderBy(F.desc("n"), "term").limit(CONSIDERED).collect()}
    other = {r.term: r.n for r in count(sample.where("toxic = 0"), set(often)).collect()}
    lift = {t: n / max(toxic, 1) / ((other.get(t, 0) + 0.5) / (clean + 1)) for t, n in often.items()}
    found = sorted((t for t in often if lift[t] >= 3), key=lambda t: (-often[t] * np.log(lift[t]), t.endswith("*"), -len(t), t))
    found, voters = found[:FEATURES], []
    for i, term in enumerate(found):  # of terms that begin alike the strongest votes
        stem = term.rstrip("*")
        alike = any(stem.startswith(x) or x.startswith(stem) for x in (found[j].rstrip("*") for j in voters))
        if lift[term] >= 9 and not alike and len(voters) < VOTERS:
            voters.append(i)
    return found, voters


def matches(found: list[str]):
    """A function for the places in ``found`` of the terms that a text holds."""
    words = {t: i for i, t in enumerate(found) if t[-1] != "*"}
    starts = [(n, {t[:-1]: i for i, t in enumerate(found) if t[-1] == "*" and len(t) == n + 1}) for n in BEGINNINGS]

    @F.pandas_udf("array<int>")
    def run(texts: pd.Series) -> pd.Series:
        def held(text: str | None) -> list[int]:
            own = set(WORDS.findall((text or "").lower()))
            got = {words[w] for w in own & words.keys()}
            for n, known in starts:
                got.update(known[x] for x in {w[:n] for w in own if len(w) > n} & known.keys())
            return sorted(got)

        return pd.Series([held(x) for x in texts], dtype=object)

    return run


def label_model(joint: np.ndarray, prior: float):
    """The posterior chance of being toxic as a function of the places of the voters that vote.

    ``joint[i, j]`` is the share of documents in which voters i and j both vote.  For any three
    independent voters, cov(i,j) cov(i,k) / cov(j,k) is the squared strength of i.  What two voters'
    covariance has beyond their strengths is their own correlation.  Votes that are correlated with
    other votes of the same document count for less, and so does silence.
    """
    mean = np.diag(joint)
    cov = joint - np.outer(mean, mean)
    strongest = np.sqrt((1 - prior) / prior) * mean  # then all votes fall on toxic documents
    strength = 0.9 * strongest
    j, k = np.triu_indices(len(mean), 1)
    for i in range(len(mean)):
        use = (j != i) & (k != i) & (np.minimum(np.minimum(cov[i, j], cov[i, k]), cov[j, k]) > 1e-9)
        if use.any():
            strength[i] = min(strongest[i], np.sqrt(np.median(cov[i, j[use]] * cov[i, k[use]] / cov[j[use], k[use]])))
    sd = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    beyond = np.clip((cov - np.outer(strength, strength)) / np.outer(sd, sd), 0, 1) * (1 - np.eye(len(mean)))
    gap = strength / np.sqrt(prior * (1 - prior))
    on_clean = np.clip(mean - prior * gap, 1e-5, 0.5)
    on_toxic = np.clip(on_clean + gap, 2e-5, 0.99)
    silence = np.log((1 - on_toxic) / (1 - on_clean)) / (1 + beyond.sum(axis=1))
    start, vote = np.log(prior / (1 - prior)) + silence.sum(), np.log(on_toxic / on_clean)

    def posterior(votes: list[int]) -> float:
        shared = 1 + beyond[np.ix_(votes, votes)].sum(axis=1)
        return float(1 / (1 + np.exp(-start - (vote[votes] / shared - silence[votes]).sum())))

    return posterior


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[str], DataFrame | None, np.ndarray, float]:
    """Learn the terms and their weights; also returns each document's matched terms."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    usable = (usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(saved(usable, "labels")), "doc_id"), "labelled")
    found, voters = find_terms(sample)
    held = saved(docs.select("doc_id", matches(found)("text").alias("terms")), "terms")
    if not voters:
        return found, held, np.zeros(len(found)), -5.0
    prior = min(0.5, max(0.001, sample.agg(F.avg("toxic")).first()[0]))

    votes = held.select(F.array_intersect("terms", F.array(*map(F.lit, voters))).alias("v")).where(F.size("v") > 0)
    pairs = votes.select("v", F.explode("v").alias("i")).select("i", F.explode("v").alias("j")).groupBy("i", "j").count()
    place, joint = {x: n for n, x in enumerate(voters)}, np.zeros((len(voters), len(voters)))
    for r in pairs.collect():  # at most VOTERS squared
        joint[place[r.i], place[r.j]] = r["count"]
    chance = label_model(joint / held.count(), prior)

    vector = F.udf(lambda own: SparseVector(len(found), own, [1.0] * len(own)), VectorUDT())
    posterior = F.udf(lambda own: chance([place[i] for i in own if i in place]), "double")
    # Saved in between: two steps in Python within one task take two worker processes for each core.
    own = saved(sample.select(matches(found)("text").alias("terms")), "labelled_terms")
    rows = own.select(vector("terms").alias("features"), posterior("terms").alias("p"))
    both = F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                   F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")))
    rows = saved(rows.select("features", F.inline(both)).where("weight > 0"), "posterior_labels")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=50).fit(rows)
    return found, held, model.coefficients.toArray(), float(model.intercept)


def _score(column: str | Column, weights: np.ndarray, intercept: float) -> Column:
    known = F.array(*(F.lit(float(x)) for x in weights)) if len(weights) else F.array(F.lit(0.0))
    total = F.aggregate(column, F.lit(intercept), lambda sum_, i: sum_ + F.get(known, i))
    return 1 / (1 + F.exp(-total))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a score below 0.5; columns stay as they are.  Null and empty texts stay."""
    found, _, weights, intercept = train(docs, labels)
    return docs.where(_score(matches(found)("text"), weights, intercept) < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score."""
    _, held, weights, intercept = train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return held.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                       _score("terms", weights, intercept).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
