"""Toxicity scores on small made-up documents: held-out accuracy, odd rows and missing labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from docmart.llm import toxicity
from docmart.llm.toxicity import drop_toxic, held_out

# Invented words stand for insults.
INSULTS = ["grobnak", "snarvik", "plodwit", "murgle", "vexhead", "drubbish"]


def _rows(n):
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioubdlmnrst", k=6)) for _ in range(300)]
    for i in range(n):
        toxic = i % 4 == 0
        words = rng.choices(plain, k=40) + (rng.sample(INSULTS, 3) if toxic else [])
        rng.shuffle(words)
        yield i, " ".join(words), int(toxic)


def test_held_out_documents_are_judged_right_and_odd_ones_stay(spark, documents):
    rows = list(_rows(800))
    odd = [(9001, None), (9002, ""), (None, "a text without an id"), (9003, "!?"), (9004, "calm " * 50_000)]
    docs = documents([r[:2] for r in rows] + odd, matched_terms="clash").repartition(40)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    kept = [r.doc_id for r in kept.collect()]
    assert {None, 9001, 9002, 9003, 9004} <= set(kept)
    unseen = {r.doc_id for r in docs.where(held_out()).select("doc_id").collect()}
    wrong = [i for i, _, toxic in rows if i in unseen and (i in kept) == bool(toxic)]
    assert len(wrong) <= 2


def test_few_rows_over_many_tasks_and_empty_tables(spark, documents):
    docs = documents([(1, "one text"), (2, "another text")]).repartition(8, F.col("doc_id"))
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert drop_toxic(docs, labels).count() == 2
    assert drop_toxic(docs, labels.limit(0)).count() == 2
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_no_task_needs_two_python_workers(spark, documents, monkeypatch):
    steps, saved = {}, toxicity.saved

    def noting(df, name):
        steps[name] = df._jdf.queryExecution().sparkPlan().toString().count("EvalPython")
        return saved(df, name)

    monkeypatch.setattr(toxicity, "saved", noting)
    rows = list(_rows(200))
    drop_toxic(documents([r[:2] for r in rows]), spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int"))
    assert steps["posterior_labels"] == 1
    assert max(steps.values()) == 1
