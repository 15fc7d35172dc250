"""Hard negatives against comparing every anchor with every row; the vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docmart.llm import hard_negatives as module
from docmart.llm.hard_negatives import above, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string, score int"


def plain(rows, every=5):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, (label, own) in usable.items():
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), j, other) for j, (other, v) in usable.items() if j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    vectors = centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, 20)) * 0.7
    vectors[50:90] = vectors[50]  # ties
    vectors[100:110] *= 300_000 / np.abs(vectors[100:110]).max()  # beyond what doubles add exactly with each other
    rows = [(i, v.tolist(), min(i % 7, 3)) for i, v in enumerate(vectors)]
    rows += [(700, None, 1), (705, [], 1), (710, [float("nan")] * 20, 1), (715, [1.0, None], 1), (720, [float("inf")], 1),
             (725, [0.5, 2.0], 2), (730, [0.0] * 20, 2), (None, vectors[0].tolist(), 0), (735, vectors[0].tolist(), None),
             (740, vectors[1].tolist(), 99)]
    return [(*r, "own", 1) for r in rows]


@pytest.mark.parametrize("block, anchors", [(8_192, 4_096), (90, 25)])
def test_hard_negatives_equal_plain_search(spark, monkeypatch, rows, block, anchors):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "ANCHORS", anchors)
    rows = [r for r in rows if not r[1] or all(x is None or not abs(x) * 256 >= module.LARGEST for x in r[1])]
    got = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows + rows[:9], SCHEMA), every=5).collect()]
    expected = plain(rows)
    assert len(expected) > 500 and len(got) == len(expected) and set(got) == expected


def test_no_pair_above_a_threshold_is_missed():
    rng = np.random.default_rng(8)
    rows, anchors = np.rint(rng.normal(size=(500, 30)) * 99 * 0.8 ** np.arange(30)), np.rint(rng.normal(size=(40, 30)) * 99)
    scores = anchors @ rows.T
    for q in (0.999, 0.9, 0.2, 0):
        least = np.quantile(scores, q, axis=1)
        a, row, score = above(anchors, rows, least)
        assert set(zip(a, row, score)) == {(i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= least[:, None]))}


def test_empty_tables_and_rows_without_partners(spark, rows):
    some = spark.createDataFrame(rows[:50], SCHEMA)
    assert hard_negatives(some.limit(0)).count() == 0
    assert hard_negatives(some.withColumn("label", F.lit(1))).count() == 0
