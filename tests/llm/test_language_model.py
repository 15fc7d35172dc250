"""The language model's counts and recursions against plain ones; the texts are made up in two invented languages."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docmart.llm.language_model import Model, Stretches, score_texts

HELD = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"


class Small:
    weight = np.array([5.0, 3.0, 1.0, 2.0])


def classes(*texts):
    return pa.array([np.array(x, "<u2").tobytes() for x in texts], pa.binary())


def plain_probability(model, text):
    """The sum over all ways through the hidden states, the one before the first word included."""
    total = 0
    for path in product(range(len(model.start)), repeat=len(text) + 1):
        p = model.start[path[0]]
        for a, b, word in zip(path, path[1:], text):
            p *= model.move[a, b] * model.emit[word, b]
        total += p
    return total


def test_likelihood_is_the_sum_over_all_paths():
    model = Model(3, Small)
    texts = [[0, 2, 1, 1, 3], [3], [1, 0, 0, 3]]
    got = model.log_likelihood(Stretches(classes(*texts)))
    assert got == pytest.approx([math.log10(plain_probability(model, x)) for x in texts])
    long = np.random.default_rng(2).integers(0, 4, 1_000)
    state, total = model.start, 0.0
    for word in long:
        state = (state @ model.move) * model.emit[word]
        total, state = total + math.log10(state.sum()), state / state.sum()
    assert model.log_likelihood(Stretches(classes(long, [3]))) == pytest.approx([total, math.log10(plain_probability(model, [3]))])


def test_expected_counts_are_those_of_all_paths():
    model, text = Model(2, Small), [0, 2, 1, 3]
    counts = np.zeros((4 + 2 + 1, 2))
    model.expect(Stretches(classes(text)), counts)
    expected, total = np.zeros_like(counts), plain_probability(model, text)
    for path in product(range(2), repeat=5):
        p = model.start[path[0]] / total
        for a, b, word in zip(path, path[1:], text):
            p *= model.move[a, b] * model.emit[word, b]
        expected[6, path[0]] += p
        for a, b, word in zip(path, path[1:], text):
            expected[word, b] += p
            expected[4 + a, b] += p
    assert counts == pytest.approx(expected, rel=1e-5)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    own = [["".join(rng.choices(x, k=3)) for _ in range(60)] for x in ("abcdé", "klmno")]
    text = lambda: rng.choice(["", "\n"]) + " ".join(rng.choices(rng.choice(own), k=rng.choice([1, 30, 200]))).title()
    rows = [(i, text()) for i in range(300)]
    return rows + [(400, None), (401, ""), (402, " \t\x0b"), (404, "new words only"), (405, "ab " * 30_000), (None, "abc"), rows[7]]


def test_scores_of_texts(spark, rows):
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, word string, n_tokens int")
    got = score_texts(docs, F.expr(HELD)).toPandas()
    tokens = lambda x: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or "")), None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    learned = Counter(t for i, x in rows if not held(i) for t in tokens(x))
    size = sum(learned.values()) + len(learned) + 1
    expected = pd.DataFrame([(i, held(i), len(t), sum(x in learned for x in t), learned.total(), sum(math.log10((learned[x] + 1) / size) for x in t))
                             for i, t in ((i, tokens(x)) for i, x in rows)], columns=got.columns[:-1])
    order = ["doc_id", "n_tokens"]
    pd.testing.assert_frame_equal(got.drop(columns="score").sort_values(order, ignore_index=True),
                                  expected.sort_values(order, ignore_index=True), check_dtype=False)
    assert np.isfinite(got["score"]).all() and (got["score"] < 0).all()
    unseen = got[got["held_out"] & (got["n_tokens"] > 20)]
    assert (unseen["score"] > unseen["base_score"] + 0.2 * unseen["n_tokens"]).all()  # it knows which language goes on


def test_no_texts_and_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows[:20], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.expr(HELD)).count() == 0
    got = score_texts(docs, F.lit(True)).toPandas()
    assert len(got) == 20 and (got["train_tokens"] == 0).all() and (got["n_known"] == 0).all() and np.isfinite(got["score"]).all()
