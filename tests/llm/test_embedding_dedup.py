"""Linked vectors of several lengths against comparing all pairs, in many cells and blocks; the vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from docmart.llm import embedding_dedup
from docmart.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label string, vector int"


@pytest.fixture(scope="module")
def rows():
    gen = np.random.default_rng(7)
    rows = []
    for width, label, n in ((3, "a", 300), (4, "a", 150), (3, "b", 40), (6, "c", 5)):
        own = gen.normal(size=(n, width))
        own[::9] = own[0]
        rows += [(v.tolist(), label) for v in own]
    return [(i, v, label, 1) for i, (v, label) in enumerate(rows)]


@pytest.mark.parametrize("per_pivot, block", [(5_000, 2_048), (25, 30)])
def test_links_equal_comparing_all(spark, monkeypatch, rows, per_pivot, block):
    monkeypatch.setattr(embedding_dedup, "PER_PIVOT", per_pivot)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = [np.array(v) / np.linalg.norm(v) for _, v, *_ in rows]
    near = {i: [j for j, w, other, _ in rows if j != i and other == label and len(w) == len(v) and unit[i] @ unit[j] >= 0.93]
            for i, v, label, _ in rows}
    expected = {}
    for i in near:
        todo = [i]
        while todo:
            if (x := todo.pop()) not in expected:
                expected[x] = (len(near[x]), i)
                todo += near[x]
    assert got == expected and max(n for n, _ in got.values()) > 40


def test_stored_vectors_do_not_grow_with_cells_and_blocks(spark, monkeypatch, rows):
    monkeypatch.setattr(embedding_dedup, "PER_PIVOT", 25)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 30)
    stored, save = {}, embedding_dedup.saved
    monkeypatch.setattr(embedding_dedup, "saved", lambda df, name: stored.setdefault(name, save(df, name)))
    near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert stored["cells"].count() == stored["classes"].count()
    assert stored["blocks"].selectExpr("sum(length(ids) / 8)").first()[0] == stored["classes"].count()


def test_empty_table(spark, rows):
    assert near_duplicate_vectors(spark.createDataFrame(rows[:1], SCHEMA).limit(0)).count() == 0
