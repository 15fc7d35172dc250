"""SimHash groups against all-pairs comparison, and the covering property of the anchors."""

from __future__ import annotations

import random

import numpy as np
import pytest

from docmart.llm import simhash_dedup
from docmart.llm.common import connected_components
from docmart.llm.simhash_dedup import (
    drop_near_duplicates, fingerprint, fingerprint_links, near_anchors, near_duplicate_groups,
)


def smallest_reachable(nodes, linked):
    """Brute force: the smallest node reachable from each node."""
    found = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo += [y for y in nodes if y not in found and linked(x, y)]
    return found


def test_components_of_chains_stars_and_loops(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    links = list(zip(order[:150], order[1:151])) + [(order[151], x) for x in order[152:250]] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    sides = {frozenset(p) for p in links}
    expected = smallest_reachable({x for p in links for x in p}, lambda x, y: frozenset((x, y)) in sides)
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(expected[r.node])
    assert len(rows) >= 249 and all(len(g) == 1 for g in groups.values())
    assert len(groups) == len({expected[r.node] for r in rows})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_halves_one_bit_apart_share_an_anchor():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 1 << 32, 200, dtype=np.uint64)
    for bit in range(32):
        for a, b in zip(near_anchors(x), near_anchors(x ^ np.uint64(1 << bit))):
            assert set(a[a >= 0]) & set(b[b >= 0])


@pytest.mark.parametrize("block", [4096, 5])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for seed in list(prints)[:12]:
        for _ in range(8):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
            prints.add(seed)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    near = lambda x, y: ((x ^ y) & (2**64 - 1)).bit_count() <= 3
    assert all(near(r.a, r.b) for r in links)
    pairs = {frozenset((r.a, r.b)) for r in links}
    assert smallest_reachable(signed, near) == smallest_reachable(signed, lambda x, y: frozenset((x, y)) in pairs)


def test_fingerprint_counts_ascii_words_and_repeats():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n\t\x0b") == 0
    assert fingerprint("One  TWO\nthree") == fingerprint("one two three") != 0
    assert fingerprint("É two three") != fingerprint("é two three")
    assert fingerprint("a b c") == fingerprint("A B C")


def test_groups_and_kept_documents(spark, documents):
    words = [f"w{i}" for i in range(400)]
    near = " ".join(words[:399] + ["other"])
    docs = documents([(5, " ".join(words)), (3, near), (9, "quite another text"), (4, None), (2, " "), (7, ""),
                      (9, "quite another text"), (None, "quite another text"), (None, "alone here now"),
                      (8, "long " * 200_000)], print="x", first="y")
    groups = {(r.doc_id, r.first.doc_id) for r in near_duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 9), (None, 9), (4, 2), (2, 2), (7, 2), (None, None), (8, 8)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 8, 9]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
