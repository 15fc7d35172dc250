"""Corpus operators against slow, direct computations in memory; all texts are made up from random words."""

from __future__ import annotations

import random

import pytest

from docmart.llm.contamination import benchmark_overlaps
from docmart.llm.line_dedup import without_repeated_lines
from docmart.llm.source_mix import source_mix
from docmart.llm.toxicity import toxicity_scores
from .test_toxicity import _rows


def test_benchmark_overlaps_equal_the_best_alignment(spark, documents):
    rng = random.Random(4)
    word = lambda kind: f"{kind}{rng.randrange(400)}"
    items = [[word("i") for _ in range(n)] for n in range(8, 26)]
    texts = []
    for _ in range(250):
        words = [word("d") for _ in range(rng.randrange(60))]
        for item in rng.sample(items, 2):
            changed = [word("d") if rng.random() < rng.choice([0, 0.15, 0.3]) else w for w in item]
            at = rng.randrange(len(words) + 1)
            words[at:at] = [*(word("d") for _ in range(8)), *changed, *(word("d") for _ in range(8))]
        texts.append(words)

    def share(words, item):
        return max(sum(words[p + i] == w for i, w in enumerate(item)) for p in range(len(words) - len(item) + 1)) / len(item)

    expected = {(d, i): s for d, words in enumerate(texts) for i, item in enumerate(items) if (s := share(words, item)) >= 0.8}
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in benchmark_overlaps(documents([(i, " ".join(x)) for i, x in enumerate(texts)]), bench).collect()}
    assert len(expected) > 200 and got == pytest.approx(expected)


def test_deleted_lines_are_those_of_runs_that_occurred_before(documents):
    rng = random.Random(8)
    known = [" ".join(f"w{i}x{j}" for j in range(rng.choice([0, 1, 2, 3, 5, 12]))) for i in range(12)]
    texts = []
    for _ in range(120):
        lines = [rng.choice(known) for _ in range(rng.randrange(1, 9))]
        if texts and rng.random() < 0.6:
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            lines[1:1] = source[start:start + rng.randrange(1, 7)]
        texts.append(lines)
    runs = {}
    for d, lines in enumerate(texts):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= 10:
                    runs.setdefault(tuple(lines[a:b]), []).append((d, a))
    expected = {d: set() for d in range(len(texts))}
    for lines, ((first, line), *later) in runs.items():
        for d, a in later:
            if d != first or a >= line + len(lines):
                expected[d].update(range(a, a + len(lines)))
    got = without_repeated_lines(documents([(d, "\n".join(x)) for d, x in enumerate(texts)]), 10).collect()
    assert {r.doc_id: set(r.repeated or []) for r in got} == expected


def test_sources_meet_the_targets_found_by_bisection(spark, documents, tmp_path):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.choice([1, 7, 40, 900])), rng.choice(["b"] * 6 + ["a", "c", None, "Z"])) for i in range(900)]
    rows += [(901, None, "a"), (902, "", "b"), (903, " \n ", None), (None, "one two", "c")] + rows[:5]
    documents(rows, target="clash").write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in source_mix(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted((tuple(r) for r in source_mix(spark, str(tmp_path)).collect()), key=str)
    sizes = {s: sum(len((t or "").split()) for _, t, own in rows if own == s) for s in ("Z", "a", "b", "c", None)}
    weights, low, high = dict(zip(sizes, (5, 2, 1, 5, 2))), 0.0, float(sum(sizes.values()))
    for _ in range(200):
        unit = (low + high) / 2
        low, high = (unit, high) if sum(min(3 * sizes[s], unit * w) for s, w in weights.items()) < sum(sizes.values()) else (low, unit)
    assert len(got) == len(rows) and len(set(sizes.values())) == 5
    for source, size in sizes.items():
        own = [r for r in got if r[2] == size]
        assert len(own) == sum(r[2] == source for r in rows)
        assert {round(r[3], 3) for r in own} == {round(min(3 * size, low * weights[source]), 3)}
        # Few documents cannot always fill a budget: less than the longest of them may be missing.
        assert -1 <= own[0][3] - sum(r[4] for r in own) < 900
        assert all(r[4] <= 3 * r[1] and r[4] % max(r[1], 1) == 0 for r in own)


def test_scores_of_held_out_documents_follow_their_labels(spark, documents, tmp_path):
    rows = list(_rows(800))
    documents([r[:2] for r in rows] + [(5000, None), (5001, ""), (1, rows[1][1])]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, _, t in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = toxicity_scores(spark, str(tmp_path)).collect()
    labels = {i: t for i, _, t in rows}
    unseen = [r for r in got if r.held_out and r.doc_id in labels]
    assert len(got) == 803 and len(unseen) > 100 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert sum(r.predicted != labels[r.doc_id] for r in unseen) <= 2
