"""Collocations against plain counting; the texts are made up from a few syllables so that phrases repeat."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docmart.llm import words
from docmart.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, chunk string, n long"


def plain(rows, least, share, top):
    """The same result by counting every phrase of every text."""
    counts, total = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            counts.update((lang, tuple(own[i:i + n])) for n in range(1, 5) for i in range(len(own) - n + 1))
    found = {}
    phrases = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    for (lang, p), a in phrases.items():
        inside = (b for (other, q), b in phrases.items() if other == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q))))
        if any(100 * b >= share * a for b in inside):
            continue
        cuts = [(2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, total[lang], -s) for lang, own in found.items()
            for rank, (s, a, p, l, r) in enumerate(sorted(own)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    known = ["Ab", "ab", "é", "É", "of", "the", "x" * 30, "x" * 29 + "y", "d\x00", "d", "Ωm"]
    weights = [9, 5, 4, 2, 9, 9, 2, 2, 1, 1, 3]
    gaps = [" "] * 30 + ["  ", "\t", " \t ", ", ", ". ", "\n", ";;", "\r\n", " ? "]
    text = lambda n: "".join(x + rng.choice(gaps) for x in rng.choices(known, weights, k=n))
    rows = [(i, rng.choice(["en", "fr", None, "und"]), text(rng.choice([1, 3, 40, 300]))) for i in range(300)]
    rows += [rows[5]] * 20 + [(90, "en", None), (91, "en", ""), (92, None, " ,\n"), (None, "en", "of the " * 40_000)]
    return [(*r, "own", 7) for r in rows]


def test_texts_are_taken_apart_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "é" * 30, "", "abcd", "abcd", "x"]})
    parts = list(words.small_batches(iter([batch, batch.slice(0, 0)]), 0, 10))
    assert len(parts) > 2 and [x for p in parts for x in p.column(0).to_pylist()] == batch.column(0).to_pylist()


def test_collocations_equal_plain_counting(spark, rows):
    got = collocations(spark.createDataFrame(rows, SCHEMA), top=50)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain(rows, 30, 80, 50)
    assert len(expected) > 100 and {tuple(r) for r in got.collect()} == expected


def test_tables_without_phrases_give_no_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0
