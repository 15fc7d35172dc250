"""Small made-up documents, pages and vectors through each operator, with nulls, repeats and empty tables."""

from __future__ import annotations

import hashlib
import base64
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from docmart.llm.contamination import benchmark_overlaps, drop_contaminated
from docmart.llm.embedding_dedup import near_duplicate_vectors
from docmart.llm.license_scan import license_notices
from docmart.llm.line_dedup import without_repeated_lines
from docmart.llm.page_text import blocks, content
from docmart.llm.simhash_dedup import drop_near_duplicates
from docmart.llm.source_mix import budgets, counts_for, mix_documents, mixed
from docmart.llm.url_filter import RULES, url_verdicts
from docmart.llm.web_archive import read_archive, write_archive

rng = random.Random(11)


def prose(n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def test_benchmark_passages_are_found_with_replaced_words(spark, documents):
    item = prose(30)
    words = item.split()
    changed = " ".join("other" if i % 7 == 3 else w for i, w in enumerate(words))
    docs = documents([(1, f"{prose(40)} {item.upper()}, {prose(9)}"), (2, f"{prose(11)} {changed} {prose(50)}"),
                      (3, prose(200)), (4, None), (5, ""), (6, " ".join(words[:10])), (None, item), (None, item)], seed="x")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, bench).collect()} == {(1, 7), (2, 7), (None, 7)}
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_later_copies_of_long_passages_are_deleted(documents):
    passage = "\n".join(prose(18) for _ in range(3))
    short = prose(20)
    docs = documents([(1, f"first\n{passage}\nend"), (2, f"{short}\n{passage}\n{short}"), (3, short), (4, None), (5, ""),
                      (6, passage), (7, f"{short}\nown")])
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == {1: f"first\n{passage}\nend", 2: f"{short}\n{short}", 3: short, 4: None, 5: "", 6: "", 7: f"{short}\nown"}


def test_the_short_last_lines_of_a_repeated_passage_are_deleted(documents):
    passage = "\n".join(prose(n) for n in (10, 60, 20, 20, 1))
    docs = documents([(1, f"{passage}\none"), (2, passage), (3, f"two\n{passage}\nthree")])
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == {1: f"{passage}\none", 2: "", 3: "two\nthree"}


def test_budgets_are_met_to_the_word(documents):
    assert budgets({"a": 10, "b": 90, None: 100}) == {"a": 30.0, "b": 170 * 2 / 3, None: 170 / 3}
    sizes, counts = np.arange(1, 60), np.full(59, 4)
    assert (counts_for(sizes, counts, 3333) * sizes).sum() == 3333
    rows = [(i, " ".join("w" * (1 + i % 9)), "ab"[i % 2]) for i in range(200)] + [(None, None, None)]
    got = mixed(documents(rows)).collect()
    assert len(got) == 201
    for source in {r.source_size for r in got if r.source_size}:
        own = [r for r in got if r.source_size == source]
        assert max(r.passes for r in own) <= 3
    assert sum(r.size * r.passes for r in got) in range(sum(r.size for r in got) - 2, sum(r.size for r in got) + 3)


def test_vectors_link_as_in_brute_force(spark):
    gen = np.random.default_rng(2)
    base = gen.normal(size=(40, 8))
    vectors = np.concatenate([base, base[:20] + gen.normal(size=(20, 8)) * 0.12, base[:3]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, vectors[0].tolist(), None)]
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(63)[:, None] % 2 == np.arange(63) % 2)
    reach = near.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    expected = {i: (int(near[i].sum()) - 1, int(reach[i].argmax())) for i in range(63)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected | {i: (0, i) for i in range(100, 104)}


def test_licence_notices(documents):
    docs = documents([(1, f"{prose(70)}\nReleased under the MIT License.\n{prose(5)}"), (2, prose(100)), (3, None),
                      (4, "This work is licensed under the GNU General Public License, version 3.")])
    assert {(r.doc_id, r.license) for r in license_notices(docs).collect()} == {(1, "MIT"), (4, "GPL-3.0")}


def test_main_text_leaves_out_what_is_not_the_article():
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='sidebar'><p>Side, text.</p></div>"
            "<article><h1>Head</h1><p>One &amp; two,\n  three. Four, five; six.<p>Second <b>bold</b> part, it ends.</p>"
            "<script>x='</p>'</script></article><div class='comments'><p>Nice, really nice!</p></div><footer>&copy; me</footer>")
    assert content(blocks(page)) == ["Head", "One & two, three. Four, five; six.", "Second bold part, it ends."]
    assert content(blocks("")) == []


def test_aliases_share_a_block_and_allow_wins(spark):
    canonical = '<link href="{}" rel="canonical">'
    rows = [(1, "http://a.net/x", canonical.format("http://b.com/de/1")), (2, "http://A.Example.org/es/1?q", None),
            (3, "http://c.net/y", '<meta http-equiv="refresh" content="0; url=http://b.com/de/2">' + canonical.format("http://d.org/")),
            (4, None, None), (5, "nothing", ""), (6, "https://www.x.com/fr/", None)]
    got = url_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        1: (None, "block"), 2: ("example.org/es/", "block"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"),
        6: ("com/fr/", "allow")}


def test_archive_round_trip_and_lookup(spark, tmp_path):
    rows = [(3, "http://a.org/é", "same\r\n\r\n"), (1, "http://b.org/", "same\r\n\r\n"), (2, None, None), (4, "http://a.org/é", "own ü")]
    folder = f"file://{tmp_path}/archive"
    directory = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in read_archive(directory, folder).collect()}
    digest = lambda x: base64.b32encode(hashlib.sha1(x.encode()).digest()).decode()
    assert all(got[i].payload_digest == digest(x or "") and got[i].url == url for i, url, x in rows)
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes) == ("revisit", 1, 8)
    assert got[1].html == "same\r\n\r\n" and got[4].html == "own ü" and got[2].html == ""
    urls = spark.createDataFrame([("http://a.org/é",), ("http://none.org/",)], "url string")
    assert {r.page_id for r in read_archive(directory, folder, urls).collect()} == {3, 4}


def test_columns_with_clashing_names_stay_as_they_are(documents):
    own = {"text_key": "a", "repeated": "b", "passes": "c", "print": "d", "row": "e", "words": "f"}
    docs = documents([(1, prose(60)), (2, prose(70)), (3, None)], **own)
    bench = docs.limit(0).select(F.col("doc_id").alias("item_id"), "text")
    lines = corpus_pipeline.remove_repeated_lines(docs.sparkSession, docs, "")
    for kept in (lines, drop_near_duplicates(docs), drop_contaminated(docs, bench)):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
    mix = mix_documents(docs)
    assert mix.columns == [c for c in docs.columns if c != "passes"] + ["passes"]
    assert {r.text_key for r in mix.collect()} == {"a"}
