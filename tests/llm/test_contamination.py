"""Copies of short benchmark items in made-up documents, with every allowed choice of replaced words."""

from __future__ import annotations

from itertools import combinations

from docmart.llm.contamination import benchmark_overlaps


def test_no_copy_of_a_short_item_is_missed(spark, documents):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (8, 9, 10, 15)}
    copies = [(n, replaced) for n in items for k in range(n // 5 + 1) for replaced in combinations(range(n), k)]
    texts = ["an odd start " + " ".join("other" if i in replaced else w for i, w in enumerate(items[n])) for n, replaced in copies]
    bench = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents(list(enumerate(texts))), bench).collect()}
    assert found == {(i, n) for i, (n, _) in enumerate(copies)}
