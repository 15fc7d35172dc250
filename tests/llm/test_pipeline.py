"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline

rng = random.Random(21)


def prose(n):
    return "\n".join(" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12)) for _ in range(n // 12))


def test_each_stage_takes_effect(spark, documents, tmp_path):
    clean = {i: prose(120) for i in range(1, 151)}
    insult = " stupid idiots"
    toxic = {i: prose(48) + insult for i in range(200, 260)}
    item = " ".join(prose(36).split())
    changed = clean[5].split("\n")
    changed[3] = changed[3].replace(changed[3][:5], "other")
    special = {300: clean[4], 301: "\n".join(changed), 302: f"{prose(60)}\n{item}", 303: f"{prose(96)}\n" + "\n".join(clean[6].split("\n")[:5])}
    docs = documents(list((clean | toxic | special).items()) + [(400, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(clean) <= set(got) and not set(toxic) & set(got)
    assert not {300, 301, 302} & set(got)  # a copy, a changed copy and one with a benchmark passage
    assert 303 in got and clean[6].split("\n")[0] not in got[303].text
