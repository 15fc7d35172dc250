"""Archives of made-up pages: every page is found by its address, also over many blocks and files."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from docmart.llm import web_archive
from docmart.llm.web_archive import archived_pages, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, start string"


def _expected(rows):
    """Type, reference, digest and size of every record, by comparing payloads in memory."""
    first = {}
    for i, _, html, _ in rows:
        first[html or ""] = min(i, first.get(html or "", i))
    for i, _, html, _ in rows:
        payload, kept = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield i, len(payload), digest, "response" if kept == i else "revisit", None if kept == i else kept


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_every_page_is_found_by_its_address(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(web_archive, "BLOCK", block)
    rng = random.Random(block)
    urls = [None, "", "none", "no address", "http://a.org", "https://A.org/Ä?q=1#x", "http://b.a.org/\U0001f600", "http://long.org/" + "x" * 9000]
    urls += [f"http://{rng.choice('abc')}.net/{i}" for i in range(60)]
    rows = [(i, rng.choice(urls[:4] + ["http://hot.org/"] * 4 + urls), rng.choice([None, "", "same", f"<p>own {i}", "é" * 70_000]), "clash")
            for i in range(300)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/pages.parquet")
    got = [tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(got, key=lambda r: r[0]) == list(_expected(rows))


def test_lookup_returns_the_captures_of_an_address_alone(spark, tmp_path):
    rows = [(1, "none", "a", ""), (2, None, "b", ""), (3, "http://a.org/x", "c", ""), (4, "http://a.org/xy", "d", ""), (4, "http://a.org/x", "c", ""),
            (None, "http://a.org/x", "e", "")]
    folder = f"file://{tmp_path}/archive"
    directory = write_archive(spark.createDataFrame(rows, SCHEMA), folder)
    find = lambda *urls: sorted(((r.page_id, r.url) for r in read_archive(
        directory, folder, spark.createDataFrame([(u,) for u in urls], "url string")).collect()), key=str)
    assert find("none") == [(1, "none")] and find(None) == [(2, None)] and find("http://b.org/", "http://a.org/") == []
    assert find("http://a.org/x", "http://a.org/x") == [(3, "http://a.org/x"), (4, "http://a.org/x"), (None, "http://a.org/x")]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
