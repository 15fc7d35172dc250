"""Verdicts under aliases; the addresses are made up."""

from __future__ import annotations

import random
from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from docmart.llm.url_filter import RULES, resolved, url_verdicts

LINKS = ["index.html", "./a", "../b?x=1", "../../../c", "/d/./e/../f", "//other.org/g", "?q=2", "https://Other.org", "http://b.com/de/1#top"]


def test_links_are_resolved_like_in_a_browser(spark):
    bases = ["http://a.com", "http://a.com/x/y/z?k=/1#f", "https://a.com/x/"]
    rows = spark.createDataFrame([(b, x) for b in bases for x in LINKS], "base string, link string")
    got = rows.select("base", "link", resolved(F.col("link"), F.col("base")).alias("to")).collect()
    assert all(r.to == urljoin(r.base, r.link) for r in got), [(r, urljoin(r.base, r.link)) for r in got if r.to != urljoin(r.base, r.link)]


def plain(pages):
    """Verdicts by following all links from every page."""
    def address(url):
        own = urlsplit(url)
        return (own.scheme.lower(), own.netloc.lower(), own.path or "/", own.query)

    def rule(url):
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        fits = [r for r in RULES if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        return max(fits, key=lambda r: len(r[0] + r[1]))[2] if fits else None

    near, known = {}, {}
    for _, url, link in pages:
        for x in [url] + ([urljoin(url, link)] if link else []):
            known.setdefault(address(x), []).append(rule(x))
            near.setdefault(address(x), set()).update({address(url)} if x is not url else ({address(urljoin(url, link))} if link else set()))
    out = {}
    for i, url, _ in pages:
        seen, todo = set(), [address(url)]
        while todo:
            if (x := todo.pop()) not in seen:
                seen.add(x)
                todo += near[x]
        shared = {v for x in seen for v in known[x]}
        out[i] = rule(url) or ("allow" if "allow" in shared else "block" if "block" in shared else "allow")
    return out


def test_verdicts_equal_following_all_links(spark):
    rng = random.Random(12)
    urls = [f"http://{h}{p}" for h in ("a.com", "B.com", "c.net", "d.net", "e.example.org") for p in ("", "/de/x", "/fr/", "/es/1", "/k/m?a")]
    pages = [(i, rng.choice(urls), rng.choice([None, None, "x", "/de/x", "../fr/", "http://b.com/de/x", "//c.net/k/m?a"])) for i in range(60)]
    rows = [(i, u, x and f'<head><link rel="canonical" href="{x}"></head>', "own", 1) for i, u, x in pages]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, node string, rule int")
    got = url_verdicts(docs.union(docs.limit(1)), RULES).collect()
    assert len(got) == 61 and {r.page_id: r.verdict for r in got} == plain(pages)
    assert url_verdicts(docs.limit(0), RULES).count() == 0


def test_relative_links_of_different_sites_are_no_aliases(spark):
    link = '<link rel="canonical" href="index.html">'
    pages = spark.createDataFrame([(1, "http://a.com/de/x", link), (2, "http://b.net/y", link)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_verdicts(pages, RULES).collect()} == {1: "block", 2: "allow"}


def test_each_rule_gives_its_own_verdict(spark):
    urls = {"http://a.org/x": ("org/", "allow"), "http://www.example.org/es/1": ("example.org/es/", "block"),
            "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://a.com/fr/": ("com/fr/", "allow"), "http://a.com/de/x": ("com/de/", "block")}
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    assert {r.url: (r.rule, r.verdict) for r in url_verdicts(pages, RULES).collect()} == urls
