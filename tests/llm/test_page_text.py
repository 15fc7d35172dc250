"""Made-up pages whose class names and headings could hide their text."""

from __future__ import annotations

import time

import pytest

from docmart.llm.page_text import blocks, content, main_text

STORY = "<p>One, two, three. Four, five; six.</p><p>Seven, eight. Nine, ten, eleven; twelve.</p>"
TEXT = ["One, two, three. Four, five; six.", "Seven, eight. Nine, ten, eleven; twelve."]
REPLY = "<div class='comments'>" + "<p>Nice, really nice, very nice. Thanks!</p>" * 9 + "</div>"


def test_names_do_not_mark_off_the_main_part():
    assert content(blocks(f"<body class='has-sidebar'><article class='search'>{STORY}</article></body>")) == TEXT
    assert content(blocks(f"<body><div class='page header'><div class='ad'>Buy, now.</div>{STORY}</div></body>")) == TEXT


def test_long_replies_stay_out():
    assert content(blocks(f"<body><article>{STORY}</article>{REPLY}</body>")) == TEXT
    assert content(blocks(f"<body class='no-sidebar'><div>{STORY}</div>{REPLY}</body>")) == TEXT


def test_a_heading_before_the_paragraphs_element_is_kept():
    assert content(blocks(f"<body><h1>Head</h1><div>{STORY}</div></body>")) == ["Head", *TEXT]


@pytest.mark.parametrize("inner, text", [
    ('<h2 id="search-engines">Search engines</h2>', ["Search engines"]),
    ('<h2 id="comments-on-the-law">On the law</h2>', ["On the law"]),
    ('<section id="search-engines"><p>They look, and find.</p></section>', ["They look, and find."]),
    ('<article class="comment"><p>I agree, really.</p></article>', []),
    ("<p title=it's>Its title, here.</p><p>It isn't \"closed\".</p>", ["Its title, here.", "It isn't \"closed\"."]),
    ("<header><h2>Own headline</h2><p>By someone</p></header>", ["Own headline"]),
    ('<div class="post-comments">Me too, me too.</div><div class="search-form">Find, now.</div>', []),
])
def test_parts_of_an_article(inner, text):
    assert content(blocks(f"<body><header><h1>Site</h1></header><article>{STORY}{inner}</article></body>")) == [*TEXT, *text]


def test_deep_nesting_takes_time_in_proportion():
    start = time.process_time()
    page = "<div>" * 100_000 + STORY + "</div>" * 100_000 + "<footer>Me, only me.</footer>"
    assert content(blocks(page)) == TEXT and content(blocks("<div>One, two." * 50_000))
    assert time.process_time() - start < 20


def test_texts_of_pages(spark):
    rows = [(1, f"<article>{STORY}</article>", "own"), (2, None, "a"), (3, "", "b"), (3, "", "b"), (None, "<p>Just, this.", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = main_text(pages)
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [(0, "Just, this."), (1, "\n".join(TEXT)), (2, ""), (3, ""), (3, "")]
    assert main_text(pages.limit(0)).count() == 0
