"""Extract a web page's main text by tag-path ratios.

Each block of text has a path of tags from the root.  Text length and punctuation are added up for
each path, both are smoothed over neighbouring paths and fused into one score, and paths above a
threshold are content.  The smallest element around all content paths is the article.  Its blocks
are the text, without parts that are marked as navigation, adverts, comments and the like.  A name such
as ``has-sidebar`` does not mark off the element that holds most of the page's sentences.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import table

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.I | re.S)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: An open one of these ends where the next one of its kind begins.
IMPLIED = set("p li dt dd tr td th option".split())
ASIDE_TAGS = set("nav header footer aside form menu dialog button select head".split())
#: Names of parts that often outweigh the article, names of other parts beside it, and words about their place or form.
REPLIES = re.compile("comments?|disqus|respond|replies|reply", re.I)
ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|banner|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|side|sidebar|widget|notice|cookies?|consent|gdpr|"
    r"alert|popup|modal|newsletter|subscribe|related|share|sharing|social|login|search", re.I)
FORM_NAMES = re.compile(
    r"main|site|page|top|left|right|bottom|middle|inner|outer|primary|secondary|global|sticky|box|area|bar|wrap|wrapper|container|section|"
    r"block|list|form|field|panel|row|column|item|items|links?|icons?|buttons?|posts?|articles?|stories|reader|user|thread|body|text|slot|\d*", re.I)
#: Elements that no name marks off, unless they lie in an article.
KEPT_TAGS = set("html body main article".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper belong to the last one above.
DEEPEST = 200
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
MARKS = re.compile(r"[.,;:!?。，、！？]")


def _marked(names: list[str]) -> bool | None:
    """Whether classes and ids mark an element as replies (true) or as another part beside the article; else none.

    All words of a name must fit: ``search-form`` does, ``search-engines`` does not.
    """
    found = None
    for name in names:
        words = re.split("[_-]", name)
        if all(FORM_NAMES.fullmatch(w) or ASIDE_NAMES.fullmatch(w) or REPLIES.fullmatch(w) for w in words):
            if any(map(REPLIES.fullmatch, words)):
                return True
            if any(map(ASIDE_NAMES.fullmatch, words)):
                found = False
    return found


def _without_marked(found: list[tuple[tuple[str, ...], str, dict[str, bool]]]) -> list[tuple[tuple[str, ...], str]]:
    """Leave out blocks in elements marked off by name: numbered names, and whether they are replies.

    The name does not count for an element with most of the page's sentences, if no article or main
    element stands outside it.  For replies it has to hold them all.
    """
    size = [len(text) if MARKS.search(text) else 0 for _, text, _ in found]
    total, held = sum(size), {}
    for n, (_, _, marks) in zip(size, found):
        for mark in marks:
            held[mark] = held.get(mark, 0) + n
    kept: set[str] = set()
    for mark, replies in {k: v for _, _, marks in found for k, v in marks.items()}.items():  # outer ones first
        if held[mark] * 2 > total and (not replies or held[mark] == total) and not any(
                n and mark not in marks and kept.issuperset(marks) and any(x.startswith(("article.", "main.")) for x in elements)
                for n, (elements, _, marks) in zip(size, found)):
            kept.add(mark)
    return [(elements, text) for elements, text, marks in found if kept.issuperset(marks)]


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's blocks of text in order, each with its elements from the root; marked-off parts are left out.

    Elements are numbered, so that two of a kind stay apart.
    """
    open_: list[tuple[str, str, bool, bool | None]] = []  # tag, numbered name, marked off by tag; by name: if as replies
    found, words, n = [], [], 0
    count, deeper = Counter(), Counter()  # open elements of each tag, and those that lie too deep

    def off_by_tag() -> bool:
        off = [i for i, x in enumerate(open_) if x[2]]
        if off and open_[-1][0] in HEADINGS and all(open_[i][0] == "header" for i in off):  # an article's own headline
            return not any(x[0] in ("article", "main") for x in open_[:off[0]])
        return bool(off)

    def close_block() -> None:
        text = " ".join(html.unescape("".join(words)).split()) if words else ""
        if text and not off_by_tag():
            found.append((tuple(x[1] for x in open_), text, {x[1]: x[3] for x in open_ if x[3] is not None}))
        words.clear()

    for piece in PIECE.finditer(page):
        if piece["text"]:
            words.append(piece["text"])
        tag = (piece["tag"] or "").lower()
        if tag == "br":
            words.append(" ")
        named = None
        if tag and piece["attributes"] and tag not in HEADINGS and (tag not in KEPT_TAGS or count["article"]):
            named = _marked([x for m in NAMES.finditer(piece["attributes"]) for value in m.groups() if value for x in value.split()])
        off = tag in ASIDE_TAGS or named is not None
        if not tag or tag in INLINE and not (off and not piece["end"]) and not (piece["end"] and count[tag]):
            continue
        close_block()
        if piece["end"] and deeper[tag]:
            deeper[tag] -= 1
            continue
        last = next(i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag) if count[tag] else None
        if last is not None and (piece["end"] or tag in IMPLIED and not any(x[0] in ("ul", "ol", "dl", "table") for x in open_[last + 1:])):
            count.subtract(x[0] for x in open_[last:])
            del open_[last:]
            deeper.clear()
        if not piece["end"] and tag not in EMPTY:
            if len(open_) == DEEPEST:
                deeper[tag] += 1
                continue
            n += 1
            count[tag] += 1
            open_.append((tag, f"{tag}.{n}", tag in ASIDE_TAGS, named))
    close_block()
    return _without_marked(found)


def content(found: list[tuple[tuple[str, ...], str]]) -> list[str]:
    """Blocks of the smallest element that holds every path with a high fused ratio.

    Without an article or main element, headings just before it belong to it.
    """
    paths: dict[tuple[str, ...], list[int]] = {}
    for i, (elements, _) in enumerate(found):
        paths.setdefault(tuple(x.partition(".")[0] for x in elements), []).append(i)
    if not paths:
        return []
    length = np.array([sum(len(found[i][1]) for i in own) for own in paths.values()], float)
    marks = np.array([sum(len(MARKS.findall(found[i][1])) for i in own) for own in paths.values()], float)
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), [0.1, 0.8, 0.1], "valid")
    score = smooth(length) * (1 + smooth(marks))
    chosen = [own for own, x in zip(paths.values(), score) if x >= max(score.max() * 0.1, score.mean() - score.std())]
    inside = [found[i][0][:-1] for own in chosen for i in own]
    common = next(k for k in range(min(map(len, inside)), -1, -1) if len({x[:k] for x in inside}) == 1)
    around = inside[0][:common]
    main = next((k for k, x in enumerate(around) if x.startswith(("article.", "main."))), None)
    around = around if main is None else around[:main + 1]
    inner = [i for i, (elements, _) in enumerate(found) if elements[:len(around)] == around]
    first = inner[0]
    while main is None and first and re.match(r"h[1-6]\.", "".join(found[first - 1][0][-1:])):
        first -= 1
    return [found[i][1] for i in [*range(first, inner[0]), *inner]]


def main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``: the main text's blocks in page order, one a line.  Null and empty pages have an empty one."""
    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(content(blocks(x or ""))) for x in texts], dtype=object)

    return pages.withColumn("text", extract(column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    found = main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
