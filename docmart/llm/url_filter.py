"""Allow or block web pages by address, also under other addresses of the same page.

Redirects and canonical links join addresses that lead to one page.  A page that no rule fits gets
the decision of its connected component: an allowed address in it wins over blocked ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import connected_components, saved, table

#: Host, beginning of the path, decision.  A rule fits the host and its subdomains.
RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: str) -> Column:
    found = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _judged(df: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``host``, ``path`` and, from the longest rule that fits, ``rule`` and ``decision`` (else null)."""
    df = df.withColumn("host", host("url")).withColumn("path", path("url"))
    found = [F.when(((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start),
                    F.struct(F.lit(name + start).alias("rule"), F.lit(decision).alias("decision")))
             for name, start, decision in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return df.withColumn("found", F.coalesce(*found)).select(*df.columns, "found.rule", "found.decision")


def alias_links(pages: DataFrame) -> DataFrame:
    """Other addresses that pages name for themselves: ``url`` and ``other``, from canonical links and redirects."""
    tag = lambda name, mark: F.regexp_extract("html", rf"(?is)(<{name}\b[^>]*\b{mark}\b[^>]*>)", 1)
    link, refresh = tag("link", r"rel\s*=\s*[\"']?canonical"), tag("meta", r"http-equiv\s*=\s*[\"']?refresh")
    others = F.array(F.regexp_extract(link, r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1),
                     F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1))
    found = pages.select("url", F.explode_outer(others).alias("other")).where("url like '%://%' and other <> ''")
    return found.select("url", resolved(F.regexp_replace("other", "&amp;", "&"), F.col("url")).alias("other"))


def resolved(link: Column, base: Column) -> Column:
    """The full address that a link on the page ``base`` leads to."""
    part = lambda pattern: F.regexp_extract(base, f"(?s)^({pattern})", 1)
    site = part(r".*?://[^/?#]*")
    place = F.when(link.startswith("/"), link).otherwise(F.concat(
        F.coalesce(F.nullif(F.regexp_extract(base, r"(?s)^.*?://[^/?#]*(/(?:[^?#]*/)?)", 1), F.lit("")), F.lit("/")), link))
    steps = F.aggregate(  # "." stays and ".." goes up
        F.split(F.regexp_extract(place, r"(?s)^([^?#]*)", 1), "/"), F.array().cast("array<string>"),
        lambda way, step: F.when(step == "..", F.slice(way, 1, F.greatest(F.size(way) - 1, F.lit(1)))).when(step == ".", way)
        .otherwise(F.array_append(way, step)))
    rest = F.regexp_extract(place, r"(?s)^[^?#]*(.*)", 1)
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(part(".*?:(?=//)"), link))
            .when(link.startswith("?"), F.concat(part("[^?#]*"), link))
            .when(link.startswith("#"), base)
            .otherwise(F.concat(site, F.array_join(steps, "/"), rest)))


def same_address(url: str) -> Column:
    """An address without its fragment, its scheme and host in lower case, and with a path."""
    whole = F.substring_index(url, "#", 1)
    site = F.regexp_extract(whole, r"(?s)^(.*?://[^/?#]*)", 1)
    rest = F.substring(whole, F.length(site) + 1, F.length(whole))
    return F.concat(F.translate(site, string.ascii_uppercase, string.ascii_lowercase),
                    F.when((site != "") & ~rest.startswith("/"), F.lit("/")).otherwise(F.lit("")), rest)


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str, str]], more_links: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the columns ``page_id`` and ``url`` of every page.

    Redirects seen by a crawler can be passed as ``more_links`` with columns ``url`` and ``other``.  Neither a
    fragment nor the letter case of a host tells addresses apart.  Every row is judged, repeated ones too.  Pages without a rule or a linked address that has one are
    allowed, and so are null addresses.
    """
    links = alias_links(pages)
    links = links if more_links is None else links.unionByName(more_links.select("url", "other"))
    node = lambda c: F.xxhash64(same_address(c))
    links = saved(links.select("url", "other", node("url").alias("a"), node("other").alias("b")), "aliases")
    roots = saved(connected_components(links.select("a", "b")), "alias_components")
    ends = links.select("url", F.col("a").alias("node")).union(links.select("other", "b")).distinct()
    by_root = (_judged(ends, rules).join(roots, "node").groupBy("root").agg(
        F.min("decision").alias("shared")))  # "allow" sorts before "block"
    shared = saved(roots.join(by_root, "root").where("shared is not null").select("node", "shared"), "shared_verdicts")
    judged = _judged(pages.select("page_id", "url"), rules).withColumn("node", node("url"))
    return judged.join(shared, "node", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("decision", "shared", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return url_verdicts(table(spark, folder, "pages"), RULES).drop("url")
