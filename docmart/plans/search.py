"""What visitors search for, and what the searches lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.dedup import dedup_first
from docmart.session import prepare
from docmart.sources.collections import scan_collection
from docmart.sources.schemas import COLLECTIONS, ORDER_COL

#: The first parameter ``q`` of a search page.
SEARCH = r"(?s)^/search\?(?:(?!q=)[^&#]*&)*q=([^&#]*)"
_NEXT = "%[89AB][0-9A-F]"
#: Percent-encoded characters: sequences of bytes that are valid UTF-8.
ENCODED = ("%[0-7][0-9A-F]", f"%(?:C[2-9A-F]|D[0-9A-F]){_NEXT}", f"%E0%[AB][0-9A-F]{_NEXT}", f"%E[1-9A-CEF]{_NEXT}{_NEXT}",
           f"%ED%[89][0-9A-F]{_NEXT}", f"%F0%[9AB][0-9A-F]{_NEXT}{_NEXT}", f"%F[1-3]{_NEXT}{_NEXT}{_NEXT}", f"%F4%8[0-9A-F]{_NEXT}{_NEXT}")


def url_decoded(value: Column) -> Column:
    """Decode a URL parameter; whatever is not valid percent-encoded UTF-8 stays as written."""
    valid = f"(?:{'|'.join(ENCODED)})+"
    pieces = F.regexp_extract_all(F.translate(value, "+", " "), F.lit(f"(?is)({valid}|%|[^%]+)"))
    return F.array_join(F.transform(pieces, lambda x: F.when(x.rlike(f"(?i)^{valid}$"), F.try_url_decode(x)).otherwise(x)), "")


def search_term(page: Column) -> Column:
    """The term of a search page in lower case with single spaces; null for other pages and empty terms."""
    found = F.when(page.rlike(SEARCH), F.regexp_extract(page, SEARCH, 1))
    return F.nullif(F.trim(F.regexp_replace(F.lower(url_decoded(found)), r"\p{IsWhite_Space}+", " ")), F.lit(""))


def search_term_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per search term: searches, sessions with one, searches followed by a product page, and sessions that bought.

    Searches are added up within each session first, so that only one row a session and term is shuffled.
    """
    prepare(spark)
    docs = scan_collection(spark, source_dir, "user_sessions").select(
        "session_id", "start_time", F.filter(
            F.transform("pages_visited", lambda page, i: F.struct(
                search_term(page).alias("term"), F.coalesce(F.get("pages_visited", i + 1).startswith("/product/"), F.lit(False)).alias("clicked"))),
            lambda x: x["term"].isNotNull()).alias("searches"),
        F.coalesce(F.array_contains("actions", "purchase"), F.lit(False)).alias("bought"), ORDER_COL)
    own = dedup_first(docs, COLLECTIONS["user_sessions"][1]).select(
        "searches", "bought", F.explode(F.array_distinct("searches.term")).alias("term"))
    same = lambda x: x["term"] == F.col("term")
    own = own.select("term", "bought", F.size(F.filter("searches", same)).alias("n"),
                     F.size(F.filter("searches", lambda x: same(x) & x["clicked"])).alias("clicked"))
    return own.groupBy("term").agg(F.sum("n").alias("searches"), F.count("*").alias("sessions"), F.sum("clicked").alias("clicked"),
                                   F.count_if("bought").alias("buying_sessions"))
