"""Find licence notices in documents by MinHash over overlapping text windows.

The words of a text give shingles of five words.  Windows of ``2 * step`` shingles start every ``step``
shingles, so every stretch of up to ``step`` shingles lies whole in one of them.  Short notices have
windows of their own with a shorter step, so that other notices beside them do not outnumber them, and
whole licence texts have longer ones.  Only
shingles that some notice of a window's step has can be shared, and only these are hashed.  Each of the
64 MinHash values of a window is a band of its own: a notice that makes up the share s of its window is
retrieved with probability 1 - (1 - s)^64.  Under 16 shingles s is a fifth or more, which gives
0.9999994; above, it is a tenth or more, which gives 0.998.  Retrieved notices are then checked by
exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import saved, table, text_key, word_hashes

SHINGLE, BANDS = 5, 64
#: The usual step.  Notices of under a quarter as many shingles have a step of twice their length, and those with
#: more shingles one of the next power of two.
STEP = 64

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
#: Whole texts of short licences, without the copyright line.
MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. {_AS_IS}"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE
COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Usual notices of common licences, and whole texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("MIT", MIT), ("ISC", ISC), ("BSD", BSD),
]


def _shingles(words: str) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    return F.when(F.size(words) >= SHINGLE, F.transform(
        starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE)))))


def _bands(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The smallest value of each of the hash functions over the shingles of a key."""
    return (rows.select(*keys, "shingle", F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band"))
            .groupBy(*keys, "band").agg(F.min(F.xxhash64("band", "shingle")).alias("value")))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Licences whose notice a document holds: ``doc_id``, ``text_key``, ``license`` and ``share``.

    ``share`` is the share of the notice's distinct shingles in one window, ``containment`` at least.
    Where notices overlap the one with the highest share counts, word by word.
    Case and punctuation do not matter.  ``notices`` is a list small enough to stand in the query, each
    of five words or more.  Null and empty texts have none, and rows that repeat both id and text count as one.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *x) for i, x in enumerate(notices)], "notice int, license string, text string")
    known = known.withColumn("words", F.filter(word_hashes("text"), lambda w: w != F.xxhash64(F.lit(""))))
    known = saved(known.select("notice", "license", _shingles("words").alias("shingles")), "notices")
    size = F.size("shingles")
    parts = known.select("notice", F.when(size < STEP // 4, 2 * size).when(size <= STEP, STEP)
                         .otherwise(F.pow(F.lit(2), F.ceil(F.log2(size))).cast("int")).alias("step"),
                         F.explode("shingles").alias("shingle")).distinct()
    wanted = [r.shingle for r in parts.select("shingle").distinct().collect()]  # a few hundred constants

    texts = docs.select("doc_id", text_key().alias("text_key"), word_hashes("text").alias("words"))
    texts = texts.select("doc_id", "text_key", _shingles("words").alias("shingles"))
    numbered = F.transform("shingles", lambda s, i: F.when(s.isin(wanted), F.struct(i.alias("at"), s.alias("shingle"))))
    texts = texts.select("doc_id", "text_key", F.filter(numbered, lambda x: x.isNotNull()).alias("held"))
    held = saved(texts.select("doc_id", "text_key", F.explode_outer("held").alias("x")).where("x is not null")
                 .select("doc_id", "text_key", "x.at", "x.shingle"), "license_shingles")
    window = F.floor(F.col("at") / F.col("step"))
    windows = held.join(F.broadcast(parts.select("shingle", "step").distinct()), "shingle").withColumn(
        "window", F.explode(F.array(window, window - 1)))
    key = ["doc_key", "step", "window"]
    windows = saved(windows.select("doc_id", "text_key", F.xxhash64("doc_id", "text_key").alias("doc_key"), "step", "window",
                                   "at", "shingle").distinct(), "license_windows")
    found = _bands(windows, key).join(F.broadcast(_bands(parts, ["notice", "step"])), ["step", "band", "value"]).select(*key, "notice").distinct()
    shared = found.join(windows, key).join(F.broadcast(parts), ["notice", "step", "shingle"])
    share = shared.groupBy("doc_id", "text_key", "window", "notice").agg(
        F.count_distinct("shingle").alias("n"), F.collect_set("at").alias("own")).join(
        F.broadcast(known.select("notice", "license", F.size(F.array_distinct("shingles")).alias("size"))), "notice")
    share = share.withColumn("share", F.col("n") / F.col("size")).where(F.col("share") >= containment)
    # Notices differ in a word or two: each place counts for the notice that fits best there.
    best = share.withColumn("at", F.explode("own")).groupBy("doc_id", "text_key", "at").agg(
        F.max(F.struct("share", "n", "license")).alias("best"))
    return best.groupBy("doc_id", "text_key", F.col("best.license").alias("license")).agg(F.max("best.share").alias("share"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry which licence notice."""
    return license_notices(table(spark, folder, "documents")).select("doc_id", "license", "share")
