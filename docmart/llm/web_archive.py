"""Write pages to WARC archives and read them back through a two-level index.

The lower level holds one line for each capture, sorted by the address with its host reversed, in
compressed blocks.  The upper level is a sparse directory with each block's first and last key.  A
reader searches the directory, reads the one range of the index that a block takes, searches the block and
reads the range of the archive that a record takes.  The directory is searched in tasks, one for each index file.
Pages with a payload that another page has are written as revisits without it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.common import saved, table
from docmart.session import scratch_dir

#: Captures in a block of the index.
BLOCK = 1_000
#: What a page without an id has in the archive.
NONE = "none"


def sort_key(url: str | None) -> str:
    """The address with the parts of its host in reverse order: ``com,example,www)/path``."""
    found = re.match(r"(?s).*?://([^/?#]*)(.*)", url or "")
    return ",".join(reversed(found[1].lower().split("."))) + ")" + found[2] if found else url or ""


def _record(page_id, url, payload: bytes, refers_to, is_copy: bool) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if is_copy else "response", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if url is not None:
        fields["WARC-Target-URI"] = json.dumps(url)[1:-1]
    if is_copy:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    body = head if is_copy else head + payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(text.encode() + body + b"\r\n\r\n", 4, mtime=0)


def _new_file(folder: str, ending: str):
    """A new file of this attempt alone; a failed attempt leaves one that no index names."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return name, store.open_output_stream(f"{path}/{name}", compression=None)


def _write_records(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out = _new_file(folder, ".warc.gz")
        with out:
            for batch in batches:
                rows = []
                for page_id, url, page, first, is_copy in batch.itertuples(index=False, name=None):
                    record, start = _record(page_id, url, page.encode(), first, is_copy), out.tell()
                    out.write(record)
                    rows.append((sort_key(url), name, start, len(record)))
                yield pd.DataFrame(rows, columns=["key", "file", "start", "length"])

    return run


def _write_blocks(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out = _new_file(folder, ".cdx.gz")
        with out:
            for batch in batches:  # sorted by key
                rows = []
                for i in range(0, len(batch), BLOCK):
                    part = batch.iloc[i:i + BLOCK]
                    block = gzip.compress("\n".join(map(json.dumps, part.to_numpy().tolist())).encode(), mtime=0)
                    rows.append((part["key"].iloc[0], part["key"].iloc[-1], name, out.tell(), len(block)))
                    out.write(block)
                yield pd.DataFrame(rows, columns=["first_key", "last_key", "file", "start", "length"])

    return run


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page into ``folder``, which all executors must reach, and index them.

    Of pages with equal payloads of ``least_bytes`` or more, that with the smallest ``page_id`` holds the payload.
    A null page has an empty payload.  Returns the index's directory.
    """
    texts = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("page"))
    own = pages.select("page_id", F.coalesce("html", F.lit("")).alias("page")).where(F.octet_length("page") >= least_bytes)
    firsts = saved(own.groupBy(F.sha1("page").alias("digest")).agg(F.min("page_id").cast("string").alias("first"), F.count("*").alias("n"))
                   .where("n > 1 and first is not null").drop("n"), "shared_payloads")
    rows = texts.withColumn("digest", F.sha1("page")).join(firsts, "digest", "left")
    is_copy = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    captures = saved(rows.select(F.coalesce("page_id", F.lit(NONE)).alias("page_id"), "url", "page", "first", is_copy.alias("is_copy"))
                     .mapInPandas(_write_records(folder), "key string, file string, start long, length long"), "captures")
    return saved(captures.orderBy("key", "file", "start").mapInPandas(
        _write_blocks(folder), "first_key string, last_key string, file string, start long, length long"), "directory")


def _read_range(files: dict, folder: str, name: str, start: int, length: int) -> bytes:
    if name not in files:
        store, path = fs.FileSystem.from_uri(folder)
        files[name] = store.open_input_file(f"{path}/{name}")
    return gzip.decompress(files[name].read_at(length, start))


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if NONE in fields.get(name, NONE) else int(fields[name][10:-1])
    kind, url = fields["WARC-Type"], fields.get("WARC-Target-URI")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = payload.decode() if kind == "response" else None
    return (number("WARC-Record-ID"), None if url is None else json.loads(f'"{url}"'), kind, number("WARC-Refers-To"),
            fields["WARC-Payload-Digest"][5:], size, page)


def _places(first: list[str], last: list[str], key: str) -> range:
    """Which of several sorted ranges of keys may hold ``key``: one, or more where it fills whole ranges."""
    return range(bisect_left(last, key), bisect_right(first, key))


def _search_files(files: list[tuple[str, str, str]]):
    first, last, names = zip(*files) if files else ((), (), ())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = {sort_key(url) for url in batch["url"]}
            yield pd.DataFrame([(names[i], key) for key in keys for i in _places(first, last, key)], columns=["file", "key"], dtype=object)

    return run


def _search_directory(keys: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """The blocks of one index file that may hold a key, each with its keys."""
    blocks = blocks.sort_values(["first_key", "last_key"])
    first, last, wanted = blocks["first_key"].tolist(), blocks["last_key"].tolist(), [[] for _ in range(len(blocks))]
    for key in sorted(set(keys["key"])):
        for i in _places(first, last, key):
            wanted[i].append(key)
    return blocks.assign(keys=wanted)[[bool(x) for x in wanted]][["file", "start", "length", "keys"]]


def _read_blocks(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files: dict = {}
        for batch in batches:
            for name, start, length, keys in batch[["file", "start", "length", "keys"]].itertuples(index=False, name=None):
                lines = [json.loads(x) for x in _read_range(files, folder, name, start, length).split(b"\n")]
                if keys is not None:
                    own = [x[0] for x in lines]
                    lines = [line for key in keys for line in lines[bisect_left(own, key):bisect_right(own, key)]]
                found = [_parse(_read_range(files, folder, *place)) for _, *place in sorted(lines, key=lambda x: x[1:])]
                out = pd.DataFrame(found, columns=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "html"])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return run


_CAPTURE = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
            "html string")


def read_archive(directory: DataFrame, folder: str, urls: DataFrame | None = None) -> DataFrame:
    """Captures of an archive: all, or those of the column ``url`` of ``urls``, each once.

    Addresses are looked up whatever their scheme and the case of their host.  A revisit has no ``html``; its
    digest and size are those of the payload it refers to.
    """
    blocks = directory.select("file", "start", "length", F.lit(None).cast("array<string>").alias("keys"))
    if urls is not None:
        # One row for each index file, so at most as many as the sort by key had partitions.
        files = directory.groupBy("file").agg(F.min("first_key").alias("first"), F.max("last_key").alias("last"))
        edges = sorted((r[0], r[1], r[2]) for r in files.select("first", "last", "file").collect())
        keys = urls.select("url").distinct().mapInPandas(_search_files(edges), "file string, key string")
        blocks = saved(keys.groupBy("file").cogroup(directory.groupBy("file")).applyInPandas(_search_directory, blocks.schema), "found_blocks")
    blocks = blocks.repartition(max(1, directory.sparkSession.sparkContext.defaultParallelism * 2))
    return blocks.mapInPandas(_read_blocks(folder), _CAPTURE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and look its record up by its address."""
    archive = scratch_dir(spark, "archive")
    archive = archive if "://" in archive or archive.startswith("file:") else f"file://{archive}"
    pages = table(spark, folder, "pages")
    directory = write_archive(pages, archive)
    return read_archive(directory, archive, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
