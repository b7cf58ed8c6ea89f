"""Pages archived and read back, all made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tipscope.llm.warc import archived_pages, read_archives, resolve_revisits, write_archives

LONG = "<p>é日本\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 20_000
PAGES = [(1, "http://a/1", "<p>same"), (2, "http://a/2", "<p>same"), (3, "http://a b/\r\n3", "<p>same"), (4, None, None), (5, "http://a/5", ""),
         (6, "http://a/6", LONG), (7, "http://a/7", "\r\n"), (8, "http://a/8", "x\r"), (9, "http://a/9", "\n\0 x\r\n\r\n"), (10, "http://a/6", LONG)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("x")).withColumn("payload", F.lit(1))


def _digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back(spark, pages, scratch):
    pages.write.parquet(str(scratch / "pages.parquet"))
    found = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, str(scratch)).collect()}
    originals = {1: 3, 2: 3, 4: 5, 6: 10}
    assert found == {k: (len((t or "").encode()), _digest(t), "revisit" if k in originals else "response", originals.get(k)) for k, _, t in PAGES}


def test_payloads_are_stored_once_and_short_ones_always(spark, pages, scratch):
    write_archives(pages, str(scratch / "a"), least_bytes=1)
    found = {int(r.headers["page-id"]): r for r in read_archives(spark, str(scratch / "a")).collect()}
    texts = {k: (t or "").encode() for k, _, t in PAGES}
    assert {k: bytes(r.payload) for k, r in found.items()} == texts | {1: b"", 2: b"", 6: b""}
    assert {k for k, r in found.items() if r.warc_type == "revisit"} == {1, 2, 6}
    assert found[1].headers["warc-refers-to"] == found[3].record_id and len({r.record_id for r in found.values()}) == 10
    assert found[3].headers["warc-target-uri"] == "http://a%20b/%0D%0A3" and "warc-target-uri" not in found[4].headers


def test_empty_table_repeated_rows_and_null_ids(spark, pages, scratch):
    write_archives(pages.limit(0), str(scratch / "none"))
    assert resolve_revisits(read_archives(spark, str(scratch / "none"))).count() == 0
    odd = pages.where("page_id < 3").union(pages.where("page_id < 3")).unionByName(pages.where("page_id = 3").withColumn("page_id", F.lit(None).cast("long")))
    write_archives(odd, str(scratch / "odd"))
    found = resolve_revisits(read_archives(spark, str(scratch / "odd"))).collect()
    assert sorted((r.headers.get("page-id", ""), r.warc_type, r.payload_bytes) for r in found) == [
        ("", "response", 7), ("1", "revisit", 7), ("1", "revisit", 7), ("2", "response", 7), ("2", "response", 7)]


def test_archives_of_others_are_read(spark, scratch):
    def record(kind, name, more, block):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    http = "Content-Type: application/http;msgtype=response\r\n"
    records = [record("warcinfo", "urn:0", "", b"software: none\r\n"), record("response", "urn:1", http, b"HTTP/1.0 200 OK\r\nA: b\r\n\r\nhello"),
               record("revisit", "urn:2", http + "WARC-Refers-To: <urn:1>\r\n", b"HTTP/1.0 200 OK\r\n\r\n"),
               record("revisit", "urn:3", "WARC-Payload-Digest: sha1:ABC\r\nWARC-Refers-To: <urn:9>\r\n", b""), record("revisit", "urn:4", "", b"")]
    # Each record is compressed on its own, as crawlers do.
    (scratch / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = {r.record_id: (r.payload_bytes, r.payload_digest) for r in resolve_revisits(read_archives(spark, str(scratch / "crawl.warc.gz"))).collect()}
    assert found == {"<urn:0>": (16, _digest("software: none\r\n")), "<urn:1>": (5, _digest("hello")), "<urn:2>": (5, _digest("hello")),
                     "<urn:3>": (None, "ABC"), "<urn:4>": (None, None)}
