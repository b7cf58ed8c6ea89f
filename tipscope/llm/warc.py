"""Web archives in which every payload is stored once.

Pages are written as WARC/1.1 records in gzip files. A page whose payload
another page also has becomes a revisit record, which names that page instead
of repeating the payload. Who refers to whom is settled on headers alone, so
payloads are never brought together.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.llm.components import stored
from tipscope.llm.copies import join_groups
from tipscope.session import output_path

NEW_LINE = "\r\n"
#: Profile of revisit records whose payload is equal to the original's.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of base 32 as Spark writes them, and as digests are written.
PLAIN_DIGITS, DIGEST_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Characters that would end a header or break a URI.
ESCAPED = {"\r": "%0D", "\n": "%0A", " ": "%20", "\t": "%09", "\0": "%00"}
#: Payload bytes after which read records are handed on.
BATCH_BYTES = 8 << 20

RECORDS = "warc_type string, record_id string, headers map<string,string>, payload binary"


def payload_digest(payload: Column | str) -> Column:
    """SHA-1 of a payload in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), PLAIN_DIGITS, DIGEST_DIGITS)


def _record_id(page_id: Column) -> Column:
    """A record's name, the same whenever a page is written again."""
    h = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit(""))))
    part = lambda first, n: F.substring(h, first, n)
    return F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-3"), part(14, 3), F.lit("-8"), part(18, 3), F.lit("-"), part(21, 12), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or null where there is no value."""
    value = value.cast("string")
    for character, code in ESCAPED.items():
        value = F.replace(value, F.lit(character), F.lit(code)) if name.endswith("URI") else value
    return F.concat(F.lit(f"{name}: "), value, F.lit(NEW_LINE))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` into gzip files in the new folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload. Of the pages with equal payloads of ``least_bytes`` or more, that
    with the largest ``page_id`` is a response record and the others are
    revisits of it. Pages with a null ``page_id`` are always responses, and
    repeated rows have a record each.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", payload_digest("payload")).withColumn("n_bytes", F.octet_length("payload"))
    heads = stored(pages.where(F.col("n_bytes") >= least_bytes).select("page_id", "url", "n_bytes", F.concat_ws(" ", "digest", "n_bytes").alias("key")))
    last = F.max(F.struct("page_id", "url")).alias("original")
    groups = heads.groupBy("key").agg(last, F.count("*").alias("copies")).where("copies > 1")
    later = join_groups(heads.select("page_id", "key"), stored(groups), "key", "copies", heads.count()).where("page_id < original.page_id")
    revisits = later.groupBy("page_id", F.substring_index("key", " ", 1).alias("digest")).agg(F.max("original").alias("original"))
    records = pages.join(revisits, ["page_id", "digest"], "left")

    first = F.col("original").isNull()
    date = F.lit(dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NEW_LINE}Content-Type: text/html; charset=utf-8{NEW_LINE}Content-Length: "), F.col("n_bytes"), F.lit(NEW_LINE * 2))
    headers = [
        _header("WARC-Type", F.when(first, "response").otherwise("revisit")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", date),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Profile", F.when(~first, SAME_PAYLOAD)),
        _header("WARC-Refers-To", F.when(~first, _record_id(F.col("original.page_id")))),
        _header("WARC-Refers-To-Target-URI", F.col("original.url")),
        _header("Page-ID", F.col("page_id")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(http) + F.when(first, F.col("n_bytes")).otherwise(0)),
    ]
    record = F.concat_ws("", F.lit(f"WARC/1.1{NEW_LINE}"), *headers, F.lit(NEW_LINE), http, F.when(first, F.col("payload")))
    records.select(record.alias("value")).write.option("lineSep", NEW_LINE * 2).option("compression", "gzip").text(path)


def _records(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a stream of lines."""
    for line in lines:
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        headers = {}
        while line := next(lines, b""):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        left = int(headers["content-length"])
        block = [next(lines, b"")]
        left -= len(block[0])
        while left > 0:
            block.append(next(lines))
            left -= len(block[-1]) + len(NEW_LINE)
        if left:
            raise ValueError(f"record {headers.get('warc-record-id')} is longer than its Content-Length")
        yield headers, NEW_LINE.encode().join(block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives in ``path``: ``warc_type``, ``record_id``, ``headers`` and ``payload``.

    Header names are in lower case. The payload is the record's block without
    the HTTP headers that may precede it. Files are read as they come, one
    record at a time, so an archive may have any size.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("warc_type", pa.string()), ("record_id", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
        rows, size = [], 0
        for headers, block in _records(line for batch in batches for line in batch.column("line").to_pylist()):
            if headers.get("content-type", "").startswith("application/http"):
                block = block.partition(NEW_LINE.encode() * 2)[2]
            rows.append({"warc_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"), "headers": list(headers.items()), "payload": block})
            size += len(block) + 1000
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    lines = spark.read.option("lineSep", NEW_LINE).text(path)
    return lines.select(F.col("value").cast("binary").alias("line")).mapInArrow(parse, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Describe the full payload of every record, also of those that only refer to it.

    ``records`` is what :func:`read_archives` returns. Returns ``record_id``,
    ``warc_type``, ``headers``, ``payload_bytes``, ``payload_digest`` and
    ``original``, the headers of the response that a revisit refers to (null
    for other records). A revisit whose response is missing has null bytes and
    the digest of its header.
    """
    refers = F.when(F.col("warc_type") == "revisit", F.col("headers")["warc-refers-to"])
    heads = stored(records.select("record_id", "warc_type", "headers", F.octet_length("payload").cast("long").alias("payload_bytes"), payload_digest("payload").alias("payload_digest"), refers.alias("refers_to")))
    revisits = heads.where("warc_type = 'revisit'").select("record_id", "warc_type", "headers", "refers_to")
    counts = revisits.groupBy("refers_to").agg(F.count("*").alias("copies"))
    responses = heads.where("warc_type != 'revisit'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max_by(F.struct("payload_bytes", "payload_digest", "headers"), "payload_digest").alias("found"))
    # Revisits of a missing response keep a group of their own.
    groups = stored(counts.join(responses, "refers_to", "left"))
    named = join_groups(revisits, groups, "refers_to", "copies", heads.count())
    unnamed = revisits.where("refers_to is null").withColumn("found", F.lit(None).cast(groups.schema["found"].dataType))
    own = F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)
    resolved = named.select(*unnamed.columns).unionByName(unnamed).select(
        "record_id", "warc_type", "headers", F.col("found.payload_bytes").alias("payload_bytes"),
        F.coalesce("found.payload_digest", own).alias("payload_digest"), F.col("found.headers").alias("original"))
    responses = heads.where("warc_type is null or warc_type != 'revisit'").drop("refers_to")
    return responses.withColumn("original", F.lit(None).cast("map<string,string>")).unionByName(resolved)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and describe each page as the archives give it back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``, the ``page_id`` of the response that has
    a revisit's payload.
    """
    path = output_path(spark, f"archives-{uuid.uuid4().hex}")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    found = resolve_revisits(read_archives(spark, path))
    return found.select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("warc_type").alias("record_type"),
        F.col("original")["page-id"].cast("long").alias("refers_to"),
    )
