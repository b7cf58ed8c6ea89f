"""Near-duplicate lines by MinHash over character shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.llm.components import connected_components, stored
from tipscope.llm.copies import join_groups
from tipscope.llm.groups import Union, candidate_groups, links_within
from tipscope.llm.hashing import character_shingles, chunks, distinct_per_row, mix, text_bytes

#: Bands and the hashes in each: two lines of similarity 0.8 miss each other once in 700.
BANDS, BAND_ROWS = 9, 3
#: Classes into which shingles fall when sets are compared by their counts first.
CLASSES = 256


def _signatures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Band keys of every line, from the smallest of its shingles' hashes."""
    hashes, where = character_shingles(data, offsets)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    salts = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64), 20).astype(np.uint32) | np.uint32(1)
    salted = np.empty_like(hashes)
    keys = np.empty((len(offsets) - 1, BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(keys), band, np.uint64)
        for k in range(BAND_ROWS):
            np.multiply(hashes, salts[band * BAND_ROWS + k], out=salted)
            key = mix(key ^ np.minimum.reduceat(salted, where[:-1]), 21)
        keys[:, band] = key
    return keys.view(np.int64)


def _whole_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A fingerprint of every line as it stands."""
    text, edges = data.tobytes(), offsets.tolist()
    marks = [hashlib.blake2b(text[a:b], digest_size=8).digest() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.frombuffer(b"".join(marks), np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
        starts = lists.offsets.to_numpy()
        number = np.arange(starts[0], starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
        owner = np.repeat(batch.column("doc_id").to_numpy(), np.diff(starts))
        lines = lists.flatten()
        n_chars = pc.utf8_length(pc.utf8_trim_whitespace(lines)).to_numpy()
        wanted = n_chars > 0
        data, offsets = text_bytes(lines.filter(pa.array(wanted)))
        owner, number, n_chars = owner[wanted], number[wanted].astype(np.int32), n_chars[wanted].astype(np.int32)
        for first, last in chunks(offsets):
            part = offsets[first : last + 1]
            bytes_, part = data[part[0] : part[-1]], part - part[0]
            keys = _signatures(bytes_, part)
            keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            columns = [pa.array(x[first:last]) for x in (owner, number, n_chars)]
            yield pa.record_batch([*columns, pa.array(_whole_lines(bytes_, part)), keys], names=["doc_id", "line", "n_chars", "item", "keys"])


def _similar(percent: int):
    """Finds the lines of a group whose shingle sets overlap by ``percent`` or more.

    Two sets share at most as many shingles as the smaller counts of each
    class add up to, which rules out most pairs without comparing their sets.
    """

    def find(table: pa.Table) -> Iterator[tuple[int, int]]:
        groups, items = table.column("group").to_numpy(), table.column("item").to_numpy()
        data, offsets = text_bytes(table.column("text"))
        sets, counts = [], []
        for first, last in chunks(offsets):
            part = offsets[first : last + 1]
            h, w = distinct_per_row(*character_shingles(data[part[0] : part[-1]], part - part[0]))
            sets += [h[a:b] for a, b in zip(w[:-1], w[1:], strict=True)]
            classes = np.repeat(np.arange(last - first) * CLASSES, np.diff(w)) + (h % np.uint64(CLASSES)).astype(np.int64)
            counts.append(np.bincount(classes, minlength=(last - first) * CLASSES).reshape(-1, CLASSES).astype(np.int32))
        sizes, counts = np.array([len(s) for s in sets]), np.concatenate(counts)
        edges = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]])
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            union, apart = Union(last - first), last - first - 1
            for i in range(first, last - 1):
                if not apart:
                    break
                most = np.minimum(counts[i], counts[i + 1 : last]).sum(axis=1)
                able = 100 * most >= percent * (sizes[i] + sizes[i + 1 : last] - most)
                for j in np.flatnonzero(able) + i + 1:
                    if union.root(i - first) != union.root(j - first):
                        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                            union.join(i - first, j - first)
                            apart -= 1
                            yield items[i], items[j]

    return find


def line_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group lines that nearly equal each other, within and across documents.

    ``docs`` has ``doc_id`` (unique) and ``text``. Lines are split at line
    feeds. Two lines link when their sets of 8-byte shingles overlap by
    ``percent`` or more; equal lines always do, and lines of fewer than 8
    bytes link with equal ones only. The line of the smallest ``doc_id``, then
    the first of that document, is the one to keep of each group.

    Returns, for each line that holds more than white space, ``doc_id``,
    ``line`` (from 0), ``n_chars`` (without outer white space),
    ``first_doc_id`` and ``first_line`` (the line kept of its group) and
    ``kept``. Null and empty texts have no lines, and rows without a
    ``doc_id`` take no part.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    known = stored(texts.mapInArrow(_describe, "doc_id long, line int, n_chars int, item long, keys array<long>"))
    place = F.struct("doc_id", "line")
    distinct = stored(known.groupBy("item").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.first("keys").alias("keys")))
    members = stored(candidate_groups(distinct.select("item", "keys")))
    # The text of one line for each item that has a candidate partner.
    wanted = distinct.join(members.select("item").distinct(), "item", "left_semi").select("item", "first.*")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("item", "line")).alias("lines"))
    found = texts.join(wanted, "doc_id").select("lines", F.split("text", "\n").alias("parts"))
    found = found.select(F.explode(F.transform("lines", lambda x: F.struct(x.item.alias("item"), F.get("parts", x.line).alias("text")))).alias("x"))
    found = found.select("x.*").groupBy("item").agg(F.first("text").alias("text"))
    labels = connected_components(links_within(members.join(found, "item"), _similar(percent)))

    linked = stored(distinct.select("item", "first").join(labels.withColumnRenamed("id", "item"), "item"))
    tops = linked.groupBy("component_id").agg(F.min("first").alias("top"), F.count("*").alias("size"))
    tops = join_groups(linked.select("item", "component_id"), tops, "component_id", "size", linked.count()).select("item", "top")
    groups = stored(distinct.join(tops, "item", "left").select("item", "n", F.coalesce("top", "first").alias("first")))
    lines = join_groups(known.drop("keys"), groups, "item", "n", known.count())
    first = [F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line")]
    return lines.select("doc_id", "line", "n_chars", *first, (F.col("first") == place).alias("kept"))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, min_chars: int = 10) -> DataFrame:
    """``docs`` with one line of each group of :func:`line_groups`.

    Lines of fewer than ``min_chars`` characters stay, as short words recur by
    chance. All columns stay; other lines keep their order. ``n_removed``
    counts the lines taken out and ``text`` is what remains, which is empty
    when every line was a repeat. Null texts stay null.
    """
    gone = line_groups(docs, percent).where(~F.col("kept") & (F.col("n_chars") >= min_chars))
    gone = gone.groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    rest = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    # Nested, so that no column of the table can clash with one made here.
    docs = docs.drop("n_removed")
    joined = docs.select("doc_id", "text", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal lines over the whole ``documents`` table."""
    return line_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
