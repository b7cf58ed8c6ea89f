"""Compressed token files: Huffman-coded ids in independent blocks.

A token file is a folder with two Parquet tables. ``codebook`` has the code
length of every id that occurs. ``blocks`` has one row per block of whole
documents in ascending ``doc_id`` order: the documents' ids and token counts,
the coded bits, and a bit offset for every ``STRIDE`` ids. A reader needs the
codebook and one block to decode any document of that block.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipscope.llm.components import stored
from tipscope.llm.huffman import STRIDE, Code, code_lengths
from tipscope.llm.tokens import encode_slices, encoder, tokenizer_text
from tipscope.session import output_path

#: Coded bytes after which a block is closed.
BLOCK_BYTES = 1 << 20
#: Ids coded in one go.
CHUNK_IDS = 1 << 20

_BLOCKS = "part int, block int, doc_ids array<long>, counts array<long>, n_bytes array<long>, offsets array<int>, payload binary"


def _ids(column: pa.Array, dtype: np.dtype) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of an Arrow column of id strings, with their ids and each row's first id."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_IDS * dtype.itemsize, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first] : offsets[last]].view(dtype)
        yield first, last, part.astype(np.int64), (offsets[first : last + 1] - offsets[first]) // dtype.itemsize
        first = last


def write_token_file(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every whole text of ``docs`` and write the token file ``path``.

    ``docs`` has ``doc_id`` and ``text``. Each document is followed by the end
    id; a null or empty text is the end id alone. Rows with the same
    ``doc_id`` are all kept, side by side. An empty table gives a file
    without blocks.
    """
    spec = tokenizer_text(tokenizer)
    dtype = encoder(spec).dtype

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids in encode_slices(spec, batch.column("text")):
                yield pa.record_batch([batch.column("doc_id").slice(first, len(ids)), ids.cast(pa.binary())], names=["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, ids, _ in _ids(batch.column("ids"), dtype):
                found = np.bincount(ids, minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    tokens = stored(docs.select("doc_id", "text").mapInArrow(tokenize, "doc_id long, ids binary"))
    # At most one row for each id of the vocabulary.
    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    weights = np.zeros(int(counts.id.max()) + 1 if len(counts) else 0, np.int64)
    weights[counts.id] = counts.n
    lengths = code_lengths(weights)
    used = np.flatnonzero(lengths)
    spark = docs.sparkSession
    book = pa.table({"id": pa.array(used), "length": pa.array(lengths[used].astype(np.int32))})
    spark.createDataFrame(book).coalesce(1).write.parquet(f"{path}/codebook")

    # Bounds of equal shares of the ids, so that the coded texts are shuffled once and never sampled.
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), 10_000))
    bounds = tokens.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.array(sorted({int(x) for x in bounds}), np.int64)

    def code_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            part = np.searchsorted(bounds, pc.fill_null(doc_ids, np.iinfo(np.int64).min).to_numpy())
            for first, last, ids, where in _ids(batch.column("ids"), dtype):
                bits, within = code.encode(ids, where)
                offsets = [within[a:b:STRIDE] for a, b in zip(where[:-1], where[1:], strict=True)]
                columns = {
                    "part": pa.array(part[first:last], pa.int32()),
                    "doc_id": doc_ids.slice(first, last - first),
                    "n": pa.array(np.diff(where)),
                    "offsets": pa.array(offsets, pa.list_(pa.int32())),
                    "bits": pa.array(bits, pa.binary()),
                }
                yield pa.record_batch(list(columns.values()), names=list(columns))

    coded = tokens.mapInArrow(code_documents, "part int, doc_id long, n long, offsets array<int>, bits binary")
    ordered = coded.repartition(len(bounds) + 1, "part").sortWithinPartitions("part", "doc_id")
    ordered.mapInArrow(_build_blocks, _BLOCKS).write.parquet(f"{path}/blocks")


def _block(rows: list[pa.RecordBatch], part: int, block: int) -> pa.RecordBatch:
    """One block of coded documents."""
    table = pa.Table.from_batches(rows).combine_chunks()
    doc_ids, counts, offsets, bits = (pa.concat_arrays(table.column(x).chunks) for x in ("doc_id", "n", "offsets", "bits"))
    in_one_row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    columns = {
        "part": pa.array([part], pa.int32()),
        "block": pa.array([block], pa.int32()),
        "doc_ids": in_one_row(doc_ids),
        "counts": in_one_row(counts),
        "n_bytes": in_one_row(pc.binary_length(bits).cast(pa.int64())),
        "offsets": in_one_row(offsets.flatten()),
        "payload": pa.array([b"".join(bits.to_pylist())], pa.binary()),
    }
    return pa.record_batch(list(columns.values()), names=list(columns))


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents that come ordered by part; a task holds one open block at a time."""
    held: list[pa.RecordBatch] = []
    part = block = size = 0
    for batch in batches:
        while batch.num_rows:
            parts = batch.column("part").to_numpy()
            if held and parts[0] != part:
                yield _block(held, part, block)
                held, size = [], 0
            if parts[0] != part:
                part, block = int(parts[0]), 0
            ends = size + np.cumsum(pc.binary_length(batch.column("bits")).to_numpy(), dtype=np.int64)
            last = int(min(np.searchsorted(parts, part, side="right"), np.searchsorted(ends, BLOCK_BYTES) + 1))
            held.append(batch.slice(0, last))
            size, batch = int(ends[last - 1]), batch.slice(last)
            if size >= BLOCK_BYTES:
                yield _block(held, part, block)
                held, size, block = [], 0, block + 1
    if held:
        yield _block(held, part, block)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book.id.max()) + 1 if len(book) else 0, np.int64)
    lengths[book.id] = book.length
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.select("part", "block", total.alias("n"))
    # One row for each part, however many blocks it has.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    within = before(Window.partitionBy("part").orderBy("block"))
    starts = sizes.select("part", "block", within.alias("block_start")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("block_start") + F.col("part_start")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                counts, n_bytes = (get(x).values.to_numpy() for x in ("counts", "n_bytes"))
                segments = -(-counts // STRIDE)
                first = np.cumsum(segments) - segments
                nth = np.arange(segments.sum()) - np.repeat(first, segments)
                begin = np.repeat((np.cumsum(n_bytes) - n_bytes) * 8, segments) + get("offsets").values.to_numpy()
                ids = code.decode(get("payload").as_py(), begin, np.minimum(np.repeat(counts, segments) - nth * STRIDE, STRIDE))
                ends = np.cumsum(counts)
                raw = ids.astype("<u4").tobytes()
                texts = pa.array([raw[4 * (b - n) : 4 * b] for b, n in zip(ends, counts, strict=True)], pa.binary())
                yield pa.record_batch(
                    [get("doc_ids").values, pa.array(ends - counts + get("start").as_py()), pa.array(counts), texts],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as a token file and describe each document read back.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32
    of the document's ids.
    """
    path = output_path(spark, f"tokens-{uuid.uuid4().hex}")
    write_token_file(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    read = read_token_file(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
