"""Exact top-k search over integer vectors with a bit-sliced index.

The index keeps, for every component, one bitmap per binary digit: bit ``r``
of a slice belongs to row ``r``. A query adds up the slices with bitwise
operations, which scores all rows of a block at once, finds its best rows from
the most significant digit of the sums downward, and computes exact scores only
for rows that the digits left out of the index could still lift.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipscope.llm.components import stored
from tipscope.llm.groups import whole_groups

#: Indexed rows in a block, and queries that visit a block together.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 1_024
#: Lowest binary digits that the index leaves out.
DROPPED_BITS = 2


class SlicedIndex:
    """Bit slices of a block of integer vectors."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.low = int(values.min())
        coarse = (values - self.low) >> DROPPED_BITS
        self.bits = max(1, int(coarse.max()).bit_length())
        rows = -(-len(values) // 64) * 64
        planes = np.zeros((values.shape[1], self.bits, rows), np.uint8)
        for bit in range(self.bits):
            planes[:, bit, : len(values)] = ((coarse >> bit) & 1).T
        self.slices = np.packbits(planes, axis=2, bitorder="little").view(np.uint64)
        self.valid = np.packbits(np.arange(rows) < len(values), bitorder="little").view(np.uint64)

    def _sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Digits of every row's sum of ``|q| * coarse value``, least significant first.

        A negative weight counts the distance from the largest coarse value
        instead, which ranks rows alike.
        """
        weights = np.abs(query)
        flip = np.where(query < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
        columns: dict[int, list[np.ndarray]] = {}
        for digit in range(int(weights.max()).bit_length()):
            used = np.flatnonzero((weights >> digit) & 1)
            part = self.slices[used] ^ flip[used, None, None]
            for bit in range(self.bits):
                columns.setdefault(digit + bit, []).append(part[:, bit])
        out, place = [], 0
        while place <= max(columns, default=-1):
            stack = np.concatenate(columns.get(place, [self.valid[None, :] & np.uint64(0)]))
            while len(stack) > 1:
                n = max(1, len(stack) // 3)
                a, b = stack[:n], stack[n : 2 * n]
                c = stack[2 * n : 3 * n] if len(stack) >= 3 else np.zeros_like(a)
                half = a ^ b
                columns.setdefault(place + 1, []).append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, stack[3 * n :]])
            out.append(stack[0])
            place += 1
        return out

    def best(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` with the largest inner products."""
        if k >= len(self.values) or not query.any():
            return np.arange(len(self.values))
        digits = self._sums(query)
        # The k-th largest sum, one digit at a time.
        level, sure, tied = 0, 0, self.valid
        for place in reversed(range(len(digits))):
            ones = tied & digits[place]
            n = int(np.bitwise_count(ones).sum())
            if sure + n >= k:
                tied, level = ones, level | (1 << place)
            else:
                sure, tied = sure + n, tied & ~digits[place]
        # What the dropped digits can add to a sum.
        level -= int(np.abs(query).sum() * ((1 << DROPPED_BITS) - 1)) >> DROPPED_BITS
        above, equal = self.valid & np.uint64(0), self.valid
        for place in reversed(range(len(digits))) if level > 0 else ():
            if level >> place & 1:
                equal = equal & digits[place]
            else:
                above, equal = above | (equal & digits[place]), equal & ~digits[place]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def _packed(rows: DataFrame, per_block: int) -> DataFrame:
    """Blocks of up to about ``per_block`` vectors of one length, each block in a row."""
    sizes = rows.groupBy("size").agg(F.ceil(F.count("*") / per_block).alias("blocks"))
    placed = rows.join(sizes, "size").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    placed = placed.withColumn("group", F.xxhash64("size", "block"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            groups = table.column("group").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]])
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                part = table.slice(first, last - first).combine_chunks()
                values = part.column("values").combine_chunks().flatten().to_numpy()
                yield pa.record_batch(
                    [
                        pa.array([part.column("size")[0].as_py()], pa.int32()),
                        pa.array([part.column("block")[0].as_py()], pa.int64()),
                        pa.array([part.column("vec_id").to_numpy().astype(np.int64).tobytes()]),
                        pa.array([values.astype(np.int64).tobytes()]),
                    ],
                    names=["size", "block", "ids", "vectors"],
                )

    placed = placed.select("group", "size", "block", "vec_id", "values").repartition("group").sortWithinPartitions("group")
    return stored(placed.mapInArrow(pack, "size int, block long, ids binary, vectors binary"))


def largest_inner_products(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For every query, the ``k`` rows with the largest integer inner product.

    Both tables have ``vec_id`` and ``values`` (array of long, without nulls,
    each below 2^31 in size). A row is not a result for a query with its own
    ``vec_id``. Only vectors of equal length are compared. Every block of
    queries meets every block of rows, and only each block's best rows leave
    it.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores rank by ``vec_id``. With fewer than ``k`` other rows, all return.
    """
    size = F.size("values").alias("size")
    blocks = _packed(rows.select("vec_id", "values", size), BLOCK_ROWS)
    asked = _packed(queries.select("vec_id", "values", size), BLOCK_QUERIES)
    asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[x], np.int64) for x in ("ids", "query_ids"))
                values = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                index = SlicedIndex(values)
                found = []
                for query_id, query in zip(query_ids, np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1), strict=True):
                    near = index.best(query, k + 1)
                    near = near[ids[near] != query_id]
                    scores = values[near] @ query
                    top = np.lexsort((ids[near], -scores))[:k]
                    found.append((np.full(len(top), query_id), ids[near[top]], scores[top]))
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    pairs = blocks.join(asked, "size").repartition(F.xxhash64("ids", "query_ids"))
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``values``: each component times ``scale``, rounded down.

    Vectors that are null or empty or hold a null or non-finite component are
    left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where("size(embedding) > 0").where(F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
    return usable.select("vec_id", whole.alias("values"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in ``embeddings`` for every vector whose id is divisible by 100."""
    rows = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return largest_inner_products(rows, rows.where("vec_id % 100 = 0"))
