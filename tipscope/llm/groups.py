"""Bounded groups of items that share a key, and links found inside them.

Locality-sensitive banding gives every item several keys; items that share
one are candidates. A key shared by many items is split into blocks, and each
pair of blocks forms a group, so every two items with a common key still
meet, while no group holds more than ``2 * block`` items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items in one block of a key's items.
BLOCK = 1024


def candidate_groups(keys: DataFrame, block: int = BLOCK) -> DataFrame:
    """Groups of items with a common key.

    ``keys`` has one row per item: ``item`` (long) and ``keys`` (array of
    long). Returns ``group`` and ``item``. Groups with the same items, as the
    bands of near copies give again and again, are returned once.
    """
    rows = keys.select("item", F.explode(F.array_distinct("keys")).alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("item"), blocks).cast("int")
    small = rows.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
    parts = small.select(
        "item",
        "key",
        "own",
        F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("other"),
    )
    met = parts.groupBy("key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")).agg(
        F.array_sort(F.collect_set("item")).alias("items")
    )
    distinct = met.where(F.size("items") > 1).select("items").distinct()
    return distinct.select(F.xxhash64("items", F.lit(1)).alias("group"), F.explode("items").alias("item"))


def whole_groups(batches: Iterable[pa.RecordBatch], column: str = "group") -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that each table holds whole groups only."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column(column).to_numpy()
        changes = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        if kept and kept[-1].column(column)[-1].as_py() != groups[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        if len(changes):
            cut = int(changes[-1])
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept, batch = [], batch.slice(cut)
        kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


class Union:
    """Union-find over the few items of one group."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        """Join the sets of two items; False if they were joined before."""
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


def links_within(members: DataFrame, find: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links found inside each group, as ``a`` and ``b``.

    ``members`` has ``group``, ``item`` and whatever ``find`` reads. ``find``
    gets an Arrow table of whole groups, one after the other, and gives pairs
    of items. It need not give links between items that others already join.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            pairs = np.array(list(find(table)), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return members.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long")
