"""Near-duplicate documents by SetSketch.

A document is the set of its 5-word shingles. Equal sets collapse first, so a
text copied a million times costs one sketch. Each distinct set's sketch is
cut into bands; sets that agree in a band meet in a bounded group, where the
sketches' joint likelihood picks the pairs worth comparing and the full sets
decide. Links then join into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.llm.components import connected_components, stored
from tipscope.llm.groups import Union, candidate_groups, links_within
from tipscope.llm.hashing import chunks, distinct_per_row, set_fingerprints, text_bytes, word_shingles
from tipscope.llm.setsketch import REGISTERS, band_keys, similarity_reaches, sketches

#: Registers in one band: 21 bands of 6 miss a pair of similarity 0.85 once in 20,000.
BAND_ROWS = 6


def _sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        part = offsets[first : last + 1]
        hashes, where = word_shingles(data[part[0] : part[-1]], part - part[0])
        yield first, last, *distinct_per_row(hashes, where)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, hashes, where in _sets(batch.column("text")):
            one, two = set_fingerprints(hashes, where)
            keys = band_keys(sketches(hashes, where), BAND_ROWS)
            keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            yield pa.record_batch(
                [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(where)), pa.array(one), pa.array(two), keys],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )


def similar_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose 5-word shingle sets overlap by ``percent`` or more.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Two documents link when ``100 * |A and B| >= percent * |A or B|`` for
    their sets of distinct shingles, with A-Z read as a-z and words separated
    by ASCII white space. A text of one to four words is one shingle. A null
    or blank text has no shingles and links with nothing, not even another
    blank one.

    Returns, per document, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable by links) and ``kept`` (whether that is the
    document itself). An empty table gives an empty result.
    """
    level = percent / 100 - 4 * math.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)

    def find(table: pa.Table) -> Iterator[tuple[int, int]]:
        groups, items = table.column("group").to_numpy(), table.column("item").to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]])
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            parts = [(h, w) for _, _, h, w in _sets(table.column("text").slice(first, last - first))]
            sets = [h[a:b] for h, w in parts for a, b in zip(w[:-1], w[1:], strict=True)]
            registers = np.concatenate([sketches(h, w) for h, w in parts])
            sizes = np.array([len(s) for s in sets], float)
            union = Union(len(sets))
            for i in range(len(sets) - 1):
                rest = registers[i + 1 :]
                above, below = (registers[i] > rest).sum(axis=1), (registers[i] < rest).sum(axis=1)
                near = similarity_reaches(REGISTERS - above - below, below, above, sizes[i], sizes[i + 1 :], level)
                for j in np.flatnonzero(near) + i + 1:
                    if union.root(i) != union.root(j):
                        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                            union.join(i, j)
                            yield items[first + i], items[first + j]

    texts = docs.select("doc_id", "text")
    known = stored(
        texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")
    )
    classes = known.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    firsts = known.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = candidate_groups(firsts.select(F.col("doc_id").alias("item"), "keys"))
    members = members.join(texts.withColumnRenamed("doc_id", "item"), "item")
    labels = connected_components(links_within(members, find))
    classes = classes.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
    classes = classes.select("set_a", "set_b", F.coalesce("component_id", "first_id").alias("component_id"))
    found = known.drop("keys").join(classes, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, at a similarity of 0.85."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
