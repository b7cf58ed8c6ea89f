"""Near-duplicate embeddings by small-world graphs.

Vectors of one label are cut into shards, each with a graph of its own, and
every vector asks every shard of its label. A search only has to connect each
vector to its group; how many links it has is then counted exactly within the
group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.llm.components import connected_components, stored
from tipscope.llm.groups import Union, whole_groups
from tipscope.llm.small_world import SmallWorld

#: Vectors in one shard, and members of a group that are compared in one block.
SHARD, BLOCK = 16_384, 2_048
#: Nodes that a search keeps at first, and queries whose links are checked against brute force.
BEAM, AUDITED = 16, 256


def _groups(table: pa.Table) -> Iterator[pa.Table]:
    values = table.column("group").to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        yield table.slice(first, last - first).combine_chunks()


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _find_links(index: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links that join every query to its group, as positions of a query and an indexed vector.

    A query whose whole beam is linked may have more links than the beam holds;
    it is compared with every indexed vector. For the others the beam doubles
    until a sample of queries shows that no link found by brute force is missing
    from the groups.
    """
    graph, beam = SmallWorld(index), min(BEAM, len(index))
    own = np.arange(len(index)) if np.array_equal(index, queries) else None
    sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    truth = np.argwhere(queries[sample] @ index.T >= least)
    union, links, todo = Union(len(queries) + len(index)), [], np.arange(len(queries))
    # Indexed vectors with the same number are in one group already.
    joined = np.arange(len(index))
    while True:
        full = [todo[:0]]
        for first in range(0, len(todo), 1024):
            part = todo[first : first + 1024]
            ids, near = graph.search(queries[part], beam, None if own is None else own[part])
            linked = (near >= least) & (ids >= 0)
            whole = linked.all(axis=1)
            full.append(part[whole])
            for row, found in np.argwhere(linked & ~whole[:, None]):
                if union.join(part[row], len(queries) + int(ids[row, found])):
                    links.append((part[row], int(ids[row, found])))
        full = np.concatenate(full)
        for first in range(0, len(full), 256):
            part = full[first : first + 256]
            for query, linked in zip(part, queries[part] @ index.T >= least, strict=True):
                ids = np.flatnonzero(linked)
                groups, at = np.unique(joined[ids], return_index=True)
                joined[ids] = groups[:1]
                links += [(query, v) for v in ids[at].tolist() if union.join(query, len(queries) + v)]
        todo = np.setdiff1d(todo, full)
        missed = any(union.root(sample[q]) != union.root(len(queries) + v) for q, v in truth.tolist())
        if not missed or beam >= len(index):
            return iter(links)
        beam = min(2 * beam, len(index))


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``. Vectors
    with a null label, null or zero vectors and those with a null or
    non-finite component link with nothing; nor do vectors of different
    lengths.

    Returns, per vector, ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest ``vec_id`` reachable by links, itself
    included) and ``kept`` (whether that is the vector itself).
    """
    finite = lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    wide = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.where("label is not null and size(embedding) > 0").where(F.forall("embedding", finite))
    # Dividing by the largest component first keeps the squares in range.
    usable = usable.select("vec_id", "label", wide.alias("v")).withColumn("most", F.array_max(F.transform("v", F.abs))).where("most > 0")
    usable = usable.withColumn("v", F.transform("v", lambda x: x / F.col("most")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    units = usable.withColumn("norm", norm).select("vec_id", F.xxhash64("label", F.size("v")).alias("kind"), F.transform("v", lambda x: x / F.col("norm")).alias("v"))
    sizes = units.groupBy("kind").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    units = stored(units.join(sizes, "kind").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards")))

    # Every two shards meet, and each asks the other's graph.
    pairs = units.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("other"))
    low, high = F.least("shard", "other"), F.greatest("shard", "other")
    pairs = pairs.select(F.xxhash64("kind", low, high).alias("group"), (F.col("shard") == low).alias("indexed"), (F.col("shard") == high).alias("asks"), "vec_id", "v")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            for group in _groups(table):
                ids, values = group.column("vec_id").to_numpy(), _matrix(group.column("v"), len(group))
                indexed, asks = (np.flatnonzero(group.column(x).to_numpy()) for x in ("indexed", "asks"))
                both = [(indexed, asks)] if np.array_equal(indexed, asks) else [(indexed, asks), (asks, indexed)]
                for index, queries in both if len(indexed) and len(asks) else []:
                    found = np.array(list(_find_links(values[index], values[queries], least)), np.int64).reshape(-1, 2)
                    yield pa.record_batch([pa.array(ids[queries[found[:, 0]]]), pa.array(ids[index[found[:, 1]]])], names=["a", "b"])

    links = pairs.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long")
    labels = stored(connected_components(links).withColumnRenamed("id", "vec_id"))
    counts = _count_links(units.select("vec_id", "v").join(labels, "vec_id"), least)
    found = vectors.select("vec_id").join(labels, "vec_id", "left").join(counts, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """Number of links of each member of a component.

    In most groups of near copies the angles to one member are so small that
    every two must be linked; then the group's size is the answer. Other groups
    are compared block by block.
    """
    first = members.where("vec_id = component_id").select("component_id", F.col("v").alias("centre"))
    cosine = F.aggregate(F.zip_with("v", "centre", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    angles = members.join(first, "component_id").select("component_id", F.acos(F.least(cosine, F.lit(1.0))).alias("angle"))
    sizes = angles.groupBy("component_id").agg(F.count("*").alias("n"), F.max("angle").alias("angle"))
    # Rounding moves an angle by far less than the margin.
    sizes = sizes.withColumn("tight", 2 * F.col("angle") < float(np.arccos(least)) - 1e-6)
    members = members.join(sizes.drop("angle"), "component_id")
    tight = members.where("tight").select("vec_id", (F.col("n") - 1).alias("n_links"))
    blocks = F.ceil(F.col("n") / BLOCK)
    loose = members.where("not tight").withColumn("own", F.pmod(F.xxhash64("vec_id"), blocks))
    loose = loose.select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    loose = loose.select(F.xxhash64("component_id", low, high).alias("group"), (F.col("own") == low).alias("low"), (F.col("own") == high).alias("high"), "vec_id", "v")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            for group in _groups(table):
                ids, values = group.column("vec_id").to_numpy(), _matrix(group.column("v"), len(group))
                low, high = (np.flatnonzero(group.column(x).to_numpy()) for x in ("low", "high"))
                linked = values[low] @ values[high].T >= least
                n = np.zeros(len(ids), np.int64)
                if len(low) == len(ids) == len(high):
                    n = linked.sum(axis=1) - np.diag(linked)
                else:
                    n[low], n[high] = linked.sum(axis=1), linked.sum(axis=0)
                yield pa.record_batch([pa.array(ids), pa.array(n)], names=["vec_id", "n_links"])

    compared = loose.repartition("group").sortWithinPartitions("group").mapInArrow(count, "vec_id long, n_links long")
    return tight.union(compared).groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table, at a cosine of 0.93."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
