"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Candidates are stored in blocks along a Hilbert curve, so that a block holds
rows close to each other, with the smallest and largest value of every
dimension. Interval arithmetic on those tells which scores an anchor can find
in a block at all; an anchor reads only blocks whose scores can fall into one
of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tipscope.llm.components import stored
from tipscope.llm.groups import whole_groups
from tipscope.llm.vector_search import integer_vectors

#: Candidates in one block.
BLOCK_ROWS = 2048
#: Dimensions that the curve runs through, and its steps in each of them as a power of two.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Anchors that look through the blocks' ranges together.
ANCHORS_PER_TASK = 256
#: Beyond every score.
FAR = 1 << 62

_BLOCKS = "block long, size int, ids binary, labels binary, anchors binary, vectors binary, low array<long>, high array<long>, kinds array<long>"
_ANCHORS = "vec_id long, label long, size int, values array<long>, windows array<struct<target: long, low: long, high: long>>"
_REQUESTS = "block long, ids binary, labels binary, vectors binary, windows binary"
_FOUND = "anchor_id long, target long, vec_id long, score long"


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of cells in a grid with ``2 ** bits`` steps in each dimension.

    ``cells`` has a row for each cell. Neighbours on the curve are neighbours
    in the grid.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    # From coarse to fine, turn each cell's part of the grid the way the curve enters it.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            if k:
                axes[k] = axis ^ swapped
    # The curve visits the parts of each level in the order of a Gray code.
    position = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            position = position << 1 | parity
    return position


def _curve(rows: DataFrame) -> DataFrame:
    """Add ``place``, each row's position on a curve through its first dimensions."""
    bounds = rows.agg(*[f(F.get("values", F.lit(k))) for k in range(CURVE_DIMENSIONS) for f in (F.min, F.max)]).first()
    low, high = (np.array([x or 0 for x in bounds[k::2]], float) for k in (0, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.zeros((len(batch), CURVE_DIMENSIONS))
            values, offsets = batch.column("values").flatten().to_numpy(), batch.column("values").offsets.to_numpy()
            offsets = offsets - offsets[0]
            for k in range(CURVE_DIMENSIONS):
                has = np.flatnonzero(np.diff(offsets) > k)
                first[has, k] = values[offsets[has] + k]
            cells = ((first - low) / np.maximum(high - low, 1) * ((1 << CURVE_BITS) - 1)).clip(0, (1 << CURVE_BITS) - 1)
            yield batch.append_column("place", pa.array(hilbert_positions(cells.astype(np.int64), CURVE_BITS)))

    return rows.mapInArrow(place, f"{', '.join(f'{n} {t}' for n, t in rows.dtypes)}, place long")


def _blocks(rows: DataFrame) -> DataFrame:
    """Store ``rows`` (``vec_id``, ``label``, ``values``, ``is_anchor``) in blocks along the curve, a row for each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            blocks = table.column("block").to_numpy()
            edges = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                part = table.slice(first, last - first).combine_chunks()
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                values = part.column("values").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
                row = {"block": int(blocks[first]), "size": values.shape[1], "ids": ids.tobytes(), "labels": labels.tobytes()}
                row |= {"anchors": np.array(part.column("is_anchor").to_pylist(), np.uint8).tobytes(), "vectors": values.tobytes()}
                row |= {"low": values.min(axis=0).tolist(), "high": values.max(axis=0).tolist(), "kinds": np.unique(labels).tolist()}
                yield pa.RecordBatch.from_pylist([row], _arrow(_BLOCKS))

    # Equal vectors share a place; their ids spread them over tasks.
    order = [F.size("values"), "place", F.xxhash64("vec_id"), "vec_id"]
    placed = stored(_curve(rows)).repartitionByRange(*order).sortWithinPartitions(*order)
    # Numbers in a task start at a multiple of the block's size, so blocks never cross tasks.
    number = F.floor(F.monotonically_increasing_id() / BLOCK_ROWS)
    numbered = placed.withColumn("number", number).withColumn("block", F.xxhash64("number", F.size("values")))
    return stored(numbered.select("block", "vec_id", "label", "values", "is_anchor").mapInArrow(pack, _BLOCKS))


def _arrow(ddl: str) -> pa.Schema:
    """Arrow schema of the flat types used here."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _array(data: bytes, width: int = 0) -> np.ndarray:
    values = np.frombuffer(data, np.int64)
    return values.reshape(-1, width) if width else values


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point is faster and exact as long as sums stay below 2^53."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if most < 1 << 53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def _first_look(blocks: DataFrame, k: int) -> DataFrame:
    """Every anchor with a window for its ``k`` best rows of the same label.

    The window begins at the k-th best score in the anchor's own block, which
    the k best of all rows can't be below.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors = _array(row["ids"]), _array(row["labels"]), _array(row["vectors"], row["size"])
                asks = np.flatnonzero(np.frombuffer(row["anchors"], np.uint8))
                if not len(asks):
                    continue
                scores = _scores(vectors[asks], vectors)
                scores[(labels[asks][:, None] != labels) | (ids[asks][:, None] == ids)] = -FAR
                floor = np.partition(scores, -k, axis=1)[:, -k] if k <= len(ids) else np.full(len(asks), -FAR)
                windows = [[{"target": 0, "low": x, "high": FAR}] for x in floor.tolist()]
                columns = [pa.array(ids[asks]), pa.array(labels[asks]), pa.array([row["size"]] * len(asks), pa.int32())]
                window = pa.list_(pa.struct([("target", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]))
                columns += [pa.array(vectors[asks].tolist(), pa.list_(pa.int64())), pa.array(windows, window)]
                yield pa.record_batch(columns, names=["vec_id", "label", "size", "values", "windows"])

    return blocks.select("size", "ids", "labels", "anchors", "vectors").mapInArrow(run, _ANCHORS)


def _choose_blocks(blocks: DataFrame, anchors: DataFrame, same_label: bool) -> DataFrame:
    """For every block, the anchors with a window that scores in the block can reach.

    Anchors are dealt to tasks, and every block's ranges, but not its rows, pass
    each of them.
    """
    shares = max(1, min(-(-anchors.count() // ANCHORS_PER_TASK), int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    asked = anchors.select(
        "size", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).alias("share"), F.lit(0).alias("turn"), F.col("vec_id").alias("id"), F.array("label").alias("kinds"),
        F.col("values").alias("low"), F.flatten(F.transform("windows", lambda w: F.array(w.target, w.low, w.high))).alias("high"))
    ranges = blocks.select(
        "size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"), F.lit(1).alias("turn"), F.col("block").alias("id"), "kinds", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, ready = None, [], None
        for batch in batches:
            for size, share, turn, id_, kinds, low, high in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if key != (size, share):
                    key, waiting, ready = (size, share), [], None
                if turn == 0:
                    waiting.append((id_, kinds[0], low, high))
                    continue
                if not waiting:
                    continue
                if ready is None:
                    widest = max(len(w[3]) for w in waiting)
                    never = [0, 1, 0] * (widest // 3)
                    ids, labels = (np.array([w[k] for w in waiting], np.int64) for k in (0, 1))
                    vectors = np.array([w[2] for w in waiting], np.int64).reshape(len(waiting), -1)
                    windows = np.array([w[3] + never[len(w[3]) :] for w in waiting], np.int64).reshape(len(waiting), -1, 3)
                    up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
                    ready = True
                low, high = np.array(low, float), np.array(high, float)
                most, least = up @ high + down @ low, up @ low + down @ high
                # Rounding of very large sums must not hide a block.
                most, least = most + np.abs(most) * 1e-9, least - np.abs(least) * 1e-9
                reached = ((windows[:, :, 1] <= most[:, None]) & (windows[:, :, 2] >= least[:, None]) & (windows[:, :, 1] <= windows[:, :, 2])).any(axis=1)
                reached &= np.isin(labels, kinds) if same_label else (labels != kinds[0]) | (len(kinds) > 1)
                if reached.any():
                    parts = [x[reached].tobytes() for x in (ids, labels, vectors, windows)]
                    yield pa.record_batch([pa.array([id_]), *[pa.array([x], pa.binary()) for x in parts]], names=["block", "ids", "labels", "vectors", "windows"])

    both = asked.union(ranges).repartition("size", "share").sortWithinPartitions("size", "share", "turn")
    return both.mapInArrow(run, _REQUESTS)


def _read_blocks(blocks: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For every anchor and window, the ``k`` best rows of each block that it reads: ``anchor_id``, ``target``, ``vec_id``, ``score``."""
    requests = _choose_blocks(blocks, anchors, same_label)
    rows = blocks.select("block", F.lit(0).alias("turn"), "size", "ids", "labels", "vectors", F.lit(None).cast("binary").alias("windows"))
    asked = requests.select("block", F.lit(1).alias("turn"), F.lit(0).alias("size"), "ids", "labels", "vectors", "windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if at["turn"] == 0:
                    size, ids, labels = at["size"], _array(at["ids"]), _array(at["labels"])
                    vectors = _array(at["vectors"], size)
                    continue
                asks, kinds = _array(at["ids"]), _array(at["labels"])
                windows = _array(at["windows"]).reshape(len(asks), -1, 3)
                scores = _scores(_array(at["vectors"], size), vectors)
                usable = (kinds[:, None] == labels) == same_label
                usable &= asks[:, None] != ids
                found = []
                for anchor in range(len(asks)):
                    lowest, highest = windows[anchor, :, 1].min(), windows[anchor, :, 2].max()
                    near = np.flatnonzero(usable[anchor] & (scores[anchor] >= lowest) & (scores[anchor] <= highest))
                    near = near[np.lexsort((ids[near], -scores[anchor, near]))]
                    falling = -scores[anchor, near]
                    for target, low, high in windows[anchor].tolist():
                        first, last = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -low, "right")
                        found += [(asks[anchor], target, ids[r], scores[anchor, r]) for r in near[first : min(last, first + k)]]
                columns = np.array(found, np.int64).reshape(-1, 4).T
                yield pa.record_batch([pa.array(c) for c in columns], names=["anchor_id", "target", "vec_id", "score"])

    # A block's rows come first, then all requests for them.
    both = rows.union(asked).repartition("block").sortWithinPartitions("block", "turn")
    return both.mapInArrow(run, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` that ``is_anchor`` picks.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``.
    Components are multiplied by ``scale`` and rounded down, and rows are scored
    by their inner product with the anchor, higher ones first, ties by
    ``vec_id``. An anchor's positives are its first ``positives`` other rows
    of the same label. Each has as negatives the first ``negatives`` rows of
    other labels that score from ``least_percent`` to ``most_percent`` of the
    positive's score: close, but not so close that they are likely unlabelled
    positives. A positive without such a row returns nothing, as does one with
    a negative score.

    Rows with a null label or id, and vectors that are null or empty or hold a
    null or non-finite component, take no part; vectors of different lengths
    don't meet. Inner products must stay below 2^62.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    # The label and the choice of anchors travel in the id's place.
    named = F.struct("vec_id", F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = vectors.where("label is not null and vec_id is not null").select(named.alias("vec_id"), "embedding")
    rows = integer_vectors(usable, scale).select("vec_id.*", "values")
    blocks = _blocks(rows)

    anchors = stored(_first_look(blocks, positives))
    best = stored(_best(_read_blocks(blocks, anchors, True, positives), positives))
    best = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("target"))
    percent = lambda share, up: f"(share + {99 if up else 0} - pmod(share + {99 if up else 0}, 100)) div 100".replace("share", f"({share} * target)")
    windows = best.select("anchor_id", "target").distinct().withColumn("low", F.expr(percent(least_percent, True))).withColumn("high", F.expr(percent(most_percent, False)))
    windows = windows.where("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("target", "low", "high")).alias("windows"))
    asking = stored(anchors.drop("windows").join(windows, "vec_id"))
    found = _best(_read_blocks(blocks, asking, False, negatives), negatives)
    return best.join(found, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("target").alias("positive_score"), F.col("score").alias("negative_score"))
