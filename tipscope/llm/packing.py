"""Best-fit packing of documents into training sequences of several permitted lengths.

Best-fit packing looks at every piece in turn, yet it sees only lengths. So the
plan is made from the count of pieces of each length, a table bounded by the
longest permitted sequence and not by the corpus: it places whole runs of
equal pieces into whole runs of equal bins. Spark then numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipscope.llm.components import stored
from tipscope.llm.tokens import count_tokens

#: Groups in which the pieces of one length are numbered, so that a common length is not one task.
NUMBERING_GROUPS = 64


def _pack(lengths: Sequence[tuple[int, int]], capacities: Sequence[int], largest: int):
    """Best-fit decreasing over ``(length, count)`` runs, opening bins of at most ``largest`` if they hold the piece.

    Returns runs of placements (length, first piece, first bin, pieces,
    offset in the bin) and the bins' contents as (first bin, bins, tokens).
    """
    placed: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int, int]]] = {}  # free tokens -> runs of (first bin, bins, used)
    free: list[int] = []
    bins = 0

    def put_back(left: int, run: tuple[int, int, int]) -> None:
        if left not in room:
            room[left] = []
            insort(free, left)
        heapq.heappush(room[left], run)

    for length, count in sorted(lengths, reverse=True):
        piece = 0
        while count:
            at = bisect_left(free, length)
            if at == len(free):
                # Least cost: the smallest permitted bin that this policy opens for such a piece.
                size = next(c for c in capacities if c >= max(length, largest) or c == capacities[-1])
                each = size // length
                full, rest = divmod(count, each)
                for k in range(each if full else 0):
                    placed.append((length, piece + k * full, bins, full, k * length))
                if full:
                    put_back(size - each * length, (bins, full, each * length))
                    bins += full
                for k in range(rest):
                    placed.append((length, piece + each * full + k, bins, 1, k * length))
                if rest:
                    put_back(size - rest * length, (bins, 1, rest * length))
                    bins += 1
                break
            left = free[at]
            first, n, used = heapq.heappop(room[left])
            if not room[left]:
                del room[left], free[at]
            now = min(n, count)
            placed.append((length, piece, first, now, used))
            put_back(left - length, (first, now, used + length))
            if n > now:
                put_back(left, (first + now, n - now, used))
            piece, count = piece + now, count - now
    return placed, [run for runs in room.values() for run in runs]


def plan_bins(lengths: Sequence[tuple[int, int]], capacities: Sequence[int], bin_cost: int = 0):
    """Cheapest packing of ``(length, count)`` runs into bins of the permitted ``capacities``.

    A bin costs its capacity plus ``bin_cost`` tokens. The capacities are
    optimised jointly: each is tried as the size to open for pieces that fit
    it, every bin is then cut down to the smallest capacity that holds its
    contents, and the cheapest total wins. Returns the placements of
    :func:`_pack` with each bin's final capacity added.
    """
    capacities = sorted(capacities)
    fitted = lambda used: capacities[bisect_left(capacities, used)]
    best = None
    for largest in capacities:
        placed, bins = _pack(lengths, capacities, largest)
        cost = sum(n * (fitted(used) + bin_cost) for _, n, used in bins)
        if best is None or cost < best[0]:
            best = cost, placed, bins
    _, placed, bins = best
    bins = sorted(bins)
    starts = [first for first, _, _ in bins]
    plan = []
    for length, piece, first, n, offset in placed:
        # A run of placements may have been split between bins that filled up differently later.
        at = bisect_left(starts, first + 1) - 1
        end = first + n
        while first < end:
            here = min(end, bins[at][0] + bins[at][1])
            plan.append((length, piece, here - first, first, offset, fitted(bins[at][2])))
            piece, first, at = piece + here - first, here, at + 1
    return plan


def pack(docs: DataFrame, capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192), bin_cost: int = 0) -> DataFrame:
    """Assign every token of every document to a sequence of a permitted length.

    ``docs`` has ``doc_id`` and ``n_tokens``. A document longer than the
    largest capacity is cut into pieces of that capacity and a shorter last
    one; no other document is cut, and no token is dropped. Repeated rows are
    packed once for each row.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    first token in the document), ``n_tokens``, ``bin_id`` (from 0),
    ``bin_offset`` (its first token in the sequence) and ``capacity`` (the
    sequence's length). Documents without tokens (also null counts) need no
    place and come back with a null ``bin_id``.
    """
    largest = max(capacities)
    n = F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(n / largest) - 1, F.lit(0)).cast("int")
    pieces = docs.select("doc_id", n.alias("n"), F.posexplode(F.sequence(F.lit(0), last)).alias("piece", "_"))
    pieces = pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * largest).alias("start"),
        F.least(F.col("n") - F.col("piece").cast("long") * largest, F.lit(largest)).alias("n_tokens"),
    )
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).cast("int")
    pieces = stored(pieces.withColumn("part", part))
    counts = pieces.where("n_tokens > 0").groupBy("n_tokens", "part").agg(F.count("*").alias("n"))
    # One row for each length at most, so the plan's input is as small for any corpus.
    totals = counts.groupBy("n_tokens").agg(F.sum("n")).collect()
    plan = plan_bins([tuple(r) for r in totals], capacities, bin_cost) if totals else []
    spark = docs.sparkSession
    places = spark.createDataFrame(
        plan or [], "n_tokens long, first_piece long, pieces long, first_bin long, bin_offset long, capacity int"
    )
    before = Window.partitionBy("n_tokens").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy("n_tokens", "part").orderBy("doc_id", "piece")) - 1
    numbered = pieces.withColumn("within", within).join(offsets, ["n_tokens", "part"], "left")
    numbered = numbered.withColumn("rank", F.col("within") + F.col("before"))
    # Each length's runs in order; a piece takes the last run that begins at or before it.
    runs = places.groupBy("n_tokens").agg(
        F.array_sort(F.collect_list(F.struct("first_piece", "first_bin", "bin_offset", "capacity"))).alias("runs")
    )
    run = F.element_at(F.filter("runs", lambda r: r.first_piece <= F.col("rank")), -1)
    placed = numbered.join(runs, "n_tokens", "left").withColumn("run", run)
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "n_tokens",
        (F.col("run.first_bin") + F.col("rank") - F.col("run.first_piece")).alias("bin_id"),
        F.col("run.bin_offset").alias("bin_offset"),
        F.col("run.capacity").alias("capacity"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 512 to 8,192 tokens."""
    return pack(count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), keep_text=False))
