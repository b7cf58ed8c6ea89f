"""Ordering zones by tip percentage: top-k lists and full rankings.

The order is ``avg_tip_pct`` descending with ties broken by ascending id, so
it is total and repeatable. Spark orders NaN above every number, so a zone
with a NaN mean comes first.

Top-k is ``orderBy(...).limit(k)``, which plans as ``TakeOrderedAndProject``:
each task keeps its own best ``k`` rows and only those reach the final
merge, with no global sort.

A full ranking needs every row's position. Instead of one window over all
rows (which Spark runs in a single task), :func:`with_position` range-
partitions the rows by the order, sorts and numbers rows inside each range,
and adds the number of rows in all earlier ranges. Only one count per
partition travels to the offsets, so no task holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipscope.session import materialize


def tip_order(value: str = "avg_tip_pct", key: str = "PULocationID") -> list[Column]:
    """Sort keys: value descending (NaN first), then key ascending."""
    return [F.col(value).desc(), F.col(key).asc()]


def sort_by_tip(df: DataFrame, value: str = "avg_tip_pct", key: str = "PULocationID") -> DataFrame:
    """The table in ranking order."""
    return df.orderBy(*tip_order(value, key))


def top_zones(df: DataFrame, k: int = 20, value: str = "avg_tip_pct", key: str = "PULocationID") -> DataFrame:
    """First ``k`` rows in ranking order, or all rows if fewer."""
    return sort_by_tip(df, value, key).limit(k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row under ``order`` (a total order).

    Positions run from 1 to the row count without gaps. The rows are
    range-partitioned by ``order`` and sorted inside each partition, so
    partitions hold consecutive ranges in order and a row's position is its
    index inside its partition plus the sizes of all earlier partitions.

    Without ``partitions`` the planner chooses the count, and adaptive
    execution merges neighbouring ranges of a small input, so a few hundred
    zones end up in one partition while a large input keeps many.

    The numbered rows are checkpointed once: partition bounds come from
    sampling, so the sizes and the rows they offset must come from the same
    materialised partitioning rather than from two evaluations of the plan.
    The offsets table has one row per partition, so broadcasting it is safe.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # monotonically_increasing_id is (partition index << 33) + index within the
    # partition; evaluated right after the sort, the low bits count rows in order.
    numbered = materialize(
        ranged
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_slice"), F.monotonically_increasing_id().alias("_id"))
    )
    local = F.col("_id") - F.shiftleft(F.col("_slice").cast("long"), 33) + F.lit(1)
    sizes = numbered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_slice")
        .select(*[F.col(c) for c in df.columns], (F.col("_offset") + local).cast("int").alias(name))
    )


def rank_by_tip(df: DataFrame, value: str = "avg_tip_pct", key: str = "PULocationID",
                name: str = "rank") -> DataFrame:
    """Every row with its position in ranking order (1 = highest mean)."""
    return with_position(df, tip_order(value, key), name)
