"""Summaries of a zone ranking: borough means and a histogram of zone means.

Both accept any zone-level table with ``Borough`` and ``avg_tip_pct``
columns, a top-20 list or every zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of equal-width bins in the tip histogram.
HISTOGRAM_BINS = 20


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))


def borough_average(zones: DataFrame, with_zone_count: bool = False) -> DataFrame:
    """Unweighted mean of zone means per borough, highest first.

    Zones with a null borough or a NaN mean are ignored; each zone counts
    once. Labels are compared exactly, so ``'Unknown'`` and ``'N/A'`` are
    ordinary boroughs. Ties are ordered by borough.
    """
    kept = zones.where(F.col("Borough").isNotNull() & ~F.isnan("avg_tip_pct") & F.col("avg_tip_pct").isNotNull())
    aggs = [F.avg("avg_tip_pct").alias("avg_tip_pct")]
    if with_zone_count:
        aggs.append(F.count(F.lit(1)).alias("zones"))
    # One row per borough label, a handful: ordered inside one task, not by a global sort.
    return (kept.groupBy("Borough").agg(*aggs).coalesce(1)
            .sortWithinPartitions(F.col("avg_tip_pct").desc(), F.col("Borough").asc()))


def tip_histogram(zones: DataFrame, bins: int = HISTOGRAM_BINS, value: str = "avg_tip_pct") -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from its minimum to maximum.

    Null, NaN and infinite values are ignored. Bin ``i`` covers
    ``lower <= v < upper`` with ``lower = lo + i*w``, ``upper = lo + (i+1)*w``
    and ``w = (hi - lo) / bins``; the last bin also holds ``hi``. When all
    values are equal the range is widened by 0.5 each way. Every bin is
    returned, empty ones with frequency 0; there are no rows when no value
    remains. Columns: ``bin, lower, upper, frequency``.

    The minimum and maximum come from one aggregation (a single row reaches
    the driver); values are then binned where they lie and only per-bin
    counts are shuffled. ``zones`` is read twice, so pass a materialised
    table when it is expensive to compute.
    """
    v = F.col(value)
    values = zones.where(_finite(v)).select(v.cast("double").alias("v"))
    lo0, hi0 = values.agg(F.min("v"), F.max("v")).first()
    if lo0 is None:
        return zones.sparkSession.createDataFrame([], "bin INT, lower DOUBLE, upper DOUBLE, frequency BIGINT")
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    lo, hi = F.lit(lo0), F.lit(hi0)
    width = (hi - lo) / F.lit(bins)

    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Floating-point division can land one bin off near an edge; compare with
    # the bin's own edges, the ones reported as lower and upper.
    below = F.col("v") < lo + F.col("guess") * width
    above = (F.col("guess") < bins - 1) & (F.col("v") >= lo + (F.col("guess") + 1) * width)
    binned = (
        values.withColumn("guess", guess)
        .select(F.when(below, F.col("guess") - 1).when(above, F.col("guess") + 1)
                .otherwise(F.col("guess")).alias("bin"))
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("frequency"))
    edges = zones.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lower"),
            (lo + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
        )
        .coalesce(1)
        .sortWithinPartitions("bin")
    )
