"""Tips and the movement of cabs: trips under way at once, and where trips lead."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipscope.operators.aggregates import ZONE_KEYS
from tipscope.operators.lookup import join_zone_labels
from tipscope.session import materialize

# Times that onward values are put in before it is checked whether they fit.
STEPS = 4

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def tips_by_trips_under_way(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean tip percentage per pickup zone and number of its trips under way at pickup.

    ``trips`` are clean trips with both times in microseconds. A trip is under
    way after its pickup and before its drop-off. At any moment as many trips
    are under way as have started less those that have ended, so starts and
    ends are summed up along each zone's time. Ranges of it lie in
    different tasks, which hand on only their totals, and no zone, however
    busy, has to fit into one task. Trips without a pickup time take no part.
    """
    trips = trips.where(F.col(PICKUP).isNotNull())
    moves = F.coalesce(F.col(DROPOFF) > F.col(PICKUP), F.lit(False))
    none = F.lit(0).cast("long")
    starts = trips.select("PULocationID", F.col(PICKUP).alias("time"), moves.cast("long").alias("started"), none.alias("ended"), F.lit(1).cast("long").alias("trips"), "tip_pct")
    ends = trips.where(moves).select("PULocationID", F.col(DROPOFF).alias("time"), none.alias("started"), F.lit(1).cast("long").alias("ended"), none.alias("trips"), F.lit(None).cast("double").alias("tip_pct"))
    sums = [F.sum(c).alias(c) for c in ("started", "ended", "trips", "tip_pct")]
    moments = starts.unionByName(ends).groupBy("PULocationID", "time").agg(*sums)
    ranges = materialize(moments.repartitionByRange("PULocationID", "time").withColumn("part", F.spark_partition_id()))

    # What each range adds to a zone's count: one row for each range and zone.
    before = Window.partitionBy("PULocationID").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("PULocationID", "part").agg(F.sum(F.col("started") - F.col("ended")).alias("change"))
    carried = carried.select("PULocationID", "part", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    moment = Window.partitionBy("PULocationID", "part").orderBy("time")
    started = F.coalesce(F.sum("started").over(moment.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ended = F.sum("ended").over(moment.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = ranges.withColumn("within", started - ended).where("trips > 0")
    counted = within.join(carried, ["PULocationID", "part"]).withColumn("under_way", F.col("carried") + F.col("within"))
    groups = counted.groupBy("PULocationID", "under_way").agg(F.sum("trips").alias("trips"), F.sum("tip_pct").alias("pct"))
    groups = groups.withColumn("avg_tip_pct", F.col("pct") / F.col("trips"))
    return join_zone_labels(groups, lookup).select(*ZONE_KEYS, "under_way", "trips", "avg_tip_pct")


def zone_tips_over_onward_trips(trips: DataFrame, lookup: DataFrame, onward: float = 0.9, tolerance: float = 1e-12,
                                rounds: int = 500) -> DataFrame:
    """Expected tips over a run of trips, each starting where the last one ended.

    ``trips`` are clean trips with ``DOLocationID``; those whose tip is not
    finite take no part. After each trip another follows with chance
    ``onward`` (below 1), any trip of the drop-off zone being equally likely;
    a run ends in a zone where no trip starts. ``run_tips`` is a zone's mean
    tip, ``own_tip``, plus ``onward`` times the mean ``run_tips`` of where its
    trips end.

    The trips are read once, into one row for each pair of zones. The values
    are then put in again and again until they fit; each time brings them
    closer by ``onward`` at least. As their changes soon shrink at one rate, it
    is used to leap ahead, and a leap that led away is taken back. Raises
    ``RuntimeError`` if values still change by more than ``tolerance`` of the
    largest after ``rounds`` rounds of :data:`STEPS`.
    """
    counted = trips.where(F.abs("tip_amount") < float("inf"))
    pairs = materialize(counted.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"), F.sum("tip_amount").alias("tips")))
    zones = materialize(pairs.groupBy("PULocationID").agg(F.sum("n").alias("trips"), (F.sum("tips") / F.sum("n")).alias("own_tip")))
    flows = pairs.join(zones.select("PULocationID", "trips"), "PULocationID").select(
        "PULocationID", "DOLocationID", (F.col("n") / F.col("trips")).alias("share"), F.lit(None).cast("double").alias("own_tip"))
    # A row of its own hands each zone's mean tip and earlier values on.
    flows = materialize(flows.union(zones.select("PULocationID", "PULocationID", F.lit(0.0), "own_tip")))
    own = lambda c: F.max(F.when(F.col("own_tip").isNotNull(), F.col(c)))

    def step(values: DataFrame) -> DataFrame:
        ends = values.select(F.col("PULocationID").alias("DOLocationID"), "value", "before")
        ahead = F.sum(F.col("share") * F.coalesce("value", F.lit(0.0)))
        return flows.join(ends, "DOLocationID", "left").groupBy("PULocationID").agg(
            (F.max("own_tip") + F.lit(onward) * ahead).alias("value"), own("value").alias("before"), own("before").alias("earlier"))

    values = zones.select("PULocationID", F.col("own_tip").alias("value"), F.lit(0.0).alias("before"))
    plain, last = None, float("inf")
    for _ in range(rounds):
        found = materialize(reduce(lambda df, _: step(df), range(STEPS), values))
        change, earlier = F.col("value") - F.col("before"), F.col("before") - F.col("earlier")
        off, largest, along, length = found.agg(
            F.max(F.abs(change)), F.max(F.abs("value")), F.sum(change * earlier), F.sum(earlier * earlier)).first()
        if off is None or off <= tolerance * largest:
            runs = zones.join(found.select("PULocationID", F.col("value").alias("run_tips")), "PULocationID")
            return join_zone_labels(runs, lookup).select(*ZONE_KEYS, "trips", "own_tip", "run_tips")
        if plain is not None and off > last:
            values, plain = plain, None
            continue
        rate = along / length if length else 0.0
        leaps = 0 < rate < 1 and (plain is not None or last == float("inf"))
        plain, last = found, off
        values = found.withColumn("value", F.col("value") + change * (rate / (1 - rate))) if leaps else found
    raise RuntimeError(f"values still change after {rounds} rounds")
