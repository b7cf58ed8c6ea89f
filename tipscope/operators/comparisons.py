"""Whether zones, hours, distances and months really differ in how people tip.

Each statistic first folds the trips into one row per group, map-side, so a
zone holding a large share of all trips sends one row per task through the
shuffle. Everything after that works on the small grouped table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipscope.operators.aggregates import ZONE_KEYS
from tipscope.operators.lookup import join_zone_labels
from tipscope.session import materialize

# Trip distances in miles at which one band ends and the next begins.
DISTANCE_LIMITS = (1, 3, 10)

# First month of the later period of the trend comparison.
LATER_FROM = dt.date(2022, 4, 1)


def _finite(column: str) -> Column:
    # NaN sorts above infinity, so this is false for it too.
    return F.abs(F.col(column)) < F.lit(float("inf"))


def with_plain_amounts(trips: DataFrame) -> DataFrame:
    """Trips with a fare above 0 and finite amounts, which tips per fare dollar are about."""
    return trips.where((F.col("fare_amount") > 0) & _finite("fare_amount") & _finite("tip_amount"))


def distance_band(distance: str, limits: Sequence[float] = DISTANCE_LIMITS) -> Column:
    """Band of a trip distance; ``'unknown'`` when it is null, NaN or negative."""
    d = F.col(distance)
    band = F.when(d.isNull() | F.isnan(d) | (d < 0), F.lit("unknown")).when(d < limits[0], F.lit(f"under {limits[0]}"))
    for low, high in zip(limits, limits[1:]):
        band = band.when(d < high, F.lit(f"{low} to {high}"))
    return band.otherwise(F.lit(f"{limits[-1]} and over"))


def distance_band_tip_stats(trips: DataFrame, lookup: DataFrame,
                            limits: Sequence[float] = DISTANCE_LIMITS) -> DataFrame:
    """Mean tip percentage and trips per pickup zone and distance band.

    ``trips`` are clean trips with ``trip_distance``, null where a batch does
    not store it.
    """
    zones = trips.groupBy("PULocationID", distance_band("trip_distance", limits).alias("distance_band")).agg(
        F.avg("tip_pct").alias("avg_tip_pct"), F.count(F.lit(1)).alias("trips"))
    return join_zone_labels(zones, lookup).select(*ZONE_KEYS, "distance_band", "avg_tip_pct", "trips")


def zone_tip_trend_significance(trips: DataFrame, lookup: DataFrame, later_from: dt.date = LATER_FROM) -> DataFrame:
    """Zones whose mean tip percentage changed by more than its spread explains.

    ``trips`` are clean trips with ``pickup_date``. Trips from ``later_from``
    on are compared with those before it; trips without a date or with a
    percentage that is not finite count in neither. ``changed`` is true when
    the means differ by more than 1.96 standard errors (plus a margin for
    rounding), and null when a period has fewer than two trips.
    """
    later = F.col("pickup_date") >= F.lit(later_from)
    periods = {"earlier": ~later, "later": later}
    values = {name: F.when(_finite("tip_pct") & inside, F.col("tip_pct")) for name, inside in periods.items()}
    zones = trips.groupBy("PULocationID").agg(
        *[F.count(v).alias(f"{name}_trips") for name, v in values.items()],
        *[F.avg(v).alias(f"{name}_tip_pct") for name, v in values.items()],
        *[F.var_samp(v).alias(f"_{name}_variance") for name, v in values.items()],
    )
    squares = [F.when(F.col(f"{name}_trips") > 1, F.col(f"_{name}_variance") / F.col(f"{name}_trips")) for name in periods]
    zones = zones.withColumn("difference", F.col("later_tip_pct") - F.col("earlier_tip_pct"))
    zones = zones.withColumn("std_error", F.sqrt(squares[0] + squares[1]))
    changed = F.abs("difference") > F.lit(1.96) * F.col("std_error") + F.lit(1e-9)
    return join_zone_labels(zones.withColumn("changed", changed), lookup).select(
        *ZONE_KEYS, "earlier_trips", "later_trips", "earlier_tip_pct", "later_tip_pct", "difference", "std_error",
        "changed")


def zone_tips_versus_expected(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each zone's tips in dollars beside what its hours and fares would lead one to expect.

    Every hour of day has one rate, its tips over its fares across all zones.
    A zone's expected tips are its fares at the rates of their hours, so
    one-cent fares weigh one cent. Trips whose fare is not positive, or whose
    amounts are not finite, take no part. ``ratio`` is null unless the
    expected tips are above 0.
    """
    hours = with_plain_amounts(trips).groupBy("PULocationID", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares"))
    # One row per zone in each hour's window.
    hour = Window.partitionBy("pickup_hour")
    rate = F.sum("tips").over(hour) / F.sum("fares").over(hour)
    zones = hours.withColumn("expected", F.col("fares") * rate).groupBy("PULocationID").agg(
        F.sum("trips").alias("trips"), F.sum("tips").alias("tips"), F.sum("expected").alias("expected_tips"))
    ratio = F.when(F.col("expected_tips") > 0, F.col("tips") / F.col("expected_tips"))
    return join_zone_labels(zones.withColumn("ratio", ratio), lookup).select(
        *ZONE_KEYS, "trips", "tips", "expected_tips", "ratio")


def zone_tips_allowing_for_few_trips(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each zone's tips per fare dollar, drawn towards the city's the fewer trips it has.

    ``tip_share`` is a zone's tips over its fares. What the tips of single
    trips scatter around it tells how far chance alone moves a zone's share;
    what the zones' shares scatter beyond that is real. ``fair_share`` moves
    each share towards the city's by chance's part in the two. Trips
    without a positive fare or with amounts that are not finite take no part.
    """
    trips = with_plain_amounts(trips)
    zones = materialize(trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares")
    ).withColumn("tip_share", F.col("tips") / F.col("fares")))
    n, n_zones, tips, fares = zones.agg(F.sum("trips"), F.count(F.lit(1)), F.sum("tips"), F.sum("fares")).first()
    if n_zones == 0:
        return join_zone_labels(zones, lookup).select(*ZONE_KEYS, "trips", "tip_share", F.col("tip_share").alias("fair_share"))
    rest = F.col("tip_amount") - F.col("tip_share") * F.col("fare_amount")
    squares = trips.join(zones.select("PULocationID", "tip_share"), "PULocationID").agg(F.sum(rest * rest)).first()[0]

    off, part = F.col("tip_share") - F.lit(tips / fares), F.col("fares") / F.lit(fares)
    # What chance alone does to a zone's share, squared; null where no trips are to spare.
    chance = F.lit(squares / (n - n_zones) if n > n_zones else None).cast("double") * F.col("trips") / (F.col("fares") * F.col("fares"))
    above, weight = zones.agg(F.sum(part * (off * off - chance * (1 - part))), F.sum(part * (1 - part))).first()
    real = F.lit(max(above / weight, 0.0) if weight and above is not None else None).cast("double")
    fair = F.when(real + chance > 0, F.lit(tips / fares) + off * real / (real + chance))
    found = zones.withColumn("fair_share", F.coalesce(fair, F.col("tip_share")))
    return join_zone_labels(found, lookup).select(*ZONE_KEYS, "trips", "tip_share", "fair_share")


def _with_positions(values: DataFrame, value: str, size: str) -> DataFrame:
    """Add ``before``, the rows of all smaller values, without sorting everything in one task.

    ``values`` has one row per distinct ``value`` and the number of rows that
    have it in ``size``. Tasks hold ranges of values; each counts within its
    range, and the ranges before it are added from one row per task.
    """
    ranges = materialize(values.repartitionByRange(value).withColumn("_range", F.spark_partition_id()))
    totals = ranges.groupBy("_range").agg(F.sum(size).alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = ranges.withColumn("_within", F.coalesce(F.sum(size).over(smaller), F.lit(0)))
    placed = within.join(offsets, "_range").withColumn("before", F.col("_within") + F.col("_offset"))
    return placed.drop("_range", "_within", "_offset")


def tip_variation_by_zone_and_hour(trips: DataFrame) -> DataFrame:
    """Share of the variation in tipping that goes with the zone, the hour, and both.

    Trips are ranked by ``tip_pct`` (equal values share their mean rank, NaN
    comes last), so a few huge percentages weigh no more than other high ones.
    ``explained_share`` is the variation of the groups' mean ranks over that of
    all ranks, ``chance_share`` what groups without meaning would reach.
    Returns three rows, also for no trips; a share without a divisor is null.
    """
    counts = materialize(trips.groupBy("tip_pct", "PULocationID", "pickup_hour").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    values = _with_positions(counts.groupBy("tip_pct").agg(F.sum("n").alias("same")), "tip_pct", "same")
    # Distance of the value's mean rank from the mean of all ranks.
    distance = F.col("before") + (F.col("same") - F.lit(total)) / F.lit(2.0)
    ranked = counts.join(values.select("tip_pct", distance.alias("distance")), "tip_pct")
    groups = materialize(ranked.groupBy("PULocationID", "pickup_hour").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("distance")).alias("moved"),
        F.sum(F.col("n") * F.col("distance") * F.col("distance")).alias("squares")))

    def share(factor: str, keys: list[str]) -> DataFrame:
        by_key = groups.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "moved", "squares")])
        found = by_key.agg(F.count(F.lit(1)).alias("groups"), F.sum("squares").alias("all"),
                           F.sum(F.col("moved") * F.col("moved") / F.col("n")).alias("between"))
        chance = (F.col("groups") - 1) / F.lit(float(total - 1)) if total > 1 else F.lit(None).cast("double")
        return found.select(F.lit(factor).alias("factor"), "groups",
                            F.when(F.col("all") > 0, F.col("between") / F.col("all")).alias("explained_share"),
                            chance.alias("chance_share"))

    factors = {"zone": ["PULocationID"], "hour": ["pickup_hour"], "zone and hour": ["PULocationID", "pickup_hour"]}
    return reduce(DataFrame.unionByName, [share(*item) for item in factors.items()])
