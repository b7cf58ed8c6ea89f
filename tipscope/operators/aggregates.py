"""Tip statistics per zone, hour and borough.

All statistics here are means of per-trip tip percentages, never
``sum(tip) / sum(fare)``. Two zone-level statistics are offered because they
rank zones differently:

* **trip-weighted**: the mean over all of a zone's trips, so busy hours
  dominate;
* **hour-balanced**: the plain mean of a zone's hourly means, so every hour
  of day that has trips counts once.

Every statistic is planned as hash aggregation with map-side partial
aggregation: each task folds its trips into one (sum, count) row per group
before the shuffle, so a zone holding a large share of all trips never sends
more than one row per task through the exchange. Labels are joined after
aggregation, when the input has at most one row per zone (and hour); the
lookup never meets row-level trips here.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipscope.operators.lookup import join_zone_labels

ZONE_KEYS = ("PULocationID", "Borough", "Zone")

# Accuracy of approximate percentiles: the rank error is at most n / 1000 values
# for n values, a tenth of the 1 % the quantile report allows, at a fraction of
# the sketch size a tighter setting needs.
QUANTILE_ACCURACY = 1_000


def zone_hour_sums(trips: DataFrame) -> DataFrame:
    """Sum of ``tip_pct`` and trip count per pickup id and hour (hour -1 included)."""
    return trips.groupBy("PULocationID", "pickup_hour").agg(
        F.sum("tip_pct").alias("tip_pct_sum"),
        F.count(F.lit(1)).alias("count"),
    )


def zone_hour_stats(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean tip percentage and trips per zone and hour of day, with zone labels.

    Columns: ``PULocationID, Borough, Zone, pickup_hour, avg_tip_pct, count``.
    A NaN percentage makes its group's mean NaN.
    """
    sums = zone_hour_sums(trips)
    hourly = sums.select("PULocationID", "pickup_hour",
                         (F.col("tip_pct_sum") / F.col("count")).alias("avg_tip_pct"), "count")
    labelled = join_zone_labels(hourly, lookup)
    return labelled.select(*ZONE_KEYS, "pickup_hour", "avg_tip_pct", "count")


def cache_zone_hours(zone_hour: DataFrame, partitions: int = 8) -> DataFrame:
    """Hash-partition a zone-hour table by zone and keep it in memory and on disk.

    For a zone-hour table with several consumers: each zone's hours land in
    one partition, so rolling hours up to zones needs no further shuffle, and
    the table is computed once. Values are unchanged. A cached partition lost
    with its executor is recomputed from the plan; use
    :func:`tipscope.session.materialize` to cut the plan instead.
    """
    return zone_hour.repartition(partitions, "PULocationID").persist(StorageLevel.MEMORY_AND_DISK)


def zone_trip_weighted(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean tip percentage over each zone's trips; ``count`` is trips.

    One aggregation over the trips, then labels:
    ``PULocationID, Borough, Zone, avg_tip_pct, count``.
    """
    zones = trips.groupBy("PULocationID").agg(
        F.avg("tip_pct").alias("avg_tip_pct"),
        F.count(F.lit(1)).alias("count"),
    )
    return join_zone_labels(zones, lookup).select(*ZONE_KEYS, "avg_tip_pct", "count")


def zone_hour_balanced(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Plain mean of each zone's hourly mean tip percentages; ``count`` is hours.

    Hour -1 (unknown time) is an hour like any other, so ``count`` is at most
    25 for timestamp input.
    """
    zones = (
        zone_hour_sums(trips)
        .groupBy("PULocationID")
        .agg(F.avg(F.col("tip_pct_sum") / F.col("count")).alias("avg_tip_pct"),
             F.count(F.lit(1)).alias("count"))
    )
    return join_zone_labels(zones, lookup).select(*ZONE_KEYS, "avg_tip_pct", "count")


def zone_statistics(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Both zone statistics side by side, from one pass over the trips.

    Columns: ``PULocationID, Borough, Zone, trip_weighted_pct, trips,
    hour_balanced_pct, hour_buckets, difference`` where ``difference`` is
    hour-balanced minus trip-weighted. The two means agree (up to rounding)
    for a zone whose trips all share one pickup hour.
    """
    zones = (
        zone_hour_sums(trips)
        .groupBy("PULocationID")
        .agg(
            (F.sum("tip_pct_sum") / F.sum("count")).alias("trip_weighted_pct"),
            F.sum("count").alias("trips"),
            F.avg(F.col("tip_pct_sum") / F.col("count")).alias("hour_balanced_pct"),
            F.count(F.lit(1)).alias("hour_buckets"),
        )
    )
    return join_zone_labels(zones, lookup).select(
        *ZONE_KEYS, "trip_weighted_pct", "trips", "hour_balanced_pct", "hour_buckets",
        (F.col("hour_balanced_pct") - F.col("trip_weighted_pct")).alias("difference"),
    )


def zone_statistics_from_zone_hours(zone_hour: DataFrame) -> DataFrame:
    """Both zone statistics rolled up from a zone-hour table instead of the trips.

    ``zone_hour`` has the columns of :func:`zone_hour_stats` (for example a
    table written earlier), one row per zone and hour. The trip-weighted mean
    is ``sum(avg_tip_pct * count) / sum(count)`` and the hour-balanced mean
    ``avg(avg_tip_pct)``; labels are carried from the table. The input holds
    at most zones x hours rows, so rankings can be recomputed without reading
    the trips again. Columns as :func:`zone_statistics`; means agree with it
    up to rounding.
    """
    zones = zone_hour.groupBy("PULocationID").agg(
        F.first("Borough").alias("Borough"),
        F.first("Zone").alias("Zone"),
        (F.sum(F.col("avg_tip_pct") * F.col("count")) / F.sum("count")).alias("trip_weighted_pct"),
        F.sum("count").alias("trips"),
        F.avg("avg_tip_pct").alias("hour_balanced_pct"),
        F.count(F.lit(1)).alias("hour_buckets"),
    )
    return zones.select(
        *ZONE_KEYS, "trip_weighted_pct", "trips", "hour_balanced_pct", "hour_buckets",
        (F.col("hour_balanced_pct") - F.col("trip_weighted_pct")).alias("difference"),
    )


def trip_weighted_view(stats: DataFrame) -> DataFrame:
    """The trip-weighted ranking columns of a :func:`zone_statistics` table."""
    return stats.select(*ZONE_KEYS, F.col("trip_weighted_pct").alias("avg_tip_pct"),
                        F.col("trips").alias("count"))


def hour_balanced_view(stats: DataFrame) -> DataFrame:
    """The hour-balanced ranking columns of a :func:`zone_statistics` table."""
    return stats.select(*ZONE_KEYS, F.col("hour_balanced_pct").alias("avg_tip_pct"),
                        F.col("hour_buckets").alias("count"))


def borough_hour_stats(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per borough and pickup hour.

    A null borough is a group of its own, and lookup misses fall in
    ``'Unknown'`` together with the lookup's own ``'Unknown'`` label.
    """
    labelled = join_zone_labels(zone_hour_sums(trips), lookup)
    return labelled.groupBy("Borough", "pickup_hour").agg(
        (F.sum("tip_pct_sum") / F.sum("count")).alias("avg_tip_pct"),
        F.sum("count").alias("trips"),
    )


def hour_of_day_profile(trips: DataFrame) -> DataFrame:
    """Mean tip percentage, trips and distinct zones per pickup hour.

    Built on the zone-hour sums, which hold one row per (zone, hour), so the
    zone count is a plain count and needs no distinct aggregation.
    """
    return zone_hour_sums(trips).groupBy("pickup_hour").agg(
        (F.sum("tip_pct_sum") / F.sum("count")).alias("avg_tip_pct"),
        F.sum("count").alias("trips"),
        F.count(F.lit(1)).alias("zones"),
    )


def trips_per_zone(trips: DataFrame) -> DataFrame:
    """Number of trips per pickup id: ``PULocationID, trips``."""
    return trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))


def zone_tip_pct_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of ``tip_pct`` per pickup zone.

    NaN percentages are ignored; ``trips`` counts the values used. Uses
    ``percentile_approx``, a mergeable sketch with partial aggregation, whose
    rank error is at most ``n / accuracy`` values for a zone of ``n``.
    """
    values = trips.where(~F.isnan("tip_pct"))
    q = F.percentile_approx("tip_pct", [0.5, 0.9], accuracy)
    return values.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    ).select("PULocationID", "trips", F.col("q")[0].alias("p50_tip_pct"),
             F.col("q")[1].alias("p90_tip_pct"))


# Stored payment type of a card payment.
CARD_PAYMENT = 1


def card_payment_zone_tips(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tipping per zone over card payments beside the mean over all trips.

    Cash tips are recorded as 0, so a zone where many riders pay cash looks
    stingy in the all-trip mean. ``trips`` are clean trips with a
    ``payment_type`` column (null where the batch does not store it). One row
    per zone: ``trips``, ``card_trips`` (payment type 1), ``card_share``,
    ``avg_tip_pct`` over all trips and ``card_avg_tip_pct`` over card trips
    (null when there are none). One aggregation with map-side combining.
    """
    card = F.col("payment_type") == F.lit(CARD_PAYMENT)
    zones = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(card, F.lit(1))).alias("card_trips"),
        F.avg("tip_pct").alias("avg_tip_pct"),
        F.avg(F.when(card, F.col("tip_pct"))).alias("card_avg_tip_pct"),
    )
    return join_zone_labels(zones, lookup).select(
        *ZONE_KEYS, "trips", "card_trips", (F.col("card_trips") / F.col("trips")).alias("card_share"),
        "avg_tip_pct", "card_avg_tip_pct",
    )


def zone_month_stats(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per zone and pickup month.

    ``trips`` are clean trips with ``pickup_date``. ``pickup_month`` is the
    first day of the month; trips without a readable date form a null month.
    Stray pickups years before the rest keep their own months.
    """
    month = F.trunc("pickup_date", "month").alias("pickup_month")
    zones = trips.groupBy("PULocationID", month).agg(
        F.avg("tip_pct").alias("avg_tip_pct"), F.count(F.lit(1)).alias("trips"))
    return join_zone_labels(zones, lookup).select(*ZONE_KEYS, "pickup_month", "avg_tip_pct", "trips")


def zone_weekday_hour_stats(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per zone, day of week and pickup hour.

    ``weekday`` runs from 1 (Monday) to 7 (Sunday), null when the date is
    unknown; hour -1 is a group as everywhere else.
    """
    weekday = (F.weekday("pickup_date") + F.lit(1)).alias("weekday")
    zones = trips.groupBy("PULocationID", weekday, "pickup_hour").agg(
        F.avg("tip_pct").alias("avg_tip_pct"), F.count(F.lit(1)).alias("trips"))
    return join_zone_labels(zones, lookup).select(*ZONE_KEYS, "weekday", "pickup_hour", "avg_tip_pct", "trips")


def zone_rank_stability(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """How steady each zone's trip-weighted tip ranking is from one pickup month to the next.

    Zones are ranked within every month that has a readable date (mean
    ``tip_pct`` descending, NaN first, ties by id). The ranking window of a
    month holds one row per zone active in it, so no task holds more than
    one month's zones. Per zone: ``months`` ranked in, ``best_rank``,
    ``worst_rank``, ``mean_rank`` and ``rank_spread`` (worst minus best).
    """
    monthly = (
        trips.where(F.col("pickup_date").isNotNull())
        .groupBy("PULocationID", F.trunc("pickup_date", "month").alias("pickup_month"))
        .agg(F.avg("tip_pct").alias("avg_tip_pct"))
    )
    by_month = Window.partitionBy("pickup_month").orderBy(F.col("avg_tip_pct").desc(), F.col("PULocationID").asc())
    ranked = monthly.withColumn("month_rank", F.row_number().over(by_month))
    zones = ranked.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("month_rank").alias("best_rank"),
        F.max("month_rank").alias("worst_rank"),
        F.avg("month_rank").alias("mean_rank"),
    )
    return join_zone_labels(zones, lookup).select(
        *ZONE_KEYS, "months", F.col("best_rank").cast("int"), F.col("worst_rank").cast("int"), "mean_rank",
        (F.col("worst_rank") - F.col("best_rank")).cast("int").alias("rank_spread"),
    )


# Tip percentage above which a trip's tip exceeds its fare.
OUTLIER_TIP_PCT = 100.0


def zone_tip_outliers(trips: DataFrame, lookup: DataFrame, threshold: float = OUTLIER_TIP_PCT) -> DataFrame:
    """How much of each zone's mean tip percentage rests on trips tipping more than the fare.

    A trip is an outlier when its ``tip_pct`` is above ``threshold`` (100: the
    tip exceeds the fare) and not NaN. Per zone: ``trips``,
    ``outlier_trips``, ``outlier_share``, ``avg_tip_pct`` over every trip (as
    job 1) and ``avg_tip_pct_without_outliers`` over the other trips (null
    when every trip is an outlier). Every trip stays in the table; the second
    mean is reported beside the first, not instead of it.
    """
    outlier = (F.col("tip_pct") > F.lit(threshold)) & ~F.isnan("tip_pct")
    zones = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(outlier, F.lit(1))).alias("outlier_trips"),
        F.avg("tip_pct").alias("avg_tip_pct"),
        F.avg(F.when(~outlier, F.col("tip_pct"))).alias("avg_tip_pct_without_outliers"),
    )
    return join_zone_labels(zones, lookup).select(
        *ZONE_KEYS, "trips", "outlier_trips", (F.col("outlier_trips") / F.col("trips")).alias("outlier_share"),
        "avg_tip_pct", "avg_tip_pct_without_outliers",
    )


# Two-sided 95 % quantile of the standard normal distribution.
Z_95 = 1.959963984540054


def zone_tip_mean_intervals(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each zone's trip-weighted mean tip percentage with its spread and a 95 % interval.

    One aggregation (mean, sample standard deviation and count, all
    mergeable partial aggregates). ``ci_low`` and ``ci_high`` are
    ``mean -/+ 1.96 * sd / sqrt(trips)``, the normal approximation, so
    zones ranked high on a handful of trips show how little that rank says.
    The deviation and interval are null for a zone with one trip; a NaN
    percentage makes them NaN, as it makes the mean.
    """
    zones = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tip_pct").alias("avg_tip_pct"),
        F.stddev_samp("tip_pct").alias("stddev_tip_pct"),
    )
    half = F.lit(Z_95) * F.col("stddev_tip_pct") / F.sqrt(F.col("trips"))
    return join_zone_labels(zones, lookup).select(
        *ZONE_KEYS, "trips", "avg_tip_pct", "stddev_tip_pct",
        (F.col("avg_tip_pct") - half).alias("ci_low"), (F.col("avg_tip_pct") + half).alias("ci_high"),
    )


# Fare bands in dollars, as (label, lower bound inclusive); the last band has no upper bound.
FARE_BANDS = (("under 5", 0.0), ("5 to 20", 5.0), ("20 to 50", 20.0), ("50 and over", 50.0))
NOT_POSITIVE_FARE = "not positive"


def fare_band(fare: Column | str) -> Column:
    """Band of a fare: ``'not positive'`` for zero, negative or NaN fares, else the band it falls in."""
    fare = F.col(fare) if isinstance(fare, str) else fare
    band = F.when((fare <= 0) | F.isnan(fare), F.lit(NOT_POSITIVE_FARE))
    for label, lower in reversed(FARE_BANDS):
        band = band.when(fare >= F.lit(lower), F.lit(label))
    return band.otherwise(F.lit(FARE_BANDS[0][0]))


def fare_band_tip_stats(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per pickup zone and fare band.

    Separates the huge percentages of short, cheap fares (a one-cent fare
    with a real tip) from the tipping on ordinary trips. Fares that give 0 %
    by rule (zero, negative, NaN) form their own band. One aggregation.
    """
    zones = trips.groupBy("PULocationID", fare_band("fare_amount").alias("fare_band")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tip_pct").alias("avg_tip_pct"))
    return join_zone_labels(zones, lookup).select(*ZONE_KEYS, "fare_band", "trips", "avg_tip_pct")


def pickup_dropoff_tip_stats(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per pickup and drop-off zone pair.

    ``trips`` are clean trips with ``DOLocationID``. The aggregation has at
    most zones x zones groups (map-side combined), and both ends are labelled
    after it from the lookup: an id the lookup lacks is ``'Unknown'``. A
    drop-off id that cannot be read (-1) is ``'Unknown'`` too; the lookup's own
    unreadable lines label no drop-off. Drop-off labels are ``DOBorough`` and
    ``DOZone``.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tip_pct").alias("avg_tip_pct"))
    readable = lookup.where(F.col("LocationID") >= 0)
    dropoff = join_zone_labels(pairs, readable, id_col="DOLocationID").withColumnRenamed(
        "Borough", "DOBorough").withColumnRenamed("Zone", "DOZone")
    return join_zone_labels(dropoff, lookup).select(
        *ZONE_KEYS, "DOLocationID", "DOBorough", "DOZone", "trips", "avg_tip_pct")
