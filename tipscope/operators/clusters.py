"""Grouping pickup zones whose 24-hour tip profiles look alike.

A zone's profile is its median tip percentage in each hour of day 0-23
(medians, because a few one-cent fares give percentages in the tens of
thousands and would make every mean profile a spike). Hours without trips
take the zone's overall median, so a profile describes the shape of the day
rather than which hours happened to be observed. Medians come from
mergeable KLL sketches, and profiles are clustered with Spark ML's k-means,
which runs its iterations as distributed jobs over the profile vectors; the
profile table has one row per zone.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipscope.operators.aggregates import ZONE_KEYS
from tipscope.operators.lookup import join_zone_labels
from tipscope.operators.model import SKETCH_K
from tipscope.session import materialize

HOURS = list(range(24))


# Number of profile clusters.
CLUSTERS = 5


def hourly_profiles(trips: DataFrame, sketch_k: int = SKETCH_K) -> DataFrame:
    """One row per zone with columns ``h0`` … ``h23`` (median tip % per hour), ``trips`` and ``hours``.

    Trips with an unknown hour (-1) or a NaN percentage only count toward
    the zone's overall median. One aggregation over the trips builds a KLL
    quantile sketch per zone and hour (map-side combined); a second one over
    those small rows merges each zone's sketches for its overall median and
    picks its hourly medians, so the trips are read once.
    """
    hourly = (
        trips.where(~F.isnan("tip_pct"))
        .groupBy("PULocationID", "pickup_hour")
        .agg(F.kll_sketch_agg_double("tip_pct", sketch_k).alias("_sketch"), F.count(F.lit(1)).alias("n"))
        .withColumn("_median", F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
    )
    zones = hourly.groupBy("PULocationID").agg(
        F.kll_merge_agg_double("_sketch", sketch_k).alias("_sketch"),
        F.sum("n").alias("trips"),
        *[F.max(F.when(F.col("pickup_hour") == h, F.col("_median"))).alias(f"_h{h}") for h in HOURS],
    )
    overall = F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5))
    observed = sum((F.col(f"_h{h}").isNotNull().cast("int") for h in HOURS), F.lit(0))
    return zones.select(
        "PULocationID", "trips", overall.alias("median_tip_pct"), observed.alias("hours"),
        *[F.coalesce(F.col(f"_h{h}"), overall).alias(f"h{h}") for h in HOURS],
    )


def cluster_profiles(profiles: DataFrame, k: int = CLUSTERS, seed: int = 11) -> DataFrame:
    """Assign each zone profile to one of ``k`` k-means clusters (``cluster``)."""
    assembled = VectorAssembler(inputCols=[f"h{h}" for h in HOURS], outputCol="profile").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="profile", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).drop("profile")


def zone_profile_clusters(trips: DataFrame, lookup: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Every zone with a trip, its profile cluster, labels and profile.

    The profiles (one row per zone) are checkpointed first, so fitting and
    assigning clusters read them instead of aggregating the trips again.
    """
    clustered = cluster_profiles(materialize(hourly_profiles(trips)), k)
    labelled = join_zone_labels(clustered, lookup)
    return labelled.select(*ZONE_KEYS, F.col("cluster").cast("int").alias("cluster"), "trips", "hours",
                           "median_tip_pct", *[f"h{h}" for h in HOURS])
