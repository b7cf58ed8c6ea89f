"""Predicting a trip's tip percentage from its pickup zone and hour.

Tip percentages are heavy-tailed: a handful of trips with a one-cent fare
reach tens of thousands of percent and dominate any mean. The model
therefore predicts the **median** tip percentage, which minimises absolute
error and ignores such outliers, estimated at three levels:

* per pickup zone and hour, where that pair has at least ``min_trips``
  training trips;
* per zone, for the zone's other hours;
* over all trips, for zones never seen in training.

Training is one aggregation over the trips: each (zone, hour) pair gets a
mergeable KLL quantile sketch, with map-side partial aggregation, so a busy
zone sends one sketch per task through the shuffle. That small table is
checkpointed, and the zone and global levels are merges of its sketches, so
the trips are read once. The model is a small table: one row per (zone,
hour) pair that qualifies, one per zone and one global row. Prediction is a
left join of trips with that table on the most specific level available.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipscope.session import materialize

# Training trips a zone-hour pair (or zone) needs before it gets its own prediction.
MIN_TRIPS = 20

MODEL_SCHEMA = "level STRING, PULocationID BIGINT, pickup_hour INT, predicted_tip_pct DOUBLE, trips BIGINT"

# Size of the quantile sketches (about 0.8 % normalised rank error for a median).
SKETCH_K = 400

# Largest model, in rows, that is broadcast to every task when trips are scored.
MAX_BROADCAST_MODEL_ROWS = 1_000_000


def _median(sketch: str):
    return F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(0.5))


def _zone_hour_sketches(trips: DataFrame, sketch_k: int) -> DataFrame:
    """One quantile sketch per zone and hour; ``trips`` counts the percentages in it, NaN aside."""
    value = F.when(~F.isnan("tip_pct"), F.col("tip_pct"))
    return materialize(trips.groupBy("PULocationID", "pickup_hour").agg(
        F.kll_sketch_agg_double(value, sketch_k).alias("_sketch"), F.count(value).alias("trips")))


def train_tip_model(trips: DataFrame, min_trips: int = MIN_TRIPS, sketch_k: int = SKETCH_K) -> DataFrame:
    """Fit the model on clean trips (``PULocationID, pickup_hour, tip_pct``).

    NaN percentages are left out of training. Returns ``MODEL_SCHEMA`` rows:
    ``level`` is ``zone_hour``, ``zone`` or ``global``; coarser levels leave
    the finer key columns null. ``sketch_k`` sets the sketches' size: the
    normalised rank error of a median is about 1.65 % at 200 and shrinks in
    proportion as it grows.
    """
    return _levels(_zone_hour_sketches(trips, sketch_k), min_trips, sketch_k)


def predict_zone_hours(trips: DataFrame, min_trips: int = MIN_TRIPS, sketch_k: int = SKETCH_K) -> DataFrame:
    """Train on clean trips and predict every zone and hour that occurs in them.

    Returns ``PULocationID, pickup_hour, trips`` (those with a percentage) and
    ``predicted_tip_pct``, from the zone or all trips where the pair has fewer
    than ``min_trips``. It is null only when no trip has a percentage.
    """
    pairs = _zone_hour_sketches(trips, sketch_k)
    return predict_tip_pct(pairs.drop("_sketch"), _levels(pairs, min_trips, sketch_k))


def _levels(pairs: DataFrame, min_trips: int, sketch_k: int) -> DataFrame:
    pairs = pairs.where("trips > 0")
    pair_level = pairs.where(F.col("trips") >= min_trips).select(
        F.lit("zone_hour").alias("level"), "PULocationID", "pickup_hour",
        _median("_sketch").alias("predicted_tip_pct"), "trips")
    zone_level = (
        pairs.groupBy("PULocationID")
        .agg(F.kll_merge_agg_double("_sketch", sketch_k).alias("_sketch"), F.sum("trips").alias("trips"))
        .where(F.col("trips") >= min_trips)
        .select(F.lit("zone").alias("level"), "PULocationID", F.lit(None).cast("int").alias("pickup_hour"),
                _median("_sketch").alias("predicted_tip_pct"), "trips")
    )
    overall = pairs.agg(F.kll_merge_agg_double("_sketch", sketch_k).alias("_sketch"),
                        F.sum("trips").alias("trips")).select(
        F.lit("global").alias("level"), F.lit(None).cast("long").alias("PULocationID"),
        F.lit(None).cast("int").alias("pickup_hour"), _median("_sketch").alias("predicted_tip_pct"),
        F.col("trips").cast("long").alias("trips"))
    return pair_level.unionByName(zone_level).unionByName(overall)


def predict_tip_pct(trips: DataFrame, model: DataFrame,
                    max_broadcast_rows: int = MAX_BROADCAST_MODEL_ROWS) -> DataFrame:
    """Add ``predicted_tip_pct`` to trips, from the most specific model level available.

    The model has at most one row per zone and hour, so the joins keep the
    trips' row count. The model is broadcast (no shuffle of the trips, so a
    busy zone does not land in one task) when its row count is within
    ``max_broadcast_rows``, and joined by the planner otherwise. The single
    global row is fetched once.
    """
    pair = model.where(F.col("level") == "zone_hour").select(
        "PULocationID", "pickup_hour", F.col("predicted_tip_pct").alias("_pair"))
    zone = model.where(F.col("level") == "zone").select("PULocationID", F.col("predicted_tip_pct").alias("_zone"))
    overall = model.where(F.col("level") == "global").select("predicted_tip_pct").first()[0]
    if model.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        pair, zone = F.broadcast(pair), F.broadcast(zone)
    return (
        trips.join(pair, ["PULocationID", "pickup_hour"], "left")
        .join(zone, "PULocationID", "left")
        .withColumn("predicted_tip_pct", F.coalesce("_pair", "_zone", F.lit(overall)))
        .drop("_pair", "_zone")
    )


def split_by_hash(trips: DataFrame, test_percent: int = 20, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split of trips by a hash of their values.

    Repeated rows hash alike and land in the same part, so a copied trip
    never appears on both sides; the split does not depend on partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *trips.columns), F.lit(100))
    return trips.where(bucket >= test_percent), trips.where(bucket < test_percent)


def split_by_pickup_date(trips: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Train on trips picked up before ``cutoff`` (``yyyy-MM-dd``), test on those from it on.

    ``trips`` need a ``pickup_date`` column; trips without a date are left
    out of both parts, since they cannot be placed in time.
    """
    day = F.to_date(F.lit(cutoff))
    return trips.where(F.col("pickup_date") < day), trips.where(F.col("pickup_date") >= day)


def evaluate_tip_model(train: DataFrame, test: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Mean and median absolute error on ``test`` of the model and of the global-median baseline.

    ``train_trips`` and ``test_trips`` count the trips with a percentage used on each side.

    The model is trained once and checkpointed (it is small), so scoring reads
    it instead of aggregating the training trips again.
    """
    model = materialize(train_tip_model(train, min_trips))
    scored = predict_tip_pct(test.where(~F.isnan("tip_pct")), model)
    baseline, trained = model.where(F.col("level") == "global").select("predicted_tip_pct", "trips").first()
    return scored.agg(
        F.avg(F.abs(F.col("tip_pct") - F.col("predicted_tip_pct"))).alias("model_mae"),
        F.avg(F.abs(F.col("tip_pct") - F.lit(baseline))).alias("baseline_mae"),
        F.percentile_approx(F.abs(F.col("tip_pct") - F.col("predicted_tip_pct")), 0.5).alias("model_median_error"),
        F.percentile_approx(F.abs(F.col("tip_pct") - F.lit(baseline)), 0.5).alias("baseline_median_error"),
        F.count(F.lit(1)).alias("test_trips"),
    ).withColumn("train_trips", F.lit(trained).cast("long"))


def evaluate_on_later_trips(trips: DataFrame, train_share: float = 0.8, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Train on the earliest ``train_share`` of dated trips and score the model on the rest.

    The cutoff is the approximate ``train_share`` quantile of pickup dates,
    found with one sketch aggregation, so the split follows the data rather
    than a fixed calendar. Returns the cutoff, both trip counts and the mean
    and median absolute errors of the model and of the global-median baseline.
    """
    dated = trips.where(F.col("pickup_date").isNotNull())
    day = dated.agg(F.percentile_approx(F.unix_date("pickup_date"), train_share).alias("d")).first()["d"]
    if day is None:
        return trips.sparkSession.createDataFrame(
            [], "cutoff DATE, train_trips BIGINT, model_mae DOUBLE, baseline_mae DOUBLE, "
                "model_median_error DOUBLE, baseline_median_error DOUBLE, test_trips BIGINT")
    cutoff = dt.date(1970, 1, 1) + dt.timedelta(days=int(day))
    past, later = split_by_pickup_date(dated, cutoff.isoformat())
    past, later = past.drop("pickup_date"), later.drop("pickup_date")
    scores = evaluate_tip_model(past, later, min_trips)
    return scores.select(F.lit(cutoff).alias("cutoff"), "train_trips", "model_mae", "baseline_mae",
                         "model_median_error", "baseline_median_error", F.col("test_trips").cast("long"))
