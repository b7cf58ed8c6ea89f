"""Cancelling refunded charges, so that a trip that was paid back counts in no mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipscope.operators.aggregates import ZONE_KEYS
from tipscope.operators.lookup import join_zone_labels
from tipscope.session import materialize

# Stored columns, as text, in which a refund equals its charge.
SAME_TRIP = ("stored_VendorID", "stored_tpep_pickup_datetime", "stored_DOLocationID")
_KEYS = ("source", "PULocationID", "size", *SAME_TRIP)


def match_refunds(refunds: DataFrame, charges: DataFrame) -> DataFrame:
    """Pair refunds with charges of the same trip, as many as possible.

    Both have a row for each distinct trip with the number of equal ones in
    ``n``, so any number of copies stays small. Charges with the higher
    tip are cancelled first, NaN before all others. Returns the rows of both with
    ``is_refund`` and ``paired``, how many of the ``n`` are cancelled. A
    refund without the marks of its trip meets no charge.
    """
    rows = refunds.withColumn("is_refund", F.lit(True)).unionByName(charges.withColumn("is_refund", F.lit(False)))
    trip = Window.partitionBy(*_KEYS)
    side = Window.partitionBy(*_KEYS, "is_refund").orderBy(F.desc("tip_amount"), "tip_pct")
    count = lambda wanted: F.sum(F.when(F.col("is_refund") == wanted, F.col("n")).otherwise(0)).over(trip)
    before = F.coalesce(F.sum("n").over(side.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    paired = F.greatest(F.least(F.least(count(True), count(False)) - before, F.col("n")), F.lit(0))
    return rows.withColumn("paired", paired)


def zone_tips_after_refunds(trips: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean tip percentage per pickup zone without refunded charges and their refunds.

    ``trips`` are clean trips with ``source`` and the columns of
    :data:`SAME_TRIP`. A refund has a fare below 0. It can cancel a row of its
    own batch with the opposite fare, the same pickup zone and the same
    vendor, pickup time and drop-off zone, none of them null.

    Returns the zones (``trips`` and ``avg_tip_pct`` over all rows outside
    pairs, ``cancelled`` pairs, ``unmatched_refunds``) and, for review, the
    refunds whose charge can't be found, equal ones once with their number in
    ``times``.
    """
    trips = trips.withColumn("size", F.abs("fare_amount"))
    is_refund = F.col("fare_amount") < 0
    values = ("tip_amount", "tip_pct")
    refunds = materialize(trips.where(is_refund).groupBy(*_KEYS, *values).agg(F.count(F.lit(1)).alias("n")))
    keys = refunds.select(*_KEYS).distinct().withColumn("refunded", F.lit(True))
    # One pass over the other trips: those that a refund may cancel stay apart, all others are summed per zone.
    others = trips.where(~is_refund).join(keys, list(_KEYS), "left")
    apart = [F.when(F.col("refunded"), F.col(c)).alias(c) for c in (*_KEYS, *values) if c != "PULocationID"]
    others = materialize(others.groupBy("PULocationID", "refunded", *apart).agg(F.count(F.lit(1)).alias("n"), F.sum("tip_pct").alias("pct")))
    matched = materialize(match_refunds(refunds, others.where("refunded").select(*refunds.columns)))

    left, none = F.col("n") - F.col("paired"), F.lit(0).cast("long")
    kept = matched.select("PULocationID", left.alias("trips"), F.when(left > 0, F.col("tip_pct") * left).alias("pct"),
                          F.when(F.col("is_refund"), F.col("paired")).otherwise(none).alias("cancelled"),
                          F.when(F.col("is_refund"), left).otherwise(none).alias("unmatched_refunds"))
    plain = others.where("refunded is null").select("PULocationID", F.col("n").alias("trips"), "pct", none.alias("cancelled"), none.alias("unmatched_refunds"))
    zones = plain.unionByName(kept).groupBy("PULocationID").agg(*[F.sum(c).alias(c) for c in ("trips", "pct", "cancelled", "unmatched_refunds")])
    zones = zones.withColumn("avg_tip_pct", F.when(F.col("trips") > 0, F.col("pct") / F.col("trips")))
    review = matched.where(F.col("is_refund") & (left > 0)).select("source", "PULocationID", *SAME_TRIP, (-F.col("size")).alias("fare_amount"), "tip_amount", left.alias("times"))
    return join_zone_labels(zones, lookup).select(*ZONE_KEYS, "trips", "avg_tip_pct", "cancelled", "unmatched_refunds"), review
