"""Trip tables kept for others: the uniform monthly dataset and a zone-hour table that takes corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.functions.columns import row_hashes
from tipscope.operators.aggregates import ZONE_KEYS, zone_hour_sums
from tipscope.operators.cleaning import with_tip_pct
from tipscope.operators.lookup import dedupe_zones, join_zone_labels
from tipscope.session import materialize
from tipscope.sources.layout import TripDataset
from tipscope.sources.rankings import read_table, write_table
from tipscope.sources.trips import TripFileGroup, load_trip_batches, normalise_trips
from tipscope.sources.zones import scan_zones

# Stored columns that are published unchanged, null where a batch lacks them.
PUBLISHED_AS_STORED = {"payment_type": "bigint", "trip_distance": "double", "total_amount": "double",
                       "airport_fee": "double"}
PUBLISHED_COLUMNS = ("source", "pickup_date", "pickup_hour", "PULocationID", "DOLocationID", "payment_type",
                     "trip_distance", "fare_amount", "tip_amount", "total_amount", "airport_fee")

PUBLISHED_SCHEMA = ("source STRING, pickup_date DATE, pickup_hour INT, PULocationID BIGINT, DOLocationID BIGINT, payment_type BIGINT, "
                    "trip_distance DOUBLE, fare_amount DOUBLE, tip_amount DOUBLE, total_amount DOUBLE, airport_fee DOUBLE")
QUARANTINE_SCHEMA = "stored_pickup_id STRING, " + PUBLISHED_SCHEMA

BATCH_SUMS_SCHEMA = "PULocationID BIGINT, pickup_hour INT, tip_pct_sum DOUBLE, count BIGINT"


# How rows are read for publishing.
AS_PUBLISHED = {"with_source": True, "with_date": True, "id_columns": ("DOLocationID",), "extra": PUBLISHED_AS_STORED,
                "with_stored_id": True}


def _write_months(trips: DataFrame, path: str, mode: str) -> None:
    """Write ``trips`` by ``pickup_month``, replacing all months (``static``) or those that it has (``dynamic``)."""
    # Even-sized files: a month with most of the trips is split, small ones share a task.
    monthly = trips.hint("rebalance", "pickup_month").write.mode("overwrite").option("partitionOverwriteMode", mode)
    monthly.partitionBy("pickup_month").parquet(path)


def publish_monthly_trips(spark: SparkSession, dataset: TripDataset, path: str) -> DataFrame:
    """Write all batches as one uniformly typed dataset, split by pickup month.

    Trips go to ``<path>/trips``, one folder per ``pickup_month``; those
    without a date have a folder of their own. Rows whose pickup zone cannot
    be read, or is negative, go to ``<path>/quarantine`` with the id as stored
    (``stored_pickup_id``). Both replace earlier output. Returns the published
    rows, computed from the batches, so they outlive the next run.
    """
    rows = load_trip_batches(spark, dataset.trip_batches, **AS_PUBLISHED)
    published = rows.where("PULocationID >= 0").select(*PUBLISHED_COLUMNS)
    _write_months(published.withColumn("pickup_month", F.trunc("pickup_date", "month")), f"{path}/trips", "static")
    write_table(rows.where("PULocationID < 0").select("stored_pickup_id", *PUBLISHED_COLUMNS), f"{path}/quarantine")
    return published


def _month_marks(trips: DataFrame, name: str) -> DataFrame:
    """Per month, the number of rows and two sums of their hashes, which no other set of rows shares."""
    hashed = trips.select("pickup_month", *row_hashes([F.col(c) for c in PUBLISHED_COLUMNS]))
    return hashed.groupBy("pickup_month").agg(F.struct(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("hash_1", "hash_2")]).alias(name))


def republish_changed_months(spark: SparkSession, path: str, batch: str, corrected: DataFrame) -> DataFrame:
    """Bring monthly trips published under ``path`` up to date when ``batch`` is sent again as ``corrected``.

    ``corrected`` has the batch's columns as stored. Its rows are compared
    month by month with those published of the batch; only months that differ
    are written again, as a whole, and the others keep their files. A month
    left without trips keeps an empty file. The quarantine is replaced. Sending
    the same rows again changes nothing, and a run that stopped half-way is
    completed by another one.

    Returns, for each month published before or after, ``month`` (its first
    day, null for trips without a date), ``rows_before``, ``rows_after`` and
    ``rewritten``.
    """
    rows = materialize(normalise_trips(corrected, TripFileGroup(batch, corrected.schema, ()), **AS_PUBLISHED))
    new = rows.where("PULocationID >= 0").select(*PUBLISHED_COLUMNS, F.trunc("pickup_date", "month").alias("pickup_month"))
    published = read_table(spark, f"{path}/trips", PUBLISHED_SCHEMA + ", pickup_month DATE")
    own = F.col("source") == batch

    totals = published.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("rows_before"))
    marks = _month_marks(published.where(own), "old").withColumn("new", F.lit(None)).unionByName(
        _month_marks(new, "new").withColumn("old", F.lit(None))).unionByName(totals, allowMissingColumns=True)
    months = marks.groupBy(F.col("pickup_month").alias("month")).agg(
        F.max("old").alias("old"), F.max("new").alias("new"), F.coalesce(F.max("rows_before"), F.lit(0)).alias("rows_before"))
    size = lambda c: F.coalesce(F.col(f"{c}.n"), F.lit(0))
    report = materialize(months.select("month", "rows_before", (F.col("rows_before") - size("old") + size("new")).alias("rows_after"),
                                       (~F.col("old").eqNullSafe(F.col("new"))).alias("rewritten")))

    # One row for each month at most.
    changed = report.where("rewritten").collect()
    within = F.coalesce(F.col("pickup_month"), F.lit("0001-01-01").cast("date")).isin([r.month or dt.date(1, 1, 1) for r in changed])
    if any(r.rows_after for r in changed):
        _write_months(published.where(within & ~own).unionByName(new.where(within)), f"{path}/trips", "dynamic")
    for month in (r.month for r in changed if not r.rows_after):
        write_table(spark.createDataFrame([], PUBLISHED_SCHEMA), f"{path}/trips/pickup_month={month or '__HIVE_DEFAULT_PARTITION__'}")
    aside = read_table(spark, f"{path}/quarantine", QUARANTINE_SCHEMA).where(~own)
    aside = aside.unionByName(rows.where("PULocationID < 0").select("stored_pickup_id", *PUBLISHED_COLUMNS))
    write_table(materialize(aside), f"{path}/quarantine")
    return report


def _save_batch_sums(trips: DataFrame, path: str, batch: str) -> None:
    write_table(zone_hour_sums(trips).coalesce(1), f"{path}/sums/{batch}")


def _save_stats(spark: SparkSession, dataset: TripDataset, path: str) -> DataFrame:
    """Combine the batches' saved sums into the labelled table and save it in place of the earlier one."""
    sums = read_table(spark, [f"{path}/sums/{batch}" for batch in dataset.trip_batches], BATCH_SUMS_SCHEMA)
    sums = sums.groupBy("PULocationID", "pickup_hour").agg(
        F.sum("tip_pct_sum").alias("tip_pct_sum"), F.sum("count").alias("count"))
    means = sums.withColumn("avg_tip_pct", F.col("tip_pct_sum") / F.col("count"))
    labelled = join_zone_labels(means, dedupe_zones(scan_zones(spark, dataset.zone_lookup)))
    stats = materialize(labelled.select(*ZONE_KEYS, "pickup_hour", "avg_tip_pct", "count"))
    write_table(stats, f"{path}/stats")
    return stats


def save_zone_hour_stats(spark: SparkSession, dataset: TripDataset, path: str) -> DataFrame:
    """Save the zone-hour table under ``path`` so that one batch can be corrected later.

    ``<path>/stats`` is the table; ``<path>/sums`` keeps each batch's own sums,
    at most one row per zone and hour. Returns the table.
    """
    for batch in dataset.trip_batches:
        trips = load_trip_batches(spark, dataset.batch(batch).trip_batches, drop_invalid_ids=True)
        _save_batch_sums(with_tip_pct(trips), path, batch)
    return _save_stats(spark, dataset, path)


def correct_zone_hour_stats(spark: SparkSession, dataset: TripDataset, path: str, batch: str,
                            corrected: DataFrame) -> DataFrame:
    """Bring the saved table up to date when ``batch`` is sent again as ``corrected``.

    ``corrected`` has the batch's columns as stored. Only it is read: its sums
    take the place of the batch's earlier ones, and the table is combined from
    the saved sums of all batches. Applying a correction again changes nothing.
    Sums are replaced, not subtracted, so a mean that only withdrawn trips
    made NaN is a number again. Returns the corrected table.
    """
    group = TripFileGroup(batch, corrected.schema, ())
    _save_batch_sums(with_tip_pct(normalise_trips(corrected, group, drop_invalid_ids=True)), path, batch)
    return _save_stats(spark, dataset, path)
