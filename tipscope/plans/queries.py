"""Named analyses over a trip dataset folder.

Each function takes a ``SparkSession`` and the folder holding the dataset's
tables in the usual layout (see :class:`tipscope.sources.layout.TripDataset`)
and returns a DataFrame. Functions that write results put them under the
session's output folder (:mod:`tipscope.session`), replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipscope.operators import aggregates as A
from tipscope.operators import clusters as K
from tipscope.operators import comparisons as D
from tipscope.operators import model as M
from tipscope.operators import quality as Q
from tipscope.operators import shifts, traffic
from tipscope.operators.lookup import lookup_misses as anti_lookup
from tipscope.operators.lookup import normalize_zone_ids as read_zone_ids
from tipscope.operators.lookup import zone_lookup_conflicts as find_conflicts
from tipscope.operators.ranking import rank_by_tip, tip_order, top_zones
from tipscope.operators.report import borough_average, tip_histogram
from tipscope.plans import jobs, publishing
from tipscope.session import materialize, output_path
from tipscope.sources.layout import CURRENT_TRIP_TABLE, TripDataset
from tipscope.sources.rankings import (
    read_ranking_csv,
    read_ranking_json,
    write_ranking_csv,
    write_ranking_json,
    write_table,
)
from tipscope.sources.trips import load_trip_batches
from tipscope.sources.trips import load_trips as read_current_trips
from tipscope.sources.zones import scan_zones


def _dataset(data_dir: str) -> TripDataset:
    return TripDataset.in_folder(data_dir)


# Loading and cleaning -------------------------------------------------------

def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-format batch with its four used columns, null id -1, null amounts 0.0."""
    return read_current_trips(spark, _dataset(data_dir).trip_batches[CURRENT_TRIP_TABLE])


def load_all_trip_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip batch read as one input, normalised to id, pickup hour, fare and tip."""
    return load_trip_batches(spark, _dataset(data_dir).trip_batches)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All batches, trips with a negative or unreadable id dropped, ``tip_pct`` added."""
    return jobs.clean_trips(spark, _dataset(data_dir))


def clean_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup unique by strictly read id; the last line of a repeated id wins."""
    return jobs.clean_zone_lookup(spark, _dataset(data_dir))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with their zone's borough and name; unknown ids labelled ``'Unknown'``."""
    return jobs.enrich_trips(spark, _dataset(data_dir))


def normalize_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup line's id text and its strict reading as a zone id."""
    return read_zone_ids(scan_zones(spark, _dataset(data_dir).zone_lookup))


def zone_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup lines sharing an id with another line, and which one wins."""
    return find_conflicts(scan_zones(spark, _dataset(data_dir).zone_lookup))


# Batch checks -----------------------------------------------------------------

def parse_pickup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored pickup id per batch, how it is read, and its rows."""
    return Q.parse_pickup_ids(spark, _dataset(data_dir).trip_batches)


def pickup_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch and derived pickup hour, -1 included."""
    return Q.pickup_hour_counts(spark, _dataset(data_dir).trip_batches)


def trip_batch_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type of each used column in each batch, with row counts."""
    return Q.trip_batch_schema_audit(spark, _dataset(data_dir).trip_batches)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per batch and check."""
    ds = _dataset(data_dir)
    return Q.trip_quality_report(spark, ds.trip_batches, jobs.clean_zone_lookup(spark, ds))


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup id that the zone lookup lacks."""
    ds = _dataset(data_dir)
    trips, lookup = jobs.clean_inputs(spark, ds)
    return anti_lookup(A.trips_per_zone(trips), lookup)


# Statistics -------------------------------------------------------------------

def zone_hour_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage and trips per zone and pickup hour."""
    ds = _dataset(data_dir)
    return A.zone_hour_stats(*jobs.clean_inputs(spark, ds))


def write_zone_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone-hour table, also written as Parquet for later analysis.

    The trips are read once for both; the returned rows don't depend on the
    written ones, which the next run replaces.
    """
    table = A.cache_zone_hours(zone_hour_tip_stats(spark, data_dir))
    write_table(table, output_path(spark, "zone_hour_tip_stats.parquet"))
    return table


def zone_tip_ranking_trip_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone by trip-weighted mean tip percentage, with its rank."""
    ds = _dataset(data_dir)
    zones = A.zone_trip_weighted(*jobs.clean_inputs(spark, ds))
    return rank_by_tip(materialize(zones))


def zone_tip_ranking_hour_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone by mean of hourly mean tip percentages, with its rank."""
    ds = _dataset(data_dir)
    zones = A.zone_hour_balanced(*jobs.clean_inputs(spark, ds))
    return rank_by_tip(materialize(zones))


def rank_shift_between_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's rank under both statistics and how far it moves."""
    ds = _dataset(data_dir)
    stats = materialize(A.zone_statistics(*jobs.clean_inputs(spark, ds)))
    ranked = rank_by_tip(stats.select("PULocationID", "trip_weighted_pct", "hour_balanced_pct"),
                         value="trip_weighted_pct", name="rank_trip_weighted")
    ranked = rank_by_tip(ranked, value="hour_balanced_pct", name="rank_hour_balanced")
    return ranked.select(
        "PULocationID", "rank_trip_weighted", "rank_hour_balanced",
        (F.col("rank_hour_balanced") - F.col("rank_trip_weighted")).alias("shift"),
        ((F.col("rank_trip_weighted") <= 20) & (F.col("rank_hour_balanced") <= 20)).alias("in_both_top20"),
    )


def hour_of_day_tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage, trips and zones per pickup hour."""
    return A.hour_of_day_profile(jobs.clean_trips(spark, _dataset(data_dir)))


def borough_hour_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per borough and hour."""
    ds = _dataset(data_dir)
    return A.borough_hour_stats(*jobs.clean_inputs(spark, ds))


def card_payment_zone_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the mean tip percentage over card payments beside the mean over all trips."""
    return A.card_payment_zone_tips(*jobs.clean_inputs(spark, _dataset(data_dir), jobs.clean_trips_with_payment))


def _dated_inputs(spark: SparkSession, ds: TripDataset) -> tuple[DataFrame, DataFrame]:
    return jobs.clean_inputs(spark, ds, jobs.clean_trips_with_date)


def zone_tip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, trips tipping more than their fare, their share, and the mean without them."""
    return A.zone_tip_outliers(*jobs.clean_inputs(spark, _dataset(data_dir)))


def zone_tip_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the trip-weighted mean tip percentage with its standard deviation and a 95 % interval."""
    return A.zone_tip_mean_intervals(*jobs.clean_inputs(spark, _dataset(data_dir)))


def fare_band_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per pickup zone and fare band."""
    return A.fare_band_tip_stats(*jobs.clean_inputs(spark, _dataset(data_dir)))


def pickup_dropoff_zone_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per pickup and drop-off zone pair."""
    return A.pickup_dropoff_tip_stats(*jobs.clean_inputs(spark, _dataset(data_dir), jobs.clean_trips_with_dropoff))


def monthly_zone_tip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per zone and pickup month."""
    return A.zone_month_stats(*_dated_inputs(spark, _dataset(data_dir)))


def zone_weekday_hour_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-weighted mean tip percentage and trips per zone, day of week and hour."""
    return A.zone_weekday_hour_stats(*_dated_inputs(spark, _dataset(data_dir)))


def zone_tip_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the spread of its monthly trip-weighted tip ranks."""
    return A.zone_rank_stability(*_dated_inputs(spark, _dataset(data_dir)))


def zone_tip_trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones whose mean tip percentage from April 2022 on differs from before by more than its spread explains."""
    return D.zone_tip_trend_significance(*_dated_inputs(spark, _dataset(data_dir)))


def distance_band_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage and trips per pickup zone and trip-distance band."""
    return D.distance_band_tip_stats(*jobs.clean_inputs(spark, _dataset(data_dir), jobs.clean_trips_with_distance))


def zone_tips_versus_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's tips in dollars beside those that its hours and fares would lead one to expect."""
    return D.zone_tips_versus_expected(*jobs.clean_inputs(spark, _dataset(data_dir)))


def zone_tips_allowing_for_few_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's tips per fare dollar, drawn towards the city's the fewer trips it has."""
    return D.zone_tips_allowing_for_few_trips(*jobs.clean_inputs(spark, _dataset(data_dir)))


def zone_tip_shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of days between which each zone's tips per fare dollar shifted lastingly."""
    return shifts.zone_tip_shift_dates(*_dated_inputs(spark, _dataset(data_dir)))


def tips_by_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage per zone and number of its trips under way at pickup."""
    return traffic.tips_by_trips_under_way(*jobs.clean_inputs(spark, _dataset(data_dir), jobs.clean_trips_with_times))


def zone_tips_over_onward_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected tips over a run of trips from each zone, each starting where the last one ended."""
    return traffic.zone_tips_over_onward_trips(*jobs.clean_inputs(spark, _dataset(data_dir), jobs.clean_trips_with_dropoff))


def tip_variation_by_zone_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the variation in tip ranks that goes with the zone, the hour of day, and both."""
    return D.tip_variation_by_zone_and_hour(jobs.clean_trips(spark, _dataset(data_dir)))


def zone_tip_pct_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of trip tip percentage per zone."""
    return A.zone_tip_pct_quantiles(jobs.clean_trips(spark, _dataset(data_dir)))


def publish_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All batches written as one uniform dataset by pickup month, rows without a usable zone set aside."""
    return publishing.publish_monthly_trips(spark, _dataset(data_dir), output_path(spark, "monthly_trips"))


# The jobs -------------------------------------------------------------------------

def top_zones_trip_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1: top 20 zones by trip-weighted mean tip percentage, written as CSV and JSON Lines."""
    return jobs.trip_weighted_job(spark, _dataset(data_dir))


def top_zones_hour_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2: top 20 zones by mean of hourly means, written as CSV and JSON Lines."""
    return jobs.hour_balanced_job(spark, _dataset(data_dir))


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3: both statistics for every zone, both top-20 outputs written."""
    stats, _, _ = jobs.compare_job(spark, _dataset(data_dir))
    return stats


def top_zones_trip_weighted_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 on the current-format batch alone, no trip dropped for its id."""
    return jobs.single_file_job(spark, _dataset(data_dir), hour_balanced=False)


def top_zones_hour_balanced_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 on the current-format batch alone, no trip dropped for its id."""
    return jobs.single_file_job(spark, _dataset(data_dir), hour_balanced=True)


def run_by_job_number(spark: SparkSession, data_dir: str, deployment_mode: str = "local",
                      job: str = "3") -> DataFrame:
    """Run job 1, 2 or both (``'3'``) as the command line would, rows tagged by job."""
    return jobs.run_job(spark, [deployment_mode, job], _dataset(data_dir))


# Saved rankings and the report ------------------------------------------------------

def write_ranking_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1's top 20 written as one CSV file with a header and read back."""
    path = output_path(spark, "ranking_csv")
    top = top_zones(A.zone_trip_weighted(*jobs.clean_inputs(spark, _dataset(data_dir))))
    write_ranking_csv(top, path)
    return materialize(read_ranking_csv(spark, path))


def write_ranking_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2's top 20 written as one JSON Lines file and read back."""
    path = output_path(spark, "ranking_json")
    top = top_zones(A.zone_hour_balanced(*jobs.clean_inputs(spark, _dataset(data_dir))))
    write_ranking_json(top, path)
    return materialize(read_ranking_json(spark, path))


def load_saved_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2's saved JSON Lines ranking, read with the fixed ranking schema."""
    jobs.hour_balanced_job(spark, _dataset(data_dir))
    _, json_path = jobs.ranking_paths(spark, jobs.HOUR_BALANCED_OUTPUT)
    return materialize(read_ranking_json(spark, json_path))


def top_zones_report_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's ten best zones, from job 2's saved ranking."""
    return top_zones(load_saved_ranking(spark, data_dir), 10)


def borough_tip_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's mean tip percentage per borough over job 2's top 20."""
    return borough_average(load_saved_ranking(spark, data_dir))


def tip_pct_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's 20-bin histogram of job 2's top-20 zone means."""
    return tip_histogram(load_saved_ranking(spark, data_dir))


def borough_tip_average_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage per borough over every zone's hour-balanced mean."""
    ds = _dataset(data_dir)
    zones = A.zone_hour_balanced(*jobs.clean_inputs(spark, ds))
    return borough_average(zones, with_zone_count=True)


def tip_pct_histogram_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of every zone's hour-balanced mean tip percentage."""
    ds = _dataset(data_dir)
    zones = materialize(A.zone_hour_balanced(*jobs.clean_inputs(spark, ds)))
    return tip_histogram(zones)


def tipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report on job 2's saved ranking as one long table.

    ``section`` is ``top_zone`` (the ten best zones: ``item`` is the position,
    ``label`` the zone, ``value`` its mean, ``count`` its hour buckets),
    ``borough`` (``label`` the borough, ``value`` the mean of its zones'
    means, ``count`` its zones) or ``histogram`` (``item`` the bin,
    ``lower``/``upper`` its edges, ``count`` its zones).
    """
    saved = load_saved_ranking(spark, data_dir)
    # Ten rows: numbered by one window in one task, which a top-k can afford.
    numbered = top_zones(saved, 10).withColumn("item", F.row_number().over(Window.orderBy(*tip_order())))
    top = numbered.select(
        F.lit("top_zone").alias("section"), "item", F.col("Zone").alias("label"),
        F.col("avg_tip_pct").alias("value"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), "count")
    boroughs = borough_average(saved, with_zone_count=True).select(
        F.lit("borough").alias("section"), F.lit(None).cast("int").alias("item"), F.col("Borough").alias("label"),
        F.col("avg_tip_pct").alias("value"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.col("zones").alias("count"))
    histogram = tip_histogram(saved).select(
        F.lit("histogram").alias("section"), F.col("bin").alias("item"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("value"), "lower", "upper", F.col("frequency").alias("count"))
    return top.unionByName(boroughs).unionByName(histogram)


# Model and clusters ----------------------------------------------------------------

def tip_pct_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tip percentage of every zone and hour that has trips, learnt from all clean trips."""
    return M.predict_zone_hours(jobs.clean_trips(spark, _dataset(data_dir)))


def tip_pct_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the tip model trained on the earliest 80 % of dated trips, scored on the rest."""
    return M.evaluate_on_later_trips(jobs.clean_trips_with_date(spark, _dataset(data_dir)))


def zone_tip_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones grouped by the shape of their 24-hour median tip percentage profile."""
    ds = _dataset(data_dir)
    return K.zone_profile_clusters(*jobs.clean_inputs(spark, ds))
