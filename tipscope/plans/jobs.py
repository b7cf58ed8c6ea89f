"""The tipping jobs: from trip files and the zone lookup to written rankings.

* Job 1 ranks zones by the **trip-weighted** mean tip percentage.
* Job 2 ranks zones by the **hour-balanced** mean (mean of hourly means).
* Job 3 runs both on one input and compares them zone by zone.

Each job is one declarative plan: per-batch scans that read four columns,
normalisation, a hash aggregation with map-side combining, a join of the
(small) per-zone result with the deduplicated lookup, and a top-k. That plan
runs once for both output files and the returned rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.operators.aggregates import (
    hour_balanced_view,
    trip_weighted_view,
    zone_hour_balanced,
    zone_statistics,
    zone_trip_weighted,
)
from tipscope.operators.cleaning import with_tip_pct
from tipscope.operators.lookup import attach_zone_labels, dedupe_zones
from tipscope.operators.ranking import tip_order, top_zones
from tipscope.operators.refunds import SAME_TRIP, zone_tips_after_refunds
from tipscope.operators.traffic import DROPOFF, PICKUP
from tipscope.session import materialize, output_path
from tipscope.sources.layout import CURRENT_TRIP_TABLE, TripDataset
from tipscope.sources.rankings import (
    RANKING_COLUMNS,
    RANKING_SCHEMA,
    write_ranking_csv,
    write_ranking_json,
    write_table,
)
from tipscope.sources.trips import load_single_file_trips, load_trip_batches
from tipscope.sources.zones import scan_zones

log = logging.getLogger(__name__)

# Number of zones in a job's written ranking.
TOP_K = 20

# Output folder names per job, each with a .csv and a .json folder.
TRIP_WEIGHTED_OUTPUT = "top_zones_trip_weighted"
HOUR_BALANCED_OUTPUT = "top_zones_hour_balanced"

# Session settings with this beginning name the dataset folder of a deployment mode.
INPUT_CONF = "spark.tipscope.input"

JOB_RESULT_SCHEMA = "job INT, " + RANKING_SCHEMA


def clean_trips(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """All trip batches normalised, trips with a negative or unreadable id dropped, ``tip_pct`` added."""
    return with_tip_pct(load_trip_batches(spark, dataset.trip_batches, drop_invalid_ids=True))


def clean_trips_with_payment(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """:func:`clean_trips` plus ``payment_type`` (BIGINT; null where a batch does not store it)."""
    trips = load_trip_batches(spark, dataset.trip_batches, drop_invalid_ids=True, extra={"payment_type": "bigint"})
    return with_tip_pct(trips)


def clean_trips_with_date(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """:func:`clean_trips` plus ``pickup_date`` (null where the pickup time has no readable date)."""
    return with_tip_pct(load_trip_batches(spark, dataset.trip_batches, drop_invalid_ids=True, with_date=True))


def clean_trips_with_distance(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """:func:`clean_trips` plus ``trip_distance`` in miles (null where a batch does not store it)."""
    trips = load_trip_batches(spark, dataset.trip_batches, drop_invalid_ids=True, extra={"trip_distance": "double"})
    return with_tip_pct(trips)


def clean_trips_with_dropoff(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """:func:`clean_trips` plus ``DOLocationID``, read like the pickup id (-1 when unreadable or missing)."""
    return with_tip_pct(load_trip_batches(spark, dataset.trip_batches, drop_invalid_ids=True,
                                          id_columns=("DOLocationID",)))


def clean_trips_with_times(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """:func:`clean_trips` plus pickup and drop-off time in microseconds (null where stored as text or not at all)."""
    return with_tip_pct(load_trip_batches(spark, dataset.trip_batches, drop_invalid_ids=True, clocks=(PICKUP, DROPOFF)))


def clean_trips_with_marks(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """:func:`clean_trips` plus ``source`` and the stored columns in which a refund equals its charge."""
    stored = [c.removeprefix("stored_") for c in SAME_TRIP]
    return with_tip_pct(load_trip_batches(spark, dataset.trip_batches, drop_invalid_ids=True, with_source=True, stored=stored))


def single_file_trips(spark: SparkSession, dataset: TripDataset, batch: str = CURRENT_TRIP_TABLE) -> DataFrame:
    """One current-format batch with every row kept (null id -1, negatives stay), ``tip_pct`` added."""
    return with_tip_pct(load_single_file_trips(spark, dataset.trip_batches[batch]))


def clean_zone_lookup(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """The zone lookup unique by strictly read id, last line winning."""
    return dedupe_zones(scan_zones(spark, dataset.zone_lookup))


def clean_inputs(spark: SparkSession, dataset: TripDataset,
                 read_trips: Callable[[SparkSession, TripDataset], DataFrame] | None = None,
                 ) -> tuple[DataFrame, DataFrame]:
    """Trips (by default :func:`clean_trips`) and the clean lookup, their files inspected concurrently."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        trips = pool.submit(read_trips or clean_trips, spark, dataset)
        lookup = pool.submit(clean_zone_lookup, spark, dataset)
        return trips.result(), lookup.result()


def enrich_trips(spark: SparkSession, dataset: TripDataset) -> DataFrame:
    """Clean trips labelled with their zone; unknown ids get ``'Unknown'``."""
    trips, lookup = clean_inputs(spark, dataset)
    labelled = attach_zone_labels(trips, lookup)
    return labelled.select("PULocationID", "pickup_hour", "tip_pct", "Borough", "Zone")


def ranking_paths(spark: SparkSession, name: str, base: str | None = None) -> tuple[str, str]:
    """CSV and JSON Lines folders of a ranking called ``name``."""
    root = base.rstrip("/") + "/" + name if base else output_path(spark, name)
    return root + ".csv", root + ".json"


def publish_ranking(top: DataFrame, csv_path: str, json_path: str) -> DataFrame:
    """Write a small ranking as JSON Lines and CSV and return its rows.

    ``top`` is evaluated once, into a table of its own, so the returned rows
    stay readable when a later run replaces the files.
    """
    # At most k rows: ordered inside one task rather than by a global sort.
    ranking = materialize(top.select(*RANKING_COLUMNS).coalesce(1).sortWithinPartitions(*tip_order()))
    write_ranking_json(ranking, json_path)
    write_ranking_csv(ranking, csv_path)
    return ranking


def trip_weighted_job(spark: SparkSession, dataset: TripDataset, base: str | None = None,
                      k: int = TOP_K) -> DataFrame:
    """Job 1: top ``k`` zones by trip-weighted mean tip percentage, written as CSV and JSON."""
    top = top_zones(zone_trip_weighted(*clean_inputs(spark, dataset)), k)
    return publish_ranking(top, *ranking_paths(spark, TRIP_WEIGHTED_OUTPUT, base))


def hour_balanced_job(spark: SparkSession, dataset: TripDataset, base: str | None = None,
                      k: int = TOP_K) -> DataFrame:
    """Job 2: top ``k`` zones by mean of hourly mean tip percentages, written as CSV and JSON."""
    top = top_zones(zone_hour_balanced(*clean_inputs(spark, dataset)), k)
    return publish_ranking(top, *ranking_paths(spark, HOUR_BALANCED_OUTPUT, base))


def compare_job(spark: SparkSession, dataset: TripDataset, base: str | None = None,
                k: int = TOP_K) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Job 3: both statistics from one scan of the trips.

    The per-zone table of both statistics is checkpointed once; both top-k
    rankings are written from it. Returns (comparison, job 1 top, job 2 top).
    """
    stats = materialize(zone_statistics(*clean_inputs(spark, dataset)))
    first = publish_ranking(top_zones(trip_weighted_view(stats), k),
                            *ranking_paths(spark, TRIP_WEIGHTED_OUTPUT, base))
    second = publish_ranking(top_zones(hour_balanced_view(stats), k),
                             *ranking_paths(spark, HOUR_BALANCED_OUTPUT, base))
    return stats, first, second


def single_file_job(spark: SparkSession, dataset: TripDataset, hour_balanced: bool,
                    base: str | None = None, k: int = TOP_K) -> DataFrame:
    """Job 1 or 2 on the current-format batch alone, where no trip is dropped for its id.

    A null id is -1 and negative ids stay, each its own zone; the lookup's -1
    entry (its last unreadable id) labels the -1 trips.
    """
    trips, lookup = clean_inputs(spark, dataset, single_file_trips)
    zones = zone_hour_balanced(trips, lookup) if hour_balanced else zone_trip_weighted(trips, lookup)
    name = (HOUR_BALANCED_OUTPUT if hour_balanced else TRIP_WEIGHTED_OUTPUT) + "_single_file"
    return publish_ranking(top_zones(zones, k), *ranking_paths(spark, name, base))


def refund_job(spark: SparkSession, dataset: TripDataset, review: str) -> DataFrame:
    """Tips per zone without refunded charges; refunds whose charge can't be found are written to ``review``."""
    zones, unmatched = zone_tips_after_refunds(*clean_inputs(spark, dataset, clean_trips_with_marks))
    write_table(unmatched, review)
    return zones


def _tagged(job: int, ranking: DataFrame) -> DataFrame:
    return ranking.select(F.lit(job).cast("int").alias("job"), *RANKING_COLUMNS)


def run_job(spark: SparkSession, args: Sequence[str], dataset: TripDataset, base: str | None = None) -> DataFrame:
    """Command-line style entry: ``args`` is (deployment mode, job number).

    The deployment mode only chooses where input and output live: trips and
    lookup come from the folder that the session setting
    ``spark.tipscope.input.<mode>`` names, or are ``dataset`` without one, and
    output goes to the subfolder ``<mode>`` of ``base``. Job ``'1'`` and ``'2'`` return their
    ranking tagged with the job number, ``'3'`` returns both. Fewer than two
    arguments or another job text is reported, writes nothing and returns no
    rows.
    """
    empty = spark.createDataFrame([], JOB_RESULT_SCHEMA)
    if len(args) < 2:
        log.warning("nothing run: name a deployment mode and a job, 1, 2 or 3")
        return empty
    mode, job = args[0], args[1]
    if job not in ("1", "2", "3"):
        log.warning("nothing run: %r is none of the jobs 1, 2 and 3", job)
        return empty
    folder = spark.conf.get(f"{INPUT_CONF}.{mode}", None)
    dataset = TripDataset.in_folder(folder) if folder else dataset
    root = (base.rstrip("/") if base else output_path(spark, "runs")) + "/" + mode
    if job == "1":
        return _tagged(1, trip_weighted_job(spark, dataset, root))
    if job == "2":
        return _tagged(2, hour_balanced_job(spark, dataset, root))
    _, first, second = compare_job(spark, dataset, root)
    return _tagged(1, first).unionByName(_tagged(2, second))
