"""Published trips are complete, and a corrected batch gives the table of a fresh start."""

from __future__ import annotations

import math

import tiny_data as T
from tipscope.operators.aggregates import zone_hour_stats
from tipscope.operators.model import predict_zone_hours
from tipscope.plans import jobs, publishing
from tipscope.sources.layout import TripDataset

LEGACY = "taxi_trips_legacy"


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=str)


def test_every_row_is_published_or_set_aside(spark, tiny_dir, scratch):
    dataset = TripDataset.in_folder(str(tiny_dir))
    for _ in range(2):  # publishing again replaces the earlier output
        rows = publishing.publish_monthly_trips(spark, dataset, str(scratch))
    written = spark.read.parquet(str(scratch / "trips"))
    aside = spark.read.parquet(str(scratch / "quarantine"))
    assert _rows(written.drop("pickup_month")) == _rows(rows)
    assert written.count() + aside.count() == len(T.CURRENT) + len(T.LEGACY) + len(T.EXPORT)
    assert written.where("PULocationID < 0").count() == 0 == aside.where("PULocationID >= 0").count()
    assert written.where("not pickup_month <=> trunc(pickup_date, 'month')").count() == 0


def test_correction_equals_a_fresh_table(spark, tiny_dir, scratch):
    dataset = TripDataset.in_folder(str(tiny_dir))
    saved = publishing.save_zone_hour_stats(spark, dataset, str(scratch / "saved"))
    assert _rows(saved) == _rows(zone_hour_stats(*jobs.clean_inputs(spark, dataset)))
    # Made up for the test: every second legacy trip is withdrawn.
    corrected = spark.createDataFrame(T.LEGACY[::2], T.LEGACY_DDL)
    corrected.write.parquet(str(scratch / "corrected"))
    fresh = TripDataset({**dataset.trip_batches, LEGACY: str(scratch / "corrected")}, dataset.zone_lookup)
    # Only the corrected batch is read: the others could be gone.
    gone = TripDataset({name: str(scratch / "gone") for name in dataset.trip_batches}, dataset.zone_lookup)
    for _ in range(2):
        result = publishing.correct_zone_hour_stats(spark, gone, str(scratch / "saved"), LEGACY, corrected)
        assert _rows(result) == _rows(zone_hour_stats(*jobs.clean_inputs(spark, fresh)))
    assert _rows(spark.read.parquet(str(scratch / "saved" / "stats"))) == _rows(result)


def test_every_zone_and_hour_has_a_prediction(spark):
    rows = [(1, 8, 10.0)] * 25 + [(1, 9, 30.0)] * 5 + [(2, 8, 50.0)] * 3 + [(3, 7, float("nan"))]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, pickup_hour INT, tip_pct DOUBLE")
    found = {(r.PULocationID, r.pickup_hour): (r.trips, r.predicted_tip_pct) for r in predict_zone_hours(trips).collect()}
    assert found == {(1, 8): (25, 10.0), (1, 9): (5, 10.0), (2, 8): (3, 10.0), (3, 7): (0, 10.0)}
