"""A second hand-checkable dataset, invented for the tests, stored the way older exports are: text ids and
text times. Zone 1's hour 8 spans two days, zone 3 has bad fares and an unknown hour, zone 4 a null tip, a
NaN fare and a null borough, id 999 is missing from the lookup and ties zone 3 under job 1."""

from __future__ import annotations

import math

import pytest

from tipscope.plans import jobs
from tipscope.sources.layout import TripDataset

NAN = math.nan
TRIPS = [
    ("1", "2022-01-01 08:05:00", 10.0, 1.0), ("1", "2022-01-01 08:30:00", 10.0, 2.0),
    ("1", "2022-01-02 08:55:00", 10.0, 3.0), ("1", "2022-01-01 21:00:00", 10.0, 6.0),
    ("2", "2022-01-01 09:00:00", 20.0, 7.0), ("3", "2022-01-01 10:00:00", 0.0, 5.0),
    ("3", "2022-01-01 10:10:00", -5.0, 1.0), ("3", "2022-01-01 10:20:00", None, 1.0),
    ("3", None, 10.0, 2.0), ("4", "2022-01-01 11:00:00", 10.0, None),
    ("4", "2022-01-01 11:30:00", NAN, 1.0), ("999", "2022-01-01 12:00:00", 20.0, 1.0),
    (None, "2022-01-01 13:00:00", 10.0, 5.0),
]
ZONES = [("1", "North", "Alpha", 2), ("2", "North", "Beta", 3), ("3", "South", "Old Gamma", 4),
         ("3", "N/A", "Gamma", 5), ("4", None, "Delta", 6), ("x", "Bad", "Bad", 7)]

JOB1 = [(2, "North", "Beta", 35.0, 1), (1, "North", "Alpha", 30.0, 4), (3, "N/A", "Gamma", 5.0, 4),
        (999, "Unknown", "Unknown", 5.0, 1), (4, None, "Delta", 0.0, 2)]
JOB2 = [(1, "North", "Alpha", 40.0, 2), (2, "North", "Beta", 35.0, 1), (3, "N/A", "Gamma", 10.0, 2),
        (999, "Unknown", "Unknown", 5.0, 1), (4, None, "Delta", 0.0, 1)]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("small")
    spark.createDataFrame(TRIPS, "PULocationID STRING, tpep_pickup_datetime STRING, fare_amount DOUBLE, "
                                 "tip_amount DOUBLE").write.parquet(str(root / "trips"))
    spark.createDataFrame(ZONES, "LocationID STRING, Borough STRING, Zone STRING, line_no INT") \
        .write.parquet(str(root / "zones"))
    return TripDataset({"taxi_trips": str(root / "trips")}, str(root / "zones")), root


def _check(got, expected):
    assert [r.PULocationID for r in got] == [e[0] for e in expected]
    for r, e in zip(got, expected):
        assert (r.Borough, r.Zone, r["count"]) == (e[1], e[2], e[4])
        assert r.avg_tip_pct == pytest.approx(e[3])


def test_both_jobs(spark, dataset):
    ds, root = dataset
    _check(jobs.trip_weighted_job(spark, ds, str(root / "out")).collect(), JOB1)
    _check(jobs.hour_balanced_job(spark, ds, str(root / "out")).collect(), JOB2)


def test_keeping_unreadable_ids_adds_the_lookups_unreadable_line(spark, dataset):
    ds, root = dataset
    first = (-1, "Bad", "Bad", 50.0, 1)
    _check(jobs.single_file_job(spark, ds, hour_balanced=False, base=str(root / "out")).collect(), [first, *JOB1])
    _check(jobs.single_file_job(spark, ds, hour_balanced=True, base=str(root / "out")).collect(), [first, *JOB2])


def test_rankings_do_not_change_when_the_trips_drift_over_four_files(spark, dataset, tmp_path):
    import datetime as dt

    _, root = dataset
    folder = tmp_path / "drifting"

    def when(text):
        return None if text is None else dt.datetime.fromisoformat(text)

    parts = [
        ([(int(i) if i else None, when(t), f, tip) for i, t, f, tip in TRIPS[0:4]],
         "PULocationID INT, tpep_pickup_datetime TIMESTAMP_NTZ, fare_amount DOUBLE, tip_amount DOUBLE"),
        ([(int(i) if i else None, when(t), f, tip, "unused") for i, t, f, tip in TRIPS[4:8]],
         "PULocationID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, fare_amount DOUBLE, tip_amount DOUBLE, "
         "note STRING"),
        ([(float(i) if i else None, when(t), f, tip) for i, t, f, tip in TRIPS[8:11]],
         "PULocationID DOUBLE, tpep_pickup_datetime TIMESTAMP_NTZ, fare_amount DOUBLE, tip_amount DOUBLE"),
        (TRIPS[11:], "PULocationID STRING, tpep_pickup_datetime STRING, fare_amount DOUBLE, tip_amount DOUBLE"),
    ]
    for rows, ddl in parts:
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(str(folder))
    ds = TripDataset({"trips": str(folder)}, str(root / "zones"))
    _check(jobs.trip_weighted_job(spark, ds, str(tmp_path / "out")).collect(), JOB1)
    _check(jobs.hour_balanced_job(spark, ds, str(tmp_path / "out")).collect(), JOB2)
