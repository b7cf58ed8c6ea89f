"""The analyses on the tiny dataset, checked against values worked out by hand."""

from __future__ import annotations

import math

import pytest

import tiny_data as T
from tipscope.functions import columns as C
from tipscope.plans import queries as Q


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b)
    return a == b


def _rows_equal(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_load_trip_batches_reads_every_row(spark, tiny_dir):
    df = Q.load_all_trip_batches(spark, str(tiny_dir))
    assert df.count() == len(T.CURRENT) + len(T.LEGACY) + len(T.EXPORT)
    ids = sorted(r.PULocationID for r in df.collect())
    assert ids == sorted([1, 1, 1, 1, 2, 2, 2, -1, -5, 3, 3, 250, 0, 3, 12, -1, 265, 2, -1])


def test_clean_trips_drops_negative_ids_only(spark, tiny_dir):
    df = Q.clean_trips(spark, str(tiny_dir))
    assert df.count() == 15
    assert df.where("PULocationID < 0").count() == 0
    assert df.where("PULocationID = 0").count() == 1


def test_clean_zone_lookup_last_line_wins(spark, tiny_dir):
    got = {r.LocationID: (r.Borough, r.Zone) for r in Q.clean_zone_lookup(spark, str(tiny_dir)).collect()}
    assert got == {1: ("Manhattan", "Alpha"), 2: ("Queens", "Beta Two"), 3: (None, "Gamma"),
                   -1: ("Brooklyn", "Letters"), 264: ("Unknown", "NV"), 265: ("N/A", "Outside")}


def test_zone_lookup_conflicts(spark, tiny_dir):
    got = sorted(tuple(r) for r in Q.zone_lookup_conflicts(spark, str(tiny_dir)).collect())
    assert got == [(-1, 6, "Bronx", "Padded", False), (-1, 7, "Brooklyn", "Letters", True),
                   (2, 3, "Queens", "Beta", False), (2, 5, "Queens", "Beta Two", True)]


def test_enrich_keeps_null_label_and_marks_misses(spark, tiny_dir):
    df = Q.enrich_trips(spark, str(tiny_dir))
    assert df.count() == 15
    labels = {(r.PULocationID, r.Borough, r.Zone) for r in df.collect()}
    assert (3, None, "Gamma") in labels
    assert (250, "Unknown", "Unknown") in labels and (12, "Unknown", "Unknown") in labels
    assert (265, "N/A", "Outside") in labels


def test_compare_rankings_values(spark, tiny_dir):
    got = {r.PULocationID: r for r in Q.compare_rankings(spark, str(tiny_dir)).collect()}
    assert set(got) == set(T.ZONE_STATS)
    for zone, (borough, name, tw, trips, hb, buckets) in T.ZONE_STATS.items():
        r = got[zone]
        _rows_equal([(r.Borough, r.Zone, r.trip_weighted_pct, r.trips, r.hour_balanced_pct, r.hour_buckets)],
                    [(borough, name, tw, trips, hb, buckets)])


def test_two_statistics_rank_zones_one_and_two_oppositely(spark, tiny_dir):
    job1 = [r.PULocationID for r in Q.top_zones_trip_weighted(spark, str(tiny_dir)).collect()]
    job2 = [r.PULocationID for r in Q.top_zones_hour_balanced(spark, str(tiny_dir)).collect()]
    assert job1 == T.TRIP_WEIGHTED_ORDER
    assert job2 == T.HOUR_BALANCED_ORDER


def test_full_rankings_have_positions(spark, tiny_dir):
    tw = Q.zone_tip_ranking_trip_weighted(spark, str(tiny_dir)).orderBy("rank").collect()
    assert [r.PULocationID for r in tw] == T.TRIP_WEIGHTED_ORDER
    assert [r.rank for r in tw] == list(range(1, len(tw) + 1))
    shift = {r.PULocationID: (r.rank_trip_weighted, r.rank_hour_balanced, r.shift, r.in_both_top20)
             for r in Q.rank_shift_between_statistics(spark, str(tiny_dir)).collect()}
    assert shift[1] == (3, 4, 1, True) and shift[2] == (4, 3, -1, True)


def test_single_file_job_keeps_every_id(spark, tiny_dir):
    got = [tuple(r) for r in Q.top_zones_trip_weighted_single_file(spark, str(tiny_dir)).collect()]
    _rows_equal(got, T.SINGLE_FILE_TRIP_WEIGHTED)


def test_zone_hour_stats_counts_sum_to_clean_trips(spark, tiny_dir):
    df = Q.zone_hour_tip_stats(spark, str(tiny_dir))
    rows = {(r.PULocationID, r.pickup_hour): (r.avg_tip_pct, r["count"]) for r in df.collect()}
    assert sum(c for _, c in rows.values()) == 15
    assert rows[(1, 8)] == (pytest.approx(20.0), 3) and rows[(3, -1)] == (0.0, 2)
    assert rows[(12, -1)] == (pytest.approx(20.0), 1)
    assert math.isnan(rows[(265, 13)][0])


def test_hour_of_day_profile_counts_zones(spark, tiny_dir):
    got = {r.pickup_hour: (r.trips, r.zones) for r in Q.hour_of_day_tip_profile(spark, str(tiny_dir)).collect()}
    assert got[8] == (4, 2) and got[9] == (4, 2) and got[-1] == (3, 2) and got[10] == (1, 1)


def test_lookup_misses(spark, tiny_dir):
    got = sorted(tuple(r) for r in Q.lookup_misses(spark, str(tiny_dir)).collect())
    assert got == [(0, 1), (12, 1), (250, 1)]


def test_trip_quality_report(spark, tiny_dir):
    got = {}
    for r in Q.trip_quality_report(spark, str(tiny_dir)).collect():
        got.setdefault(r.source, {})[r.check] = r.rows
    assert got == T.QUALITY


def test_parse_pickup_ids_keeps_exact_text(spark, tiny_dir):
    got = {(r.source, r.raw_id): (r.trip_id, r.rows) for r in Q.parse_pickup_ids(spark, str(tiny_dir)).collect()}
    assert got[("taxi_trips_legacy", " 3 ")] == (3, 1)
    assert got[("taxi_trips_legacy", "12.7")] == (12, 1)
    assert got[("taxi_trips_legacy", "VTS")] == (-1, 1)
    assert got[("taxi_trips", None)] == (-1, 1)
    assert got[("taxi_trips", "3")] == (3, 2)
    assert got[("taxi_trips_export", None)] == (-1, 1)


def test_schema_audit_reports_stored_types(spark, tiny_dir):
    got = {(r.source, r.column_name): (r.data_type, r.present, r.rows)
           for r in Q.trip_batch_schema_audit(spark, str(tiny_dir)).collect()}
    assert got[("taxi_trips", "PULocationID")] == ("BIGINT", True, 13)
    assert got[("taxi_trips", "tpep_pickup_datetime")] == ("TIMESTAMP_NTZ", True, 13)
    assert got[("taxi_trips_legacy", "PULocationID")] == ("STRING", True, 4)
    assert got[("taxi_trips_export", "PULocationID")] == ("INT", True, 2)
    assert got[("taxi_trips_export", "tpep_pickup_datetime")] == ("TIMESTAMP", True, 2)


def test_borough_average_ignores_nan_and_null(spark, tiny_dir):
    got = [tuple(r) for r in Q.borough_tip_average_all_zones(spark, str(tiny_dir)).collect()]
    # Hour-balanced means: Manhattan 10; Queens 13; Unknown (0, 20, 0) 20/3; N/A is NaN; zone 3 has no borough.
    _rows_equal(got, [("Queens", 13.0, 1), ("Manhattan", 10.0, 1), ("Unknown", 20.0 / 3, 3)])


def test_histogram_of_all_zones(spark, tiny_dir):
    rows = Q.tip_pct_histogram_all_zones(spark, str(tiny_dir)).collect()
    assert [r.bin for r in rows] == list(range(20))
    assert sum(r.frequency for r in rows) == 6
    assert rows[0].lower == 0.0 and rows[-1].upper == pytest.approx(20.0)
    assert rows[0].frequency == 2 and rows[-1].frequency == 1


def test_run_by_job_number_rejects_bad_job(spark, tiny_dir):
    from tipscope.plans import jobs
    from tipscope.sources.layout import TripDataset

    ds = TripDataset.in_folder(str(tiny_dir))
    assert jobs.run_job(spark, ["local"], ds).count() == 0
    assert jobs.run_job(spark, ["local", "4"], ds).count() == 0
    both = Q.run_by_job_number(spark, str(tiny_dir), "local", "3").collect()
    assert sorted({r.job for r in both}) == [1, 2] and len(both) == 14
    one = Q.run_by_job_number(spark, str(tiny_dir), "remote", "1").collect()
    assert [r.PULocationID for r in one] == T.TRIP_WEIGHTED_ORDER


def test_report_sections(spark, tiny_dir):
    rows = Q.tipping_report(spark, str(tiny_dir)).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append(r)
    assert [r.label for r in sorted(sections["top_zone"], key=lambda r: r.item)][:3] == ["Outside", "Unknown",
                                                                                         "Beta Two"]
    assert len(sections["histogram"]) == 20


def test_cached_zone_hours_keep_values_and_feed_a_roll_up(spark, tiny_dir):
    from pyspark.sql import functions as F

    from tipscope.operators.aggregates import cache_zone_hours

    table = Q.zone_hour_tip_stats(spark, str(tiny_dir))
    cached = cache_zone_hours(table, partitions=3)
    try:
        assert cached.rdd.getNumPartitions() == 3
        _rows_equal(sorted(map(tuple, cached.collect()), key=str), sorted(map(tuple, table.collect()), key=str))
        rolled = cached.groupBy("PULocationID").agg(F.avg("avg_tip_pct").alias("hb")).collect()
        got = {r.PULocationID: r.hb for r in rolled}
        assert got[1] == pytest.approx(10.0) and got[2] == pytest.approx(13.0)
    finally:
        cached.unpersist()


def test_card_payment_tips_beside_all_trips(spark):
    from tipscope.operators.aggregates import card_payment_zone_tips

    # Zone 1: two card trips at 20 % and 10 %, one cash trip at 0 %, one trip of unknown payment at 30 %.
    rows = [(1, 1, 20.0), (1, 1, 10.0), (1, 2, 0.0), (1, None, 30.0), (7, 2, 0.0)]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, payment_type BIGINT, tip_pct DOUBLE")
    lookup = spark.createDataFrame([(1, "Queens", "Alpha")], "LocationID BIGINT, Borough STRING, Zone STRING")
    got = {r.PULocationID: tuple(r) for r in card_payment_zone_tips(trips, lookup).collect()}
    assert got[1] == (1, "Queens", "Alpha", 4, 2, 0.5, 15.0, 15.0)
    assert got[7] == (7, "Unknown", "Unknown", 1, 0, 0.0, 0.0, None)



def test_month_and_weekday_statistics(spark, tiny_dir):
    import datetime as dt

    months = {(r.PULocationID, r.pickup_month): (r.avg_tip_pct, r.trips)
              for r in Q.monthly_zone_tip_trend(spark, str(tiny_dir)).collect()}
    # Every dated trip is on 2022-01-01; zone 3's two current-batch trips have no time.
    assert months[(1, dt.date(2022, 1, 1))] == (pytest.approx(15.0), 4)
    assert months[(3, None)] == (0.0, 2) and months[(3, dt.date(2022, 1, 1))] == (pytest.approx(10.0), 1)
    assert sum(t for _, t in months.values()) == 15
    days = {(r.PULocationID, r.weekday, r.pickup_hour): r.trips
            for r in Q.zone_weekday_hour_tip_stats(spark, str(tiny_dir)).collect()}
    # 2022-01-01 was a Saturday, day 6 counting Monday as 1.
    assert days[(1, 6, 8)] == 3 and days[(2, 6, 9)] == 3 and days[(3, None, -1)] == 2


def test_rank_stability_in_a_single_month(spark, tiny_dir):
    got = {r.PULocationID: (r.months, r.best_rank, r.worst_rank, r.rank_spread)
           for r in Q.zone_tip_rank_stability(spark, str(tiny_dir)).collect()}
    # Zone 3's undated trips drop out, leaving its one dated trip at 10 %.
    assert got == {265: (1, 1, 1, 0), 12: (1, 2, 2, 0), 1: (1, 3, 3, 0), 2: (1, 4, 4, 0), 3: (1, 5, 5, 0),
                   0: (1, 6, 6, 0), 250: (1, 7, 7, 0)}



def test_outlier_share_beside_the_whole_mean(spark):
    from tipscope.operators.aggregates import zone_tip_outliers

    # Zone 1: a one-cent fare with a 3 dollar tip (30000 %), and trips at 20 % and 10 %; zone 2: a NaN trip.
    rows = [(1, 30000.0), (1, 20.0), (1, 10.0), (2, float("nan")), (2, 150.0), (3, 500.0)]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, tip_pct DOUBLE")
    lookup = spark.createDataFrame([(1, "Queens", "Alpha")], "LocationID BIGINT, Borough STRING, Zone STRING")
    got = {r.PULocationID: r for r in zone_tip_outliers(trips, lookup).collect()}
    assert (got[1].trips, got[1].outlier_trips) == (3, 1)
    assert got[1].outlier_share == pytest.approx(1 / 3)
    assert got[1].avg_tip_pct == pytest.approx(30030.0 / 3) and got[1].avg_tip_pct_without_outliers == 15.0
    assert got[2].outlier_trips == 1 and math.isnan(got[2].avg_tip_pct)
    assert math.isnan(got[2].avg_tip_pct_without_outliers)
    assert got[3].avg_tip_pct_without_outliers is None and got[3].Borough == "Unknown"



def test_mean_intervals(spark):
    from tipscope.operators.aggregates import zone_tip_mean_intervals

    rows = [(1, 10.0), (1, 20.0), (1, 30.0), (2, 50.0)]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, tip_pct DOUBLE")
    lookup = spark.createDataFrame([(1, "Queens", "Alpha")], "LocationID BIGINT, Borough STRING, Zone STRING")
    got = {r.PULocationID: r for r in zone_tip_mean_intervals(trips, lookup).collect()}
    # Zone 1: mean 20, sample deviation 10, half width 1.96 * 10 / sqrt(3).
    half = 1.959963984540054 * 10.0 / math.sqrt(3)
    assert got[1].avg_tip_pct == 20.0 and got[1].stddev_tip_pct == pytest.approx(10.0)
    assert got[1].ci_low == pytest.approx(20.0 - half) and got[1].ci_high == pytest.approx(20.0 + half)
    assert got[2].stddev_tip_pct is None and got[2].ci_low is None and got[2].trips == 1



def test_fare_bands(spark):
    from tipscope.operators.aggregates import fare_band_tip_stats

    rows = [(1, 0.01, 3.0), (1, 4.99, 1.0), (1, 5.0, 1.0), (1, 19.99, 2.0), (1, 20.0, 4.0), (1, 75.0, 15.0),
            (1, 0.0, 2.0), (1, -3.0, -1.0), (1, float("nan"), 1.0)]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, fare_amount DOUBLE, tip_amount DOUBLE")
    trips = trips.withColumn("tip_pct", C.tip_pct("fare_amount", "tip_amount"))
    lookup = spark.createDataFrame([(1, "Queens", "Alpha")], "LocationID BIGINT, Borough STRING, Zone STRING")
    got = {r.fare_band: (r.trips, r.avg_tip_pct) for r in fare_band_tip_stats(trips, lookup).collect()}
    assert set(got) == {"under 5", "5 to 20", "20 to 50", "50 and over", "not positive"}
    assert got["under 5"][0] == 2 and got["under 5"][1] == pytest.approx((30000.0 + 100.0 / 4.99) / 2)
    assert got["5 to 20"] == (2, pytest.approx((20.0 + 200.0 / 19.99) / 2))
    assert got["20 to 50"] == (1, pytest.approx(20.0)) and got["50 and over"] == (1, pytest.approx(20.0))
    assert got["not positive"] == (3, 0.0)



def test_pickup_dropoff_pairs_label_both_ends(spark, tiny_dir):
    got = {(r.PULocationID, r.DOLocationID): r for r in Q.pickup_dropoff_zone_tips(spark, str(tiny_dir)).collect()}
    # The tiny batches store no drop-off id, so every pair ends at -1, which no lookup line labels.
    assert {d for _, d in got} == {-1}
    assert got[(1, -1)].trips == 4 and got[(1, -1)].avg_tip_pct == pytest.approx(15.0)
    assert (got[(1, -1)].Borough, got[(1, -1)].DOBorough, got[(1, -1)].DOZone) == ("Manhattan", "Unknown", "Unknown")
    assert sum(r.trips for r in got.values()) == 15
