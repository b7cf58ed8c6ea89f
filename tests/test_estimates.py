"""Approximate and learned results checked against brute force on the small datasets:
quantile ranks, positions, histogram edges, the tip model's held-out error and the clusters."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tipscope.operators.clusters import HOURS, cluster_profiles, hourly_profiles
from tipscope.operators.model import evaluate_tip_model, predict_tip_pct, split_by_hash, train_tip_model
from tipscope.operators.ranking import rank_by_tip, tip_order, with_position
from tipscope.operators.report import tip_histogram
from tipscope.plans import queries as Q


@pytest.fixture(scope="module")
def sf001(data_root):
    return str(data_root / "sf0.01")


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.PULocationID: r for r in Q.zone_tip_pct_quantiles_approx(spark, sf001).collect()}
    values = {}
    for r in Q.clean_trips(spark, sf001).select("PULocationID", "tip_pct").collect():
        if not math.isnan(r.tip_pct):
            values.setdefault(r.PULocationID, []).append(r.tip_pct)
    assert set(got) == set(values)
    for zone, vs in values.items():
        vs = np.sort(np.array(vs))
        n = len(vs)
        assert got[zone].trips == n
        for q, v in ((0.5, got[zone].p50_tip_pct), (0.9, got[zone].p90_tip_pct)):
            k = max(1, math.ceil(q * n))
            ranks = np.nonzero(vs == v)[0] + 1
            assert len(ranks), (zone, q, v)
            distance = 0 if ranks[0] <= k <= ranks[-1] else min(abs(ranks[0] - k), abs(ranks[-1] - k))
            assert distance <= max(1, math.floor(0.01 * n)), (zone, q)


def test_positions_match_a_sort_across_many_partitions(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1.0, 2.5, 2.5, float("nan"), -1.0, rng.random()])) for i in range(500)]
    df = spark.createDataFrame(rows, "PULocationID BIGINT, avg_tip_pct DOUBLE").repartition(7)
    key = lambda t: (0 if math.isnan(t[1]) else 1, -t[1] if not math.isnan(t[1]) else 0, t[0])
    expected = {zone: i + 1 for i, (zone, _) in enumerate(sorted(rows, key=key))}
    assert {r.PULocationID: r.rank for r in rank_by_tip(df).collect()} == expected
    many = with_position(df, tip_order(), partitions=13)
    assert {r.PULocationID: r.rank for r in many.collect()} == expected


def _hist(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "avg_tip_pct DOUBLE")
    return [tuple(r) for r in tip_histogram(df).collect()]


def test_histogram_edges(spark):
    rows = _hist(spark, [0.0, 1.0, 2.0, 10.0, 20.0, float("inf"), float("nan"), None])
    assert [r[0] for r in rows] == list(range(20))
    assert sum(r[3] for r in rows) == 5
    assert rows[0][1:] == (0.0, 1.0, 1) and rows[1][3] == 1 and rows[2][3] == 1
    assert rows[10][1] == 10.0 and rows[10][3] == 1
    assert rows[19][2] == 20.0 and rows[19][3] == 1


def test_histogram_of_constant_and_empty_input(spark):
    rows = _hist(spark, [5.0, 5.0])
    assert rows[0][1] == 4.5 and rows[19][2] == pytest.approx(5.5)
    assert sum(r[3] for r in rows) == 2 and rows[10][3] == 2
    assert _hist(spark, [float("nan")]) == []


def test_model_beats_global_median_on_held_out_trips(spark, sf001):
    trips = Q.clean_trips(spark, sf001)
    train, test = split_by_hash(trips)
    assert train.count() + test.count() == trips.count()
    result = evaluate_tip_model(train, test).first()
    assert result.test_trips > 0
    assert result.model_mae < result.baseline_mae


def test_model_trained_on_past_trips_predicts_later_ones(spark, data_root):
    from tipscope.operators.model import split_by_pickup_date
    from tipscope.plans import jobs
    from tipscope.sources.layout import TripDataset

    trips = jobs.clean_trips_with_date(spark, TripDataset.in_folder(str(data_root / "sf0.01")))
    past, later = split_by_pickup_date(trips, "2022-05-01")
    assert past.count() > 0 and later.count() > 0
    result = evaluate_tip_model(past.drop("pickup_date"), later.drop("pickup_date")).first()
    assert result.model_mae < result.baseline_mae


def test_model_falls_back_for_unseen_zones(spark):
    rows = [(1, 8, 10.0)] * 25 + [(1, 9, 30.0)] * 5 + [(2, 8, 50.0)] * 3
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, pickup_hour INT, tip_pct DOUBLE")
    model = train_tip_model(trips, min_trips=20)
    probe = spark.createDataFrame([(1, 8), (1, 9), (2, 8), (99, 3)], "PULocationID BIGINT, pickup_hour INT")
    got = {(r.PULocationID, r.pickup_hour): r.predicted_tip_pct for r in predict_tip_pct(probe, model).collect()}
    # (1, 8) has its own median; (1, 9) falls back to zone 1's median; zones 2 and 99 to the global one.
    assert got[(1, 8)] == 10.0 and got[(1, 9)] == 10.0 and got[(2, 8)] == 10.0 and got[(99, 3)] == 10.0


def test_clusters_assign_each_zone_to_its_nearest_centre(spark, sf001):
    profiles = hourly_profiles(Q.clean_trips(spark, sf001))
    clustered = cluster_profiles(profiles, k=4).collect()
    zones = [r.PULocationID for r in clustered]
    assert len(zones) == len(set(zones)) == profiles.count()
    points = np.array([[r[f"h{h}"] for h in HOURS] for r in clustered])
    labels = np.array([r.cluster for r in clustered])
    assert set(labels) <= set(range(4))
    centres = {c: points[labels == c].mean(axis=0) for c in set(labels)}
    nearest = [min(centres, key=lambda c: float(np.sum((p - centres[c]) ** 2))) for p in points]
    agree = np.mean(np.array(nearest) == labels)
    assert agree >= 0.95


def test_profiles_fill_unobserved_hours_with_the_zone_median(spark):
    rows = [(1, 8, 10.0), (1, 8, 20.0), (1, 9, 30.0), (1, -1, 40.0)]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, pickup_hour INT, tip_pct DOUBLE")
    r = hourly_profiles(trips).first()
    assert r.hours == 2 and r.trips == 4
    assert r.h8 == 10.0 and r.h9 == 30.0
    assert r.h0 == r.median_tip_pct == 20.0


def test_report_sections_equal_the_separate_analyses(spark, sf001):
    rows = Q.tipping_report(spark, sf001).collect()
    by_section = {}
    for r in rows:
        by_section.setdefault(r.section, []).append(r)
    top = [(r.label, r.value, r["count"]) for r in sorted(by_section["top_zone"], key=lambda r: r.item)]
    assert top == [(r.Zone, r.avg_tip_pct, r["count"]) for r in Q.top_zones_report_top10(spark, sf001).collect()]
    boroughs = {r.label: r.value for r in by_section["borough"]}
    assert boroughs == {r.Borough: r.avg_tip_pct for r in Q.borough_tip_average(spark, sf001).collect()}
    hist = sorted((r.item, r.lower, r.upper, r["count"]) for r in by_section["histogram"])
    assert hist == [tuple(r) for r in Q.tip_pct_histogram(spark, sf001).collect()]


def test_statistics_agree_for_single_hour_zones_and_counts_add_up(spark, sf001):
    rows = Q.compare_rankings(spark, sf001).collect()
    single = [r for r in rows if r.hour_buckets == 1]
    assert single
    for r in single:
        if math.isnan(r.trip_weighted_pct):
            assert math.isnan(r.hour_balanced_pct)
        else:
            assert r.hour_balanced_pct == pytest.approx(r.trip_weighted_pct, rel=1e-12, abs=1e-12)
            assert abs(r.difference) <= 1e-9 * max(1.0, abs(r.trip_weighted_pct))
    assert sum(r.trips for r in rows) == Q.clean_trips(spark, sf001).count()
    assert all(r.hour_buckets >= 1 for r in rows)



def test_model_evaluation_on_later_trips(spark, sf001):
    row = Q.tip_pct_model_evaluation(spark, sf001).first()
    assert row.train_trips > row.test_trips > 0
    assert row.model_mae < row.baseline_mae


def test_zone_statistics_roll_up_from_a_written_zone_hour_table(spark, sf001):
    from tipscope.operators.aggregates import zone_statistics_from_zone_hours

    written = Q.write_zone_hour_stats(spark, sf001)
    rolled = {r.PULocationID: r for r in zone_statistics_from_zone_hours(written).collect()}
    direct = {r.PULocationID: r for r in Q.compare_rankings(spark, sf001).collect()}
    assert set(rolled) == set(direct)
    for zone, d in direct.items():
        r = rolled[zone]
        assert (r.Borough, r.Zone, r.trips, r.hour_buckets) == (d.Borough, d.Zone, d.trips, d.hour_buckets)
        for a, b in ((r.trip_weighted_pct, d.trip_weighted_pct), (r.hour_balanced_pct, d.hour_balanced_pct)):
            assert (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9)
