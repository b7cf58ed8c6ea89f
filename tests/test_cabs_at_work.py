"""Refunds, trips under way, onward trips and shares of small zones, worked out by hand or with NumPy on made-up trips."""

from __future__ import annotations

import numpy as np
import pytest

from tipscope.operators.comparisons import zone_tips_allowing_for_few_trips
from tipscope.operators.refunds import zone_tips_after_refunds
from tipscope.operators.traffic import tips_by_trips_under_way, zone_tips_over_onward_trips

NAN = float("nan")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([(1, "B", "One"), (2, None, "Two")], "LocationID BIGINT, Borough STRING, Zone STRING")


def test_refunds_cancel_the_charges_with_the_highest_tips(spark, lookup):
    trip = lambda fare, tip, zone=1, source="a", vendor="v": (source, zone, fare, tip, tip / fare * 100 if fare > 0 else 0.0, vendor, "t", "d")
    rows = [trip(-10.0, -1.0), trip(-10.0, 0.0), trip(10.0, 1.0), trip(10.0, NAN), trip(10.0, 3.0), trip(20.0, 5.0)]
    rows += [trip(-7.0, 0.0, 2), trip(7.0, 1.0, 2, "b"), trip(7.0, 1.0, 2, vendor="w"), trip(-8.0, 0.0, 2, vendor=None), trip(8.0, 0.8, 2, vendor=None)]
    rows += [trip(-5.0, 0.0, 3)] * 40 + [trip(5.0, 1.0, 3)] * 40 + [trip(-9.0, 0.0, 4)] * 3 + [trip(9.0, 0.9, 4)] * 2
    schema = ("source STRING, PULocationID BIGINT, fare_amount DOUBLE, tip_amount DOUBLE, tip_pct DOUBLE, "
              "stored_VendorID STRING, stored_tpep_pickup_datetime STRING, stored_DOLocationID STRING")
    zones, review = zone_tips_after_refunds(spark.createDataFrame(rows, schema), lookup)
    found = {r.PULocationID: (r.trips, r.avg_tip_pct and round(r.avg_tip_pct, 9), r.cancelled, r.unmatched_refunds) for r in zones.collect()}
    # Zone 1 keeps the tips of 10 % and 25 %; in zone 2 no refund finds a charge; zone 3 has nothing left.
    assert found == {1: (2, 17.5, 2, 0), 2: (5, round((2 * 100 / 7 + 10) / 5, 9), 0, 2), 3: (0, None, 40, 0), 4: (1, 0.0, 2, 1)}
    assert sorted((r.PULocationID, r.fare_amount, r.times) for r in review.collect()) == [(2, -8.0, 1), (2, -7.0, 1), (4, -9.0, 1)]


def test_trips_under_way_equal_a_plain_count(spark, lookup):
    draw = np.random.default_rng(8)
    zone, began = np.where(draw.random(3000) < 0.6, 1, draw.integers(2, 6, 3000)), draw.integers(0, 2000, 3000)
    ended, pct = began + draw.integers(-5, 60, 3000), draw.integers(0, 40, 3000).astype(float)
    rows = [(int(z), int(a), int(b), float(p)) for z, a, b, p in zip(zone, began, ended, pct)] + [(1, None, 5, 1.0), (9, 3, None, NAN)]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, tpep_pickup_datetime BIGINT, tpep_dropoff_datetime BIGINT, tip_pct DOUBLE")
    under_way = ((zone == zone[:, None]) & (began < began[:, None]) & (ended > began[:, None])).sum(axis=1)
    expected = {(int(z), int(u)): pct[(zone == z) & (under_way == u)] for z, u in set(zip(zone, under_way))}
    # Few rows in each range, so that zones lie in several.
    for size in ("2k", "64m"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
        found = {(r.PULocationID, r.under_way): (r.trips, r.avg_tip_pct) for r in tips_by_trips_under_way(trips, lookup).collect()}
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        assert np.isnan(found.pop((9, 0))[1])
        assert found == {k: (len(v), pytest.approx(v.mean())) for k, v in expected.items()}


@pytest.mark.parametrize("kind", ["mixed", "ring", "ending"])
def test_onward_trips_equal_a_matrix_solution(spark, lookup, kind):
    draw = np.random.default_rng(9)
    start = draw.integers(0, 12, 800)
    # A ring keeps its waves for long; in the last case most runs end in a zone without trips.
    end = {"mixed": draw.integers(0, 14, 800), "ring": (start + 1) % 12, "ending": np.where(draw.random(800) < 0.7, 99, start // 2)}[kind]
    tips = draw.normal(3, 2, 800)
    rows = [(int(a), int(b), float(t)) for a, b, t in zip(start, end, tips)] + [(0, 1, NAN), (50, 1, float("inf"))]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, DOLocationID BIGINT, tip_amount DOUBLE")
    flows = np.array([[((start == a) & (end == b)).sum() / (start == a).sum() for b in range(12)] for a in range(12)])
    own = np.array([tips[start == a].mean() for a in range(12)])
    onward = 0.5 if kind == "ring" else 0.9
    expected = np.linalg.solve(np.eye(12) - onward * flows, own)
    found = {r.PULocationID: r.run_tips for r in zone_tips_over_onward_trips(trips, lookup, onward).collect()}
    assert found == {k: pytest.approx(expected[k], rel=1e-9) for k in range(12)}


def test_few_trips_draw_a_zone_towards_the_city(spark, lookup):
    draw = np.random.default_rng(10)
    true = draw.normal(0.2, 0.03, 60)
    sizes = np.where(np.arange(60) % 2, 5, 400)
    rows = [(int(z), 10.0, float(10 * draw.normal(true[z], 0.2))) for z in range(60) for _ in range(sizes[z])]
    trips = spark.createDataFrame([*rows, (1, 0.0, 5.0), (2, NAN, 5.0)], "PULocationID BIGINT, fare_amount DOUBLE, tip_amount DOUBLE")
    found = {r.PULocationID: r for r in zone_tips_allowing_for_few_trips(trips, lookup).collect()}
    off = lambda column: np.mean([(found[z][column] - true[z]) ** 2 for z in range(60)])
    assert off("fair_share") < off("tip_share") / 3
    city = sum(r[2] for r in rows) / sum(r[1] for r in rows)
    assert all(min(r.tip_share, city) - 1e-12 <= r.fair_share <= max(r.tip_share, city) + 1e-12 for r in found.values())
    one = zone_tips_allowing_for_few_trips(trips.where("PULocationID = 1"), lookup).first()
    assert one.fair_share == one.tip_share
    assert zone_tips_allowing_for_few_trips(trips.limit(0), lookup).count() == 0
