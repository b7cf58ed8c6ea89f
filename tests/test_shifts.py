"""Shifts in tipping: the cut of a series equals the best of all cuts, and days come from the trips."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tipscope.operators.shifts import cut_into_runs, zone_tip_shift_dates


def _all_cuts(first, n, least):
    yield []
    for start in range(first + least, n - least + 1):
        for rest in _all_cuts(start, n, least):
            yield [start, *rest]


def _best(values, least):
    """Every cut tried; costs that differ by rounding alone are equal."""
    n = len(values)
    each = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    cost = lambda starts: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + each for a, b in zip(starts, [*starts[1:], n]))
    return min(([0, *cut] for cut in _all_cuts(0, n, least)), key=lambda s: (round(cost(s), 10), len(s), s))


@pytest.mark.parametrize("seed", range(12))
def test_cut_is_the_best_of_all(seed):
    draw = np.random.default_rng(seed)
    values = np.repeat(draw.integers(0, 4, 5), 4) * (seed % 4) + draw.normal(size=20) * (0.3 if seed % 3 else 0)
    assert cut_into_runs(values, 3) == _best(values, 3)


def test_odd_series():
    assert cut_into_runs(np.array([1.0])) == cut_into_runs(np.array([0.0] * 7 + [9.0] * 6)) == [0]
    assert cut_into_runs(np.full(400, 0.1)) == [0]
    assert cut_into_runs(np.array([0.0] * 7 + [9.0] * 7)) == [0, 7]
    long = np.repeat([0.2, 0.3, 0.1], 1000) + np.random.default_rng(1).normal(size=3000) * 0.01
    assert cut_into_runs(long) == [0, 1000, 2000]


def test_days_are_summed_before_the_cut(spark):
    day = lambda k: dt.date(2022, 1, 1) + dt.timedelta(days=2 * k)
    # Made up for the test: tips rise from 10 % to 30 % after ten days; a day's two trips count by their fares.
    rows = [(1, day(k), 30.0, 3.0 if k < 10 else 12.0) for k in range(20)] + [(1, day(k), 10.0, 1.0 if k < 10 else 0.0) for k in range(20)]
    rows += [(2, day(0), 10.0, 1.0), (1, None, 10.0, 9.0), (1, day(30), 0.0, 9.0), (1, day(31), 10.0, float("nan")), (3, day(1), -5.0, 0.0)]
    trips = spark.createDataFrame(rows, "PULocationID BIGINT, pickup_date DATE, fare_amount DOUBLE, tip_amount DOUBLE")
    lookup = spark.createDataFrame([(1, "B", "Z")], "LocationID BIGINT, Borough STRING, Zone STRING")
    found = sorted(tuple(r) for r in zone_tip_shift_dates(trips, lookup).collect())
    assert [(r[0], *r[3:6], round(r[6], 9)) for r in found] == [
        (1, day(0), day(9), 10, 0.1), (1, day(10), day(19), 10, 0.3), (2, day(0), day(0), 1, 0.1)]
    assert zone_tip_shift_dates(trips.limit(0), lookup).count() == 0
