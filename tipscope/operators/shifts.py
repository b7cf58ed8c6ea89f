"""Dates on which a zone's tipping shifted lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipscope.operators.aggregates import ZONE_KEYS
from tipscope.operators.comparisons import with_plain_amounts
from tipscope.operators.lookup import join_zone_labels

# Costs closer than this part of the values' squares are equal but for rounding.
ROUNDING = 1e-13


def cut_into_runs(values: np.ndarray, least: int = 7) -> list[int]:
    """First positions of the runs into which a series falls, each of ``least`` values or more.

    The cut has the least cost of all: the squared differences of the values
    from their run's mean, and for each run 3 ln(n) times half the mean squared
    difference between neighbours, which is what a run may save by chance.
    Among equal costs fewer runs win, then the earlier first position that
    differs. The best cut of every end of the series is found from
    those of shorter ends.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    each = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    same = ROUNDING * float(values @ values)
    cost, runs, ends = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for first in range(n - least, -1, -1):
        end = np.arange(first + least, n + 1)
        total = sums[end] - sums[first]
        spread = np.maximum(squares[end] - squares[first] - total * total / (end - first), 0.0)
        costs = spread + each + cost[end]
        equal = np.flatnonzero(costs <= costs.min() + same)
        best = equal[np.argmin(runs[end[equal]])]
        cost[first], runs[first], ends[first] = costs[best], runs[end[best]] + 1, end[best]
    found = [0]
    while ends[found[-1]] < n:
        found.append(int(ends[found[-1]]))
    return found


def zone_tip_shift_dates(trips: DataFrame, lookup: DataFrame, least_days: int = 7) -> DataFrame:
    """Runs of days in which each zone's tips per fare dollar stayed alike.

    ``trips`` are clean trips with ``pickup_date``; those without a date, a
    positive fare or finite amounts take no part. A day's value is its tips over
    its fares, and days without trips are left out of the series. See
    :func:`cut_into_runs` for the cut. Returns ``first_date``, ``last_date``,
    ``days`` and ``tip_share``, the plain mean of the days' values.

    The trips are summed per zone and day first, so one zone's series, however
    busy the zone, is one short table.
    """
    days = with_plain_amounts(trips.where("pickup_date is not null")).groupBy("PULocationID", "pickup_date").agg(
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("value"))

    def cut(zone: pd.DataFrame) -> pd.DataFrame:
        zone = zone.sort_values("pickup_date")
        values, dates = zone["value"].to_numpy(), zone["pickup_date"].to_numpy()
        starts = cut_into_runs(values, least_days)
        runs = list(zip(starts, [*starts[1:], len(values)]))
        return pd.DataFrame({"PULocationID": zone["PULocationID"].iloc[0], "first_date": [dates[a] for a, _ in runs],
                             "last_date": [dates[b - 1] for _, b in runs], "days": [b - a for a, b in runs],
                             "tip_share": [values[a:b].mean() for a, b in runs]})

    found = days.groupBy("PULocationID").applyInPandas(
        cut, "PULocationID BIGINT, first_date DATE, last_date DATE, days BIGINT, tip_share DOUBLE")
    return join_zone_labels(found, lookup).select(*ZONE_KEYS, "first_date", "last_date", "days", "tip_share")
