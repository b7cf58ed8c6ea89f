"""Results do not depend on session settings, and the parsers and the histogram agree with
straightforward Python versions on random input."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import tiny_data as T
from tipscope.functions import columns as C
from tipscope.operators.report import tip_histogram
from tipscope.plans import queries as Q

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _stats(spark, folder):
    return sorted((r.PULocationID, r.trips, r.hour_buckets,
                   "nan" if math.isnan(r.trip_weighted_pct) else round(r.trip_weighted_pct, 9))
                  for r in Q.compare_rankings(spark, str(folder)).collect())


@pytest.mark.parametrize("zone,ansi", [("America/New_York", "true"), ("Asia/Tokyo", "false"), ("UTC", "true")])
def test_job_results_do_not_depend_on_session_settings(spark, tiny_dir, zone, ansi):
    baseline = _stats(spark, tiny_dir)
    old_zone, old_ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        changed = _stats(spark, tiny_dir)
        hours = sorted((r.PULocationID, r.pickup_hour) for r in Q.zone_hour_tip_stats(spark, str(tiny_dir)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    assert changed == baseline
    assert (1, 8) in hours and (2, 9) in hours and (3, 10) in hours
    assert len(baseline) == len(T.ZONE_STATS)


def _python_lenient(text):
    if text is None:
        return -1
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", text.strip(" "))
    if not m:
        return -1
    value = int(m.group(1))
    return value if INT64[0] <= value <= INT64[1] else -1


def _python_strict(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return -1
    value = int(text)
    return value if INT64[0] <= value <= INT64[1] else -1


def _python_hour(text):
    if text is None or len(text) < 13:
        return -1
    part = text[11:13]
    return int(part) if re.fullmatch(r"[+-]?[0-9]+", part) else -1


id_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{1,21}(\.[0-9]{0,3})?[ ]{0,2}\Z"),
    st.text(alphabet=" +-.0123456789ab", max_size=8),
)
time_text = st.one_of(
    st.none(),
    st.from_regex(r"\A2022-0[1-6]-[0-3][0-9][ T][0-9+ -]{1,2}(:[0-9]{2}){0,2}\Z"),
    st.text(alphabet="0123456789-: T+", max_size=20),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(id_text, time_text), min_size=1, max_size=40))
def test_parsers_agree_with_python(spark, values):
    df = spark.createDataFrame(values, "id STRING, t STRING")
    got = df.select(C.lenient_trip_id_text("id"), C.strict_long("id"), C.pickup_hour_text("t")).collect()
    expected = [(_python_lenient(i), _python_strict(i), _python_hour(t)) for i, t in values]
    assert [tuple(r) for r in got] == expected


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e5, allow_nan=False, allow_infinity=False), min_size=1,
                max_size=60))
def test_histogram_agrees_with_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "avg_tip_pct DOUBLE")
    got = tip_histogram(df).collect()
    counts, edges = np.histogram(np.array(values), bins=20)
    assert [r.frequency for r in got] == counts.tolist()
    assert [r.lower for r in got] == pytest.approx(edges[:-1].tolist())
    assert got[-1].upper == pytest.approx(edges[-1])
