"""Hand-computed cases for the column expressions that read ids, hours and amounts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipscope.functions import columns as C


def _one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_strict_long_accepts_only_sign_and_digits(spark):
    cases = {"17": 17, "-3": -3, "+5": 5, "0": 0, " 17 ": -1, "17.0": -1, "": -1, None: -1, "abc": -1,
             "12\n": -1, "9223372036854775807": 9223372036854775807, "9223372036854775808": -1,
             "１７": -1}
    df = _one_column(spark, list(cases), "STRING").select("v", C.strict_long("v").alias("id"))
    got = {r.v: r.id for r in df.collect()}
    assert got == cases


def test_lenient_trip_id_text(spark):
    cases = {" 12 ": 12, "12.7": 12, "+12": 12, "12": 12, "12.0": 12, "-4": -4, "": -1, None: -1,
             "VTS": -1, "9223372036854775808": -1, "12.": -1, "1 2": -1, ".5": -1, "1e3": -1, "1_000": -1}
    df = _one_column(spark, list(cases), "STRING").select("v", C.lenient_trip_id_text("v").alias("id"))
    assert {r.v: r.id for r in df.collect()} == cases


@pytest.mark.parametrize("ddl,values,expected", [
    ("INT", [7, -2, None], [7, -2, -1]),
    ("BIGINT", [4000000000, 0, None], [4000000000, 0, -1]),
    ("DOUBLE", [12.7, -3.9, float("nan"), 1e30, None], [12, -3, -1, -1, -1]),
])
def test_trip_id_by_stored_type(spark, ddl, values, expected):
    df = _one_column(spark, values, ddl)
    data_type = df.schema["v"].dataType
    got = [r.id for r in df.select(C.trip_id("v", data_type).alias("id")).collect()]
    assert got == expected


def test_pickup_hour_text(spark):
    cases = {"2022-01-01 23:05:00": 23, "2022-01-01T23:05:00": 23, "2022-01-01 8:15:00": -1,
             "2022-01-01 08:15:00": 8, "2022-01-01": -1, "": -1, None: -1,
             "2022-01-01 99:00": 99, "2022-01-01 07:00:00.5+02:00": 7, "2022-01-01 +1:00": 1,
             "2022-01-01T23": 23, "2022-01-01T2": -1}
    df = _one_column(spark, list(cases), "STRING")
    got = {r.v: r.h for r in df.select("v", C.pickup_hour("v", T.StringType()).alias("h")).collect()}
    assert got == cases


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_pickup_hour_ignores_session_time_zone(spark, zone):
    wall = dt.datetime(2022, 3, 1, 23, 30)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ntz = spark.createDataFrame([(wall,), (None,)], "v TIMESTAMP_NTZ")
        got_ntz = [r.h for r in ntz.select(C.pickup_hour("v", T.TimestampNTZType()).alias("h")).collect()]
        # An instant at 23:30 UTC, built from epoch seconds so no zone enters.
        epoch = int(dt.datetime(2022, 3, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp())
        inst = spark.range(1).select(F.timestamp_seconds(F.lit(epoch)).alias("v"))
        got_inst = inst.select(C.pickup_hour("v", T.TimestampType()).alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got_ntz == [23, -1]
    assert got_inst == 23


def test_pickup_hour_of_other_types_is_unknown(spark):
    df = _one_column(spark, [dt.date(2022, 1, 1)], "DATE")
    assert df.select(C.pickup_hour("v", T.DateType()).alias("h")).first().h == -1


def test_amount_fills_null_keeps_nan(spark):
    df = _one_column(spark, [None, float("nan"), -2.5], "DOUBLE").select(C.amount("v").alias("a"))
    got = [r.a for r in df.collect()]
    assert got[0] == 0.0 and math.isnan(got[1]) and got[2] == -2.5


def test_tip_pct_cases(spark):
    rows = [(10.0, 2.0), (0.0, 5.0), (-5.0, -1.0), (float("nan"), 1.0), (4.0, float("nan")), (0.01, 3.0)]
    df = spark.createDataFrame(rows, "fare DOUBLE, tip DOUBLE").select(C.tip_pct("fare", "tip").alias("p"))
    got = [r.p for r in df.collect()]
    assert got[0] == pytest.approx(20.0)
    assert got[1] == 0.0 and got[2] == 0.0 and got[3] == 0.0
    assert math.isnan(got[4])
    assert got[5] == pytest.approx(30000.0)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_expressions_do_not_depend_on_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = _one_column(spark, ["x", "99999999999999999999", " 3 ", "2022-01-01 ab:00"], "STRING")
        got = [tuple(r) for r in df.select(C.lenient_trip_id_text("v"), C.strict_long("v"),
                                            C.pickup_hour_text("v")).collect()]
        fares = spark.createDataFrame([(0.0, 1.0)], "f DOUBLE, t DOUBLE").select(C.tip_pct("f", "t")).first()[0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == [(-1, -1, -1), (-1, -1, 99), (3, -1, -1), (-1, -1, -1)]
    assert fares == 0.0


def test_pickup_date_by_stored_type(spark):
    texts = {"2022-01-31 23:59:00": dt.date(2022, 1, 31), "2022-02-30 10:00:00": None, "2022-1-05 10:00": None,
             "2012-06-01": dt.date(2012, 6, 1), "": None, None: None, "2022-03-04T01:00:00": dt.date(2022, 3, 4)}
    df = _one_column(spark, list(texts), "STRING")
    assert {r.v: r.d for r in df.select("v", C.pickup_date("v", T.StringType()).alias("d")).collect()} == texts
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ntz = spark.createDataFrame([(dt.datetime(2022, 1, 1, 23, 30),)], "v TIMESTAMP_NTZ")
        assert ntz.select(C.pickup_date("v", T.TimestampNTZType())).first()[0] == dt.date(2022, 1, 1)
        epoch = int(dt.datetime(2022, 1, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp())
        inst = spark.range(1).select(F.timestamp_seconds(F.lit(epoch)).alias("v"))
        assert inst.select(C.pickup_date("v", T.TimestampType())).first()[0] == dt.date(2022, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
