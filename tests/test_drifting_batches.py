"""Batches whose files disagree on column types load as one input, whatever the file split."""

from __future__ import annotations

import datetime as dt

import tiny_data as T
from tipscope.operators.quality import trip_batch_schema_audit
from tipscope.plans import jobs
from tipscope.sources.layout import TripDataset
from tipscope.sources.trips import load_trip_batches, trip_file_groups

UTC = dt.timezone.utc


def _write_mixed_folder(spark, folder):
    """One folder with four files: 32-bit, 64-bit, double and text ids; three kinds of time."""
    parts = [
        ([(7, dt.datetime(2022, 2, 1, 5, 0, tzinfo=UTC), 10.0, 1.0)],
         "PULocationID INT, tpep_pickup_datetime TIMESTAMP, fare_amount DOUBLE, tip_amount DOUBLE"),
        ([(8, dt.datetime(2022, 2, 1, 6, 0), 10.0, 2.0)],
         "PULocationID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, fare_amount DOUBLE, tip_amount DOUBLE"),
        ([(9.9, dt.datetime(2022, 2, 1, 7, 0), 10.0, 3.0)],
         "PULocationID DOUBLE, tpep_pickup_datetime TIMESTAMP_NTZ, fare_amount DOUBLE, tip_amount DOUBLE"),
        ([(" 10 ", "2022-02-01 08:00:00", 10, 4)],
         "PULocationID STRING, tpep_pickup_datetime STRING, fare_amount INT, tip_amount INT"),
    ]
    for rows, ddl in parts:
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(str(folder))
    return folder


def test_files_of_four_schemas_load_together(spark, tmp_path):
    folder = _write_mixed_folder(spark, tmp_path / "mixed")
    groups = trip_file_groups(spark, {"mixed": str(folder)})
    assert len(groups) == 4
    got = sorted(tuple(r) for r in load_trip_batches(spark, {"mixed": str(folder)}).collect())
    assert got == [(7, 5, 10.0, 1.0), (8, 6, 10.0, 2.0), (9, 7, 10.0, 3.0), (10, 8, 10.0, 4.0)]


def test_schema_audit_lists_every_type_in_a_batch(spark, tmp_path):
    folder = _write_mixed_folder(spark, tmp_path / "mixed")
    got = {r.column_name: r.data_type for r in trip_batch_schema_audit(spark, {"mixed": str(folder)}).collect()}
    assert got["PULocationID"] == "BIGINT,DOUBLE,INT,STRING"
    assert got["tpep_pickup_datetime"] == "STRING,TIMESTAMP,TIMESTAMP_NTZ"


def test_missing_column_is_reported_and_read_as_unknown(spark, tmp_path):
    folder = tmp_path / "no_time"
    spark.createDataFrame([(5, 10.0, 1.0)], "PULocationID BIGINT, fare_amount DOUBLE, tip_amount DOUBLE") \
        .write.parquet(str(folder))
    audit = {r.column_name: (r.data_type, r.present) for r in trip_batch_schema_audit(spark, {"b": str(folder)}).collect()}
    assert audit["tpep_pickup_datetime"] == (None, False)
    assert [tuple(r) for r in load_trip_batches(spark, {"b": str(folder)}).collect()] == [(5, -1, 10.0, 1.0)]


def test_results_do_not_depend_on_file_split(spark, tmp_path):
    one = tmp_path / "one"
    three = tmp_path / "three"
    rows = spark.createDataFrame(T.CURRENT, T.CURRENT_DDL)
    rows.coalesce(1).write.parquet(str(one))
    rows.repartition(3).write.parquet(str(three))
    zones = spark.createDataFrame(T.ZONES, T.ZONES_DDL)
    zones.write.parquet(str(tmp_path / "zones"))

    def stats(folder):
        ds = TripDataset({"taxi_trips": str(folder)}, str(tmp_path / "zones"))
        return sorted((r.PULocationID, r.trips, round(r.trip_weighted_pct, 9), r.hour_buckets,
                       round(r.hour_balanced_pct, 9)) for r in
                      jobs.compare_job(spark, ds, str(tmp_path / ("out_" + folder.name)))[0].collect())

    assert stats(one) == stats(three)


def test_many_files_are_grouped_by_a_spark_job(spark, tmp_path):
    from tipscope.sources.trips import _files_by_schema, list_files

    folder = tmp_path / "many"
    ints = spark.range(60).selectExpr("CAST(id AS INT) AS PULocationID", "10.0 AS fare_amount", "1.0 AS tip_amount")
    text = spark.range(40).selectExpr("CAST(id AS STRING) AS PULocationID", "10.0 AS fare_amount", "2.0 AS tip_amount")
    ints.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(str(folder))
    text.coalesce(1).write.option("maxRecordsPerFile", 1).mode("append").parquet(str(folder))
    files = list_files(spark, str(folder))
    assert len(files) == 100
    grouped = _files_by_schema(spark, files)
    assert grouped is not None
    assert sorted(len(fs) for fs in grouped) == [40, 60]
    groups = trip_file_groups(spark, {"many": str(folder)})
    assert sorted(g.field("PULocationID").dataType.simpleString() for g in groups) == ["int", "string"]
    got = load_trip_batches(spark, {"many": str(folder)})
    assert got.count() == 100 and got.where("PULocationID >= 0").count() == 100


def test_empty_batch_folder_is_an_error(spark, tmp_path):
    import pytest

    (tmp_path / "empty").mkdir()
    with pytest.raises(Exception):
        trip_file_groups(spark, {"empty": str(tmp_path / "empty")})


def test_files_are_grouped_without_arrow_too(spark, tmp_path, monkeypatch):
    from tipscope.sources import trips

    assert not trips._arrow_reads("nosuchscheme://bucket/part-0.parquet")
    folder = tmp_path / "many"
    for kind, n in (("INT", 40), ("STRING", 30)):
        ids = spark.range(n).selectExpr(f"CAST(id AS {kind}) AS PULocationID")
        ids.coalesce(1).write.option("maxRecordsPerFile", 1).mode("append").parquet(str(folder))
    monkeypatch.setattr(trips, "_arrow_reads", lambda path: False)
    grouped = trips._files_by_schema(spark, trips.list_files(spark, str(folder)))
    assert sorted(len(files) for files in grouped) == [30, 40]
