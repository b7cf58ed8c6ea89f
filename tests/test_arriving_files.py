"""Files that arrive late, come from several writers or have unusual names lose no trip."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tipscope.operators.quality import trip_quality_report
from tipscope.plans import queries
from tipscope.sources.trips import load_trip_batches
from tipscope.streaming import tips
from tipscope.streaming.tips import run_until_caught_up, start_top_zones, start_zone_hour_stats

DDL = "PULocationID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, fare_amount DOUBLE, tip_amount DOUBLE"


def _write(path, ids, id_type=pa.int64(), row_group=None):
    """Trips made up for the test, all alike but for their pickup id."""
    n = len(ids)
    times = pa.array([1_650_000_000_000_000] * n, pa.timestamp("us"))
    table = pa.table({"PULocationID": pa.array(ids, id_type), "tpep_pickup_datetime": times,
                      "fare_amount": [10.0] * n, "tip_amount": [2.0] * n})
    pq.write_table(table.replace_schema_metadata(row_group), path)


def _zones(path):
    pq.write_table(pa.table({"LocationID": ["1"], "Borough": ["B"], "Zone": ["Z"], "service_zone": ["S"],
                             "line_no": pa.array([2], pa.int32())}), path)


def test_stream_counts_files_older_than_the_newest(spark, scratch):
    folder = scratch / "my data"
    folder.mkdir()
    _zones(scratch / "zones.parquet")

    def run():
        run_until_caught_up(start_zone_hour_stats(
            spark, {"t": str(folder)}, str(scratch / "zones.parquet"), str(scratch / "out"), str(scratch / "ckpt"),
            schemas={"t": DDL}))
        return spark.read.parquet(str(scratch / "out")).groupBy().sum("count").first()[0]

    _write(folder / "new.parquet", [1] * 11)
    assert run() == 11
    _write(folder / "old.parquet", [1] * 11)
    month_ago = time.time() - 30 * 86400
    os.utime(folder / "old.parquet", (month_ago, month_ago))
    assert run() == 22


def test_names_with_special_characters(spark, scratch):
    folder = scratch / "my data 50%"
    folder.mkdir()
    _write(folder / "a b%20[1].parquet", [1, 2])
    _write(folder / "c.parquet", [3], pa.int32())
    assert sorted(r.PULocationID for r in load_trip_batches(spark, {"t": str(folder)}).collect()) == [1, 2, 3]


def test_repeats_do_not_depend_on_files_writers_or_widths(spark, scratch):
    lookup = spark.createDataFrame([(1,)], "LocationID BIGINT")
    for files in (20, 80):
        folder = scratch / str(files)
        folder.mkdir()
        for k in range(files):
            _write(folder / f"{k}.parquet", [1], pa.int64() if k % 4 else pa.int32(), {"written by": str(k % 2)})
        rows = trip_quality_report(spark, {"t": str(folder)}, lookup).collect()
        assert {r.check: r.rows for r in rows}["repeated_row"] == files - 1


def test_returned_rankings_outlive_later_runs(spark, tiny_dir):
    ranking = queries.top_zones_hour_balanced(spark, str(tiny_dir))
    boroughs = queries.borough_tip_average(spark, str(tiny_dir))
    assert ranking.join(boroughs, "Borough").count() > 0


DRIFTING = [("PULocationID STRING, tpep_pickup_datetime STRING, fare_amount DOUBLE, tip_amount DOUBLE", "' 7.0'", "'2022-01-01 05:00:00'"),
            ("PULocationID INT, tpep_pickup_datetime TIMESTAMP, fare_amount DOUBLE, tip_amount DOUBLE", "7", "timestamp'2022-01-01 05:00:00Z'"),
            (DDL, "7", "timestamp_ntz'2022-01-01 05:00:00'")]


def _land(spark, folder, kind, n):
    """``n`` trips made up for the test, in a file whose columns have types of their own."""
    ddl, zone, time_ = DRIFTING[kind]
    rows = spark.range(n).selectExpr(f"{zone} PULocationID", f"{time_} tpep_pickup_datetime", "10D fare_amount", "id * 1D tip_amount")
    rows.to(spark.createDataFrame([], ddl).schema).coalesce(1).write.mode("append").parquet(str(folder))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_types_may_drift_while_files_arrive(spark, scratch, order):
    folder, table = scratch / "my data 50%", str(scratch / "out")
    folder.mkdir()
    _zones(scratch / "zones.parquet")

    def run():
        run_until_caught_up(start_zone_hour_stats(spark, {"t": str(folder)}, str(scratch / "zones.parquet"), table, str(scratch / "ckpt"),
                                                  max_files_per_trigger=1))
        return [(r.PULocationID, r.pickup_hour, r.avg_tip_pct, r["count"]) for r in spark.read.parquet(table).collect()]

    for n, kind in enumerate(order, 1):
        _land(spark, folder, kind, 5)
        assert run() == run() == [(7, 5, 20.0, 5 * n)]
    for kind in order:
        _land(spark, folder, kind, 5)
    assert run() == [(7, 5, 20.0, 30)]


def test_a_batch_that_stopped_half_way_counts_once(spark, scratch, monkeypatch):
    _zones(scratch / "zones.parquet")
    folder, table = scratch / "in", str(scratch / "out")
    write = tips.write_table

    def run():
        run_until_caught_up(start_top_zones(spark, {"t": str(folder)}, str(scratch / "zones.parquet"), table, str(scratch / "ckpt")))
        return spark.read.parquet(table).first()["count"]

    _land(spark, folder, 2, 5)
    assert run() == 5
    _land(spark, folder, 0, 5)
    # The sums are saved, then the query dies before it publishes.
    monkeypatch.setattr(tips, "write_table", lambda df, path: 1 / 0 if path == table else write(df, path))
    with pytest.raises(Exception, match="division by zero"):
        run()
    monkeypatch.undo()
    assert run() == run() == 10


def test_written_zone_hours_outlive_later_runs(spark, tiny_dir, data_root):
    first = queries.write_zone_hour_stats(spark, str(tiny_dir))
    rows = sorted(map(str, first.collect()))
    queries.write_zone_hour_stats(spark, str(data_root / "sf0.001"))
    assert sorted(map(str, first.collect())) == rows


def test_the_deployment_mode_chooses_the_input(spark, tiny_dir, data_root):
    given = str(data_root / "sf0.001")
    spark.conf.set("spark.tipscope.input.remote", str(tiny_dir))
    try:
        zones = lambda df: [r.PULocationID for r in df.collect()]
        expected = zones(queries.top_zones_trip_weighted(spark, str(tiny_dir)))
        assert zones(queries.run_by_job_number(spark, given, "remote", "1")) == expected
        assert zones(queries.run_by_job_number(spark, given, "local", "1")) != expected
    finally:
        spark.conf.unset("spark.tipscope.input.remote")
