"""Streams over arriving trip files resume after stops and end equal to the batch results."""

from __future__ import annotations

import math

import tiny_data as T
from tipscope.operators.aggregates import zone_hour_stats, zone_trip_weighted
from tipscope.operators.lookup import dedupe_zones
from tipscope.operators.ranking import top_zones
from tipscope.plans.jobs import clean_trips
from tipscope.sources.layout import TripDataset
from tipscope.sources.rankings import RANKING_SCHEMA, ZONE_HOUR_SCHEMA, read_table
from tipscope.sources.zones import scan_zones
from tipscope.streaming.tips import run_until_caught_up, start_top_zones, start_zone_hour_stats

BATCHES = {
    "taxi_trips": (T.CURRENT, T.CURRENT_DDL),
    "taxi_trips_legacy": (T.LEGACY, T.LEGACY_DDL),
    "taxi_trips_export": (T.EXPORT, T.EXPORT_DDL),
}


def _land(spark, root, step):
    """Append the first half of every batch (step 0) or the rest (step 1) as new files."""
    for name, (rows, ddl) in BATCHES.items():
        half = (len(rows) + 1) // 2
        part = rows[:half] if step == 0 else rows[half:]
        if part:
            spark.createDataFrame(part, ddl).repartition(2).write.mode("append").parquet(str(root / name))


def _rows(df, order):
    out = []
    for r in df.collect():
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else
                         (round(v, 9) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=lambda t: tuple(str(v) for v in t)) if not order else out


def _setup(spark, tmp_path):
    root = tmp_path / "landing"
    root.mkdir()
    spark.createDataFrame(T.ZONES, T.ZONES_DDL).write.parquet(str(root / "zone_lookup"))
    ds = TripDataset({n: str(root / n) for n in BATCHES}, str(root / "zone_lookup"))
    return root, ds


def test_zone_hour_stream_resumes_without_double_counting(spark, tmp_path):
    root, ds = _setup(spark, tmp_path)
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(spark, root, 0)

    def run():
        run_until_caught_up(start_zone_hour_stats(spark, ds.trip_batches, ds.zone_lookup, out, ckpt))
        return read_table(spark, out, ZONE_HOUR_SCHEMA)

    first = run()
    assert sum(r["count"] for r in first.collect()) < 15
    _land(spark, root, 1)
    run()
    final = _rows(run(), order=False)
    lookup = dedupe_zones(scan_zones(spark, ds.zone_lookup))
    expected = _rows(zone_hour_stats(clean_trips(spark, ds), lookup), order=False)
    assert final == expected
    assert sum(r[-1] for r in final) == 15


def test_top_zones_stream_matches_job_one(spark, tmp_path):
    root, ds = _setup(spark, tmp_path)
    out, ckpt = str(tmp_path / "top"), str(tmp_path / "ckpt")
    _land(spark, root, 0)
    run_until_caught_up(start_top_zones(spark, ds.trip_batches, ds.zone_lookup, out, ckpt))
    _land(spark, root, 1)
    run_until_caught_up(start_top_zones(spark, ds.trip_batches, ds.zone_lookup, out, ckpt))
    got = read_table(spark, out, RANKING_SCHEMA)
    lookup = dedupe_zones(scan_zones(spark, ds.zone_lookup))
    expected = top_zones(zone_trip_weighted(clean_trips(spark, ds), lookup))
    assert [r.PULocationID for r in got.collect()] == T.TRIP_WEIGHTED_ORDER
    assert _rows(got, order=True) == _rows(expected, order=True)


def test_stream_starts_before_a_batch_has_files(spark, tmp_path):
    root, ds = _setup(spark, tmp_path)
    # A folder named like a Parquet file, as Spark names its own output folders.
    (root / "taxi_trips_legacy.parquet").mkdir()
    ds = TripDataset({**ds.trip_batches, "taxi_trips_legacy": str(root / "taxi_trips_legacy.parquet")}, ds.zone_lookup)
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    schemas = {"taxi_trips_legacy": T.LEGACY_DDL}
    for name, (rows, ddl) in BATCHES.items():
        if name != "taxi_trips_legacy":
            spark.createDataFrame(rows, ddl).write.mode("append").parquet(str(root / name))

    def run():
        query = start_zone_hour_stats(spark, ds.trip_batches, ds.zone_lookup, out, ckpt, schemas=schemas)
        run_until_caught_up(query)
        return read_table(spark, out, ZONE_HOUR_SCHEMA)

    assert sum(r["count"] for r in run().collect()) == 12
    rows, ddl = BATCHES["taxi_trips_legacy"]
    spark.createDataFrame(rows, ddl).write.mode("append").parquet(str(root / "taxi_trips_legacy.parquet"))
    final = _rows(run(), order=False)
    lookup = dedupe_zones(scan_zones(spark, ds.zone_lookup))
    assert final == _rows(zone_hour_stats(clean_trips(spark, ds), lookup), order=False)
