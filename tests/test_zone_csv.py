"""The zone lookup read from a quoted CSV file with a header: all text, file order decides repeats."""

from __future__ import annotations

from tipscope.operators.lookup import dedupe_zones, normalize_zone_ids
from tipscope.sources.zones import scan_zones

# Lookup lines invented for the test, in the quoted CSV layout of a zone file.
CSV = '''"LocationID","Borough","Zone","service_zone"
1,"Harbour","Ferry Pier","Dock"
2,"Lakeside","Old Mill","Green"
2,"Lakeside","Old Mill, East","Green"
" 7 ","Upland","Padded","Green"
264,"Nowhere","Not mapped","Grey"
265,"Outside","Beyond the ring road","Grey"
'''


def test_csv_lookup_reads_text_and_keeps_the_last_line(spark, scratch):
    path = scratch / "taxi_zone_lookup.csv"
    path.write_text(CSV, encoding="utf-8")
    zones = scan_zones(spark, str(path))
    assert [f.dataType.simpleString() for f in zones.schema.fields] == ["string"] * 4 + ["bigint"]
    got = {r.LocationID: (r.Borough, r.Zone) for r in dedupe_zones(zones).collect()}
    assert got == {1: ("Harbour", "Ferry Pier"), 2: ("Lakeside", "Old Mill, East"), -1: ("Upland", "Padded"),
                   264: ("Nowhere", "Not mapped"), 265: ("Outside", "Beyond the ring road")}
    ids = [(r.line_no, r.LocationID, r.zone_id) for r in normalize_zone_ids(zones).orderBy("line_no").collect()]
    assert ids == [(2, "1", 1), (3, "2", 2), (4, "2", 2), (5, " 7 ", -1), (6, "264", 264), (7, "265", 265)]


def test_csv_line_numbers_follow_the_file_across_splits(spark, scratch):
    lines = ['"LocationID","Borough","Zone","service_zone"']
    lines += [f'{i % 50},"B{i}","Z{i}","S"' for i in range(3000)]
    path = scratch / "long.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        zones = scan_zones(spark, str(path))
        assert spark.read.csv(str(path), header=True).rdd.getNumPartitions() > 1
        got = {r.LocationID: r.Zone for r in dedupe_zones(zones).collect()}
        numbers = sorted(r.line_no for r in zones.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert numbers == list(range(2, 3002))
    assert got == {i: f"Z{2950 + i}" for i in range(50)}


def test_job_with_a_csv_lookup_beside_a_parquet_dataset(spark, scratch, tiny_dir):
    from tipscope.plans import jobs
    from tipscope.sources.layout import TripDataset

    path = scratch / "taxi_zone_lookup.csv"
    path.write_text(CSV, encoding="utf-8")
    ds = TripDataset.in_folder(str(tiny_dir), zone_lookup=str(path))
    top = jobs.trip_weighted_job(spark, ds, str(scratch / "out")).collect()
    labels = {r.PULocationID: (r.Borough, r.Zone) for r in top}
    assert labels[1] == ("Harbour", "Ferry Pier") and labels[2] == ("Lakeside", "Old Mill, East")
    assert labels[3] == ("Unknown", "Unknown") and labels[265] == ("Outside", "Beyond the ring road")
