"""Rankings survive CSV and JSON Lines round trips; each write is one file that replaces the last."""

from __future__ import annotations

import json
import math

import pytest

from tipscope.sources.rankings import (
    RANKING_SCHEMA,
    read_ranking_csv,
    read_ranking_json,
    write_ranking_csv,
    write_ranking_json,
)

# Labels invented for the test, chosen for characters that CSV and JSON must keep.
ROWS = [
    (1, "  Padded  ", "Comma, \"quoted\"", 2208.5512345678901, 454),
    (2, None, "", 1.0, 3),
    (3, "", None, float("nan"), 1),
    (4, "Queens", "Jamaica/Kew O'Hare ＦＵＬＬ", -0.1 + 1e-12, 9223372036854775807),
    (5, "Bronx", "Line\nbreak", 0.0, 0),
]


def _ranking(spark):
    return spark.createDataFrame(ROWS, RANKING_SCHEMA)


def _equal(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for x, y in zip(g, e):
            if isinstance(y, float) and math.isnan(y):
                assert math.isnan(x)
            else:
                assert x == y, (g, e)


def _data_files(folder):
    return [p for p in folder.iterdir() if p.name.startswith("part-")]


def test_csv_round_trip(spark, scratch):
    path = scratch / "ranking.csv"
    write_ranking_csv(_ranking(spark), str(path))
    files = _data_files(path)
    assert len(files) == 1
    assert files[0].read_text(encoding="utf-8").splitlines()[0] == "PULocationID,Borough,Zone,avg_tip_pct,count"
    _equal([tuple(r) for r in read_ranking_csv(spark, str(path)).collect()], ROWS)


def test_json_round_trip(spark, scratch):
    path = scratch / "ranking.json"
    write_ranking_json(_ranking(spark), str(path))
    files = _data_files(path)
    assert len(files) == 1
    lines = files[0].read_text(encoding="utf-8").splitlines()
    assert len(lines) == len(ROWS)
    assert "Borough" not in json.loads(lines[1])
    _equal([tuple(r) for r in read_ranking_json(spark, str(path)).collect()], ROWS)


@pytest.mark.parametrize("write,read", [(write_ranking_csv, read_ranking_csv), (write_ranking_json, read_ranking_json)])
def test_writing_again_replaces_output(spark, scratch, write, read):
    path = scratch / "again"
    write(_ranking(spark), str(path))
    write(_ranking(spark).limit(2), str(path))
    assert len(_data_files(path)) == 1
    assert read(spark, str(path)).count() == 2


def test_saved_json_with_whole_numbers_reads_as_doubles(spark, scratch):
    path = scratch / "saved"
    path.mkdir()
    (path / "part-00000.json").write_text('{"PULocationID":7,"Zone":"Z","avg_tip_pct":12,"count":3}\n')
    row = read_ranking_json(spark, str(path)).first()
    assert row.avg_tip_pct == 12.0 and isinstance(row.avg_tip_pct, float) and row.Borough is None


def test_empty_ranking_writes_a_header_only_csv_and_an_empty_json_file(spark, scratch):
    empty = spark.createDataFrame([], RANKING_SCHEMA)
    write_ranking_csv(empty, str(scratch / "e.csv"))
    write_ranking_json(empty, str(scratch / "e.json"))
    csv_files, json_files = _data_files(scratch / "e.csv"), _data_files(scratch / "e.json")
    assert len(csv_files) == 1 and csv_files[0].read_text() == "PULocationID,Borough,Zone,avg_tip_pct,count\n"
    assert len(json_files) == 1 and json_files[0].read_text() == ""
    assert read_ranking_csv(spark, str(scratch / "e.csv")).count() == 0
    assert read_ranking_json(spark, str(scratch / "e.json")).count() == 0


@pytest.mark.parametrize("job", ["trip_weighted_job", "hour_balanced_job"])
def test_jobs_write_one_csv_and_one_json_file_and_replace_them(spark, tiny_dir, scratch, job):
    from tipscope.plans import jobs
    from tipscope.sources.layout import TripDataset

    ds = TripDataset.in_folder(str(tiny_dir))
    run = getattr(jobs, job)
    run(spark, ds, str(scratch), k=3)
    returned = [tuple(r) for r in run(spark, ds, str(scratch)).collect()]
    name = jobs.TRIP_WEIGHTED_OUTPUT if job == "trip_weighted_job" else jobs.HOUR_BALANCED_OUTPUT
    csv_files = _data_files(scratch / f"{name}.csv")
    json_files = _data_files(scratch / f"{name}.json")
    assert len(csv_files) == 1 and len(json_files) == 1
    lines = csv_files[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == "PULocationID,Borough,Zone,avg_tip_pct,count" and len(lines) == len(returned) + 1
    assert len(json_files[0].read_text(encoding="utf-8").splitlines()) == len(returned)
    _equal([tuple(r) for r in read_ranking_csv(spark, str(scratch / f"{name}.csv")).collect()], returned)
    _equal([tuple(r) for r in read_ranking_json(spark, str(scratch / f"{name}.json")).collect()], returned)
