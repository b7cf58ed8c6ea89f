"""The archive holds each distinct trip once, whatever file its copies arrive in."""

from __future__ import annotations

import tiny_data as T
from tipscope.streaming.archive import start_trip_archive
from tipscope.streaming.tips import run_until_caught_up


def test_copies_count_once_across_files_and_restarts(spark, scratch):
    # Made up for the test: the last two rows differ only in which of two amounts is missing.
    rows = [(*r, "n") for r in T.CURRENT] + [(7, None, None, 4.0, "n"), (7, None, 4.0, None, "n")]
    ddl = T.CURRENT_DDL + ", batch_note STRING"
    land = lambda part, name: spark.createDataFrame(part, ddl).repartition(2).write.mode("append").parquet(str(scratch / name))

    def run():
        paths = {name: str(scratch / name) for name in ("a", "b")}
        run_until_caught_up(start_trip_archive(spark, paths, str(scratch / "out"), str(scratch / "ckpt"), max_files_per_trigger=1))
        return sorted((r.source, r.PULocationID) for r in spark.read.parquet(str(scratch / "out")).collect())

    land(rows[:8], "a")
    land(rows[:3], "b")
    assert run() == run() == [("a", k) for k in (1, 1, 1, 1, 2, 2, 2)] + [("b", 1)] * 3
    land(rows, "a")
    everything = [("a", k) for k in (0, 1, 1, 1, 1, 2, 2, 2, 3, 7, 7, 250)] + [("b", 1)] * 3
    assert run() == everything
    # A note of another text makes another trip; the same rows sent again change nothing.
    land(rows[::-1], "a")
    assert run() == everything
    land([(*rows[0][:4], "N")], "a")
    assert run() == sorted([*everything, ("a", 1)])
