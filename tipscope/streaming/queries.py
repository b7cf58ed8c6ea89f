"""Streaming analyses over a trip dataset folder, run until caught up.

Each function starts a streaming query over the dataset's trip batches with
a fresh checkpoint, processes every file present, and returns the table it
published. A long-running deployment calls the ``start_*`` functions of
:mod:`tipscope.streaming.tips` with a fixed checkpoint folder instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tipscope.operators.ranking import tip_order
from tipscope.session import output_path
from tipscope.sources.layout import TripDataset
from tipscope.sources.rankings import RANKING_SCHEMA, ZONE_HOUR_SCHEMA, read_table
from tipscope.streaming.archive import ARCHIVE_SCHEMA, start_trip_archive
from tipscope.streaming.tips import run_until_caught_up, start_top_zones, start_zone_hour_stats


def _run_folder(spark: SparkSession, name: str) -> str:
    return output_path(spark, "streams", f"{name}-{uuid.uuid4().hex}")


def streaming_zone_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone-by-hour tip table kept by a stream over every trip batch."""
    ds = TripDataset.in_folder(data_dir)
    run = _run_folder(spark, "zone_hour_tip_stats")
    query = start_zone_hour_stats(spark, ds.trip_batches, ds.zone_lookup, run + "/table", run + "/checkpoint")
    run_until_caught_up(query)
    return read_table(spark, run + "/table", ZONE_HOUR_SCHEMA)


def streaming_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1's top 20 zones kept by a stream over every trip batch."""
    ds = TripDataset.in_folder(data_dir)
    run = _run_folder(spark, "top_zones")
    query = start_top_zones(spark, ds.trip_batches, ds.zone_lookup, run + "/table", run + "/checkpoint")
    run_until_caught_up(query)
    # At most 20 rows: ordered inside one task rather than by a global sort.
    return read_table(spark, run + "/table", RANKING_SCHEMA).coalesce(1).sortWithinPartitions(*tip_order())


def streaming_trips_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of clean trips kept by a stream over every trip batch, each distinct trip once."""
    ds = TripDataset.in_folder(data_dir)
    run = _run_folder(spark, "trip_archive")
    run_until_caught_up(start_trip_archive(spark, ds.trip_batches, run + "/table", run + "/checkpoint"))
    return read_table(spark, run + "/table", ARCHIVE_SCHEMA)
