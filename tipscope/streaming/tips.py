"""Tip statistics kept current while trip files keep arriving.

The stream carries the names of new files, not their rows. Each micro-batch
reads its files as the batch jobs do, so the files of a folder may store their
columns in different types, now or later. It adds their sums to those of the
micro-batch before, one row for each group: never more than the number of
zones (times 25 hours), however many trips there are. A trip counts whatever
its pickup time and whenever its file arrives.

The new sums are labelled from the zone lookup and published to a folder,
replacing the previous table. The names of files already counted and the sums live in the
checkpoint folder, so a stopped query resumes where it stopped. Sums are kept for the last two
micro-batches: one that stopped half-way starts again from the sums before it,
and each file is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tipscope.operators.aggregates import ZONE_KEYS
from tipscope.operators.cleaning import with_tip_pct
from tipscope.operators.lookup import dedupe_zones, join_zone_labels
from tipscope.operators.ranking import top_zones
from tipscope.sources.rankings import read_table, write_table
from tipscope.sources.trips import (
    TripFileGroup,
    escaped_path,
    list_files,
    normalise_group,
    trip_file_groups,
    union_trips,
)
from tipscope.sources.zones import scan_zones

Schemas = Mapping[str, T.StructType | str]

# What Spark's binary file source tells about a file; the content is never read.
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a batch given as a folder or one file."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".parquet"):
        files = list_files(spark, path)
        if len(files) == 1 and unquote(files[0]).rstrip("/").endswith("/" + name):
            return path.rstrip("/").rsplit("/", 1)[0], name
    return path, None


def new_files(spark: SparkSession, batches: Mapping[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of every batch folder as a stream of ``source`` and ``path``, each once.

    Pass the same batches on every restart: the checkpoint records one source per batch.
    """
    streams = []
    for source, path in batches.items():
        folder, name = stream_location(spark, path)
        # A file counts however long before the newest one it was written.
        reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA).option("maxFileAge", "36500d")
        if name:
            reader = reader.option("pathGlobFilter", escaped_path(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.load(folder).select(F.lit(source).alias("source"), "path"))
    return reduce(DataFrame.union, streams)


def _read(spark: SparkSession, files: DataFrame, schemas: Schemas) -> DataFrame | None:
    """Clean trips of a micro-batch of files, or None if it has none."""
    paths: dict[str, list[str]] = {}
    for row in files.collect():
        paths.setdefault(row.source, []).append(escaped_path(row.path))
    groups = trip_file_groups(spark, {s: p for s, p in paths.items() if s not in schemas})
    for source in paths.keys() & schemas.keys():
        given = schemas[source]
        groups.append(TripFileGroup(source, T.StructType.fromDDL(given) if isinstance(given, str) else given, tuple(paths[source])))
    return with_tip_pct(union_trips([normalise_group(spark, g, drop_invalid_ids=True) for g in groups])) if groups else None


def _zone_hour_table(sums: DataFrame, lookup: DataFrame) -> DataFrame:
    hourly = sums.select("PULocationID", "pickup_hour",
                         (F.col("tip_pct_sum") / F.col("count")).alias("avg_tip_pct"), "count")
    return join_zone_labels(hourly, lookup).select(*ZONE_KEYS, "pickup_hour", "avg_tip_pct", "count")


def _top_zone_table(k: int) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def shape(sums: DataFrame, lookup: DataFrame) -> DataFrame:
        zones = sums.select("PULocationID", (F.col("tip_pct_sum") / F.col("count")).alias("avg_tip_pct"), "count")
        labelled = join_zone_labels(zones, lookup).select(*ZONE_KEYS, "avg_tip_pct", "count")
        return top_zones(labelled, k).coalesce(1)
    return shape


def _keep_current(spark: SparkSession, batches: Mapping[str, str], zone_lookup: str, output: str, checkpoint: str,
                  keys: Sequence[str], shape: Callable[[DataFrame, DataFrame], DataFrame], available_now: bool,
                  processing_time: str | None, max_files_per_trigger: int | None,
                  schemas: Schemas | None) -> StreamingQuery:
    """Start a query that keeps ``shape`` of the trips' sums per ``keys`` at ``output``."""
    saved = lambda epoch: f"{checkpoint.rstrip('/')}/sums/{epoch % 2}"

    def update(files: DataFrame, epoch: int) -> None:
        trips = _read(spark, files, schemas or {})
        parts = [] if trips is None else [trips.groupBy(*keys).agg(
            F.sum("tip_pct").alias("tip_pct_sum"), F.count(F.lit(1)).alias("count"))]
        if epoch:
            parts.append(read_table(spark, saved(epoch - 1)))
        if not parts:
            return
        sums = union_trips(parts).groupBy(*keys).agg(F.sum("tip_pct_sum").alias("tip_pct_sum"), F.sum("count").alias("count"))
        write_table(sums, saved(epoch))
        # Only these few rows are read while the published table is replaced.
        write_table(shape(read_table(spark, saved(epoch)), dedupe_zones(scan_zones(spark, zone_lookup))), output)

    writer = new_files(spark, batches, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def start_zone_hour_stats(spark: SparkSession, batches: Mapping[str, str], zone_lookup: str, output: str,
                          checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None, schemas: Schemas | None = None) -> StreamingQuery:
    """Start keeping the zone-by-hour tip table at ``output`` current.

    With ``available_now`` the query processes every file present and stops;
    otherwise it checks for new files every ``processing_time``. ``schemas``
    may name the stored schema of a batch whose files all share it; their
    footers are then not read.
    """
    return _keep_current(spark, batches, zone_lookup, output, checkpoint, ["PULocationID", "pickup_hour"], _zone_hour_table,
                         available_now, processing_time, max_files_per_trigger, schemas)


def start_top_zones(spark: SparkSession, batches: Mapping[str, str], zone_lookup: str, output: str,
                    checkpoint: str, k: int = 20, available_now: bool = True, processing_time: str | None = None,
                    max_files_per_trigger: int | None = None, schemas: Schemas | None = None) -> StreamingQuery:
    """Start keeping the top ``k`` zones by trip-weighted mean tip percentage at ``output`` current."""
    return _keep_current(spark, batches, zone_lookup, output, checkpoint, ["PULocationID"], _top_zone_table(k),
                         available_now, processing_time, max_files_per_trigger, schemas)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))

