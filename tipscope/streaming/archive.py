"""An archive of clean trips in which every trip stands once, however often it was sent.

Trip files arrive as a stream. Two hashes of all of a row's stored columns tell
whether it came before, in the same file, another one or before a restart.
Spark keeps the hashes of all rows in the query's state, spread over its
partitions, and appends only new rows to the archive. The state has no time
limit, since a copy may arrive at any time: it grows by a few bytes for each
distinct trip. On a large archive, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store, which
keeps the state on disk.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tipscope.functions.columns import row_hashes
from tipscope.operators.cleaning import with_tip_pct
from tipscope.sources.trips import TripFileGroup, normalise_trips, trip_file_groups
from tipscope.streaming.tips import Schemas, stream_location

ARCHIVE_SCHEMA = ("source STRING, PULocationID BIGINT, pickup_hour INT, fare_amount DOUBLE, tip_amount DOUBLE, "
                  "tip_pct DOUBLE")


def _hashed_trips(spark: SparkSession, source: str, path: str, given: T.StructType | str | None,
                  max_files_per_trigger: int | None) -> DataFrame:
    """One batch's arriving trips, normalised, with the hashes of their stored columns."""
    if given is None:
        groups = trip_file_groups(spark, {source: path})
        if len({g.schema.json() for g in groups}) != 1:
            raise ValueError(f"trip batch {source!r} holds files of several schemas, in which equal trips can't be told")
        given = groups[0].schema
    schema = T.StructType.fromDDL(given) if isinstance(given, str) else given
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Columns in the order of their names, so that the hashes don't depend on the order in which they are stored.
    fields = sorted(schema.fields, key=lambda f: f.name.lower())
    stored = reader.parquet(folder)
    hashes = row_hashes([F.col(f"`{f.name}`") for f in fields])
    # The hashes travel as numbers that normalising passes on.
    marked = stored.select("*", *hashes)
    group = TripFileGroup(source, T.StructType([*schema.fields, T.StructField("hash_1", T.LongType()), T.StructField("hash_2", T.LongType())]), (path,))
    return normalise_trips(marked, group, drop_invalid_ids=True, with_source=True, extra={"hash_1": "long", "hash_2": "long"})


def start_trip_archive(spark: SparkSession, batches: Mapping[str, str], output: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None, schemas: Schemas | None = None) -> StreamingQuery:
    """Start appending every new distinct trip of the batch folders to the archive ``output``.

    Two rows are the same trip if they are of one batch and equal in every
    stored column: nulls and NaNs equal each other, text is compared exactly.
    Trips whose pickup zone is negative or unreadable are left out. The files of
    a batch share one schema, taken from ``schemas`` or from the files present.
    Pass the same batches, output and checkpoint on every restart.
    """
    trips = [_hashed_trips(spark, s, p, (schemas or {}).get(s), max_files_per_trigger) for s, p in batches.items()]
    once = reduce(DataFrame.unionByName, trips).dropDuplicates(["source", "hash_1", "hash_2"]).drop("hash_1", "hash_2")
    writer = with_tip_pct(once).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(output)
