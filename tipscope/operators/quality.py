"""Checks on raw trip batches before they are used.

These reports look at stored values per batch (``source``): the column types
each batch uses, how its pickup ids and hours are read, and how many rows
fail each validation. They explain where trips go when the jobs drop or
relabel them.

Counting repeated rows needs every stored column compared, so it shuffles two
hashes of each row; the other checks read the used columns only and shuffle
one row per pickup id and task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipscope.functions import columns as C
from tipscope.sources.trips import (
    FARE,
    PICKUP_ID,
    PICKUP_TIME,
    TIP,
    USED_COLUMNS,
    TripFileGroup,
    normalise_group,
    scan_group,
    trip_file_groups,
    union_trips,
)

# Validation checks of trip_quality_report, in report order.
QUALITY_CHECKS = (
    "rows",
    "null_pickup_id",
    "invalid_pickup_id",
    "unknown_pickup_hour",
    "null_fare",
    "nan_fare",
    "nonpositive_fare",
    "null_tip",
    "lookup_miss",
    "repeated_row",
)

Batches = Mapping[str, str | Sequence[str]]


def pickup_hour_counts(spark: SparkSession, batches: Batches) -> DataFrame:
    """Rows per batch and derived pickup hour (-1 for unknown), every row counted."""
    trips = union_trips([normalise_group(spark, g, with_source=True) for g in trip_file_groups(spark, batches)])
    return trips.groupBy("source", "pickup_hour").agg(F.count(F.lit(1)).alias("rows"))


def _raw_id_counts(spark: SparkSession, group: TripFileGroup) -> DataFrame:
    field = group.field(PICKUP_ID)
    if field is None:
        counted = scan_group(spark, group, []).agg(F.count(F.lit(1)).alias("rows"))
        return counted.select(F.lit(group.source).alias("source"), F.lit(None).cast("string").alias("raw_id"),
                              F.lit(C.UNREADABLE).cast("long").alias("trip_id"), "rows")
    raw = F.col(field.name)
    counted = scan_group(spark, group, [field.name]).groupBy(raw.alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.lit(group.source).alias("source"),
        F.col("raw").cast("string").alias("raw_id"),
        C.trip_id("raw", field.dataType).alias("trip_id"),
        "rows",
    )


def parse_pickup_ids(spark: SparkSession, batches: Batches) -> DataFrame:
    """How each distinct stored pickup id of each batch is read as a zone id.

    Grouping happens on the stored value first (map-side combined), and the
    id is read once per distinct value. ``raw_id`` is the stored value as
    text: integers in plain decimal, text exactly as stored, null as null.
    """
    parts = [_raw_id_counts(spark, g) for g in trip_file_groups(spark, batches)]
    return union_trips(parts).groupBy("source", "raw_id").agg(
        F.min("trip_id").alias("trip_id"), F.sum("rows").alias("rows")
    )


def _simple_checks(spark: SparkSession, group: TripFileGroup, lookup_ids: DataFrame) -> DataFrame:
    """Counts of every check but ``repeated_row`` for one file group, as one row.

    The four used columns are counted per pickup id first (map-side combined),
    so the lookup meets one row per id.
    """
    id_f, time_f, fare_f, tip_f = (group.field(n) for n in USED_COLUMNS)
    read_id = C.trip_id(id_f.name, id_f.dataType) if id_f else F.lit(C.UNREADABLE).cast("long")
    hour = C.pickup_hour(time_f.name, time_f.dataType) if time_f else F.lit(C.UNREADABLE)
    no = F.lit(False)
    fare = F.col(fare_f.name) if fare_f else None
    is_float_fare = fare_f is not None and isinstance(fare_f.dataType, (T.FloatType, T.DoubleType))
    tests = {
        "rows": F.lit(True),
        "null_pickup_id": F.col(id_f.name).isNull() if id_f else F.lit(True),
        "unknown_pickup_hour": hour == C.UNREADABLE,
        "null_fare": fare.isNull() if fare_f else F.lit(True),
        "nan_fare": F.isnan(fare) if is_float_fare else no,
        "nonpositive_fare": fare <= 0 if fare_f else no,
        "null_tip": F.col(tip_f.name).isNull() if tip_f else F.lit(True),
    }
    trips = scan_group(spark, group, USED_COLUMNS)
    per_id = trips.groupBy(read_id.alias("_read_id")).agg(*[F.count_if(test).alias(name) for name, test in tests.items()])
    per_id = per_id.join(lookup_ids, F.col("_read_id") == F.col("_known_id"), "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    invalid = F.col("_read_id") < 0
    return per_id.agg(
        *[total(F.col(name)).alias(name) for name in tests],
        total(F.when(invalid, F.col("rows"))).alias("invalid_pickup_id"),
        total(F.when(~invalid & F.col("_known_id").isNull(), F.col("rows"))).alias("lookup_miss"),
    )


def _common_type(types: Sequence[T.DataType]) -> str:
    """A type in which equal values of a column stay equal whatever type each file stores."""
    if len({t.simpleString() for t in types}) == 1:
        return types[0].simpleString()
    if all(isinstance(t, T.IntegralType) for t in types):
        return "bigint"
    return "double" if all(isinstance(t, T.NumericType) for t in types) else "string"


def _repeated_rows(spark: SparkSession, groups: Sequence[TripFileGroup]) -> DataFrame:
    """Rows of one batch minus its distinct rows, all its files together.

    Only two 64-bit hashes of each row are shuffled.
    """
    names = sorted({f.name.lower() for g in groups for f in g.schema.fields})
    kinds = {n: _common_type([g.field(n).dataType for g in groups if g.field(n)]) for n in names}
    parts = []
    for g in groups:
        values = [F.col(g.field(n).name).cast(kinds[n]) if g.field(n) else F.lit(None).cast(kinds[n]) for n in names]
        parts.append(scan_group(spark, g, [f.name for f in g.schema.fields]).select(*C.row_hashes(values)))
    counted = union_trips(parts).groupBy("hash_1", "hash_2").agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_row"))


def trip_quality_report(spark: SparkSession, batches: Batches, lookup: DataFrame) -> DataFrame:
    """Validation counts per batch and check, zero counts included.

    ``lookup`` is the deduplicated zone lookup; ``lookup_miss`` counts rows
    whose id reads as 0 or more and is absent from it. Stored values are
    tested before any null is replaced; ``repeated_row`` is rows minus
    distinct rows over all stored columns, nulls equal, whatever file a row is
    in and whichever width its numbers are stored in.
    """
    lookup_ids = lookup.select(F.col("LocationID").alias("_known_id"))
    by_source: dict[str, list[TripFileGroup]] = {}
    for g in trip_file_groups(spark, batches):
        by_source.setdefault(g.source, []).append(g)
    parts = []
    for source, groups in by_source.items():
        simple = [c for c in QUALITY_CHECKS if c != "repeated_row"]
        counts = [_simple_checks(spark, g, lookup_ids).unpivot([], simple, "check", "rows") for g in groups]
        counts.append(_repeated_rows(spark, groups).unpivot([], ["repeated_row"], "check", "rows"))
        parts += [c.select(F.lit(source).alias("source"), "check", "rows") for c in counts]
    return reduce(DataFrame.unionByName, parts).groupBy("source", "check").agg(F.sum("rows").cast("long").alias("rows"))


def trip_batch_schema_audit(spark: SparkSession, batches: Batches) -> DataFrame:
    """Stored type of each used column per batch, found by inspecting every file.

    One row per batch and used column: ``data_type`` in upper-case Spark SQL
    names (several types joined by commas if the batch's files disagree, null
    when no file has the column), ``present``, and the batch's row count.
    Names are matched without regard to case. Row counts come from Parquet
    footers, so the data pages are not read.
    """
    groups = trip_file_groups(spark, batches)
    found: dict[tuple[str, str], set[str]] = {}
    for g in groups:
        for name in USED_COLUMNS:
            f = g.field(name)
            types = found.setdefault((g.source, name), set())
            if f is not None:
                types.add(C.type_name(f.dataType))
    meta = [
        (source, name, ",".join(sorted(types)) or None, bool(types))
        for (source, name), types in found.items()
    ]
    columns = spark.createDataFrame(meta, "source STRING, column_name STRING, data_type STRING, present BOOLEAN")
    counts = reduce(DataFrame.unionByName, [
        scan_group(spark, g, []).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(g.source).alias("source"), "rows")
        for g in groups
    ]).groupBy("source").agg(F.sum("rows").cast("long").alias("rows"))
    return columns.join(counts, "source").select("source", "column_name", "data_type", "present", "rows")


__all__ = [
    "QUALITY_CHECKS",
    "PICKUP_ID",
    "PICKUP_TIME",
    "FARE",
    "TIP",
    "pickup_hour_counts",
    "parse_pickup_ids",
    "trip_quality_report",
    "trip_batch_schema_audit",
]
