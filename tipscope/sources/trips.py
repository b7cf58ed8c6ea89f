"""Reading trip records whose stored column types drift between batches.

Trip exports from different years store the pickup id as a 64-bit integer,
a 32-bit integer or text, and the pickup time as a wall-clock timestamp, a
UTC instant or text. A single ``spark.read.parquet`` over such files either
fails or silently applies one file's schema to all of them, so this module
reads every file's footer, groups files that share a schema, and plans one
scan per (batch, schema) group. The plan therefore grows with the number of
distinct schemas, not with the number of files.

Each scan reads only the columns it needs (the schema is given to the reader,
so Parquet column pruning applies), normalises them with the expressions in
:mod:`tipscope.functions.columns`, and the groups are combined with
``unionByName`` (``UNION ALL``: repeated rows are kept).
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipscope.functions import columns as C

log = logging.getLogger(__name__)

# The four stored columns the tipping jobs use, by their usual names.
PICKUP_ID = "PULocationID"
PICKUP_TIME = "tpep_pickup_datetime"
FARE = "fare_amount"
TIP = "tip_amount"
USED_COLUMNS = (PICKUP_ID, PICKUP_TIME, FARE, TIP)

# Schema of a normalised trip, whatever the batch it came from.
TRIP_SCHEMA = "PULocationID BIGINT, pickup_hour INT, fare_amount DOUBLE, tip_amount DOUBLE"

# How many footers the driver reads at once.
_FOOTER_READERS = 16

# Batches with more files than this have their footers read by a Spark job.
_DRIVER_FOOTER_LIMIT = 64

# Files whose footers one task of that job reads.
_FILES_PER_FOOTER_TASK = 256


@dataclass(frozen=True)
class TripFileGroup:
    """Files of one trip batch that share a stored schema.

    ``files`` are the paths to scan: the batch's own paths when all of its
    files share the schema, otherwise the files that have it.
    """

    source: str
    schema: T.StructType
    files: tuple[str, ...]

    def field(self, name: str) -> T.StructField | None:
        """The stored field called ``name``, matched without regard to case."""
        wanted = name.lower()
        for f in self.schema.fields:
            if f.name.lower() == wanted:
                return f
        return None


def _as_paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """URI of every Parquet data file under ``paths``, sorted, listed by Spark's file index.

    A placeholder schema is given so that listing reads no footer. Spaces and
    other special characters are percent-encoded; :func:`readable_path` turns
    a URI into a path for Spark's readers.
    """
    return sorted(spark.read.schema("_listing_only INT").parquet(*_as_paths(paths)).inputFiles())


def escaped_path(path: str) -> str:
    """``path`` as Spark's readers take it, with pattern characters escaped."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def readable_path(uri: str) -> str:
    """The path of a listed file as Spark's readers take it: decoded, with pattern characters escaped."""
    return escaped_path(unquote(uri))


def _footer_fingerprint_reader():
    """A mapInPandas body hashing each file's footer schema, run on executors.

    It is built inside a function and imports what it needs when it runs, so
    it is shipped by value and executors need nothing of this package.
    """

    def read(batches):
        import hashlib

        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for batch in batches:
            prints = []
            for path in batch["path"]:
                # Arrow names the object-store schemes Hadoop calls s3a and s3n plain s3.
                uri = "s3://" + path[6:] if path.startswith(("s3a://", "s3n://")) else path
                fs, inner = pafs.FileSystem.from_uri(uri)
                schema = pq.read_schema(inner, filesystem=fs)
                spark_schema = (schema.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata", b"")
                text = schema.remove_metadata().to_string(show_field_metadata=False) + "\n" + spark_schema.decode()
                prints.append(hashlib.sha256(text.encode()).hexdigest())
            yield pd.DataFrame({"path": batch["path"], "fingerprint": prints})

    return read


def _arrow_reads(path: str) -> bool:
    """Whether Arrow opens ``path`` here, as it does unless a storage needs libraries that are missing."""
    import pyarrow as pa
    import pyarrow.fs as pafs

    uri = "s3://" + path[6:] if path.startswith(("s3a://", "s3n://")) else path
    try:
        fs, inner = pafs.FileSystem.from_uri(uri)
        fs.get_file_info(inner)
        return True
    except (OSError, pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        log.warning("reading every footer from the driver, since Arrow cannot open %s: %s", path, error)
        return False


def _fingerprints(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """Group ``files`` by a hash of their footer's schema, read by one Spark job (metadata only)."""
    listed = spark.createDataFrame([(f,) for f in files], "path STRING")
    tasks = max(1, min(len(files) // _FILES_PER_FOOTER_TASK + 1, 10_000))
    read = listed.repartition(tasks).mapInPandas(_footer_fingerprint_reader(), "path STRING, fingerprint STRING")
    found: dict[str, list[str]] = {}
    for row in read.toLocalIterator():
        found.setdefault(row.fingerprint, []).append(row.path)
    return found


def _files_by_schema(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], T.StructType]:
    """Group ``files`` by the schema that Spark reads from their footers.

    Many files are first grouped by their footers alone, so that Spark infers
    one schema per group. Writers leave different footers for the same schema;
    such groups become one.
    """
    if len(files) > _DRIVER_FOOTER_LIMIT and _arrow_reads(files[0]):
        alike = list(_fingerprints(spark, files).values())
    else:
        alike = [[f] for f in files]
    with ThreadPoolExecutor(max_workers=_FOOTER_READERS) as pool:
        schemas = list(pool.map(lambda group: spark.read.parquet(readable_path(group[0])).schema, alike))
    merged: dict[str, list[str]] = {}
    for group, schema in zip(alike, schemas, strict=True):
        merged.setdefault(schema.json(), []).extend(group)
    by_json = {schema.json(): schema for schema in schemas}
    return {tuple(map(readable_path, sorted(group))): by_json[key] for key, group in merged.items()}


def _batch_groups(spark: SparkSession, source: str, paths: str | Sequence[str]) -> list[TripFileGroup]:
    files = list_files(spark, paths)
    if not files:
        # Let Spark report the empty input the way it reports any unreadable path.
        spark.read.parquet(*_as_paths(paths))
        raise ValueError(f"trip batch {source!r} holds no Parquet files")
    schemas = _files_by_schema(spark, files)
    if len(schemas) == 1:
        # One schema: scan the batch as given (a folder or glob), not as a list
        # of every file, which Spark would have to index path by path.
        return [TripFileGroup(source, next(iter(schemas.values())), tuple(_as_paths(paths)))]
    return [TripFileGroup(source, schema, fs) for fs, schema in sorted(schemas.items())]


def trip_file_groups(spark: SparkSession, batches: Mapping[str, str | Sequence[str]]) -> list[TripFileGroup]:
    """List every Parquet file of each batch and group the files by schema.

    ``batches`` maps a batch name (reported as ``source``) to a file, folder or
    glob, or a list of them. Listing uses Spark's file index. Each file's
    footer is then read (metadata only), because the types may change from one
    file to the next inside a folder: from the driver, several at a time, for
    a few files, and by a Spark job over the file list for many. Batches are
    inspected concurrently.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(batches))) as pool:
        per_batch = list(pool.map(lambda item: _batch_groups(spark, *item), batches.items()))
    return [g for groups in per_batch for g in groups]


def scan_group(spark: SparkSession, group: TripFileGroup, names: Iterable[str]) -> DataFrame:
    """Scan one file group, reading only the stored columns in ``names``.

    Columns the files lack are left out; callers decide what they mean. With
    no names the scan returns rows without columns, which Spark counts from
    the Parquet footers alone.
    """
    names = list(names)
    if not names:
        return spark.read.schema(group.schema).parquet(*group.files).select()
    fields = [f for f in (group.field(n) for n in names) if f is not None]
    return spark.read.schema(T.StructType(fields)).parquet(*group.files)


def used_fields(group: TripFileGroup) -> T.StructType:
    """The stored fields of the four used columns that the group's files have."""
    return T.StructType([f for f in (group.field(n) for n in USED_COLUMNS) if f is not None])


def normalise_trips(df: DataFrame, group: TripFileGroup, drop_invalid_ids: bool = False,
                    with_source: bool = False, extra: Mapping[str, str] | None = None,
                    with_date: bool = False, id_columns: Sequence[str] = (),
                    with_stored_id: bool = False, stored: Sequence[str] = (),
                    clocks: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` (a batch or streaming scan of ``group``'s files) as ``TRIP_SCHEMA``.

    With ``drop_invalid_ids`` trips whose id reads below 0 (null and
    unreadable ids read as -1) are dropped. For integer ids the predicate is
    put on the stored column, so it reaches the Parquet scan. ``extra`` maps
    further stored columns to the type they are read as (``try_cast``, so an
    unreadable value is null); a column the group lacks is null. With
    ``with_date`` a ``pickup_date`` column (see
    :func:`tipscope.functions.columns.pickup_date`) is added. ``id_columns``
    are further zone ids (such as ``DOLocationID``), read like the pickup id
    whatever their stored type, -1 when unreadable or missing. With
    ``with_stored_id`` the pickup id's stored value is added as text,
    ``stored_pickup_id``. ``stored`` adds further columns as text, named
    ``stored_<column>``, and ``clocks`` adds times as microseconds
    (:func:`tipscope.functions.columns.clock_micros`) under their own names;
    both are null where the group lacks the column.
    """
    id_field, time_field = group.field(PICKUP_ID), group.field(PICKUP_TIME)
    fare_field, tip_field = group.field(FARE), group.field(TIP)
    integral_id = id_field is not None and isinstance(id_field.dataType, C._INTEGRAL)

    if drop_invalid_ids and integral_id:
        df = df.where(F.col(id_field.name) >= 0)

    pickup_id = (C.trip_id(id_field.name, id_field.dataType) if id_field is not None
                 else F.lit(C.UNREADABLE).cast("long"))
    hour = (C.pickup_hour(time_field.name, time_field.dataType) if time_field is not None
            else F.lit(C.UNREADABLE))
    fare = C.amount(fare_field.name) if fare_field is not None else F.lit(0.0)
    tip = C.amount(tip_field.name) if tip_field is not None else F.lit(0.0)

    cols = [pickup_id.alias("PULocationID"), hour.cast("int").alias("pickup_hour"),
            fare.alias("fare_amount"), tip.alias("tip_amount")]
    if with_source:
        cols = [F.lit(group.source).alias("source")] + cols
    if with_date:
        date = (C.pickup_date(time_field.name, time_field.dataType) if time_field is not None
                else F.lit(None).cast("date"))
        cols.append(date.alias("pickup_date"))
    if with_stored_id:
        stored_id = F.col(id_field.name) if id_field is not None else F.lit(None)
        cols.append(stored_id.cast("string").alias("stored_pickup_id"))
    for name in id_columns:
        f = group.field(name)
        cols.append((C.trip_id(f.name, f.dataType) if f is not None else F.lit(C.UNREADABLE).cast("long")).alias(name))
    for name, label, read, type_name in [*[(n, f"stored_{n}", C.stored_text, "string") for n in stored],
                                         *[(n, n, C.clock_micros, "long") for n in clocks]]:
        f = group.field(name)
        cols.append((read(f.name, f.dataType) if f is not None else F.lit(None).cast(type_name)).alias(label))
    for name, type_name in (extra or {}).items():
        f = group.field(name)
        value = F.col(f.name).try_cast(type_name) if f is not None else F.lit(None).cast(type_name)
        cols.append(value.alias(name))
    out = df.select(*cols)
    if drop_invalid_ids and not integral_id:
        out = out.where(F.col("PULocationID") >= 0)
    return out


def normalise_group(spark: SparkSession, group: TripFileGroup, drop_invalid_ids: bool = False,
                    with_source: bool = False, extra: Mapping[str, str] | None = None,
                    with_date: bool = False, id_columns: Sequence[str] = (),
                    with_stored_id: bool = False, stored: Sequence[str] = (),
                    clocks: Sequence[str] = ()) -> DataFrame:
    """Scan one file group, reading the four used columns (and the extra ones), as ``TRIP_SCHEMA`` rows."""
    names = dict.fromkeys([*USED_COLUMNS, *(extra or {}), *id_columns, *stored, *clocks])
    return normalise_trips(scan_group(spark, group, names), group, drop_invalid_ids, with_source, extra,
                           with_date, id_columns, with_stored_id, stored, clocks)


def union_trips(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` of trip frames by column name; repeated rows are kept."""
    return reduce(DataFrame.unionByName, frames)


def load_trip_batches(spark: SparkSession, batches: Mapping[str, str | Sequence[str]],
                      drop_invalid_ids: bool = False, with_source: bool = False,
                      extra: Mapping[str, str] | None = None, with_date: bool = False,
                      id_columns: Sequence[str] = (), with_stored_id: bool = False, stored: Sequence[str] = (),
                      clocks: Sequence[str] = ()) -> DataFrame:
    """Read all trip batches as one input, normalised to ``TRIP_SCHEMA``.

    Every file of every batch is read whatever its column types; each row
    becomes (zone id, pickup hour, fare, tip) as defined in
    :mod:`tipscope.functions.columns`. Nothing is dropped unless
    ``drop_invalid_ids`` is set, and the result does not depend on how the
    rows are split into files.
    """
    groups = trip_file_groups(spark, batches)
    # Each group's plan is analysed separately; building them at once hides that latency.
    with ThreadPoolExecutor(max_workers=max(1, min(len(groups), _FOOTER_READERS))) as pool:
        frames = list(pool.map(lambda g: normalise_group(spark, g, drop_invalid_ids, with_source, extra, with_date,
                                                         id_columns, with_stored_id, stored, clocks), groups))
    return union_trips(frames)


def load_trips(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read current-format trip files, keeping the four columns the jobs use.

    Integer ids and the pickup time keep their stored values (the time is not
    shifted by any time zone); a null id becomes -1 and negative ids stay, and
    ids of another type are read as :func:`tipscope.functions.columns.trip_id`
    reads them. Null amounts become 0.0 and NaN stays. One row per stored row.
    """
    df = spark.read.parquet(*_as_paths(path)).select(*USED_COLUMNS)
    return df.select(
        C.trip_id(PICKUP_ID, df.schema[PICKUP_ID].dataType).alias(PICKUP_ID),
        F.col(PICKUP_TIME),
        C.amount(FARE).alias(FARE),
        C.amount(TIP).alias(TIP),
    )


def load_single_file_trips(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Trips of one current-format file as ``TRIP_SCHEMA``, no row dropped.

    The pickup hour is derived from the stored time (-1 when null); ids keep
    their sign and a null id is -1, so unreadable trips form a zone -1.
    """
    trips = load_trips(spark, path)
    time_type = trips.schema[PICKUP_TIME].dataType
    return trips.select(
        PICKUP_ID,
        C.pickup_hour(PICKUP_TIME, time_type).cast("int").alias("pickup_hour"),
        FARE,
        TIP,
    )
