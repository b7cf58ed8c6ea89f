"""Making the zone lookup unique and attaching its labels to trips.

The lookup maps a pickup id to a borough and a zone name. Repeated ids are
resolved by line order (the last line wins), and a trip whose id the lookup
lacks is labelled ``'Unknown'``/``'Unknown'``. A matched line with a null label
keeps the null: the default applies only when the id is absent, so labels are
never filled with ``coalesce``.

The deduplicated lookup has one row per distinct id, bounded by the lookup
file rather than by the trips. Joins in the aggregated jobs take place after
the trips are aggregated per zone, so neither side grows with the trip count;
only :func:`attach_zone_labels` joins row-level trips. The planner chooses every
join by the lookup's estimated size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipscope.functions.columns import strict_long

# Label given to both Borough and Zone when a trip's id is not in the lookup.
UNKNOWN_LABEL = "Unknown"


def normalize_zone_ids(zones: DataFrame) -> DataFrame:
    """Each lookup line with its id read strictly: ``line_no, LocationID, zone_id``."""
    return zones.select(
        F.col("line_no").cast("int").alias("line_no"),
        F.col("LocationID"),
        strict_long("LocationID").alias("zone_id"),
    )


def dedupe_zones(zones: DataFrame) -> DataFrame:
    """The lookup made unique by id: ``LocationID BIGINT, Borough, Zone``.

    Ids are read strictly (unreadable ones become -1, which is an id like any
    other) and the line with the largest ``line_no`` wins. Labels are copied
    as stored. ``max_by`` over a partial aggregate keeps this a hash
    aggregation with map-side combining, however many lines share an id.
    """
    return (
        zones.select(strict_long("LocationID").alias("LocationID"), "line_no", "Borough", "Zone")
        .groupBy("LocationID")
        .agg(F.max_by(F.struct("Borough", "Zone"), F.col("line_no")).alias("label"))
        .select("LocationID", F.col("label.Borough").alias("Borough"), F.col("label.Zone").alias("Zone"))
    )


def zone_lookup_conflicts(zones: DataFrame) -> DataFrame:
    """Lookup lines whose strictly read id occurs on more than one line.

    One row per such line with ``wins`` true for the line that
    :func:`dedupe_zones` keeps (the largest ``line_no`` of its id). The window
    is partitioned by id over the lookup only, so a group is never larger
    than the lookup file.
    """
    by_id = Window.partitionBy("LocationID")
    return (
        zones.select(strict_long("LocationID").alias("LocationID"),
                     F.col("line_no").cast("int").alias("line_no"), "Borough", "Zone")
        .withColumn("lines", F.count(F.lit(1)).over(by_id))
        .withColumn("last_line", F.max("line_no").over(by_id))
        .where(F.col("lines") > 1)
        .select("LocationID", "line_no", "Borough", "Zone",
                (F.col("line_no") == F.col("last_line")).alias("wins"))
    )


def label_columns(lookup_alias: str = "zones") -> list:
    """Borough and Zone after a left join: ``'Unknown'`` only when no line matched."""
    missed = F.col(f"{lookup_alias}.LocationID").isNull()
    return [
        F.when(missed, F.lit(UNKNOWN_LABEL)).otherwise(F.col(f"{lookup_alias}.Borough")).alias("Borough"),
        F.when(missed, F.lit(UNKNOWN_LABEL)).otherwise(F.col(f"{lookup_alias}.Zone")).alias("Zone"),
    ]


def join_zone_labels(df: DataFrame, lookup: DataFrame, id_col: str = "PULocationID") -> DataFrame:
    """Left join ``lookup`` (unique by id) onto ``df`` and add Borough and Zone.

    All columns of ``df`` are kept, followed by the two labels; row count is
    unchanged because the lookup is unique by id.
    """
    joined = df.alias("trips").join(lookup.alias("zones"),
                                    F.col(f"trips.{id_col}") == F.col("zones.LocationID"), "left")
    return joined.select(*[F.col(f"trips.{c}") for c in df.columns], *label_columns("zones"))


def attach_zone_labels(trips: DataFrame, lookup: DataFrame, id_col: str = "PULocationID") -> DataFrame:
    """Label row-level trips with their zone, keeping trips whose zone is unknown.

    The planner broadcasts the lookup, so that the trips stay where they are,
    when its estimated bytes are within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise it shuffles both sides and, with adaptive query execution, splits
    the partitions of a hot pickup id.
    """
    return join_zone_labels(trips, lookup, id_col)


def lookup_misses(trip_counts: DataFrame, lookup: DataFrame, id_col: str = "PULocationID") -> DataFrame:
    """Pickup ids of ``trip_counts`` (one row per id) that the lookup lacks.

    An id present in the lookup is excluded even when its labels are null,
    ``'Unknown'`` or ``'N/A'``.
    """
    return trip_counts.join(lookup.select(F.col("LocationID").alias(id_col)), id_col, "left_anti")
