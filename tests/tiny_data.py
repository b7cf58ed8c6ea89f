"""A tiny trip dataset, invented for the tests, whose results are worked out by hand.

Zones 1 and 2 rank in opposite orders under the two statistics:

* zone 1: hour 8 has three trips at 20 %, hour 9 one trip at 0 %, so the
  trip-weighted mean is 60 / 4 = 15 and the hour-balanced mean (20 + 0) / 2 = 10;
* zone 2: hour 8 has one trip at 16 %, hour 9 three trips at 10 % (two in the
  current batch, one in the re-sent batch), so 46 / 4 = 11.5 and (16 + 10) / 2 = 13.

Other rows cover the odd cases: null and negative ids, text ids with
padding, decimals, letters and a sign, a null pickup time, null and zero
fares, a NaN tip, an exact repeat, ids the lookup lacks, a lookup id on two
lines, unreadable lookup ids and a null borough.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

from pyspark.sql import SparkSession

NAN = math.nan


def _t(h: int, m: int = 0) -> dt.datetime:
    return dt.datetime(2022, 1, 1, h, m)


CURRENT = [
    (1, _t(8, 0), 10.0, 2.0),
    (1, _t(8, 10), 5.0, 1.0),
    (1, _t(8, 20), 20.0, 4.0),
    (1, _t(9, 0), 10.0, 0.0),
    (2, _t(8, 0), 25.0, 4.0),
    (2, _t(9, 0), 10.0, 1.0),
    (2, _t(9, 10), 10.0, 1.0),
    (None, _t(10, 0), 10.0, 5.0),
    (-5, _t(10, 0), 10.0, 3.0),
    (3, None, 0.0, 1.0),
    (3, None, 0.0, 1.0),
    (250, _t(11, 0), 10.0, None),
    (0, _t(12, 0), None, 2.0),
]
CURRENT_DDL = ("PULocationID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, fare_amount DOUBLE, "
               "tip_amount DOUBLE")

LEGACY = [
    (" 3 ", "2022-01-01T10:00:00", 10.0, 1.0),
    ("12.7", "2022-01-01 8:15:00", 10.0, 2.0),
    ("VTS", "2022-01-01 10:00:00", 10.0, 9.0),
    ("+265", "2022-01-01 13:00:00", 4.0, NAN),
]
LEGACY_DDL = "PULocationID STRING, tpep_pickup_datetime STRING, fare_amount DOUBLE, tip_amount DOUBLE"

UTC = dt.timezone.utc
EXPORT = [
    (2, dt.datetime(2022, 1, 1, 9, 20, tzinfo=UTC), 10.0, 1.0),
    (None, dt.datetime(2022, 1, 1, 9, 30, tzinfo=UTC), 10.0, 1.0),
]
EXPORT_DDL = "PULocationID INT, tpep_pickup_datetime TIMESTAMP, fare_amount DOUBLE, tip_amount DOUBLE"

ZONES = [
    ("1", "Manhattan", "Alpha", "Yellow Zone", 2),
    ("2", "Queens", "Beta", "Boro Zone", 3),
    ("3", None, "Gamma", "Boro Zone", 4),
    ("2", "Queens", "Beta Two", "Boro Zone", 5),
    (" 4 ", "Bronx", "Padded", "Boro Zone", 6),
    ("abc", "Brooklyn", "Letters", "Boro Zone", 7),
    ("264", "Unknown", "NV", "N/A", 8),
    ("265", "N/A", "Outside", "N/A", 9),
]
ZONES_DDL = "LocationID STRING, Borough STRING, Zone STRING, service_zone STRING, line_no INT"

# Expected zone statistics over the clean trips of all batches:
# id -> (Borough, Zone, trip-weighted mean, trips, hour-balanced mean, hour buckets).
ZONE_STATS = {
    1: ("Manhattan", "Alpha", 15.0, 4, 10.0, 2),
    2: ("Queens", "Beta Two", 11.5, 4, 13.0, 2),
    3: (None, "Gamma", 10.0 / 3, 3, 5.0, 2),
    0: ("Unknown", "Unknown", 0.0, 1, 0.0, 1),
    12: ("Unknown", "Unknown", 20.0, 1, 20.0, 1),
    250: ("Unknown", "Unknown", 0.0, 1, 0.0, 1),
    265: ("N/A", "Outside", NAN, 1, NAN, 1),
}
TRIP_WEIGHTED_ORDER = [265, 12, 1, 2, 3, 0, 250]
HOUR_BALANCED_ORDER = [265, 12, 2, 1, 3, 0, 250]

# Job 1 on the current batch alone, where no trip is dropped for its id.
SINGLE_FILE_TRIP_WEIGHTED = [
    (-1, "Brooklyn", "Letters", 50.0, 1),
    (-5, "Unknown", "Unknown", 30.0, 1),
    (1, "Manhattan", "Alpha", 15.0, 4),
    (2, "Queens", "Beta Two", 12.0, 3),
    (0, "Unknown", "Unknown", 0.0, 1),
    (3, None, "Gamma", 0.0, 2),
    (250, "Unknown", "Unknown", 0.0, 1),
]

QUALITY = {
    "taxi_trips": {"rows": 13, "null_pickup_id": 1, "invalid_pickup_id": 2, "unknown_pickup_hour": 2,
                   "null_fare": 1, "nan_fare": 0, "nonpositive_fare": 2, "null_tip": 1, "lookup_miss": 2,
                   "repeated_row": 1},
    "taxi_trips_legacy": {"rows": 4, "null_pickup_id": 0, "invalid_pickup_id": 1, "unknown_pickup_hour": 1,
                          "null_fare": 0, "nan_fare": 0, "nonpositive_fare": 0, "null_tip": 0,
                          "lookup_miss": 1, "repeated_row": 0},
    "taxi_trips_export": {"rows": 2, "null_pickup_id": 1, "invalid_pickup_id": 1, "unknown_pickup_hour": 0,
                          "null_fare": 0, "nan_fare": 0, "nonpositive_fare": 0, "null_tip": 0,
                          "lookup_miss": 0, "repeated_row": 0},
}


def write_tiny_dataset(spark: SparkSession, folder: Path) -> Path:
    """Write the four tables as ``<folder>/<name>.parquet`` folders and return ``folder``."""
    tables = {
        "taxi_trips": (CURRENT, CURRENT_DDL),
        "taxi_trips_legacy": (LEGACY, LEGACY_DDL),
        "taxi_trips_export": (EXPORT, EXPORT_DDL),
        "zone_lookup": (ZONES, ZONES_DDL),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return folder
