"""Where the tables of a trip dataset live.

A dataset is a set of trip batches (each a Parquet file, folder or glob,
possibly with its own column types) and one zone lookup. The usual layout is
one folder holding ``taxi_trips``, ``taxi_trips_legacy``,
``taxi_trips_export`` and ``zone_lookup``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Trip batches of the usual layout: current export, older text export, re-sent UTC batch.
TRIP_TABLES = ("taxi_trips", "taxi_trips_legacy", "taxi_trips_export")
CURRENT_TRIP_TABLE = "taxi_trips"
ZONE_TABLE = "zone_lookup"


@dataclass(frozen=True)
class TripDataset:
    """Paths of the trip batches (by batch name) and of the zone lookup."""

    trip_batches: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    zone_lookup: str = ""

    @classmethod
    def in_folder(cls, folder: str, trip_tables: Sequence[str] = TRIP_TABLES,
                  zone_table: str = ZONE_TABLE, suffix: str = ".parquet",
                  zone_lookup: str | None = None) -> "TripDataset":
        """The usual layout: every table is ``<folder>/<name><suffix>``.

        ``zone_lookup`` names the lookup file instead, for example a
        ``taxi_zone_lookup.csv`` kept elsewhere (read as CSV with a header).
        """
        root = folder.rstrip("/")
        return cls({t: f"{root}/{t}{suffix}" for t in trip_tables}, zone_lookup or f"{root}/{zone_table}{suffix}")

    def batch(self, name: str) -> "TripDataset":
        """The same dataset restricted to one trip batch."""
        return TripDataset({name: self.trip_batches[name]}, self.zone_lookup)
