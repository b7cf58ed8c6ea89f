"""Cleaning normalised trips for the tipping statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipscope.functions.columns import tip_pct


def filter_valid_ids(trips: DataFrame, id_col: str = "PULocationID") -> DataFrame:
    """Drop trips whose pickup id is negative (null and unreadable ids read as -1); 0 stays."""
    return trips.where(F.col(id_col) >= 0)


def with_tip_pct(trips: DataFrame) -> DataFrame:
    """Add ``tip_pct`` (see :func:`tipscope.functions.columns.tip_pct`)."""
    return trips.withColumn("tip_pct", tip_pct("fare_amount", "tip_amount"))
