"""Reading the pickup-zone lookup.

The lookup is a small dimension table (one line per zone, a few hundred
lines) kept as CSV with a header or as Parquet. Every field is text; ids are
only interpreted later, strictly (see :func:`tipscope.functions.columns.strict_long`).

Which line of a repeated id wins depends on line order, so the reader returns
a ``line_no`` column: the stored one when the table has it, otherwise the
record's line in the file, counting the header as line 1. That position
comes from ``monotonically_increasing_id``, which follows file order (each
split's partition index is its high bits), turned into a dense count by one
window over the lookup; the lookup is a small dimension table, so the
window's single task holds a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ZONE_TEXT_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")


def scan_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the zone lookup with all fields as text plus a ``line_no`` order.

    ``fmt`` is ``"csv"`` or ``"parquet"``; by default it follows the file
    extension. CSV is read with its header and no type inference, so labels
    such as ``N/A`` and ``Unknown`` stay ordinary text.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    df = spark.read.csv(path, header=True, inferSchema=False) if fmt == "csv" else spark.read.parquet(path)
    texts = [F.col(c).cast("string").alias(c) for c in ZONE_TEXT_COLUMNS if c in df.columns]
    if "line_no" in df.columns:
        return df.select(*texts, F.col("line_no").cast("long").alias("line_no"))
    in_file_order = df.select(*texts, F.monotonically_increasing_id().alias("_position"))
    line = F.row_number().over(Window.orderBy("_position")) + F.lit(1)
    return in_file_order.select(*[c for c in in_file_order.columns if c != "_position"], line.cast("long").alias("line_no"))
