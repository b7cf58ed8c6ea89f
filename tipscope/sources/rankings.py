"""Writing and reading zone rankings and zone-hour tables.

A ranking is written as one CSV file with a header and as one JSON Lines
file, each in its own folder that a new write replaces. Both read back to the
same rows: CSV keeps leading and trailing spaces (Spark trims them by
default), tells null text (an empty field) from empty text (``""``), and
doubles are written in full precision; JSON leaves out null fields, which
read back as null under the fixed schema.

Rankings are small (a top-k list), so collapsing them into one file costs
nothing. Large tables such as the zone-hour table are written as Parquet with
as many part files as the data needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANKING_SCHEMA = "PULocationID BIGINT, Borough STRING, Zone STRING, avg_tip_pct DOUBLE, count BIGINT"
RANKING_COLUMNS = ("PULocationID", "Borough", "Zone", "avg_tip_pct", "count")

ZONE_HOUR_SCHEMA = ("PULocationID BIGINT, Borough STRING, Zone STRING, pickup_hour INT, "
                    "avg_tip_pct DOUBLE, count BIGINT")

# CSV settings shared by writer and reader so that text and doubles survive:
# spaces are kept, an empty field is null, and quotes are escaped.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "encoding": "UTF-8",
}

# The writer marks empty text as a quoted empty field and leaves null as an
# unquoted empty one. The reader compares every field with ``nullValue``, so
# it reads quoted empty fields as a mark (a lone NUL character) that the read
# turns back into empty text; a label made of exactly that character would
# read back as empty text.
_EMPTY_MARK = "\u0000"
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""'}

# A label may hold a line break inside its quotes; ranking files are small,
# so each is read whole.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true"}


def _one_file(df: DataFrame, single_file: bool) -> DataFrame:
    # coalesce(1) concatenates partitions in order, so a sorted input stays sorted.
    return df.coalesce(1) if single_file else df


def write_ranking_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a ranking as CSV with a header line, replacing earlier output."""
    _one_file(df.select(*RANKING_COLUMNS), single_file).write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def write_ranking_json(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a ranking as JSON Lines, replacing earlier output; null fields are left out."""
    _one_file(df.select(*RANKING_COLUMNS), single_file).write.mode("overwrite").json(path)


def read_ranking_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking written by :func:`write_ranking_csv` at the ranking types."""
    df = spark.read.schema(RANKING_SCHEMA).options(**_CSV_READ_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_ranking_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved ranking from JSON Lines with the fixed ranking schema.

    Types come from the schema, not from the values (a whole-number mean is
    still a double), and an absent field reads as null.
    """
    return spark.read.schema(RANKING_SCHEMA).json(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`, or several of one schema as one."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*([path] if isinstance(path, str) else path))
