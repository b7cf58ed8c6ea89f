"""Column expressions that turn raw trip and lookup fields into typed values.

Every function here returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so the work stays inside whole-stage code generation and
never passes rows through Python. Functions that depend on the stored type of
a column take that type and choose the expression once, on the schema, rather
than testing each value.

None of the expressions depends on the session's ANSI mode or time zone:
``try_cast`` replaces casts that could fail, and hours of zone-aware
timestamps are computed from epoch microseconds in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sentinel for an id or hour that is missing or cannot be read.
UNREADABLE = -1

# Whole text is an optional sign and ASCII digits (``\z``: end of input, so a
# trailing newline does not slip through as ``$`` would let it).
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# Trip ids in text: optional sign and digits, optionally a dot and digits whose
# fraction is dropped. Group 1 is the integer part.
_TRIP_ID_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> Column:
    """Read text strictly as a 64-bit integer, or -1.

    The whole text must be an optional sign followed by ASCII digits and fit
    in 64 bits. Spaces, a decimal point, empty text and null all give -1.
    This is how zone lookup ids are read.
    """
    c = _as_column(c)
    text = c.cast("string")
    parsed = F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("long"))
    return F.coalesce(parsed, F.lit(UNREADABLE).cast("long"))


def lenient_trip_id_text(c: Column | str) -> Column:
    """Read a trip's pickup id stored as text, or -1.

    Surrounding spaces are trimmed; the rest must be an optional sign and
    ASCII digits, optionally followed by a dot and digits, which are dropped.
    Values outside the 64-bit range, letters, empty text and null give -1.
    """
    c = _as_column(c)
    whole = F.regexp_extract(F.trim(c), _TRIP_ID_TEXT, 1)
    parsed = F.when(whole != "", whole.try_cast("long"))
    return F.coalesce(parsed, F.lit(UNREADABLE).cast("long"))


def trip_id(c: Column | str, data_type: T.DataType) -> Column:
    """Read a pickup id of any stored type as a 64-bit zone id, or -1.

    Integers are kept as they are (negative ones too), text goes through
    :func:`lenient_trip_id_text`, and fractional numbers are truncated toward
    zero when finite and within range. Null and any other type give -1.
    """
    c = _as_column(c)
    if isinstance(data_type, _INTEGRAL):
        read = c.cast("long")
    elif isinstance(data_type, T.StringType):
        return lenient_trip_id_text(c)
    elif isinstance(data_type, _FRACTIONAL):
        read = c.try_cast("long")
        if isinstance(data_type, (T.FloatType, T.DoubleType)):
            read = F.when(~F.isnan(c), read)
    else:
        return F.lit(UNREADABLE).cast("long")
    return F.coalesce(read, F.lit(UNREADABLE).cast("long"))


def pickup_hour_text(c: Column | str) -> Column:
    """Hour of a pickup time stored as text, or -1.

    Text of 13 or more characters has its 12th and 13th characters read as an
    optional sign and digits, with no range check, so ``'2022-01-01 99:00'``
    gives 99 and ``'2022-01-01 8:15:00'`` gives -1. Shorter text and null
    give -1. No time zone is applied.
    """
    c = _as_column(c)
    part = F.substring(c, 12, 2)
    parsed = F.when((F.length(c) >= 13) & part.rlike(_SIGNED_DIGITS), part.try_cast("int"))
    return F.coalesce(parsed, F.lit(UNREADABLE))


def pickup_hour(c: Column | str, data_type: T.DataType) -> Column:
    """Hour of day 0-23 of a pickup time of any stored type, or -1.

    ``TIMESTAMP_NTZ`` is a wall-clock time and gives its own hour.
    ``TIMESTAMP`` is an instant and gives its hour in UTC, whatever the
    session time zone. Text goes through :func:`pickup_hour_text`. Dates,
    other types and null give -1.
    """
    c = _as_column(c)
    if isinstance(data_type, T.TimestampNTZType):
        hour = F.hour(c)
    elif isinstance(data_type, T.TimestampType):
        micros_of_day = F.pmod(F.unix_micros(c), F.lit(_MICROS_PER_DAY))
        hour = (micros_of_day / F.lit(_MICROS_PER_HOUR)).cast("int")
    elif isinstance(data_type, T.StringType):
        return pickup_hour_text(c)
    else:
        return F.lit(UNREADABLE)
    return F.coalesce(hour, F.lit(UNREADABLE))


# Text dates: the first ten characters shaped as year-month-day.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def pickup_date(c: Column | str, data_type: T.DataType) -> Column:
    """Calendar date of a pickup time of any stored type, or null.

    ``TIMESTAMP_NTZ`` gives its own date and ``TIMESTAMP`` its date in UTC
    (from epoch microseconds, whatever the session time zone), matching
    :func:`pickup_hour`. Text whose first ten characters are shaped
    ``yyyy-MM-dd`` gives that date when it exists (``2022-02-30`` gives
    null); the rest of the text is ignored. A stored date is kept; other
    types and null give null.
    """
    c = _as_column(c)
    if isinstance(data_type, T.TimestampNTZType):
        return F.to_date(c)
    if isinstance(data_type, T.TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))
    if isinstance(data_type, T.StringType):
        return F.when(c.rlike(_DATE_PREFIX), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    if isinstance(data_type, T.DateType):
        return c
    return F.lit(None).cast("date")


def clock_micros(c: Column | str, data_type: T.DataType) -> Column:
    """A stored time as microseconds since 1970 on one clock, or null.

    ``TIMESTAMP_NTZ`` counts as shown and ``TIMESTAMP`` in UTC, whatever the
    session time zone. Other types give null.
    """
    c = _as_column(c)
    if isinstance(data_type, T.TimestampNTZType):
        seconds = F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
        return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(c)
    return F.lit(None).cast("long")


def stored_text(c: Column | str, data_type: T.DataType) -> Column:
    """A stored value as text, the same in every session time zone."""
    c = _as_column(c)
    if isinstance(data_type, T.TimestampType):
        seconds = (F.unix_micros(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        c = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return c.cast("string")


def amount(c: Column | str) -> Column:
    """A money amount as a double; null becomes 0.0 and NaN stays NaN."""
    return F.coalesce(_as_column(c).cast("double"), F.lit(0.0))


def tip_pct(fare: Column | str, tip: Column | str) -> Column:
    """Tip as a percentage of the fare.

    ``tip / fare * 100`` when the fare is above zero and not NaN (Spark
    orders NaN above every number, so ``fare > 0`` alone would let it in);
    otherwise 0.0, so zero, negative and NaN fares keep their trip at 0%.
    Nothing is capped: huge percentages and negative tips stay.
    """
    fare, tip = _as_column(fare), _as_column(tip)
    valid = (fare > 0) & ~F.isnan(fare)
    return F.when(valid, tip / fare * F.lit(100.0)).otherwise(F.lit(0.0))


def row_hashes(values: Sequence[Column]) -> list[Column]:
    """Two 64-bit hashes, ``hash_1`` and ``hash_2``, that together tell any two different rows apart.

    Nulls are equal, NaNs too, and 0.0 equals -0.0. The hashes cover which
    columns are null, since a null alone leaves a hash as it is.
    """
    nulls = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return [F.xxhash64(F.lit(seed), nulls, *values).alias(f"hash_{seed}") for seed in (1, 2)]


def type_name(data_type: T.DataType) -> str:
    """Spark SQL name of a type in upper case, e.g. ``BIGINT``, ``TIMESTAMP_NTZ``."""
    return data_type.simpleString().upper()
