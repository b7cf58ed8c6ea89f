"""Reference SQL for the named analyses, written for DuckDB.

Each constant states, in plain SQL over the tables ``taxi_trips``,
``taxi_trips_legacy``, ``taxi_trips_export`` and ``zone_lookup`` (registered
as views of the dataset's Parquet files), what the analysis of the same name
in :mod:`tipscope.plans.queries` returns. The tests run both and compare
them. The SQL is deliberately naive (window functions over whole tables,
range joins, one pass per check) and is meant for small test data only.

The three trip tables keep their usual stored types here: ``taxi_trips``
has 64-bit ids and wall-clock timestamps, ``taxi_trips_legacy`` text ids
and times, ``taxi_trips_export`` 32-bit ids and UTC instants.
"""

from __future__ import annotations

import re

# Strict id reading: whole text an optional sign and ASCII digits, in 64-bit range.
_STRICT_ID = "COALESCE(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END, -1)"

# Lenient trip id text: trimmed, sign, digits, optional dot and digits dropped.
_TEXT_ID = ("COALESCE(TRY_CAST(NULLIF(regexp_extract(trim({c}), '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') "
            "AS BIGINT), -1)")

# Hour from text: characters 12-13 as sign and digits when the text has 13 or more characters.
_TEXT_HOUR = ("COALESCE(CASE WHEN length({c}) >= 13 AND regexp_full_match(substr({c}, 12, 2), '[+-]?[0-9]+') "
              "THEN TRY_CAST(substr({c}, 12, 2) AS INTEGER) END, -1)")

# Hour in UTC of an instant, from epoch microseconds.
_UTC_HOUR = ("COALESCE(CAST(((epoch_us({c}) % 86400000000 + 86400000000) % 86400000000) // 3600000000 "
             "AS INTEGER), -1)")

_AMOUNTS = "COALESCE(CAST(fare_amount AS DOUBLE), 0.0) AS fare_amount, COALESCE(CAST(tip_amount AS DOUBLE), 0.0) AS tip_amount"

_BATCHES = f"""
batches AS (
  SELECT 'taxi_trips' AS source, COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID,
         COALESCE(CAST(hour(tpep_pickup_datetime) AS INTEGER), -1) AS pickup_hour, {_AMOUNTS}
  FROM taxi_trips
  UNION ALL
  SELECT 'taxi_trips_legacy', {_TEXT_ID.format(c='PULocationID')},
         {_TEXT_HOUR.format(c='tpep_pickup_datetime')}, {_AMOUNTS}
  FROM taxi_trips_legacy
  UNION ALL
  SELECT 'taxi_trips_export', COALESCE(CAST(PULocationID AS BIGINT), -1),
         {_UTC_HOUR.format(c='tpep_pickup_datetime')}, {_AMOUNTS}
  FROM taxi_trips_export
)"""

_TIP_PCT = ("CASE WHEN fare_amount > 0 AND NOT isnan(fare_amount) THEN tip_amount / fare_amount * 100.0 "
            "ELSE 0.0 END")

_CLEAN = f"""
clean AS (
  SELECT PULocationID, pickup_hour, fare_amount, tip_amount, {_TIP_PCT} AS tip_pct
  FROM batches WHERE PULocationID >= 0
)"""

_LOOKUP = f"""
zone_lines AS (
  SELECT {_STRICT_ID.format(c='LocationID')} AS LocationID, line_no, Borough, Zone FROM zone_lookup
),
lookup AS (
  SELECT LocationID, Borough, Zone FROM (
    SELECT *, row_number() OVER (PARTITION BY LocationID ORDER BY line_no DESC) AS rn FROM zone_lines
  ) WHERE rn = 1
)"""

_ENRICHED = """
enriched AS (
  SELECT c.PULocationID, c.pickup_hour, c.tip_pct,
         CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Borough END AS Borough,
         CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Zone END AS Zone
  FROM clean c LEFT JOIN lookup l ON c.PULocationID = l.LocationID
)"""

_ZONE_HOUR = """
zone_hour AS (
  SELECT PULocationID, any_value(Borough) AS Borough, any_value(Zone) AS Zone, pickup_hour,
         avg(tip_pct) AS avg_tip_pct, count(*) AS count
  FROM enriched GROUP BY PULocationID, pickup_hour
)"""

_TRIP_WEIGHTED = """
trip_weighted AS (
  SELECT PULocationID, any_value(Borough) AS Borough, any_value(Zone) AS Zone,
         avg(tip_pct) AS avg_tip_pct, count(*) AS count
  FROM enriched GROUP BY PULocationID
)"""

_HOUR_BALANCED = """
hour_balanced AS (
  SELECT PULocationID, any_value(Borough) AS Borough, any_value(Zone) AS Zone,
         avg(avg_tip_pct) AS avg_tip_pct, count(*) AS count
  FROM zone_hour GROUP BY PULocationID
)"""

_WITH_ZONES = "WITH " + ",".join([_BATCHES, _CLEAN, _LOOKUP, _ENRICHED, _ZONE_HOUR, _TRIP_WEIGHTED,
                                   _HOUR_BALANCED])

_RANKING_COLUMNS = "PULocationID, Borough, Zone, avg_tip_pct, CAST(count AS BIGINT) AS count"
_RANK_ORDER = "ORDER BY avg_tip_pct DESC, PULocationID ASC"

LOAD_TRIPS_SQL = """
SELECT COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID, tpep_pickup_datetime,
       COALESCE(fare_amount, 0.0) AS fare_amount, COALESCE(tip_amount, 0.0) AS tip_amount
FROM taxi_trips
"""

LOAD_TRIP_BATCHES_SQL = f"WITH {_BATCHES} SELECT PULocationID, pickup_hour, fare_amount, tip_amount FROM batches"

CLEAN_TRIPS_SQL = f"WITH {_BATCHES}, {_CLEAN} SELECT * FROM clean"

CLEAN_ZONE_LOOKUP_SQL = f"WITH {_LOOKUP} SELECT * FROM lookup"

ENRICH_TRIPS_SQL = f"WITH {_BATCHES}, {_CLEAN}, {_LOOKUP}, {_ENRICHED} SELECT * FROM enriched"

NORMALIZE_ZONE_IDS_SQL = f"""
SELECT line_no, LocationID, {_STRICT_ID.format(c='LocationID')} AS zone_id FROM zone_lookup
"""

ZONE_LOOKUP_CONFLICTS_SQL = f"""
WITH {_LOOKUP}
SELECT LocationID, line_no, Borough, Zone,
       line_no = max(line_no) OVER (PARTITION BY LocationID) AS wins
FROM zone_lines
QUALIFY count(*) OVER (PARTITION BY LocationID) > 1
"""

PARSE_PICKUP_IDS_SQL = f"""
SELECT 'taxi_trips' AS source, CAST(PULocationID AS VARCHAR) AS raw_id,
       COALESCE(CAST(PULocationID AS BIGINT), -1) AS trip_id, count(*) AS rows
FROM taxi_trips GROUP BY PULocationID
UNION ALL
SELECT 'taxi_trips_legacy', PULocationID, {_TEXT_ID.format(c='PULocationID')}, count(*)
FROM taxi_trips_legacy GROUP BY PULocationID
UNION ALL
SELECT 'taxi_trips_export', CAST(PULocationID AS VARCHAR), COALESCE(CAST(PULocationID AS BIGINT), -1), count(*)
FROM taxi_trips_export GROUP BY PULocationID
"""

PICKUP_HOUR_COUNTS_SQL = f"""
WITH {_BATCHES}
SELECT source, pickup_hour, count(*) AS rows FROM batches GROUP BY source, pickup_hour
"""


def _quality_for(table: str, id_read: str, hour: str) -> str:
    return f"""
SELECT '{table}' AS source, "check", CAST(rows AS BIGINT) AS rows FROM (
  SELECT
    count(*) AS "rows",
    count(*) FILTER (WHERE PULocationID IS NULL) AS null_pickup_id,
    count(*) FILTER (WHERE {id_read} < 0) AS invalid_pickup_id,
    count(*) FILTER (WHERE {hour} = -1) AS unknown_pickup_hour,
    count(*) FILTER (WHERE fare_amount IS NULL) AS null_fare,
    count(*) FILTER (WHERE isnan(fare_amount)) AS nan_fare,
    count(*) FILTER (WHERE fare_amount <= 0) AS nonpositive_fare,
    count(*) FILTER (WHERE tip_amount IS NULL) AS null_tip,
    count(*) FILTER (WHERE {id_read} >= 0 AND {id_read} NOT IN (SELECT LocationID FROM lookup)) AS lookup_miss,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_row
  FROM {table}
) UNPIVOT (rows FOR "check" IN ("rows", null_pickup_id, invalid_pickup_id, unknown_pickup_hour, null_fare,
                             nan_fare, nonpositive_fare, null_tip, lookup_miss, repeated_row))
"""


TRIP_QUALITY_REPORT_SQL = f"WITH {_LOOKUP} " + " UNION ALL ".join([
    _quality_for("taxi_trips", "COALESCE(CAST(PULocationID AS BIGINT), -1)",
                 "COALESCE(CAST(hour(tpep_pickup_datetime) AS INTEGER), -1)"),
    _quality_for("taxi_trips_legacy", _TEXT_ID.format(c="PULocationID"),
                 _TEXT_HOUR.format(c="tpep_pickup_datetime")),
    _quality_for("taxi_trips_export", "COALESCE(CAST(PULocationID AS BIGINT), -1)",
                 _UTC_HOUR.format(c="tpep_pickup_datetime")),
])

_SPARK_TYPE = """CASE t WHEN 'BIGINT' THEN 'BIGINT' WHEN 'INTEGER' THEN 'INT' WHEN 'VARCHAR' THEN 'STRING'
  WHEN 'DOUBLE' THEN 'DOUBLE' WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ'
  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP' ELSE t END"""


def _audit_for(table: str) -> str:
    cols = ["PULocationID", "tpep_pickup_datetime", "fare_amount", "tip_amount"]
    parts = [f"SELECT '{table}' AS source, '{c}' AS column_name, "
             f"(SELECT any_value(typeof({c})) FROM {table}) AS t, "
             f"(SELECT count(*) FROM {table}) AS rows" for c in cols]
    return " UNION ALL ".join(parts)


TRIP_BATCH_SCHEMA_AUDIT_SQL = f"""
SELECT source, column_name, {_SPARK_TYPE} AS data_type, TRUE AS present, CAST(rows AS BIGINT) AS rows FROM (
{" UNION ALL ".join(_audit_for(t) for t in ("taxi_trips", "taxi_trips_legacy", "taxi_trips_export"))}
)
"""

LOOKUP_MISSES_SQL = f"""
WITH {_BATCHES}, {_CLEAN}, {_LOOKUP}
SELECT PULocationID, count(*) AS trips FROM clean
WHERE PULocationID NOT IN (SELECT LocationID FROM lookup)
GROUP BY PULocationID
"""

ZONE_HOUR_TIP_STATS_SQL = f"""{_WITH_ZONES}
SELECT PULocationID, Borough, Zone, pickup_hour, avg_tip_pct, CAST(count AS BIGINT) AS count FROM zone_hour
"""

ZONE_TIP_RANKING_TRIP_WEIGHTED_SQL = f"""{_WITH_ZONES}
SELECT {_RANKING_COLUMNS}, CAST(row_number() OVER ({_RANK_ORDER}) AS INTEGER) AS rank FROM trip_weighted
"""

ZONE_TIP_RANKING_HOUR_BALANCED_SQL = f"""{_WITH_ZONES}
SELECT {_RANKING_COLUMNS}, CAST(row_number() OVER ({_RANK_ORDER}) AS INTEGER) AS rank FROM hour_balanced
"""

RANK_SHIFT_BETWEEN_STATISTICS_SQL = f"""{_WITH_ZONES},
ranked AS (
  SELECT t.PULocationID,
         CAST(row_number() OVER (ORDER BY t.avg_tip_pct DESC, t.PULocationID) AS INTEGER) AS rank_trip_weighted,
         CAST(row_number() OVER (ORDER BY h.avg_tip_pct DESC, h.PULocationID) AS INTEGER) AS rank_hour_balanced
  FROM trip_weighted t JOIN hour_balanced h USING (PULocationID)
)
SELECT PULocationID, rank_trip_weighted, rank_hour_balanced,
       rank_hour_balanced - rank_trip_weighted AS shift,
       rank_trip_weighted <= 20 AND rank_hour_balanced <= 20 AS in_both_top20
FROM ranked
"""

HOUR_OF_DAY_TIP_PROFILE_SQL = f"""
WITH {_BATCHES}, {_CLEAN}
SELECT pickup_hour, avg(tip_pct) AS avg_tip_pct, count(*) AS trips, count(DISTINCT PULocationID) AS zones
FROM clean GROUP BY pickup_hour
"""

BOROUGH_HOUR_TIP_STATS_SQL = f"""
WITH {_BATCHES}, {_CLEAN}, {_LOOKUP}, {_ENRICHED}
SELECT Borough, pickup_hour, avg(tip_pct) AS avg_tip_pct, count(*) AS trips
FROM enriched GROUP BY Borough, pickup_hour
"""

TOP_ZONES_TRIP_WEIGHTED_SQL = f"""{_WITH_ZONES}
SELECT {_RANKING_COLUMNS} FROM trip_weighted {_RANK_ORDER} LIMIT 20
"""

TOP_ZONES_HOUR_BALANCED_SQL = f"""{_WITH_ZONES}
SELECT {_RANKING_COLUMNS} FROM hour_balanced {_RANK_ORDER} LIMIT 20
"""

COMPARE_RANKINGS_SQL = f"""{_WITH_ZONES}
SELECT t.PULocationID, t.Borough, t.Zone, t.avg_tip_pct AS trip_weighted_pct, CAST(t.count AS BIGINT) AS trips,
       h.avg_tip_pct AS hour_balanced_pct, CAST(h.count AS BIGINT) AS hour_buckets,
       h.avg_tip_pct - t.avg_tip_pct AS difference
FROM trip_weighted t JOIN hour_balanced h USING (PULocationID)
"""

RUN_BY_JOB_NUMBER_SQL = f"""{_WITH_ZONES}
SELECT 1 AS job, * FROM (SELECT {_RANKING_COLUMNS} FROM trip_weighted {_RANK_ORDER} LIMIT 20)
UNION ALL
SELECT 2 AS job, * FROM (SELECT {_RANKING_COLUMNS} FROM hour_balanced {_RANK_ORDER} LIMIT 20)
"""

_SINGLE_FILE = f"""
WITH {_LOOKUP},
single AS (
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID,
         COALESCE(CAST(hour(tpep_pickup_datetime) AS INTEGER), -1) AS pickup_hour,
         {_TIP_PCT.replace('fare_amount', 'COALESCE(fare_amount, 0.0)').replace('tip_amount', 'COALESCE(tip_amount, 0.0)')} AS tip_pct
  FROM taxi_trips
),
labelled AS (
  SELECT s.*, CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Borough END AS Borough,
         CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Zone END AS Zone
  FROM single s LEFT JOIN lookup l ON s.PULocationID = l.LocationID
)"""

TOP_ZONES_TRIP_WEIGHTED_SINGLE_FILE_SQL = f"""{_SINGLE_FILE}
SELECT PULocationID, any_value(Borough) AS Borough, any_value(Zone) AS Zone, avg(tip_pct) AS avg_tip_pct,
       count(*) AS count
FROM labelled GROUP BY PULocationID {_RANK_ORDER} LIMIT 20
"""

TOP_ZONES_HOUR_BALANCED_SINGLE_FILE_SQL = f"""{_SINGLE_FILE},
hourly AS (
  SELECT PULocationID, any_value(Borough) AS Borough, any_value(Zone) AS Zone, avg(tip_pct) AS hour_pct
  FROM labelled GROUP BY PULocationID, pickup_hour
)
SELECT PULocationID, any_value(Borough) AS Borough, any_value(Zone) AS Zone, avg(hour_pct) AS avg_tip_pct,
       count(*) AS count
FROM hourly GROUP BY PULocationID {_RANK_ORDER} LIMIT 20
"""

_TOP20_HOUR_BALANCED = f"""{_WITH_ZONES},
top20 AS (SELECT {_RANKING_COLUMNS} FROM hour_balanced {_RANK_ORDER} LIMIT 20)"""

TOP_ZONES_REPORT_TOP10_SQL = f"""{_TOP20_HOUR_BALANCED}
SELECT * FROM top20 {_RANK_ORDER} LIMIT 10
"""

BOROUGH_TIP_AVERAGE_SQL = f"""{_TOP20_HOUR_BALANCED}
SELECT Borough, avg(avg_tip_pct) AS avg_tip_pct FROM top20
WHERE Borough IS NOT NULL AND NOT isnan(avg_tip_pct)
GROUP BY Borough ORDER BY avg_tip_pct DESC, Borough
"""

BOROUGH_TIP_AVERAGE_ALL_ZONES_SQL = f"""{_WITH_ZONES}
SELECT Borough, avg(avg_tip_pct) AS avg_tip_pct, count(*) AS zones FROM hour_balanced
WHERE Borough IS NOT NULL AND NOT isnan(avg_tip_pct)
GROUP BY Borough ORDER BY avg_tip_pct DESC, Borough
"""


def _histogram_of(source: str) -> str:
    return f""",
vals AS (SELECT avg_tip_pct AS v FROM {source}
         WHERE avg_tip_pct IS NOT NULL AND NOT isnan(avg_tip_pct) AND NOT isinf(avg_tip_pct)),
st AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM vals),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, n FROM st),
edges AS (
  SELECT CAST(b.range AS INTEGER) AS bin, lo + b.range * ((hi - lo) / 20) AS lower,
         lo + (b.range + 1) * ((hi - lo) / 20) AS upper
  FROM range(20) b, rng WHERE n > 0
)
SELECT e.bin, e.lower, e.upper, count(v.v) AS frequency
FROM edges e LEFT JOIN vals v ON v.v >= e.lower AND (v.v < e.upper OR e.bin = 19)
GROUP BY e.bin, e.lower, e.upper ORDER BY e.bin
"""


TIP_PCT_HISTOGRAM_SQL = _TOP20_HOUR_BALANCED + _histogram_of("top20")

TIP_PCT_HISTOGRAM_ALL_ZONES_SQL = _WITH_ZONES + _histogram_of("hour_balanced")

CARD_PAYMENT_ZONE_TIPS_SQL = f"""
WITH {_LOOKUP},
paid AS (
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID, payment_type, {_AMOUNTS} FROM taxi_trips
  UNION ALL
  SELECT {_TEXT_ID.format(c='PULocationID')}, CAST(NULL AS BIGINT), {_AMOUNTS} FROM taxi_trips_legacy
  UNION ALL
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1), payment_type, {_AMOUNTS} FROM taxi_trips_export
),
clean AS (SELECT PULocationID, payment_type, {_TIP_PCT} AS tip_pct FROM paid WHERE PULocationID >= 0),
zones AS (
  SELECT PULocationID, count(*) AS trips, count(*) FILTER (WHERE payment_type = 1) AS card_trips,
         avg(tip_pct) AS avg_tip_pct, avg(tip_pct) FILTER (WHERE payment_type = 1) AS card_avg_tip_pct
  FROM clean GROUP BY PULocationID
)
SELECT z.PULocationID,
       CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Borough END AS Borough,
       CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Zone END AS Zone,
       CAST(z.trips AS BIGINT) AS trips, CAST(z.card_trips AS BIGINT) AS card_trips,
       z.card_trips / z.trips AS card_share, z.avg_tip_pct, z.card_avg_tip_pct
FROM zones z LEFT JOIN lookup l ON z.PULocationID = l.LocationID
"""

# Pickup date per stored type: own date, UTC date of an instant, yyyy-MM-dd prefix of text.
_TEXT_DATE = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              "THEN CAST(TRY_STRPTIME(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END")
_UTC_DATE = "DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER)"

_DATED = f"""
dated AS (
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID,
         COALESCE(CAST(hour(tpep_pickup_datetime) AS INTEGER), -1) AS pickup_hour,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {_AMOUNTS}
  FROM taxi_trips
  UNION ALL
  SELECT {_TEXT_ID.format(c='PULocationID')}, {_TEXT_HOUR.format(c='tpep_pickup_datetime')},
         {_TEXT_DATE.format(c='tpep_pickup_datetime')}, {_AMOUNTS}
  FROM taxi_trips_legacy
  UNION ALL
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1), {_UTC_HOUR.format(c='tpep_pickup_datetime')},
         {_UTC_DATE.format(c='tpep_pickup_datetime')}, {_AMOUNTS}
  FROM taxi_trips_export
),
dated_clean AS (
  SELECT PULocationID, pickup_hour, pickup_date, {_TIP_PCT} AS tip_pct FROM dated WHERE PULocationID >= 0
)"""

_LABELLED = """
SELECT z.*, CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Borough END AS Borough,
       CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Zone END AS Zone
FROM zones z LEFT JOIN lookup l ON z.PULocationID = l.LocationID"""

MONTHLY_ZONE_TIP_TREND_SQL = f"""
WITH {_LOOKUP}, {_DATED},
zones AS (
  SELECT PULocationID, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month,
         avg(tip_pct) AS avg_tip_pct, CAST(count(*) AS BIGINT) AS trips
  FROM dated_clean GROUP BY ALL
)
SELECT PULocationID, Borough, Zone, pickup_month, avg_tip_pct, trips FROM ({_LABELLED})
"""

ZONE_WEEKDAY_HOUR_TIP_STATS_SQL = f"""
WITH {_LOOKUP}, {_DATED},
zones AS (
  SELECT PULocationID, CAST(isodow(pickup_date) AS INTEGER) AS weekday, pickup_hour,
         avg(tip_pct) AS avg_tip_pct, CAST(count(*) AS BIGINT) AS trips
  FROM dated_clean GROUP BY ALL
)
SELECT PULocationID, Borough, Zone, weekday, pickup_hour, avg_tip_pct, trips FROM ({_LABELLED})
"""

ZONE_TIP_RANK_STABILITY_SQL = f"""
WITH {_LOOKUP}, {_DATED},
monthly AS (
  SELECT PULocationID, date_trunc('month', pickup_date) AS pickup_month, avg(tip_pct) AS avg_tip_pct
  FROM dated_clean WHERE pickup_date IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_month ORDER BY avg_tip_pct DESC, PULocationID) AS month_rank
  FROM monthly
),
zones AS (
  SELECT PULocationID, CAST(count(*) AS BIGINT) AS months, CAST(min(month_rank) AS INTEGER) AS best_rank,
         CAST(max(month_rank) AS INTEGER) AS worst_rank, avg(month_rank) AS mean_rank,
         CAST(max(month_rank) - min(month_rank) AS INTEGER) AS rank_spread
  FROM ranked GROUP BY PULocationID
)
SELECT PULocationID, Borough, Zone, months, best_rank, worst_rank, mean_rank, rank_spread FROM ({_LABELLED})
"""

ZONE_TIP_OUTLIERS_SQL = f"""{_WITH_ZONES},
flagged AS (SELECT *, tip_pct > 100 AND NOT isnan(tip_pct) AS outlier FROM enriched),
zones AS (
  SELECT PULocationID, count(*) AS trips, count(*) FILTER (WHERE outlier) AS outlier_trips,
         avg(tip_pct) AS avg_tip_pct, avg(tip_pct) FILTER (WHERE NOT outlier) AS avg_tip_pct_without_outliers
  FROM flagged GROUP BY PULocationID
)
SELECT z.PULocationID, t.Borough, t.Zone, CAST(z.trips AS BIGINT) AS trips,
       CAST(z.outlier_trips AS BIGINT) AS outlier_trips, z.outlier_trips / z.trips AS outlier_share,
       z.avg_tip_pct, z.avg_tip_pct_without_outliers
FROM zones z JOIN trip_weighted t USING (PULocationID)
"""

ZONE_TIP_MEAN_INTERVALS_SQL = f"""{_WITH_ZONES},
spread AS (
  SELECT PULocationID, count(*) AS trips, avg(tip_pct) AS avg_tip_pct, stddev_samp(tip_pct) AS stddev_tip_pct
  FROM enriched GROUP BY PULocationID
)
SELECT s.PULocationID, t.Borough, t.Zone, CAST(s.trips AS BIGINT) AS trips, s.avg_tip_pct, s.stddev_tip_pct,
       s.avg_tip_pct - 1.959963984540054 * s.stddev_tip_pct / sqrt(s.trips) AS ci_low,
       s.avg_tip_pct + 1.959963984540054 * s.stddev_tip_pct / sqrt(s.trips) AS ci_high
FROM spread s JOIN trip_weighted t USING (PULocationID)
"""

FARE_BAND_TIP_STATS_SQL = f"""
WITH {_BATCHES}, {_CLEAN}, {_LOOKUP},
banded AS (
  SELECT PULocationID, tip_pct,
         CASE WHEN fare_amount <= 0 OR isnan(fare_amount) THEN 'not positive'
              WHEN fare_amount >= 50 THEN '50 and over' WHEN fare_amount >= 20 THEN '20 to 50'
              WHEN fare_amount >= 5 THEN '5 to 20' ELSE 'under 5' END AS fare_band
  FROM clean
),
zones AS (SELECT PULocationID, fare_band, count(*) AS trips, avg(tip_pct) AS avg_tip_pct FROM banded GROUP BY ALL)
SELECT z.PULocationID,
       CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Borough END AS Borough,
       CASE WHEN l.LocationID IS NULL THEN 'Unknown' ELSE l.Zone END AS Zone,
       z.fare_band, CAST(z.trips AS BIGINT) AS trips, z.avg_tip_pct
FROM zones z LEFT JOIN lookup l ON z.PULocationID = l.LocationID
"""

PICKUP_DROPOFF_ZONE_TIPS_SQL = f"""
WITH {_LOOKUP},
paired AS (
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID,
         COALESCE(CAST(DOLocationID AS BIGINT), -1) AS DOLocationID, {_AMOUNTS} FROM taxi_trips
  UNION ALL
  SELECT {_TEXT_ID.format(c='PULocationID')}, {_TEXT_ID.format(c='DOLocationID')}, {_AMOUNTS} FROM taxi_trips_legacy
  UNION ALL
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1), COALESCE(CAST(DOLocationID AS BIGINT), -1), {_AMOUNTS}
  FROM taxi_trips_export
),
pairs AS (
  SELECT PULocationID, DOLocationID, count(*) AS trips, avg({_TIP_PCT}) AS avg_tip_pct
  FROM paired WHERE PULocationID >= 0 GROUP BY PULocationID, DOLocationID
)
SELECT p.PULocationID,
       CASE WHEN u.LocationID IS NULL THEN 'Unknown' ELSE u.Borough END AS Borough,
       CASE WHEN u.LocationID IS NULL THEN 'Unknown' ELSE u.Zone END AS Zone,
       p.DOLocationID,
       CASE WHEN d.LocationID IS NULL THEN 'Unknown' ELSE d.Borough END AS DOBorough,
       CASE WHEN d.LocationID IS NULL THEN 'Unknown' ELSE d.Zone END AS DOZone,
       CAST(p.trips AS BIGINT) AS trips, p.avg_tip_pct
FROM pairs p LEFT JOIN lookup u ON p.PULocationID = u.LocationID LEFT JOIN lookup d ON p.DOLocationID = d.LocationID AND d.LocationID >= 0
"""

# Queries whose result is one of the tables above.
ZONE_TIP_TREND_SIGNIFICANCE_SQL = f"""
WITH {_LOOKUP}, {_DATED},
periods AS (
  SELECT PULocationID,
         CASE WHEN pickup_date < DATE '2022-04-01' AND isfinite(tip_pct) THEN tip_pct END AS early,
         CASE WHEN pickup_date >= DATE '2022-04-01' AND isfinite(tip_pct) THEN tip_pct END AS late
  FROM dated_clean
),
zones AS (
  SELECT PULocationID, count(early) AS earlier_trips, count(late) AS later_trips,
         avg(early) AS earlier_tip_pct, avg(late) AS later_tip_pct, avg(late) - avg(early) AS difference,
         CASE WHEN count(early) > 1 AND count(late) > 1
              THEN sqrt(var_samp(early) / count(early) + var_samp(late) / count(late)) END AS std_error
  FROM periods GROUP BY PULocationID
)
SELECT PULocationID, Borough, Zone, earlier_trips, later_trips, earlier_tip_pct, later_tip_pct, difference, std_error,
       abs(difference) > 1.96 * std_error + 0.000000001 AS changed
FROM ({_LABELLED})
"""

DISTANCE_BAND_TIP_STATS_SQL = f"""
WITH {_LOOKUP},
far AS (
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID, trip_distance AS d, {_AMOUNTS} FROM taxi_trips
  UNION ALL
  SELECT {_TEXT_ID.format(c='PULocationID')}, NULL, {_AMOUNTS} FROM taxi_trips_legacy
  UNION ALL
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1), NULL, {_AMOUNTS} FROM taxi_trips_export
),
zones AS (
  SELECT PULocationID, CASE WHEN d >= 0 AND d < 1 THEN 'under 1' WHEN d >= 1 AND d < 3 THEN '1 to 3'
                            WHEN d >= 3 AND d < 10 THEN '3 to 10' WHEN d >= 10 AND NOT isnan(d) THEN '10 and over'
                            ELSE 'unknown' END AS distance_band,
         avg({_TIP_PCT}) AS avg_tip_pct, count(*) AS trips
  FROM far WHERE PULocationID >= 0 GROUP BY ALL
)
SELECT PULocationID, Borough, Zone, distance_band, avg_tip_pct, trips FROM ({_LABELLED})
"""

ZONE_TIPS_VERSUS_EXPECTED_SQL = f"""
WITH {_BATCHES}, {_CLEAN}, {_LOOKUP},
counted AS (SELECT * FROM clean WHERE fare_amount > 0 AND isfinite(fare_amount) AND isfinite(tip_amount)),
rates AS (SELECT pickup_hour, sum(tip_amount) / sum(fare_amount) AS rate FROM counted GROUP BY pickup_hour),
zones AS (
  SELECT PULocationID, count(*) AS trips, sum(tip_amount) AS tips, sum(fare_amount * rate) AS expected_tips
  FROM counted JOIN rates USING (pickup_hour) GROUP BY PULocationID
)
SELECT PULocationID, Borough, Zone, trips, tips, expected_tips,
       CASE WHEN expected_tips > 0 THEN tips / expected_tips END AS ratio
FROM ({_LABELLED})
"""

TIP_VARIATION_BY_ZONE_AND_HOUR_SQL = f"""
WITH {_BATCHES}, {_CLEAN},
ranked AS (
  SELECT PULocationID, pickup_hour, rank() OVER (ORDER BY tip_pct) + (count(*) OVER (PARTITION BY tip_pct) - 1) / 2.0
         - (count(*) OVER () + 1) / 2.0 AS r
  FROM clean
),
grouped AS (
  SELECT 'zone' AS factor, count(*) AS n, avg(r) AS m FROM ranked GROUP BY PULocationID
  UNION ALL SELECT 'hour', count(*), avg(r) FROM ranked GROUP BY pickup_hour
  UNION ALL SELECT 'zone and hour', count(*), avg(r) FROM ranked GROUP BY PULocationID, pickup_hour
)
SELECT factor, count(*) AS groups, sum(n * m * m) / (SELECT sum(r * r) FROM ranked) AS explained_share,
       (count(*) - 1) / (sum(n)::DOUBLE - 1) AS chance_share
FROM grouped GROUP BY factor
"""

PUBLISH_MONTHLY_TRIPS_SQL = f"""
WITH rows AS (
  SELECT 'taxi_trips' AS source, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         COALESCE(CAST(hour(tpep_pickup_datetime) AS INTEGER), -1) AS pickup_hour,
         COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         payment_type, trip_distance, {_AMOUNTS}, total_amount, airport_fee
  FROM taxi_trips
  UNION ALL BY NAME
  SELECT 'taxi_trips_legacy' AS source, {_TEXT_DATE.format(c='tpep_pickup_datetime')} AS pickup_date,
         {_TEXT_HOUR.format(c='tpep_pickup_datetime')} AS pickup_hour,
         {_TEXT_ID.format(c='PULocationID')} AS PULocationID, {_TEXT_ID.format(c='DOLocationID')} AS DOLocationID,
         {_AMOUNTS}, total_amount
  FROM taxi_trips_legacy
  UNION ALL BY NAME
  SELECT 'taxi_trips_export' AS source, {_UTC_DATE.format(c='tpep_pickup_datetime')} AS pickup_date,
         {_UTC_HOUR.format(c='tpep_pickup_datetime')} AS pickup_hour,
         COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         payment_type, {_AMOUNTS}, total_amount, airport_fee
  FROM taxi_trips_export
)
SELECT * FROM rows WHERE PULocationID >= 0
"""

# Times on one clock: as shown, or in UTC for instants.
_RIDES = f"""
rides AS (
  SELECT PULocationID, {_TIP_PCT} AS tip_pct, epoch_us(tpep_pickup_datetime) AS began,
         epoch_us(tpep_dropoff_datetime) AS ended
  FROM (
    SELECT CAST(PULocationID AS BIGINT) AS PULocationID, tpep_pickup_datetime, tpep_dropoff_datetime, {_AMOUNTS}
    FROM taxi_trips
    UNION ALL
    SELECT CAST(PULocationID AS BIGINT), tpep_pickup_datetime AT TIME ZONE 'UTC',
           tpep_dropoff_datetime AT TIME ZONE 'UTC', {_AMOUNTS}
    FROM taxi_trips_export
  )
  WHERE PULocationID >= 0 AND tpep_pickup_datetime IS NOT NULL
)"""

TIPS_BY_TRIPS_UNDER_WAY_SQL = f"""
WITH {_RIDES}, {_LOOKUP},
counted AS (
  SELECT a.PULocationID, a.tip_pct,
         (SELECT count(*) FROM rides b WHERE b.PULocationID = a.PULocationID AND b.began < a.began
                                         AND b.ended > a.began) AS under_way
  FROM rides a
),
zones AS (
  SELECT PULocationID, under_way, count(*) AS trips, avg(tip_pct) AS avg_tip_pct
  FROM counted GROUP BY PULocationID, under_way
)
SELECT PULocationID, Borough, Zone, under_way, trips, avg_tip_pct FROM ({_LABELLED})
"""

ZONE_TIPS_ALLOWING_FOR_FEW_TRIPS_SQL = f"""
WITH {_BATCHES}, {_CLEAN}, {_LOOKUP},
counted AS (SELECT * FROM clean WHERE fare_amount > 0 AND isfinite(fare_amount) AND isfinite(tip_amount)),
shares AS (
  SELECT PULocationID, count(*) AS trips, sum(fare_amount) AS fares, sum(tip_amount) / sum(fare_amount) AS tip_share
  FROM counted GROUP BY PULocationID
),
city AS (
  SELECT sum(tip_amount) / sum(fare_amount) AS c, sum(fare_amount) AS all_fares,
         sum((tip_amount - tip_share * fare_amount) ** 2) / NULLIF(count(*) - count(DISTINCT PULocationID), 0) AS s
  FROM counted JOIN shares USING (PULocationID)
),
errors AS (SELECT *, s * trips / fares ** 2 AS v, fares / all_fares AS p FROM shares, city),
spread AS (
  SELECT greatest(sum(p * ((tip_share - c) ** 2 - v * (1 - p))) / NULLIF(sum(p * (1 - p)), 0), 0) AS t FROM errors
),
zones AS (
  SELECT PULocationID, trips, tip_share,
         COALESCE(c + (tip_share - c) * t / NULLIF(t + v, 0), tip_share) AS fair_share
  FROM errors, spread
)
SELECT PULocationID, Borough, Zone, trips, tip_share, fair_share FROM ({_LABELLED})
"""

# Runs of up to 400 trips; what comes after is worth less than rounding.
ZONE_TIPS_OVER_ONWARD_TRIPS_SQL = f"""
WITH RECURSIVE {_BATCHES}, {_LOOKUP},
marked AS (
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID, {_AMOUNTS}
  FROM taxi_trips
  UNION ALL
  SELECT {_TEXT_ID.format(c='PULocationID')}, {_TEXT_ID.format(c='DOLocationID')}, {_AMOUNTS} FROM taxi_trips_legacy
  UNION ALL
  SELECT COALESCE(CAST(PULocationID AS BIGINT), -1), CAST(DOLocationID AS BIGINT), {_AMOUNTS} FROM taxi_trips_export
),
counted AS (SELECT * FROM marked WHERE PULocationID >= 0 AND isfinite(tip_amount)),
own AS (SELECT PULocationID, count(*) AS trips, avg(tip_amount) AS own_tip FROM counted GROUP BY PULocationID),
flows AS (
  SELECT c.PULocationID, c.DOLocationID, count(*) / any_value(o.trips) AS share
  FROM counted c JOIN own o USING (PULocationID) GROUP BY c.PULocationID, c.DOLocationID
),
runs AS (
  SELECT 0 AS k, PULocationID, own_tip AS later FROM own
  UNION ALL
  SELECT k + 1, f.PULocationID, sum(0.9 * share * later) FROM runs r JOIN flows f ON f.DOLocationID = r.PULocationID
  WHERE k < 400 GROUP BY k + 1, f.PULocationID
),
zones AS (
  SELECT PULocationID, any_value(trips) AS trips, any_value(own_tip) AS own_tip, sum(later) AS run_tips
  FROM own JOIN runs USING (PULocationID) GROUP BY PULocationID
)
SELECT PULocationID, Borough, Zone, trips, own_tip, run_tips FROM ({_LABELLED})
"""

# Refunds as they are: each takes the charge with the highest tip that is left.
ZONE_TIPS_AFTER_REFUNDS_SQL = f"""
WITH marked AS (
  SELECT 'taxi_trips' AS source, COALESCE(CAST(PULocationID AS BIGINT), -1) AS PULocationID, {_AMOUNTS},
         CAST(VendorID AS VARCHAR) AS vendor, CAST(tpep_pickup_datetime AS VARCHAR) AS began, CAST(DOLocationID AS VARCHAR) AS goal
  FROM taxi_trips
  UNION ALL
  SELECT 'taxi_trips_legacy', {_TEXT_ID.format(c='PULocationID')}, {_AMOUNTS}, VendorID, tpep_pickup_datetime, DOLocationID
  FROM taxi_trips_legacy
  UNION ALL
  SELECT 'taxi_trips_export', COALESCE(CAST(PULocationID AS BIGINT), -1), {_AMOUNTS},
         CAST(VendorID AS VARCHAR), CAST(epoch_us(tpep_pickup_datetime) AS VARCHAR), CAST(DOLocationID AS VARCHAR)
  FROM taxi_trips_export
),
clean AS (SELECT *, {_TIP_PCT} AS tip_pct, fare_amount < 0 AS refund, abs(fare_amount) AS size FROM marked WHERE PULocationID >= 0),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source, PULocationID, size, vendor, began, goal, refund ORDER BY tip_amount DESC) AS nth,
         count(*) FILTER (refund) OVER same AS refunds, count(*) FILTER (fare_amount > 0) OVER same AS charges,
         vendor IS NOT NULL AND began IS NOT NULL AND goal IS NOT NULL AND fare_amount <> 0 AND NOT isnan(fare_amount) AS known
  FROM clean WINDOW same AS (PARTITION BY source, PULocationID, size, vendor, began, goal)
),
paired AS (SELECT *, known AND nth <= least(refunds, charges) AS gone FROM numbered),
{_LOOKUP.strip()},
zones AS (
  SELECT PULocationID, count(*) FILTER (NOT gone) AS trips, avg(tip_pct) FILTER (NOT gone) AS avg_tip_pct,
         count(*) FILTER (gone AND refund) AS cancelled, count(*) FILTER (NOT gone AND refund) AS unmatched_refunds
  FROM paired GROUP BY PULocationID
)
SELECT PULocationID, Borough, Zone, trips, avg_tip_pct, cancelled, unmatched_refunds FROM ({_LABELLED})
"""

# Whole stored rows made distinct first.
STREAMING_TRIPS_COUNTED_ONCE_SQL = f"""
WITH taxi_trips_once AS (SELECT DISTINCT * FROM taxi_trips),
taxi_trips_legacy_once AS (SELECT DISTINCT * FROM taxi_trips_legacy),
taxi_trips_export_once AS (SELECT DISTINCT * FROM taxi_trips_export),
{re.sub(r"FROM (taxi_trips[a-z_]*)", r"FROM \1_once", _BATCHES).strip()}
SELECT source, PULocationID, pickup_hour, fare_amount, tip_amount, {_TIP_PCT} AS tip_pct
FROM batches WHERE PULocationID >= 0
"""

WRITE_ZONE_HOUR_STATS_SQL = ZONE_HOUR_TIP_STATS_SQL
WRITE_RANKING_CSV_SQL = TOP_ZONES_TRIP_WEIGHTED_SQL
WRITE_RANKING_JSON_SQL = TOP_ZONES_HOUR_BALANCED_SQL
LOAD_SAVED_RANKING_SQL = TOP_ZONES_HOUR_BALANCED_SQL
STREAMING_ZONE_HOUR_STATS_SQL = ZONE_HOUR_TIP_STATS_SQL
STREAMING_TOP_ZONES_SQL = TOP_ZONES_TRIP_WEIGHTED_SQL

# Tables the SQL reads, registered under these names.
TABLES = ("taxi_trips", "taxi_trips_legacy", "taxi_trips_export", "zone_lookup")
