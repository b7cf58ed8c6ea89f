"""Every named analysis matches its reference SQL on the small datasets.

The reference SQL runs on DuckDB over the same Parquet files; rows are
compared as multisets, doubles to a relative 1e-9 (sums of many doubles
depend on the order Spark adds them in). Top-k lists are also compared in
order.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result, spark_result
from tipscope.plans import queries as Q
from tipscope.plans import reference_sql as R
from tipscope.streaming import queries as S

CASES = {
    "load_trips": (Q.load_trips, R.LOAD_TRIPS_SQL, False),
    "load_trip_batches": (Q.load_all_trip_batches, R.LOAD_TRIP_BATCHES_SQL, False),
    "clean_trips": (Q.clean_trips, R.CLEAN_TRIPS_SQL, False),
    "clean_zone_lookup": (Q.clean_zone_lookup, R.CLEAN_ZONE_LOOKUP_SQL, False),
    "enrich_trips": (Q.enrich_trips, R.ENRICH_TRIPS_SQL, False),
    "normalize_zone_ids": (Q.normalize_zone_ids, R.NORMALIZE_ZONE_IDS_SQL, False),
    "zone_lookup_conflicts": (Q.zone_lookup_conflicts, R.ZONE_LOOKUP_CONFLICTS_SQL, False),
    "parse_pickup_ids": (Q.parse_pickup_ids, R.PARSE_PICKUP_IDS_SQL, False),
    "pickup_hour_counts": (Q.pickup_hour_counts, R.PICKUP_HOUR_COUNTS_SQL, False),
    "trip_quality_report": (Q.trip_quality_report, R.TRIP_QUALITY_REPORT_SQL, False),
    "trip_batch_schema_audit": (Q.trip_batch_schema_audit, R.TRIP_BATCH_SCHEMA_AUDIT_SQL, False),
    "lookup_misses": (Q.lookup_misses, R.LOOKUP_MISSES_SQL, False),
    "zone_hour_tip_stats": (Q.zone_hour_tip_stats, R.ZONE_HOUR_TIP_STATS_SQL, False),
    "write_zone_hour_stats": (Q.write_zone_hour_stats, R.WRITE_ZONE_HOUR_STATS_SQL, False),
    "zone_tip_ranking_trip_weighted": (Q.zone_tip_ranking_trip_weighted, R.ZONE_TIP_RANKING_TRIP_WEIGHTED_SQL, False),
    "zone_tip_ranking_hour_balanced": (Q.zone_tip_ranking_hour_balanced, R.ZONE_TIP_RANKING_HOUR_BALANCED_SQL, False),
    "rank_shift_between_statistics": (Q.rank_shift_between_statistics, R.RANK_SHIFT_BETWEEN_STATISTICS_SQL, False),
    "hour_of_day_tip_profile": (Q.hour_of_day_tip_profile, R.HOUR_OF_DAY_TIP_PROFILE_SQL, False),
    "borough_hour_tip_stats": (Q.borough_hour_tip_stats, R.BOROUGH_HOUR_TIP_STATS_SQL, False),
    "top_zones_trip_weighted": (Q.top_zones_trip_weighted, R.TOP_ZONES_TRIP_WEIGHTED_SQL, True),
    "top_zones_hour_balanced": (Q.top_zones_hour_balanced, R.TOP_ZONES_HOUR_BALANCED_SQL, True),
    "compare_rankings": (Q.compare_rankings, R.COMPARE_RANKINGS_SQL, False),
    "top_zones_trip_weighted_single_file": (Q.top_zones_trip_weighted_single_file,
                                            R.TOP_ZONES_TRIP_WEIGHTED_SINGLE_FILE_SQL, True),
    "top_zones_hour_balanced_single_file": (Q.top_zones_hour_balanced_single_file,
                                            R.TOP_ZONES_HOUR_BALANCED_SINGLE_FILE_SQL, True),
    "run_by_job_number": (Q.run_by_job_number, R.RUN_BY_JOB_NUMBER_SQL, False),
    "write_ranking_csv": (Q.write_ranking_csv_roundtrip, R.WRITE_RANKING_CSV_SQL, True),
    "write_ranking_json": (Q.write_ranking_json_roundtrip, R.WRITE_RANKING_JSON_SQL, True),
    "load_saved_ranking": (Q.load_saved_ranking, R.LOAD_SAVED_RANKING_SQL, True),
    "top_zones_report_top10": (Q.top_zones_report_top10, R.TOP_ZONES_REPORT_TOP10_SQL, True),
    "borough_tip_average": (Q.borough_tip_average, R.BOROUGH_TIP_AVERAGE_SQL, True),
    "borough_tip_average_all_zones": (Q.borough_tip_average_all_zones, R.BOROUGH_TIP_AVERAGE_ALL_ZONES_SQL, True),
    "tip_pct_histogram": (Q.tip_pct_histogram, R.TIP_PCT_HISTOGRAM_SQL, True),
    "tip_pct_histogram_all_zones": (Q.tip_pct_histogram_all_zones, R.TIP_PCT_HISTOGRAM_ALL_ZONES_SQL, True),
    "card_payment_zone_tips": (Q.card_payment_zone_tips, R.CARD_PAYMENT_ZONE_TIPS_SQL, False),
    "monthly_zone_tip_trend": (Q.monthly_zone_tip_trend, R.MONTHLY_ZONE_TIP_TREND_SQL, False),
    "zone_weekday_hour_tip_stats": (Q.zone_weekday_hour_tip_stats, R.ZONE_WEEKDAY_HOUR_TIP_STATS_SQL, False),
    "zone_tip_rank_stability": (Q.zone_tip_rank_stability, R.ZONE_TIP_RANK_STABILITY_SQL, False),
    "zone_tip_outliers": (Q.zone_tip_outliers, R.ZONE_TIP_OUTLIERS_SQL, False),
    "zone_tip_mean_intervals": (Q.zone_tip_mean_intervals, R.ZONE_TIP_MEAN_INTERVALS_SQL, False),
    "fare_band_tip_stats": (Q.fare_band_tip_stats, R.FARE_BAND_TIP_STATS_SQL, False),
    "pickup_dropoff_zone_tips": (Q.pickup_dropoff_zone_tips, R.PICKUP_DROPOFF_ZONE_TIPS_SQL, False),
    "zone_tip_trend_significance": (Q.zone_tip_trend_significance, R.ZONE_TIP_TREND_SIGNIFICANCE_SQL, False),
    "distance_band_tip_stats": (Q.distance_band_tip_stats, R.DISTANCE_BAND_TIP_STATS_SQL, False),
    "zone_tips_versus_expected": (Q.zone_tips_versus_expected, R.ZONE_TIPS_VERSUS_EXPECTED_SQL, False),
    "tip_variation_by_zone_and_hour": (Q.tip_variation_by_zone_and_hour, R.TIP_VARIATION_BY_ZONE_AND_HOUR_SQL, False),
    "zone_tips_allowing_for_few_trips": (Q.zone_tips_allowing_for_few_trips, R.ZONE_TIPS_ALLOWING_FOR_FEW_TRIPS_SQL, False),
    "tips_by_trips_under_way": (Q.tips_by_trips_under_way, R.TIPS_BY_TRIPS_UNDER_WAY_SQL, False),
    "zone_tips_over_onward_trips": (Q.zone_tips_over_onward_trips, R.ZONE_TIPS_OVER_ONWARD_TRIPS_SQL, False),
    "streaming_trips_counted_once": (S.streaming_trips_counted_once, R.STREAMING_TRIPS_COUNTED_ONCE_SQL, False),
    "publish_monthly_trips": (Q.publish_monthly_trips, R.PUBLISH_MONTHLY_TRIPS_SQL, False),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name, dataset):
    folder = data_root / dataset
    if not folder.exists():
        pytest.skip(f"no {dataset} dataset")
    query, sql, ordered = CASES[name]
    actual = spark_result(query(spark, str(folder)))
    expected = duckdb_result(sql, folder)
    assert_same_rows(actual, expected, ordered=ordered)
