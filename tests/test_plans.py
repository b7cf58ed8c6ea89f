"""The physical plans have the shape large inputs need: pruned scans, pushed filters, one
aggregation shuffle per statistic, broadcast labels, top-k without a global sort, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tipscope.operators.aggregates import zone_hour_balanced, zone_statistics, zone_trip_weighted
from tipscope.operators.ranking import top_zones
from tipscope.plans import jobs
from tipscope.plans import queries as Q
from tipscope.sources.layout import TripDataset


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    ds = TripDataset.in_folder(str(data_root / "sf0.001"))
    return jobs.clean_trips(spark, ds), jobs.clean_zone_lookup(spark, ds), ds


def _trip_exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "hashpartitioning(PULocationID" in line]


def test_job_one_plan(inputs):
    trips, lookup, _ = inputs
    plan = plan_of(top_zones(zone_trip_weighted(trips, lookup)))
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert "ReadSchema: struct<PULocationID:bigint,fare_amount:double,tip_amount:double>" in plan
    assert "GreaterThanOrEqual(PULocationID,0)" in plan
    assert len(_trip_exchanges(plan)) == 1
    assert "partial_avg" in plan


def test_job_two_plan_has_two_small_shuffles(inputs):
    trips, lookup, _ = inputs
    plan = plan_of(top_zones(zone_hour_balanced(trips, lookup)))
    assert len(_trip_exchanges(plan)) == 2
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan


def test_both_statistics_need_the_same_shuffles_as_job_two(inputs):
    trips, lookup, _ = inputs
    plan = plan_of(zone_statistics(trips, lookup))
    assert len(_trip_exchanges(plan)) == 2
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 4


def test_row_level_labels_broadcast_the_lookup(spark, inputs):
    _, _, ds = inputs
    plan = plan_of(jobs.enrich_trips(spark, ds))
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["enrich_trips", "zone_hour_tip_stats", "trip_quality_report",
                                  "parse_pickup_ids", "zone_tip_pct_quantiles_approx", "hour_of_day_tip_profile",
                                  "borough_hour_tip_stats", "tip_pct_model"])
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_of(getattr(Q, name)(spark, str(data_root / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, name


def _scans(plan: str, table: str) -> int:
    return len(re.findall(rf"^\(\d+\) Scan parquet.*\n(?:.*\n){{0,3}}?Location: .*{table}\.parquet", plan, flags=re.M))


def test_model_levels_are_merged_from_checkpointed_sketches(spark, data_root):
    # The trips are read once, into zone-hour sketches; every level is then read from that checkpoint.
    plan = plan_of(Q.tip_pct_model(spark, str(data_root / "sf0.001")))
    for table in ("taxi_trips", "taxi_trips_legacy", "taxi_trips_export"):
        assert _scans(plan, table) == 0, table
    assert "kll_merge_agg_double" in plan and "Expand" not in plan


def test_profiles_scan_each_batch_once(spark, inputs):
    from tipscope.operators.clusters import hourly_profiles

    trips, _, _ = inputs
    plan = plan_of(hourly_profiles(trips))
    for table in ("taxi_trips", "taxi_trips_legacy", "taxi_trips_export"):
        assert _scans(plan, table) == 1, table


def test_large_lookup_is_joined_without_broadcast(spark, inputs):
    from tipscope.operators.lookup import attach_zone_labels

    trips, lookup, _ = inputs
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = attach_zone_labels(trips, lookup)
        plan = plan_of(shuffled)
        got = sorted(map(tuple, shuffled.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    small = attach_zone_labels(trips, lookup)
    assert "BroadcastHashJoin" in plan_of(small) and "SortMergeJoin" not in plan_of(small)
    broadcast = sorted(map(tuple, small.collect()), key=str)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    assert len(got) == len(broadcast) and str(got) == str(broadcast)
