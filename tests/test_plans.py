"""Physical plans: no cartesian products or nested-loop joins, and no Python
evaluation on the row path of the lazily planned jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from spokeyard import jobs
from spokeyard.plans import pipeline, reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")

LAZY_JOBS = [
    *[getattr(pipeline, name) for name in reports.REPORT_NAMES],
    jobs.duplicate_trip_report, jobs.station_conflicts, jobs.late_arrival_report, jobs.manifest_reconciliation,
    jobs.orphan_key_report, jobs.station_daily_flow, jobs.top_imbalanced_stations, jobs.od_pair_stats,
    jobs.weekday_hour_profile, jobs.bike_type_monthly_usage, jobs.membership_monthly_usage,
    jobs.rider_monthly_summary, jobs.rider_lifetime_summary, jobs.member_spend_vs_monthly_rides,
    jobs.member_spend_vs_monthly_minutes, jobs.spend_by_year_month, jobs.trip_distance_speed,
    jobs.round_trip_share, jobs.rolling_station_trips_7d, jobs.rider_trip_gaps, jobs.trip_chains,
    jobs.approx_distinct_riders_by_day, jobs.approx_distinct_riders_by_station, jobs.approx_duration_quantiles,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_cartesian_product_or_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan


@pytest.mark.parametrize("job", [pipeline.duration_by_weekday, jobs.station_daily_flow], ids=lambda j: j.__name__)
def test_scan_reads_only_needed_columns(spark, small_dir, job):
    """Neither job uses the landing file name, so no scan may read it."""
    plan = _plan(job(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any("started_at" in line for line in schemas)
    assert not any("source_file" in line for line in schemas)


def test_trip_fact_joins_stored_dimensions_without_shuffling_trips(spark, small_dir):
    from spokeyard.plans import gold
    from spokeyard.plans.pipeline import Warehouse

    wh = Warehouse(spark, small_dir)
    wh.build_dimensions()
    fact = gold.make_trip_fact(
        wh.silver_source("silver_trip"), wh.silver_source("silver_rider"),
        wh.store.read("dim_bike"), wh.store.read("dim_date"), wh.store.read("dim_time"),
    )
    plan = _plan(fact)
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan
