"""Curation and analytics jobs against DuckDB reference SQL on the odd-rows tables."""

from __future__ import annotations

import pytest

from spokeyard import jobs
from spokeyard.plans import analytics_sql as A
from spokeyard.plans import curation_sql as C
from tests.oracle import check

CASES = [
    ("trip_dedup", C.TRIP_DEDUP_SQL),
    ("payment_dedup", C.PAYMENT_DEDUP_SQL),
    ("rider_upsert", C.RIDER_UPSERT_SQL),
    ("rider_history", C.RIDER_HISTORY_SQL),
    ("trip_quarantine", C.TRIP_QUARANTINE_SQL),
    ("payment_quarantine", C.PAYMENT_QUARANTINE_SQL),
    ("rider_quarantine", C.RIDER_QUARANTINE_SQL),
    ("duplicate_trip_report", C.DUPLICATE_TRIP_REPORT_SQL),
    ("station_conflicts", C.STATION_CONFLICTS_SQL),
    ("late_arrival_report", C.LATE_ARRIVAL_REPORT_SQL),
    ("manifest_reconciliation", C.MANIFEST_RECONCILIATION_SQL),
    ("orphan_key_report", C.ORPHAN_KEY_REPORT_SQL),
    ("incremental_fact_trip", C.INCREMENTAL_FACT_TRIP_SQL),
    ("trip_rider_as_of", C.TRIP_RIDER_AS_OF_SQL),
    ("warehouse_update", C.WAREHOUSE_UPDATE_SQL),
    ("trip_load_audited", C.TRIP_LOAD_AUDITED_SQL),
    ("rider_erasure", C.RIDER_ERASURE_SQL),
    ("feed_profile", C.FEED_PROFILE_SQL),
    ("warehouse_diff", C.WAREHOUSE_DIFF_SQL),
    ("peak_bikes_in_use", A.PEAK_BIKES_IN_USE_SQL),
    ("spend_restatements", A.SPEND_RESTATEMENTS_SQL),
    ("open_trip_release", A.OPEN_TRIP_RELEASE_SQL),
    ("ride_time_by_factor_pairs", A.RIDE_TIME_BY_FACTOR_PAIRS_SQL),
    ("station_daily_flow", A.STATION_DAILY_FLOW_SQL),
    ("top_imbalanced_stations", A.TOP_IMBALANCED_STATIONS_SQL),
    ("od_pair_stats", A.OD_PAIR_STATS_SQL),
    ("weekday_hour_profile", A.WEEKDAY_HOUR_PROFILE_SQL),
    ("bike_type_monthly_usage", A.BIKE_TYPE_MONTHLY_USAGE_SQL),
    ("membership_monthly_usage", A.MEMBERSHIP_MONTHLY_USAGE_SQL),
    ("rider_monthly_summary", A.RIDER_MONTHLY_SUMMARY_SQL),
    ("rider_lifetime_summary", A.RIDER_LIFETIME_SUMMARY_SQL),
    ("member_spend_vs_monthly_rides", A.MEMBER_SPEND_VS_MONTHLY_RIDES_SQL),
    ("member_spend_vs_monthly_minutes", A.MEMBER_SPEND_VS_MONTHLY_MINUTES_SQL),
    ("spend_by_year_month", A.SPEND_BY_YEAR_MONTH_SQL),
    ("trip_distance_speed", A.TRIP_DISTANCE_SPEED_SQL),
    ("round_trip_share", A.ROUND_TRIP_SHARE_SQL),
    ("rolling_station_trips_7d", A.ROLLING_STATION_TRIPS_7D_SQL),
    ("rider_trip_gaps", A.RIDER_TRIP_GAPS_SQL),
    ("trip_chains", A.TRIP_CHAINS_SQL),
    ("station_components", A.STATION_COMPONENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    check(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, rel=1e-6)
