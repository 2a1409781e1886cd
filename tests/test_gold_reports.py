"""Silver tables, the gold model and the twelve reports against DuckDB SQL."""

from __future__ import annotations

import pytest

from spokeyard.plans import pipeline as P
from spokeyard.plans import reports_sql as Q
from tests.oracle import check

CASES = [
    ("silver_trip", Q.SILVER_TRIP_SQL),
    ("silver_payment", Q.SILVER_PAYMENT_SQL),
    ("silver_station", Q.SILVER_STATION_SQL),
    ("silver_rider", Q.SILVER_RIDER_SQL),
    ("dim_bike", Q.DIM_BIKE_SQL),
    ("dim_date", Q.DIM_DATE_SQL),
    ("dim_time", Q.DIM_TIME_SQL),
    ("dim_station", Q.DIM_STATION_SQL),
    ("dim_rider", Q.DIM_RIDER_SQL),
    ("fact_trip", Q.FACT_TRIP_SQL),
    ("fact_payment", Q.FACT_PAYMENT_SQL),
    ("duration_by_weekday", Q.DURATION_BY_WEEKDAY_SQL),
    ("duration_by_hour", Q.DURATION_BY_HOUR_SQL),
    ("duration_by_start_station", Q.DURATION_BY_START_STATION_SQL),
    ("duration_by_end_station", Q.DURATION_BY_END_STATION_SQL),
    ("duration_by_age", Q.DURATION_BY_AGE_SQL),
    ("duration_by_membership", Q.DURATION_BY_MEMBERSHIP_SQL),
    ("spend_by_month", Q.SPEND_BY_MONTH_SQL),
    ("spend_by_quarter", Q.SPEND_BY_QUARTER_SQL),
    ("spend_by_year", Q.SPEND_BY_YEAR_SQL),
    ("spend_by_signup_age", Q.SPEND_BY_SIGNUP_AGE_SQL),
    ("member_spend_by_rides", Q.MEMBER_SPEND_BY_RIDES_SQL),
    ("member_spend_by_minutes", Q.MEMBER_SPEND_BY_MINUTES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    check(getattr(P, name)(spark, odd_dir), odd_dir, sql, rel=1e-6)


def test_gold_reports_equal_silver_reports(spark, small_dir):
    wh = P.Warehouse(spark, small_dir)
    wh.gold_build()
    from_gold = wh.gold_reports()
    for name, df in from_gold.items():
        direct = getattr(P, name)(spark, small_dir)
        from tests.oracle import assert_same_rows

        assert_same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in direct.collect()])
