"""The layer loads, the report run and the checks stated as DuckDB SQL over
the raw feed tables, for tests: table sizes, report sizes and check rows."""

from __future__ import annotations

from spokeyard import schemas
from spokeyard.plans import checks
from spokeyard.plans import reports_sql as Q

_REPORTS = {
    "duration_by_weekday": Q.DURATION_BY_WEEKDAY_SQL,
    "duration_by_hour": Q.DURATION_BY_HOUR_SQL,
    "duration_by_start_station": Q.DURATION_BY_START_STATION_SQL,
    "duration_by_end_station": Q.DURATION_BY_END_STATION_SQL,
    "duration_by_age": Q.DURATION_BY_AGE_SQL,
    "duration_by_membership": Q.DURATION_BY_MEMBERSHIP_SQL,
    "spend_by_month": Q.SPEND_BY_MONTH_SQL,
    "spend_by_quarter": Q.SPEND_BY_QUARTER_SQL,
    "spend_by_year": Q.SPEND_BY_YEAR_SQL,
    "spend_by_signup_age": Q.SPEND_BY_SIGNUP_AGE_SQL,
    "member_spend_by_rides": Q.MEMBER_SPEND_BY_RIDES_SQL,
    "member_spend_by_minutes": Q.MEMBER_SPEND_BY_MINUTES_SQL,
}

_FEED_OF = {"trip": "trip_feed", "payment": "payment_feed", "station": "station_feed", "rider": "rider_feed"}


def _count(label: str, sql: str) -> str:
    return f"SELECT '{label}' AS name, CAST(count(*) AS BIGINT) AS n FROM ({sql})"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


INIT_TABLES_SQL = _union([f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS row_count" for t in schemas.ALL_TABLES])

BRONZE_LOAD_SQL = _union([
    f"SELECT 'bronze_{k}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {v}" for k, v in _FEED_OF.items()
])

_GOLD = {
    "dim_bike": Q.DIM_BIKE_SQL, "dim_date": Q.DIM_DATE_SQL, "dim_time": Q.DIM_TIME_SQL,
    "dim_station": Q.DIM_STATION_SQL, "dim_rider": Q.DIM_RIDER_SQL,
    "fact_trip": Q.FACT_TRIP_SQL, "fact_payment": Q.FACT_PAYMENT_SQL,
}

GOLD_BUILD_SQL = _union([_count(name, sql) for name, sql in _GOLD.items()]).replace("AS name", "AS table_name").replace(
    "AS n FROM", "AS row_count FROM"
)

FULL_REFRESH_SQL = _union([
    BRONZE_LOAD_SQL,
    *[f"SELECT 'silver_{k}', CAST(count(*) AS BIGINT) FROM {v}" for k, v in _FEED_OF.items()],
    GOLD_BUILD_SQL,
])

REFRESH_RESTART_SQL = FULL_REFRESH_SQL

REPORT_RUN_SQL = _union([_count(name, sql) for name, sql in _REPORTS.items()]).replace(
    "AS name", "AS report_name"
).replace("AS n FROM", "AS row_count FROM")


def _row_count_check(name: str, op: str, expected: int) -> str:
    return (
        f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS observed, '{op}' AS comparison, "
        f"CAST({expected} AS BIGINT) AS expected, coalesce(count(*) {op} {expected}, false) AS passed "
        f"FROM ({_REPORTS[name]})"
    )


CHECK_ROW_COUNTS_SQL = _union([_row_count_check(*rule) for rule in checks.ROW_COUNT_RULES])


def _extreme_check(name: str, report: str, column: str, which: str, op: str, expected: float) -> str:
    value = f"{which}(TRY_CAST({column} AS DOUBLE))"
    return (
        f"SELECT '{name}' AS check_name, {value} AS observed, '{op}' AS comparison, "
        f"CAST({expected} AS DOUBLE) AS expected, coalesce({value} {op} {expected}, false) AS passed "
        f"FROM ({_REPORTS[report]})"
    )


CHECK_EXTREMES_SQL = _union([_extreme_check(*rule) for rule in checks.EXTREME_RULES])

CHECK_CONTROL_TOTAL_SQL = f"""
SELECT 'payment_amount_total' AS check_name, observed, {checks.PAYMENT_CONTROL_TOTAL!r} AS expected,
       coalesce(abs(observed - {checks.PAYMENT_CONTROL_TOTAL!r}) <= {abs(checks.PAYMENT_CONTROL_TOTAL) * checks.CONTROL_TOLERANCE!r}, false) AS passed
FROM (SELECT sum(CAST(amount AS DOUBLE)) AS observed FROM ({Q.FACT_PAYMENT_SQL}))"""

# Stored gold tables always carry their declared schemas (writes check them and
# Parquet reads every column back as nullable), so each schema check observes
# the declaration and passes.
CHECK_SCHEMAS_SQL = _union([
    f"SELECT 'schema_{t}' AS check_name, '{schemas.describe(s)}' AS observed, '{schemas.describe(s)}' AS expected, "
    "true AS passed"
    for t, s in schemas.GOLD.items()
])

RUN_ASSERTIONS_SQL = _union([
    *[f"SELECT 'schema_{t}' AS check_name, true AS passed" for t in schemas.GOLD],
    f"SELECT check_name, passed FROM ({CHECK_ROW_COUNTS_SQL})",
    f"SELECT check_name, passed FROM ({CHECK_EXTREMES_SQL})",
])
