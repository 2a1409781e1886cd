"""The typing rules of :mod:`spokeyard.functions.parse`, written as DuckDB SQL.

They serve as independent reference queries in tests: the same rules,
stated in another engine's SQL, over the same raw tables.
"""

from __future__ import annotations

from spokeyard.functions.parse import DECIMAL_PATTERN, FALSE_WORDS, INT_ID_PATTERN, TRUE_WORDS

_DATE_PARTS = r"^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s*$"


def _words(words: list[str]) -> str:
    return ", ".join(f"'{w}'" for w in words)


def trip_time(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime({x}, '%d/%m/%Y %H:%M') END)"
    )


def int_id(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{INT_ID_PATTERN}', 1), '') AS INTEGER)"


def iso_date(x: str) -> str:
    def part(i: int) -> str:
        return f"lpad(regexp_extract({x}, '{_DATE_PARTS}', {i}), 2, '0')"

    body = f"regexp_extract({x}, '{_DATE_PARTS}', 1) || '-' || {part(2)} || '-' || {part(3)}"
    return f"(CASE WHEN regexp_matches({x}, '{_DATE_PARTS}') THEN TRY_CAST({body} AS DATE) END)"


def _number(x: str, kind: str) -> str:
    value = f"TRY_CAST(NULLIF(regexp_extract({x}, '{DECIMAL_PATTERN}', 1), '') AS {kind})"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def decimal(x: str) -> str:
    return _number(x, "DOUBLE")


def decimal_float(x: str) -> str:
    return _number(x, "FLOAT")


def flag(x: str) -> str:
    word = f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"
    return f"(CASE WHEN {word} IN ({_words(TRUE_WORDS)}) THEN true WHEN {word} IN ({_words(FALSE_WORDS)}) THEN false END)"


def duration(start: str, end: str) -> str:
    return f"CAST(trunc((epoch({end}) - epoch({start})) / 60) AS INTEGER)"


def whole_years(from_date: str, to_date: str) -> str:
    return f"CAST(trunc(date_diff('day', {from_date}, {to_date}) / 365) AS INTEGER)"


SILVER_TRIP = f"""
SELECT trip_id, rideable_type, {trip_time('started_at')} AS started_at, {trip_time('ended_at')} AS ended_at,
       start_station_id, end_station_id, {int_id('rider_id')} AS rider_id
FROM trip_feed"""

SILVER_PAYMENT = f"""
SELECT {int_id('payment_id')} AS payment_id, {iso_date('date')} AS date,
       {decimal_float('amount')} AS amount, {int_id('rider_id')} AS rider_id
FROM payment_feed"""

SILVER_STATION = f"""
SELECT station_id, name, {decimal_float('longitude')} AS longitude, {decimal_float('latitude')} AS latitude
FROM station_feed"""

SILVER_RIDER = f"""
SELECT {int_id('rider_id')} AS rider_id, first, last, address, {iso_date('birthday')} AS birthday,
       {iso_date('account_start')} AS account_start, {iso_date('account_end')} AS account_end,
       {flag('is_member')} AS is_member
FROM rider_feed"""

CURRENT_TRIPS = f"""
SELECT trip_id, rideable_type, {trip_time('started_at')} AS started_at, {trip_time('ended_at')} AS ended_at,
       start_station_id, end_station_id, {int_id('rider_id')} AS rider_id, source_file, landed_at,
       {duration(trip_time('started_at'), trip_time('ended_at'))} AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC) AS rn FROM trip_feed)
WHERE rn = 1"""
