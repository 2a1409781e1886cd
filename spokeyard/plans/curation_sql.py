"""The curation jobs stated as DuckDB SQL over the raw feed tables, for tests."""

from __future__ import annotations

from spokeyard.functions import sql_rules as R

TRIP_DEDUP_SQL = f"""
SELECT trip_id, rideable_type, {R.trip_time('started_at')} AS started_at, {R.trip_time('ended_at')} AS ended_at,
       start_station_id, end_station_id, {R.int_id('rider_id')} AS rider_id, source_file, landed_at, copies
FROM (SELECT *, count(*) OVER (PARTITION BY trip_id) AS copies,
             row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC) AS rn
      FROM trip_feed)
WHERE rn = 1"""

PAYMENT_DEDUP_SQL = f"""
SELECT payment_id AS payment_key, {R.int_id('payment_id')} AS payment_id, {R.iso_date('date')} AS date,
       {R.decimal_float('amount')} AS amount, {R.int_id('rider_id')} AS rider_id, source_file, landed_at, copies
FROM (SELECT *, count(*) OVER (PARTITION BY payment_id) AS copies,
             row_number() OVER (PARTITION BY payment_id ORDER BY landed_at DESC) AS rn
      FROM payment_feed)
WHERE rn = 1"""

_TYPED_RIDERS = f"""
SELECT {R.int_id('rider_id')} AS rider_id, first, last, address, {R.iso_date('birthday')} AS birthday,
       {R.iso_date('account_start')} AS account_start, {R.iso_date('account_end')} AS account_end,
       {R.flag('is_member')} AS is_member, landed_at
FROM rider_feed"""

RIDER_UPSERT_SQL = f"""
SELECT rider_id, first, last, address, birthday, account_start, account_end, is_member, landed_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY landed_at DESC) AS rn
      FROM ({_TYPED_RIDERS}) WHERE rider_id IS NOT NULL)
WHERE rn = 1"""

RIDER_HISTORY_SQL = f"""
SELECT rider_id, first, last, address, birthday, account_start, account_end, is_member,
       landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY rider_id ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY rider_id ORDER BY landed_at) IS NULL AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY rider_id, landed_at) AS rn
      FROM ({_TYPED_RIDERS}) WHERE rider_id IS NOT NULL)
WHERE rn = 1"""


def _reasons(rules: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in sorted(rules.items()))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_TRIP_RULES = {
    "bad_started_at": f"{R.trip_time('started_at')} IS NULL",
    "bad_ended_at": f"{R.trip_time('ended_at')} IS NULL",
    "negative_duration": f"{R.trip_time('ended_at')} < {R.trip_time('started_at')}",
    "bad_rideable_type": "NOT coalesce(rideable_type IN ('classic_bike', 'electric_bike', 'docked_bike'), false)",
    "unknown_start_station": "start_station_id IS NULL OR start_station_id NOT IN (SELECT station_id FROM station_feed WHERE station_id IS NOT NULL)",
    "unknown_end_station": "end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM station_feed WHERE station_id IS NOT NULL)",
    "unknown_rider": f"{R.int_id('rider_id')} IS NULL OR {R.int_id('rider_id')} NOT IN (SELECT {R.int_id('rider_id')} FROM rider_feed WHERE {R.int_id('rider_id')} IS NOT NULL)",
}

TRIP_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id,
         source_file, landed_at, {_reasons(_TRIP_RULES)} AS reasons
  FROM trip_feed)
WHERE len(reasons) > 0"""

_PAYMENT_RULES = {
    "bad_payment_id": f"{R.int_id('payment_id')} IS NULL",
    "bad_date": f"{R.iso_date('date')} IS NULL",
    "bad_amount": f"{R.decimal_float('amount')} IS NULL",
    "unknown_rider": f"{R.int_id('rider_id')} IS NULL OR {R.int_id('rider_id')} NOT IN (SELECT {R.int_id('rider_id')} FROM rider_feed WHERE {R.int_id('rider_id')} IS NOT NULL)",
}

PAYMENT_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT payment_id, date, amount, rider_id, source_file, landed_at, {_reasons(_PAYMENT_RULES)} AS reasons
  FROM payment_feed)
WHERE len(reasons) > 0"""

_RIDER_RULES = {
    "bad_rider_id": f"{R.int_id('rider_id')} IS NULL",
    "bad_birthday": f"{R.iso_date('birthday')} IS NULL",
    "bad_account_start": f"{R.iso_date('account_start')} IS NULL",
    "bad_account_end": f"account_end IS NOT NULL AND {R.iso_date('account_end')} IS NULL",
    "bad_is_member": f"{R.flag('is_member')} IS NULL",
}

RIDER_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT rider_id, first, last, address, birthday, account_start, account_end, is_member,
         source_file, landed_at, {_reasons(_RIDER_RULES)} AS reasons
  FROM rider_feed)
WHERE len(reasons) > 0"""

DUPLICATE_TRIP_REPORT_SQL = """
SELECT trip_id, count(*) AS copies,
       count(DISTINCT row(rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id)) AS versions,
       count(DISTINCT source_file) AS files, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM trip_feed GROUP BY trip_id HAVING count(*) > 1"""

STATION_CONFLICTS_SQL = """
SELECT station_id, count(*) AS listings, count(DISTINCT row(name, longitude, latitude)) AS versions,
       count(DISTINCT row(name, longitude, latitude)) > 1 AS conflicting
FROM station_feed GROUP BY station_id HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT landing_date, count(*) AS row_count, count(*) FILTER (WHERE late > 48) AS late_rows,
       count(*) FILTER (WHERE late IS NULL) AS unknown_rows, max(late) AS max_lateness_hours
FROM (SELECT CAST(landed_at AS DATE) AS landing_date,
             (epoch_us(landed_at) - epoch_us({R.trip_time('ended_at')})) / 3600000000.0 AS late
      FROM trip_feed)
GROUP BY landing_date"""

MANIFEST_RECONCILIATION_SQL = f"""
WITH claims AS (SELECT DISTINCT source_file, feed, record_count, amount_total FROM feed_manifest),
got AS (
  SELECT source_file, 'trips' AS feed, count(*) AS n, CAST(NULL AS DOUBLE) AS amount FROM trip_feed GROUP BY 1
  UNION ALL
  SELECT source_file, 'payments', count(*), sum(CAST({R.decimal_float('amount')} AS DOUBLE)) FROM payment_feed GROUP BY 1
  UNION ALL
  SELECT source_file, 'riders', count(*), NULL FROM rider_feed GROUP BY 1)
SELECT coalesce(c.source_file, g.source_file) AS source_file, coalesce(c.feed, g.feed) AS feed,
       c.record_count AS claimed_count, coalesce(g.n, 0) AS received_count,
       c.amount_total AS claimed_amount, g.amount AS received_amount,
       CASE WHEN c.source_file IS NULL THEN 'unannounced'
            WHEN coalesce(g.n, 0) = 0 THEN 'missing'
            WHEN c.record_count = coalesce(g.n, 0)
                 AND (coalesce(c.feed, g.feed) <> 'payments'
                      OR coalesce(abs(c.amount_total - g.amount) < 0.005, false)) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM claims c FULL OUTER JOIN got g ON c.source_file = g.source_file"""

ORPHAN_KEY_REPORT_SQL = f"""
WITH st AS (SELECT DISTINCT station_id FROM station_feed WHERE station_id IS NOT NULL),
rd AS (SELECT DISTINCT {R.int_id('rider_id')} AS id FROM rider_feed WHERE {R.int_id('rider_id')} IS NOT NULL)
SELECT 'trip_start_station' AS kind, start_station_id AS key_value, count(*) AS row_count
FROM trip_feed WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM st) GROUP BY 2
UNION ALL
SELECT 'trip_end_station', end_station_id, count(*)
FROM trip_feed WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM st) GROUP BY 2
UNION ALL
SELECT 'trip_rider', CAST({R.int_id('rider_id')} AS VARCHAR), count(*)
FROM trip_feed WHERE {R.int_id('rider_id')} IS NOT NULL AND {R.int_id('rider_id')} NOT IN (SELECT id FROM rd) GROUP BY 2
UNION ALL
SELECT 'payment_rider', CAST({R.int_id('rider_id')} AS VARCHAR), count(*)
FROM payment_feed WHERE {R.int_id('rider_id')} IS NOT NULL AND {R.int_id('rider_id')} NOT IN (SELECT id FROM rd) GROUP BY 2"""

INCREMENTAL_FACT_TRIP_SQL = f"""
SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id, landed_at,
       duration AS trip_duration
FROM ({R.CURRENT_TRIPS})"""


_CURRENT_TRIPS = f"""
SELECT trip_id, {R.int_id('rider_id')} AS rider_id, {R.trip_time('started_at')} AS started_at
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC) AS rn FROM trip_feed)
WHERE rn = 1"""

TRIP_RIDER_AS_OF_SQL = f"""
WITH trips AS (SELECT *, epoch_us(started_at) AS at FROM ({_CURRENT_TRIPS})),
versions AS (SELECT *, epoch_us(valid_from) AS since FROM ({RIDER_HISTORY_SQL}))
SELECT t.trip_id, t.rider_id, t.started_at, v.is_member, v.account_end, v.valid_from AS version_from
FROM trips t ASOF LEFT JOIN versions v ON t.rider_id = v.rider_id AND t.at >= v.since"""

TRIP_LOAD_AUDITED_SQL = f"""
WITH got AS (SELECT source_file, count(*) AS record_count FROM trip_feed GROUP BY 1),
accepted AS (SELECT source_file FROM got JOIN (SELECT DISTINCT source_file, record_count FROM feed_manifest) USING (source_file, record_count))
SELECT trip_id, rideable_type, {R.trip_time('started_at')} AS started_at, {R.trip_time('ended_at')} AS ended_at,
       start_station_id, end_station_id, {R.int_id('rider_id')} AS rider_id, source_file, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC) AS rn
      FROM trip_feed WHERE source_file IN (SELECT source_file FROM accepted))
WHERE rn = 1"""

RIDER_ERASURE_SQL = f"""
WITH erased AS (SELECT rider_id FROM ({RIDER_UPSERT_SQL}) WHERE account_end < DATE '2022-01-01'),
riders AS (SELECT *, rider_id IS NOT NULL AND rider_id IN (SELECT rider_id FROM erased) AS gone FROM ({R.SILVER_RIDER}))
SELECT rider_id, CASE WHEN NOT gone THEN first END AS first, CASE WHEN NOT gone THEN last END AS last,
       CASE WHEN NOT gone THEN address END AS address, CASE WHEN NOT gone THEN birthday END AS birthday,
       account_start, account_end, is_member
FROM riders"""


def _profile(feed: str, column: str, typed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count, count(*) FILTER ({column} IS NOT NULL AND {typed} IS NULL) AS invalid_count,
       CAST(max(length({column})) AS INTEGER) AS max_length
FROM {feed}_feed"""


FEED_PROFILE_SQL = "\nUNION ALL".join(_profile(feed, column, rule(column)) for feed, column, rule in [
    *[("trip", c, str) for c in ("trip_id", "rideable_type", "start_station_id", "end_station_id")],
    ("trip", "started_at", R.trip_time), ("trip", "ended_at", R.trip_time), ("trip", "rider_id", R.int_id),
    ("payment", "payment_id", R.int_id), ("payment", "date", R.iso_date), ("payment", "amount", R.decimal_float), ("payment", "rider_id", R.int_id),
    ("station", "station_id", str), ("station", "name", str), ("station", "longitude", R.decimal_float), ("station", "latitude", R.decimal_float),
    ("rider", "rider_id", R.int_id), ("rider", "first", str), ("rider", "last", str), ("rider", "address", str),
    ("rider", "birthday", R.iso_date), ("rider", "account_start", R.iso_date), ("rider", "account_end", R.iso_date), ("rider", "is_member", R.flag),
])


def _difference(table: str, key: str, columns: list[str], job_sql: str) -> str:
    """Differences of one table between the records landed before July 2022 and those of announced files."""
    feed = f"{table}_feed"
    first = job_sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE landed_at < TIMESTAMPTZ '2022-07-01 00:00:00+00')")
    second = job_sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE source_file IN (SELECT source_file FROM feed_manifest))")
    differs = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(columns))
    return f"""
SELECT '{table}' AS table_name, CAST(coalesce(a.{key}, b.{key}) AS VARCHAR) AS row_key,
       CASE WHEN a.{key} IS NULL THEN 'added' WHEN b.{key} IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN a.{key} IS NOT NULL AND b.{key} IS NOT NULL THEN list_filter([{differs}], lambda x: x IS NOT NULL) END AS changed_columns
FROM ({first}) a FULL JOIN ({second}) b ON a.{key} = b.{key}
WHERE a.{key} IS NULL OR b.{key} IS NULL OR len(list_filter([{differs}], lambda x: x IS NOT NULL)) > 0"""


WAREHOUSE_DIFF_SQL = "\nUNION ALL".join([
    _difference("trip", "trip_id", ["rideable_type", "started_at", "ended_at", "start_station_id", "end_station_id", "rider_id"], TRIP_DEDUP_SQL),
    _difference("payment", "payment_key", ["payment_id", "date", "amount", "rider_id"], PAYMENT_DEDUP_SQL),
    _difference("rider", "rider_id", ["first", "last", "address", "birthday", "account_start", "account_end", "is_member"], RIDER_UPSERT_SQL),
])

_EARLY = "landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'"


def _kept_ids(values: str) -> str:
    """Ids of values: those of the first load come first, each part ascending with NULL first."""
    return f"""
SELECT v, CAST(row_number() OVER (ORDER BY early DESC, v NULLS FIRST) AS INTEGER) AS id
FROM (SELECT v, max(CAST({_EARLY} AS INTEGER)) AS early FROM ({values}) GROUP BY v)"""


WAREHOUSE_UPDATE_SQL = f"""
WITH t AS (SELECT trip_id, rideable_type, {R.trip_time('started_at')} AS s, {R.trip_time('ended_at')} AS e, start_station_id,
                  end_station_id, {R.int_id('rider_id')} AS rider_id, landed_at FROM trip_feed),
bike AS ({_kept_ids("SELECT rideable_type AS v, landed_at FROM t")}),
day AS ({_kept_ids(f"SELECT CAST(s AS DATE) AS v, landed_at FROM t UNION ALL SELECT CAST(e AS DATE), landed_at FROM t UNION ALL SELECT {R.iso_date('date')}, landed_at FROM payment_feed")}),
clock AS ({_kept_ids("SELECT strftime(s, '%H:%M') AS v, landed_at FROM t UNION ALL SELECT strftime(e, '%H:%M'), landed_at FROM t")}),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC) AS rn FROM t) WHERE rn = 1)
SELECT cur.trip_id, cur.rider_id, bike.id AS bike_id, start_station_id, end_station_id, sd.id AS started_at_date_id, ed.id AS ended_at_date_id,
       st.id AS started_at_time_id, et.id AS ended_at_time_id, {R.whole_years('r.birthday', 'CAST(s AS DATE)')} AS rider_age,
       {R.duration('s', 'e')} AS trip_duration
FROM cur LEFT JOIN bike ON rideable_type = bike.v
LEFT JOIN day sd ON CAST(s AS DATE) = sd.v LEFT JOIN day ed ON CAST(e AS DATE) = ed.v
LEFT JOIN clock st ON strftime(s, '%H:%M') = st.v LEFT JOIN clock et ON strftime(e, '%H:%M') = et.v
LEFT JOIN ({RIDER_UPSERT_SQL}) r ON cur.rider_id = r.rider_id"""
