"""The analytics jobs stated as DuckDB SQL over the raw feed tables, for tests."""

from __future__ import annotations

from spokeyard.functions import sql_rules as R
from spokeyard.plans.curation_sql import PAYMENT_DEDUP_SQL, RIDER_UPSERT_SQL

_CUR = f"WITH cur AS ({R.CURRENT_TRIPS})"

STATION_DAILY_FLOW_SQL = f"""{_CUR},
ends AS (
  SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, 1 AS dep, 0 AS arr FROM cur
  UNION ALL
  SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM cur)
SELECT station_id, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM ends WHERE station_id IS NOT NULL AND date IS NOT NULL
GROUP BY station_id, date"""

TOP_IMBALANCED_STATIONS_SQL = f"""
SELECT date, CAST(rk AS INTEGER) AS imbalance_rank, station_id, net, departures, arrivals
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY abs(net) DESC, station_id) AS rk
      FROM ({STATION_DAILY_FLOW_SQL}))
WHERE rk <= 5"""

OD_PAIR_STATS_SQL = f"""{_CUR}
SELECT start_station_id, end_station_id, count(*) AS trips, avg(duration) AS avg_duration,
       CAST(list_sort(list(duration) FILTER (WHERE duration IS NOT NULL))[
            CAST(ceil(count(duration) / 2.0) AS INTEGER)] AS INTEGER) AS median_duration
FROM cur WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY 1, 2"""

WEEKDAY_HOUR_PROFILE_SQL = f"""{_CUR}
SELECT CAST(isodow(started_at) AS INTEGER) AS weekday, CAST(hour(started_at) AS INTEGER) AS hour,
       count(*) AS trips, avg(duration) AS avg_duration
FROM cur WHERE started_at IS NOT NULL GROUP BY 1, 2"""

BIKE_TYPE_MONTHLY_USAGE_SQL = f"""{_CUR}
SELECT CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month, rideable_type,
       count(*) AS trips, avg(duration) AS avg_duration
FROM cur WHERE started_at IS NOT NULL GROUP BY 1, 2, 3"""

MEMBERSHIP_MONTHLY_USAGE_SQL = f"""{_CUR}, ups AS ({RIDER_UPSERT_SQL})
SELECT CAST(year(c.started_at) AS INTEGER) AS year, CAST(month(c.started_at) AS INTEGER) AS month, u.is_member,
       count(*) AS trips, CAST(coalesce(sum(c.duration), 0) AS BIGINT) AS total_minutes, avg(c.duration) AS avg_duration
FROM cur c LEFT JOIN ups u ON c.rider_id = u.rider_id
WHERE c.started_at IS NOT NULL GROUP BY 1, 2, 3"""

RIDER_MONTHLY_SUMMARY_SQL = f"""{_CUR}, pay AS ({PAYMENT_DEDUP_SQL}),
rows AS (
  SELECT rider_id, year(started_at) AS y, month(started_at) AS m, 1 AS t, duration AS mins, 0 AS p, CAST(NULL AS DOUBLE) AS a
  FROM cur WHERE rider_id IS NOT NULL AND started_at IS NOT NULL
  UNION ALL
  SELECT rider_id, year(date), month(date), 0, NULL, 1, CAST(amount AS DOUBLE)
  FROM pay WHERE rider_id IS NOT NULL AND date IS NOT NULL)
SELECT rider_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(sum(t) AS BIGINT) AS trips,
       CAST(coalesce(sum(mins), 0) AS BIGINT) AS minutes, CAST(sum(p) AS BIGINT) AS payments,
       coalesce(sum(a), 0.0) AS spend
FROM rows GROUP BY 1, 2, 3"""

RIDER_LIFETIME_SUMMARY_SQL = f"""{_CUR}, pay AS ({PAYMENT_DEDUP_SQL}), ups AS ({RIDER_UPSERT_SQL})
SELECT u.rider_id, u.is_member, coalesce(t.trips, 0) AS trips, CAST(coalesce(t.mins, 0) AS BIGINT) AS total_minutes,
       coalesce(p.spend, 0.0) AS lifetime_spend, t.first_trip_at, t.last_trip_at
FROM ups u
LEFT JOIN (SELECT rider_id, count(*) AS trips, sum(duration) AS mins, min(started_at) AS first_trip_at,
                  max(started_at) AS last_trip_at FROM cur GROUP BY 1) t ON u.rider_id = t.rider_id
LEFT JOIN (SELECT rider_id, sum(CAST(amount AS DOUBLE)) AS spend FROM pay GROUP BY 1) p ON u.rider_id = p.rider_id"""

_MEMBER_RIDING = f"""WITH t AS ({R.SILVER_TRIP}), r AS ({R.SILVER_RIDER}), p AS ({R.SILVER_PAYMENT}),
members AS (SELECT DISTINCT rider_id FROM r WHERE is_member),
rides AS (
  SELECT rider_id, count(*) AS trips, CAST(coalesce(sum({R.duration('started_at', 'ended_at')}), 0) AS BIGINT) AS total_minutes,
         count(DISTINCT (year(started_at), month(started_at))) AS riding_months
  FROM t WHERE started_at IS NOT NULL AND rider_id IN (SELECT rider_id FROM members) GROUP BY 1),
spend AS (SELECT rider_id, sum(CAST(amount AS DOUBLE)) AS lifetime_spend FROM p GROUP BY 1)"""

MEMBER_SPEND_VS_MONTHLY_RIDES_SQL = f"""{_MEMBER_RIDING}
SELECT rides.rider_id, spend.lifetime_spend, rides.trips, rides.riding_months,
       rides.trips / rides.riding_months AS avg_rides_per_month
FROM rides LEFT JOIN spend ON rides.rider_id = spend.rider_id"""

MEMBER_SPEND_VS_MONTHLY_MINUTES_SQL = f"""{_MEMBER_RIDING}
SELECT rides.rider_id, spend.lifetime_spend, rides.total_minutes, rides.riding_months,
       rides.total_minutes / rides.riding_months AS avg_minutes_per_month
FROM rides LEFT JOIN spend ON rides.rider_id = spend.rider_id"""

SPEND_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS payments,
       round(sum(CAST(amount AS DOUBLE)), 2) AS sum_amount
FROM ({R.SILVER_PAYMENT}) GROUP BY 1, 2"""

_COORDS = f"""coords AS (
  SELECT station_id, any_value(lon) AS lon, any_value(lat) AS lat
  FROM (SELECT station_id, {R.decimal('longitude')} AS lon,
               {R.decimal('latitude')} AS lat FROM station_feed)
  GROUP BY station_id
  HAVING count(*) = count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon <> 0 AND lat <> 0)
     AND count(DISTINCT (lon, lat)) = 1)"""

TRIP_DISTANCE_SPEED_SQL = f"""{_CUR}, {_COORDS},
d AS (
  SELECT c.trip_id, c.duration,
         CASE WHEN s.station_id = e.station_id THEN 0.0 ELSE
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(e.lat - s.lat) / 2), 2)
             + cos(radians(s.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.lon - s.lon) / 2), 2)))) END AS distance_km
  FROM cur c JOIN coords s ON c.start_station_id = s.station_id JOIN coords e ON c.end_station_id = e.station_id)
SELECT trip_id, distance_km, CASE WHEN duration > 0 THEN distance_km / (duration / 60.0) END AS speed_kmh FROM d"""

ROUND_TRIP_SHARE_SQL = f"""{_CUR}
SELECT start_station_id AS station_id, count(*) AS trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM cur WHERE start_station_id IS NOT NULL GROUP BY 1"""

ROLLING_STATION_TRIPS_7D_SQL = f"""{_CUR},
daily AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, count(*) AS departures
          FROM cur WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2)
SELECT station_id, date, departures,
       CAST(sum(departures) OVER (PARTITION BY station_id ORDER BY date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS departures_7d
FROM daily"""

RIDER_TRIP_GAPS_SQL = f"""{_CUR},
g AS (SELECT rider_id, (epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY rider_id ORDER BY started_at)))
             / 3600000000.0 AS gap
      FROM cur WHERE rider_id IS NOT NULL AND started_at IS NOT NULL)
SELECT rider_id, count(*) AS trips, avg(gap) AS avg_gap_hours, max(gap) AS max_gap_hours
FROM g GROUP BY 1 HAVING count(*) >= 2"""

TRIP_CHAINS_SQL = f"""{_CUR},
r AS (SELECT *, lag(ended_at) OVER w AS prev_end, lag(end_station_id) OVER w AS prev_station
      FROM cur
      WHERE rider_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
        AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
      WINDOW w AS (PARTITION BY rider_id ORDER BY started_at, trip_id)),
b AS (SELECT *, CASE WHEN start_station_id = prev_station
                      AND epoch(started_at) - epoch(prev_end) BETWEEN 0 AND 1800 THEN 0 ELSE 1 END AS begins
      FROM r),
c AS (SELECT *, sum(begins) OVER (PARTITION BY rider_id ORDER BY started_at, trip_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
      FROM b)
SELECT rider_id, min(started_at) AS chain_start, arg_max(ended_at, (started_at, trip_id)) AS chain_end,
       count(*) AS trips, CAST(sum(duration) AS BIGINT) AS total_minutes
FROM c GROUP BY rider_id, chain HAVING count(*) >= 2"""

STATION_COMPONENTS_SQL = f"""{_CUR},
edges AS (SELECT DISTINCT start_station_id AS a, end_station_id AS b FROM cur
          WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
verts AS (SELECT station_id AS v FROM station_feed WHERE station_id IS NOT NULL
          UNION SELECT a FROM und UNION SELECT b FROM und),
reach AS (SELECT * FROM (WITH RECURSIVE walk(v, u) AS (
            SELECT v, v FROM verts
            UNION SELECT walk.v, und.b FROM walk JOIN und ON walk.u = und.a)
          SELECT * FROM walk)),
comp AS (SELECT v, min(u) AS component FROM reach GROUP BY v)
SELECT v AS station_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""


PEAK_BIKES_IN_USE_SQL = f"""{_CUR},
rides AS (SELECT epoch_ms(started_at) // 60000 AS a, epoch_ms(ended_at) // 60000 AS b FROM cur WHERE ended_at > started_at),
changes AS (SELECT m, sum(d) AS d FROM (SELECT a AS m, 1 AS d FROM rides UNION ALL SELECT b, -1 FROM rides
                                        UNION ALL SELECT a // 1440 * 1440, 0 FROM rides) GROUP BY m),
swept AS (SELECT m, sum(d) OVER (ORDER BY m) AS n FROM changes)
SELECT CAST(to_timestamp(m // 1440 * 86400) AS DATE) AS date, CAST(max(n) AS BIGINT) AS peak_bikes,
       to_timestamp(arg_max(m, (n, -m)) * 60) AS peak_at
FROM swept WHERE m // 1440 IN (SELECT a // 1440 FROM rides) GROUP BY m // 1440"""


SPEND_RESTATEMENTS_SQL = f"""
WITH p AS (SELECT *, CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS m FROM payment_feed),
known AS (SELECT c.m AS closing_month, p.*, row_number() OVER (PARTITION BY c.m, payment_id ORDER BY landed_at DESC) AS rn
          FROM (SELECT DISTINCT m FROM p) c JOIN p ON p.m <= c.m)
SELECT closing_month, CAST(date_trunc('month', {R.iso_date('date')}) AS DATE) AS spend_month, count(*) AS payments,
       coalesce(sum(CAST({R.decimal_float('amount')} AS DOUBLE)), 0.0) AS spend
FROM known WHERE rn = 1 GROUP BY 1, 2"""

_FACTORS = {
    "age": R.whole_years("birthday", "CAST(started_at AS DATE)"), "end_station": "end_station_id", "hour": "hour(started_at)",
    "membership": "is_member", "start_station": "start_station_id", "weekday": "dayname(started_at)",
}

RIDE_TIME_BY_FACTOR_PAIRS_SQL = f"""{_CUR},
known AS (SELECT cur.*, birthday, is_member FROM cur LEFT JOIN (
  SELECT {R.int_id('rider_id')} AS id, arg_max(row({R.iso_date('birthday')}), landed_at)[1] AS birthday,
         arg_max(row({R.flag('is_member')}), landed_at)[1] AS is_member FROM rider_feed GROUP BY 1) r ON cur.rider_id = r.id)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS factor_1, CAST({_FACTORS[a]} AS VARCHAR) AS value_1, '{b}' AS factor_2, CAST({_FACTORS[b]} AS VARCHAR) AS value_2, "
    "count(*) AS trips, avg(duration) AS avg_trip_duration FROM known GROUP BY 2, 4"
    for a in _FACTORS for b in _FACTORS if a < b
)


OPEN_TRIP_RELEASE_SQL = f"""{_CUR},
t AS (SELECT trip_id, rider_id, start_station_id AS s, end_station_id AS e, CAST(started_at AS DATE) AS d,
             CAST(date_trunc('month', started_at) AS DATE) AS m, duration
      FROM cur WHERE started_at IS NOT NULL AND rider_id IS NOT NULL AND start_station_id IS NOT NULL),
one AS (SELECT *, (SELECT count(DISTINCT rider_id) FROM t x WHERE x.s = t.s AND x.e IS NOT DISTINCT FROM t.e AND x.d = t.d) AS n FROM t),
two AS (SELECT * EXCLUDE n, (SELECT count(DISTINCT rider_id) FROM one x WHERE x.n < 5 AND x.s = one.s AND x.e IS NOT DISTINCT FROM one.e AND x.m = one.m) AS n
        FROM one WHERE n < 5),
three AS (SELECT * EXCLUDE n, (SELECT count(DISTINCT rider_id) FROM two x WHERE x.n < 5 AND x.s = two.s AND x.m = two.m) AS n FROM two WHERE n < 5)
SELECT 'day' AS detail, s AS start_station_id, e AS end_station_id, d AS period_start, count(*) AS trips, CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_minutes
FROM one WHERE n >= 5 GROUP BY s, e, d
UNION ALL SELECT 'month', s, e, m, count(*), CAST(coalesce(sum(duration), 0) AS BIGINT) FROM two WHERE n >= 5 GROUP BY s, e, m
UNION ALL SELECT 'station', s, NULL, m, count(*), CAST(coalesce(sum(duration), 0) AS BIGINT) FROM three WHERE n >= 5 GROUP BY s, m"""
