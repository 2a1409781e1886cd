"""The silver tables, the gold model and the twelve reports stated as DuckDB
SQL directly over the raw feed tables, with the plain joins (including the
trip-by-payment pairing the member-spend figures are defined by).  Tests
compare the Spark jobs with these."""

from __future__ import annotations

from spokeyard.functions import sql_rules as R

SILVER_TRIP_SQL = R.SILVER_TRIP
SILVER_PAYMENT_SQL = R.SILVER_PAYMENT
SILVER_STATION_SQL = R.SILVER_STATION
SILVER_RIDER_SQL = R.SILVER_RIDER

_SILVER = f"""
silver_trip AS ({R.SILVER_TRIP}),
silver_payment AS ({R.SILVER_PAYMENT}),
silver_station AS ({R.SILVER_STATION}),
silver_rider AS ({R.SILVER_RIDER})"""

_DIMS = f"""{_SILVER},
dim_bike AS (
  SELECT CAST(row_number() OVER (ORDER BY rideable_type NULLS FIRST) AS INTEGER) AS bike_id, rideable_type
  FROM (SELECT DISTINCT rideable_type FROM silver_trip)),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST) AS INTEGER) AS date_id, date
  FROM (SELECT CAST(started_at AS DATE) AS date FROM silver_trip
        UNION SELECT CAST(ended_at AS DATE) FROM silver_trip
        UNION SELECT date FROM silver_payment)),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY time NULLS FIRST) AS INTEGER) AS time_id, time
  FROM (SELECT strftime(started_at, '%H:%M') AS time FROM silver_trip
        UNION SELECT strftime(ended_at, '%H:%M') FROM silver_trip)),
dim_station AS (SELECT * FROM silver_station),
dim_rider AS (SELECT * FROM silver_rider)"""

_FACTS = f"""{_DIMS},
fact_trip AS (
  SELECT t.trip_id, t.rider_id, b.bike_id, t.start_station_id, t.end_station_id,
         sd.date_id AS started_at_date_id, ed.date_id AS ended_at_date_id,
         st.time_id AS started_at_time_id, et.time_id AS ended_at_time_id,
         {R.whole_years('r.birthday', 'CAST(t.started_at AS DATE)')} AS rider_age,
         {R.duration('t.started_at', 't.ended_at')} AS trip_duration
  FROM silver_trip t
  LEFT JOIN dim_bike b ON t.rideable_type = b.rideable_type
  LEFT JOIN dim_date sd ON CAST(t.started_at AS DATE) = sd.date
  LEFT JOIN dim_date ed ON CAST(t.ended_at AS DATE) = ed.date
  LEFT JOIN dim_time st ON strftime(t.started_at, '%H:%M') = st.time
  LEFT JOIN dim_time et ON strftime(t.ended_at, '%H:%M') = et.time
  LEFT JOIN silver_rider r ON t.rider_id = r.rider_id),
fact_payment AS (
  SELECT p.payment_id, p.rider_id, d.date_id, p.amount
  FROM silver_payment p LEFT JOIN dim_date d ON p.date = d.date)"""

DIM_BIKE_SQL = f"WITH {_DIMS} SELECT * FROM dim_bike"
DIM_DATE_SQL = f"WITH {_DIMS} SELECT * FROM dim_date"
DIM_TIME_SQL = f"WITH {_DIMS} SELECT * FROM dim_time"
DIM_STATION_SQL = R.SILVER_STATION
DIM_RIDER_SQL = R.SILVER_RIDER
FACT_TRIP_SQL = f"WITH {_FACTS} SELECT * FROM fact_trip"
FACT_PAYMENT_SQL = f"WITH {_FACTS} SELECT * FROM fact_payment"

DURATION_BY_WEEKDAY_SQL = f"""WITH {_FACTS}
SELECT dayname(d.date) AS day_of_week, avg(f.trip_duration) AS avg_trip_duration
FROM fact_trip f JOIN dim_date d ON f.started_at_date_id = d.date_id
GROUP BY 1"""

DURATION_BY_HOUR_SQL = f"""WITH {_FACTS}
SELECT CAST(substr(t.time, 1, 2) AS INTEGER) AS hour_of_day, avg(f.trip_duration) AS average_trip_duration_minutes
FROM fact_trip f JOIN dim_time t ON f.started_at_time_id = t.time_id
GROUP BY 1"""

DURATION_BY_START_STATION_SQL = f"""WITH {_FACTS}
SELECT s.name AS start_station, a.avg_trip_duration
FROM (SELECT start_station_id, avg(trip_duration) AS avg_trip_duration FROM fact_trip GROUP BY 1) a
LEFT JOIN dim_station s ON a.start_station_id = s.station_id"""

DURATION_BY_END_STATION_SQL = f"""WITH {_FACTS}
SELECT s.name AS end_station, a.avg_trip_duration
FROM (SELECT end_station_id, avg(trip_duration) AS avg_trip_duration FROM fact_trip GROUP BY 1) a
LEFT JOIN dim_station s ON a.end_station_id = s.station_id"""

DURATION_BY_AGE_SQL = f"""WITH {_FACTS}
SELECT rider_age, avg(trip_duration) AS avg_trip_duration FROM fact_trip GROUP BY 1"""

DURATION_BY_MEMBERSHIP_SQL = f"""WITH {_FACTS}
SELECT r.is_member, avg(f.trip_duration) AS avg_trip_duration
FROM fact_trip f LEFT JOIN dim_rider r ON f.rider_id = r.rider_id
GROUP BY 1"""

_SPEND = f"""WITH {_FACTS},
pay AS (SELECT p.amount, d.date FROM fact_payment p LEFT JOIN dim_date d ON p.date_id = d.date_id)"""

SPEND_BY_MONTH_SQL = f"""{_SPEND}
SELECT monthname(date) AS month, round(sum(CAST(amount AS DOUBLE)), 2) AS sum_amount FROM pay GROUP BY 1"""

SPEND_BY_QUARTER_SQL = f"""{_SPEND}
SELECT CAST(quarter(date) AS INTEGER) AS quarter, round(sum(CAST(amount AS DOUBLE)), 2) AS sum_amount FROM pay GROUP BY 1"""

SPEND_BY_YEAR_SQL = f"""{_SPEND}
SELECT strftime(date, '%Y') AS year, round(sum(CAST(amount AS DOUBLE)), 2) AS sum_amount FROM pay GROUP BY 1"""

SPEND_BY_SIGNUP_AGE_SQL = f"""WITH {_FACTS}
SELECT {R.whole_years('r.birthday', 'r.account_start')} AS age_at_start,
       round(sum(CAST(p.amount AS DOUBLE)), 2) AS sum_amount
FROM fact_payment p LEFT JOIN dim_rider r ON p.rider_id = r.rider_id
GROUP BY 1"""

_MEMBER_PAIRS = f"""WITH {_FACTS},
member_trips AS (
  SELECT f.rider_id, d.date, f.trip_duration
  FROM fact_trip f
  LEFT JOIN dim_date d ON f.started_at_date_id = d.date_id
  JOIN dim_rider r ON f.rider_id = r.rider_id
  WHERE r.is_member),
pairs AS (
  SELECT t.rider_id, t.date, t.trip_duration, CAST(p.amount AS DOUBLE) AS amount
  FROM member_trips t LEFT JOIN fact_payment p ON t.rider_id = p.rider_id)"""

MEMBER_SPEND_BY_RIDES_SQL = f"""{_MEMBER_PAIRS}
SELECT rider_id, month, year, avg(day_total) AS sum_amount_till_now, count(*) AS number_of_rides
FROM (SELECT rider_id, date, monthname(date) AS month, strftime(date, '%Y') AS year, sum(amount) AS day_total
      FROM pairs GROUP BY rider_id, date, month, year)
GROUP BY rider_id, month, year"""

MEMBER_SPEND_BY_MINUTES_SQL = f"""{_MEMBER_PAIRS}
SELECT rider_id, month, year, sum_amount_till_now, CAST(sum(trip_duration) AS BIGINT) AS sum_trip_duration
FROM (SELECT rider_id, monthname(date) AS month, strftime(date, '%Y') AS year, trip_duration,
             sum(amount) AS sum_amount_till_now
      FROM pairs GROUP BY rider_id, month, year, trip_duration)
GROUP BY rider_id, month, year, sum_amount_till_now"""
