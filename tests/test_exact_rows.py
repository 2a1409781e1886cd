"""Results worked out by hand on a few made-up rows."""

import io
import zipfile
from datetime import date, datetime

import pytest

from spokeyard import functions as fn
from spokeyard.plans import analytics
from spokeyard.plans.incremental import IncrementalTripLoad
from spokeyard.sources.archives import archive_lines
from spokeyard.sources.storage import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_far_end_time_and_trailing_line_break_give_null(spark):
    times = spark.createDataFrame([("01/02/2021 10:00", "01/02/9021 10:00"), ("01/02/2021 10:00", "01/02/2021 10:07\n")], "a string, b string")
    assert rows(times.select(fn.duration_minutes(fn.parse_trip_time("a"), fn.parse_trip_time("b")))) == [(None,), (None,)]


def test_good_members_survive_a_damaged_one(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("a.csv", "one\ntwo\n")
        archive.writestr("b.csv", "damaged text")
        archive.writestr("c.csv", "three")
    broken = buffer.getvalue().replace(b"damaged", b"DAMAGED")
    archives = spark.createDataFrame([("x.zip", bytearray(broken)), ("y.zip", bytearray(b"no zip"))], "path string, content binary")
    lines = archive_lines(archives).collect()
    assert sorted((r.member, r.line_no, r.value) for r in lines if r.error is None) == [("a.csv", 1, "one"), ("a.csv", 2, "two"), ("c.csv", 1, "three")]
    assert sorted((r.path, r.member) for r in lines if r.error) == [("x.zip", "b.csv"), ("y.zip", None)]


def test_day_delivered_in_two_parts_is_loaded_whole(spark, tmp_path):
    schema = "trip_id string, rideable_type string, started_at string, ended_at string, start_station_id string, end_station_id string, rider_id string, source_file string, landed_at timestamp"
    trip = lambda key, hour: (key, "classic_bike", "01/02/2021 10:00", "01/02/2021 10:30", "s", "e", "1", "f", datetime(2021, 2, 2, hour))
    load = IncrementalTripLoad(TableStore(spark, str(tmp_path)), buckets=4)
    load.run(spark.createDataFrame([trip("A", 8)], schema))
    # B lands later the same day, C at the same instant as A.
    feed = spark.createDataFrame([trip("A", 8), trip("B", 20), trip("C", 8)], schema)
    assert sorted(r.trip_id for r in load.run(feed).collect()) == ["A", "B", "C"]
    assert load.pending(feed).count() == 0


def test_distance_uses_full_precision(spark):
    stations = spark.createDataFrame([("a", "-87.612345678", "41.9"), ("b", "-87.612345678", "41.900001")], "station_id string, longitude string, latitude string")
    trips = spark.createDataFrame([("t", "a", "b", 6)], "trip_id string, start_station_id string, end_station_id string, duration int")
    # A millionth of a degree along a meridian of a sphere of 6371 km.
    assert analytics.trip_distance_speed(trips, stations).first().distance_km == pytest.approx(1e-6 * 3.141592653589793 / 180 * 6371, rel=1e-4)


def test_refunds_per_month(spark):
    payments = spark.createDataFrame(
        [(date(2021, 2, 3), 10.0), (date(2021, 2, 9), -4.0), (date(2021, 3, 1), -2.0), (None, None)], "date date, amount float"
    )
    assert rows(analytics.payment_refunds_monthly(payments)) == [(2021, 2, 1, -4.0, 10.0, 0.4), (2021, 3, 1, -2.0, 0.0, None), (None, None, 0, 0.0, 0.0, None)]


def test_station_hours(spark):
    at = lambda hour: datetime(2021, 2, 1, hour)
    trips = spark.createDataFrame([("a", "a", at(9), at(9)), ("a", None, at(9), at(10)), ("b", "a", None, at(10))], "start_station_id string, end_station_id string, started_at timestamp, ended_at timestamp")
    assert rows(analytics.station_hourly_utilization(trips)) == [("a", 10, 0, 1), ("a", 9, 2, 1)]


def test_churned_riders(spark):
    day = lambda month, d: datetime(2022, month, d)
    trips = spark.createDataFrame(
        [(1, day(1, 1), day(1, 2)), (2, day(4, 1), day(4, 2)), (3, day(1, 2), day(1, 3)), (4, day(12, 1), day(4, 2)), (None, day(4, 1), day(4, 2))],
        "rider_id int, started_at timestamp, landed_at timestamp",
    )
    riders = spark.createDataFrame([(1, True, date(2020, 5, 1)), (2, True, date(2020, 6, 1)), (4, True, None)], "rider_id int, is_member boolean, account_start date")
    # 1 April is 90 days after 1 January, and 89 after 2 January.
    assert rows(analytics.rider_churn(trips, riders)) == [(None, None, 1, 0, 0.0), (True, 2020, 2, 0, 0.0)]
    assert rows(analytics.rider_churn(trips, riders, days=89)) == [(None, None, 1, 0, 0.0), (True, 2020, 2, 1, 0.5)]
