"""The star schema and the twelve reports on a few made-up feed rows, against rows worked out by hand."""

from __future__ import annotations

import glob
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from spokeyard import schemas
from spokeyard.plans import pipeline

LANDED = datetime(2022, 6, 1)
FEEDS = {
    "trip_feed": """T1,classic_bike,01/03/2021 08:00,01/03/2021 08:10,S1,S2,1
T2,classic_bike,01/03/2021 17:00,01/03/2021 17:10,S2,S1,1
T3,electric_bike,02/03/2021 23:50,03/03/2021 00:20,S1,S3,1
T4,docked_bike,02/03/2021 08:10,02/03/2021 08:00,S3,S9,2
T5,,06/03/2022 08:00,06/03/2022 08:20,S2,,3
T6,classic_bike,garbage,01/03/2021 08:10,S1,S2,99""",
    "payment_feed": "1,2021-03-01,9.0,1\n2,2022-03-01,9.0,1\n3,2021-04-01,4.25,2\n4,2021-12-01,2.5,99\n5,bad,1.0,2\n6,2021-04-01,1e39,4",
    "station_feed": "S1,Lake,-87.625,41.875\nS2,Park,-87.5,41.75\nS3,Lake,-87.75,42.0",
    "rider_feed": """1,Ada,One,1 Main St,2000-03-05,2020-03-01,,True
2,Bo,Two,2 Oak St,1980-01-01,2019-06-01,2021-12-01,False
3,Cy,Three,3 Elm St,1990-07-01,2021-01-01,,True
4,Di,Four,4 Ash St,not-a-date,2021-01-01,,maybe""",
}
day = date.fromisoformat
GOLD = {
    "dim_bike": [(1, None), (2, "classic_bike"), (3, "docked_bike"), (4, "electric_bike")],
    "dim_date": [(1, None), (2, day("2021-03-01")), (3, day("2021-03-02")), (4, day("2021-03-03")), (5, day("2021-04-01")), (6, day("2021-12-01")), (7, day("2022-03-01")), (8, day("2022-03-06"))],
    "dim_time": [(1, None), (2, "00:20"), (3, "08:00"), (4, "08:10"), (5, "08:20"), (6, "17:00"), (7, "17:10"), (8, "23:50")],
    "fact_payment": [(1, 1, 2, 9.0), (2, 1, 7, 9.0), (3, 2, 5, 4.25), (4, 99, 6, 2.5), (5, 2, None, 1.0), (6, 4, 5, None)],
    "fact_trip": [
        ("T1", 1, 2, "S1", "S2", 2, 2, 3, 4, 21, 10), ("T2", 1, 2, "S2", "S1", 2, 2, 6, 7, 21, 10), ("T3", 1, 4, "S1", "S3", 3, 4, 8, 2, 21, 30),
        ("T4", 2, 3, "S3", "S9", 3, 3, 4, 3, 41, -10), ("T5", 3, None, "S2", None, 8, 8, 3, 5, 31, 20), ("T6", 99, 2, "S1", "S2", None, 2, None, 4, None, None),
    ],
}
REPORTS = {
    "duration_by_weekday": [("Monday", 10.0), ("Tuesday", 10.0), ("Sunday", 20.0)],
    "duration_by_hour": [(8, 20 / 3), (17, 10.0), (23, 30.0)],
    "duration_by_start_station": [("Lake", 20.0), ("Park", 15.0), ("Lake", -10.0)],
    "duration_by_end_station": [("Lake", 10.0), ("Park", 10.0), ("Lake", 30.0), (None, -10.0), (None, 20.0)],
    "duration_by_age": [(21, 50 / 3), (31, 20.0), (41, -10.0), (None, None)],
    "duration_by_membership": [(True, 17.5), (False, -10.0), (None, None)],
    "spend_by_month": [("March", 18.0), ("April", 4.25), ("December", 2.5), (None, 1.0)],
    "spend_by_quarter": [(1, 18.0), (2, 4.25), (4, 2.5), (None, 1.0)],
    "spend_by_year": [("2021", 15.75), ("2022", 9.0), (None, 1.0)],
    "spend_by_signup_age": [(20, 18.0), (39, 5.25), (None, 2.5)],
    "member_spend_by_rides": [(1, "March", "2021", 27.0, 2), (3, "March", "2022", None, 1)],
    "member_spend_by_minutes": [(1, "March", "2021", 36.0, 10), (1, "March", "2021", 18.0, 30), (3, "March", "2022", None, 20)],
}


def write_feeds(spark, folder, trips=6):
    for feed, text in FEEDS.items():
        columns = schemas.feed_columns(feed)
        rows = [[x or None for x in line.split(",")] + ["file", LANDED] for line in text.splitlines()]
        rows = rows[:trips] if feed == "trip_feed" else rows
        schema = ", ".join(f"{c} string" for c in columns) + ", source_file string, landed_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{feed}.parquet")
    return str(folder)


def rounded(rows):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows), key=str)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Built where an empty warehouse and one of other feeds stood before."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    pipeline.init_tables(spark, "unused", root)
    other = write_feeds(spark, tmp_path_factory.mktemp("other"), trips=2)
    assert {r.table_name: r.row_count for r in pipeline.gold_build(spark, other, root).collect()}["fact_trip"] == 2
    built = pipeline.Warehouse(spark, write_feeds(spark, tmp_path_factory.mktemp("feeds")), root)
    built.gold_build()
    return built


@pytest.mark.parametrize("name", GOLD)
def test_gold_table(warehouse, name):
    assert rounded(warehouse.store.read(name).collect()) == rounded(GOLD[name])


@pytest.mark.parametrize("name", REPORTS)
def test_report(warehouse, name):
    assert rounded(warehouse.gold_reports()[name].collect()) == rounded(REPORTS[name])


def test_every_stored_column_is_nullable(warehouse):
    for name in schemas.GOLD:
        for path in glob.glob(f"{warehouse.store.path(name)}/*.parquet"):
            assert all(field.nullable for field in pq.read_schema(path)), name
