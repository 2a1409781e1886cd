"""Work that large tables must be spared: shuffles, copies and steps repeated for each row."""

from __future__ import annotations

import datetime as dt


from spokeyard import schemas
from spokeyard.plans import analytics, curation
from spokeyard.plans.clustering import file_ranges
from spokeyard.plans.compare import BUCKET_COL, ComparableTables
from spokeyard.session import new_work_root
from spokeyard.sources.storage import TableStore


def plan(rows) -> str:
    return rows._jdf.queryExecution().toString().split("== Physical Plan ==")[1]


def test_file_names_are_cut_from_paths_once_per_file(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "started_at_date_id int, start_station_id string")
    rows.coalesce(1).write.parquet(f"{tmp_path}/_cell=0")
    ranges = file_ranges(spark.read.parquet(str(tmp_path)))
    found = ranges.first()
    assert found.file.startswith("_cell=0/part-") and found[1:] == (2, 1, 2, "a", "a")
    assert "(input_file_name()" not in ranges._jdf.queryExecution().optimizedPlan().toString()


def test_duplicate_trips_are_counted_with_one_shuffle(spark):
    day = dt.datetime(2022, 1, 1)
    columns = schemas.feed_columns("trip_feed") + ["source_file", "landed_at"]
    # Made-up deliveries: a null, an empty text and a repeat.
    rows = [("a", x, "1", "2", "s", "t", "7", file, day) for x, file in ((None, "f"), ("", "f"), (None, "g"))] + [("b", "x", "1", "2", "s", "t", "7", "f", day)]
    found = curation.duplicate_trips(spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c == 'landed_at' else 'string'}" for c in columns)))
    assert plan(found).count("Exchange hashpartitioning") == 1 and "Expand" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("a", 3, 2, 2, day, day)]


def test_compared_tables_are_stored_by_the_tasks_that_hold_them(spark):
    tables = ComparableTables(TableStore(spark, new_work_root(spark, "compared")), buckets=2)
    tables.write(spark.range(1000).repartition(4), "numbers", "id")
    stored = tables.store.current("numbers", BUCKET_COL)
    assert stored.count() == 1000 and len(stored.inputFiles()) == 8


def test_rides_are_grouped_by_rider_and_one_value_for_the_month(spark):
    trips = spark.createDataFrame([(1, dt.datetime(2022, m, 1), dt.datetime(2022, m, 1, 0, 5)) for m in (1, 1, 2)], "rider_id int, started_at timestamp, ended_at timestamp")
    riders, payments = spark.createDataFrame([(1, True)], "rider_id int, is_member boolean"), spark.createDataFrame([(1, 2.5)], "rider_id int, amount float")
    found = analytics.member_monthly_riding(trips, riders, payments)
    assert found.select("trips", "total_minutes", "riding_months", "lifetime_spend").first() == (3, 15, 2, 2.5)
    assert "_month" in plan(found)


def test_members_are_picked_after_their_rides_are_added_up(spark, tmp_path):
    starts = [dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 31), dt.datetime(2022, 12, 1), dt.datetime(2023, 1, 1)]
    trips = spark.createDataFrame([(r, s, s) for r in (1, 2) for s in starts], "rider_id int, started_at timestamp, ended_at timestamp")
    # From a file, so that Spark knows how small the table is.
    spark.createDataFrame([(1, True), (1, True), (2, False)], "rider_id int, is_member boolean").write.parquet(f"{tmp_path}/riders")
    riders = spark.read.parquet(f"{tmp_path}/riders")
    found = analytics.member_spend_vs_monthly_rides(trips, riders, spark.createDataFrame([], "rider_id int, amount float"))
    assert [tuple(r) for r in found.collect()] == [(1, None, 4, 3, 4 / 3)]
    steps = found._jdf.queryExecution().optimizedPlan().toString()
    assert steps.rindex("Join ") < steps.index("Aggregate ")
