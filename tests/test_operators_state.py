"""Operators on small made-up rows, and jobs that keep state across runs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from spokeyard import schemas
from spokeyard.operators.surrogate import dense_ids
from spokeyard.plans import analytics, checks, curation
from spokeyard.plans.incremental import IncrementalTripLoad
from spokeyard.plans.pipeline import Warehouse, refresh_restart
from spokeyard.session import new_work_root
from spokeyard.sources.feeds import Feeds
from spokeyard.sources.storage import RefreshStopped, TableStore
from tests.oracle import assert_same_rows


def test_dense_ids_are_dense_sorted_and_null_first(spark):
    values = ["b", None, "a", "b", "Z", "é", None, "aa"] * 50
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = sorted((r.id, r.v) for r in dense_ids(df, "v", "id", partitions=4).collect())
    assert got == [(1, None), (2, "Z"), (3, "a"), (4, "aa"), (5, "b"), (6, "é")]


def _trip_rows(spark, rows):
    return spark.createDataFrame(
        rows, "rider_id int, trip_id string, started_at timestamp, ended_at timestamp, "
              "start_station_id string, end_station_id string, duration int",
    )


def test_trip_chains_link_across_midnight_and_break_on_gaps(spark):
    t = dt.datetime
    # Made-up rides of two riders.
    rows = [
        (1, "a", t(2022, 1, 1, 23, 30), t(2022, 1, 1, 23, 50), "S1", "S2", 20),
        (1, "b", t(2022, 1, 2, 0, 10), t(2022, 1, 2, 0, 30), "S2", "S3", 20),   # continues over midnight
        (1, "c", t(2022, 1, 2, 1, 10), t(2022, 1, 2, 1, 20), "S3", "S4", 10),   # 40 minutes later: new chain
        (1, "d", t(2022, 1, 2, 1, 30), t(2022, 1, 2, 1, 40), "S4", "S1", 10),
        (1, "e", t(2022, 1, 2, 1, 45), t(2022, 1, 2, 1, 50), "S9", "S1", 5),    # wrong station: new chain
        (2, "f", t(2022, 1, 3, 9, 0), t(2022, 1, 3, 9, 5), "S1", "S2", 5),
        (2, "g", t(2022, 1, 3, 9, 5), t(2022, 1, 3, 9, 9), "S2", "S2", 4),      # starts exactly at the end
    ]
    got = sorted(tuple(r) for r in analytics.trip_chains(_trip_rows(spark, rows)).collect())
    assert got == [
        (1, t(2022, 1, 1, 23, 30), t(2022, 1, 2, 0, 30), 2, 40),
        (1, t(2022, 1, 2, 1, 10), t(2022, 1, 2, 1, 40), 2, 20),
        (2, t(2022, 1, 3, 9, 0), t(2022, 1, 3, 9, 9), 2, 9),
    ]


def test_trip_chains_equal_a_walk_over_each_riders_rides(spark):
    """Made-up rides crowded into a few hours, many with equal starts; some end before they start."""
    draw = random.Random(7)
    start = dt.datetime(2022, 1, 1, 22)
    rows = []
    for i in range(1500):
        started = start + dt.timedelta(minutes=draw.randrange(0, 600))
        minutes = draw.choice([-5, 0, 5, 10, 20, 45, 90])
        rows.append((draw.randrange(1, 12), f"t{i:04d}", started, started + dt.timedelta(minutes=minutes),
                     draw.choice("AB"), draw.choice("AB"), minutes))
    rows += [(None, "n1", start, start, "A", "A", 0), (1, "n2", None, start, "A", "A", None),
             (1, "n3", start, None, "A", "A", None), (1, "n4", start, start, None, "A", 0), (1, "n5", start, start, "A", None, 0)]
    chains = []
    last = None
    for ride in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2], r[1])):
        rider, _, started, ended, origin, target, minutes = ride
        waited = last and (started - last[3]).total_seconds() / 60
        if last and last[0] == rider and last[5] == origin and 0 <= waited <= 30:
            chains[-1][2:] = [ended, chains[-1][3] + 1, chains[-1][4] + minutes]
        else:
            chains.append([rider, started, ended, 1, minutes])
        last = ride
    want = sorted(tuple(c) for c in chains if c[3] > 1)
    assert len(want) > 100
    assert sorted(tuple(r) for r in analytics.trip_chains(_trip_rows(spark, rows)).collect()) == want


def test_trip_chains_shuffle_rides_once_and_hours_once(spark):
    rides = _trip_rows(spark, [(1, "a", dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1), "S1", "S2", 0)])
    plan = analytics.trip_chains(rides)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert "Join" not in plan


def test_rider_trip_gaps_with_equal_starts(spark):
    t = dt.datetime
    rows = [
        (1, "a", t(2022, 1, 1, 8, 0), None, None, None, None),
        (1, "b", t(2022, 1, 1, 8, 0), None, None, None, None),
        (1, "c", t(2022, 1, 1, 11, 0), None, None, None, None),
        (2, "d", t(2022, 1, 1, 8, 0), None, None, None, None),
    ]
    got = [tuple(r) for r in analytics.rider_trip_gaps(_trip_rows(spark, rows)).collect()]
    assert got == [(1, 3, 1.5, 3.0)]


def test_refresh_after_a_stop_equals_a_clean_refresh(spark, odd_dir):
    clean = Warehouse(spark, odd_dir)
    clean.full_refresh()
    restarted = refresh_restart(spark, odd_dir).collect()
    assert {r.table_name for r in restarted} == set(schemas.ALL_TABLES)
    stopped = Warehouse(spark, odd_dir)
    stopped.store.stop_after = 9
    try:
        stopped.full_refresh()
    except RefreshStopped:
        pass
    stopped.store.stop_after = None
    stopped.full_refresh()
    for name in schemas.ALL_TABLES:
        assert_same_rows([tuple(r) for r in stopped.store.read(name).collect()],
                         [tuple(r) for r in clean.store.read(name).collect()])


def test_rider_upsert_rerun_changes_nothing(spark, odd_dir):
    riders = Feeds(spark, odd_dir).rider
    once = curation.upsert_riders(riders)
    twice = curation.upsert_riders(riders, once)
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])


def test_incremental_load_survives_a_restart(spark, odd_dir):
    trips = Feeds(spark, odd_dir).trip
    store = TableStore(spark, new_work_root(spark, "incremental-test"))
    load = IncrementalTripLoad(store)
    load.run(trips, max_batches=40)
    load.run(trips, max_batches=40)
    final = load.run(trips)
    assert load.pending(trips).count() == 0
    expected = curation.current_trips(trips).select(
        "trip_id", "rideable_type", "started_at", "ended_at", "start_station_id", "end_station_id",
        "rider_id", "landed_at", F.col("duration").alias("trip_duration"))
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_checks_report_passes_and_failures(spark):
    good = spark.createDataFrame([(i,) for i in range(4)], "quarter int")
    bad = spark.createDataFrame([(i,) for i in range(5)], "quarter int")
    rows = checks.row_count_checks({"spend_by_quarter": good, "other": bad},
                                   [("spend_by_quarter", "=", 4), ("other", "<=", 4)]).collect()
    assert [(r.check_name, r.observed, r.passed) for r in rows] == [("spend_by_quarter", 4, True), ("other", 5, False)]
    empty = spark.createDataFrame([], "rider_age int")
    ext = checks.extreme_checks({"r": empty}, [("max_age", "r", "rider_age", "max", "<=", 71.0)]).collect()
    assert ext[0].observed is None and ext[0].passed is False
    pay = spark.createDataFrame([(1.5,), (None,), (2.25,)], "amount float")
    assert checks.control_total_check(pay, expected=3.75).first().passed
    assert not checks.control_total_check(pay, expected=3.76).first().passed


def test_schema_check_flags_a_changed_table(spark):
    declared = {"dim_time": schemas.DIM_TIME}
    same = spark.createDataFrame([], schemas.DIM_TIME)
    changed = spark.createDataFrame([], "time_id bigint, time string")
    assert checks.schema_checks(spark, {"dim_time": same}, declared).first().passed
    assert not checks.schema_checks(spark, {"dim_time": changed}, declared).first().passed


def test_incremental_merge_rewrites_only_touched_buckets(spark, odd_dir):
    import os

    trips = Feeds(spark, odd_dir).trip
    store = TableStore(spark, new_work_root(spark, "incremental-buckets"))
    load = IncrementalTripLoad(store)
    days = load.pending(trips).count()
    load.run(trips, max_batches=days - 1)

    def listing():
        files = {}
        for path in store.current(load.table, "_bucket").inputFiles():
            files.setdefault(path.split("_bucket=")[1].split("/")[0], set()).add(os.path.basename(path))
        return files

    before = listing()
    load.run(trips)
    after = listing()
    unchanged = [b for b in before if after.get(b) == before[b]]
    assert 0 < len(unchanged) < len(after)


def test_quarantine_passing_rows_equal_their_silver_typing(spark, odd_dir):
    from spokeyard.plans import silver

    feeds = Feeds(spark, odd_dir)
    annotated = curation.annotate_trips(feeds.trip, feeds.station, feeds.rider)
    passing = annotated.where(F.size("reasons") == 0)
    typed = passing.select("typed.*")
    again = silver.type_trips(passing.drop("typed", "reasons"))
    assert typed.schema == again.schema
    assert_same_rows([tuple(r) for r in typed.collect()], [tuple(r) for r in again.collect()])
