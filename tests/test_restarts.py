"""Streams and merged tables that are stopped, resumed or fed out of order, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from spokeyard import jobs as runnable
from spokeyard import schemas
from spokeyard.plans.pipeline import Warehouse
from spokeyard.sources.storage import RefreshStopped, TableStore
from tests.oracle import assert_same_rows

TRIPS = "trip_id string, rideable_type string, started_at string, ended_at string, start_station_id string, end_station_id string, rider_id string, landed_at timestamp, source_file string"


def trip(trip_id, start, landed, station="S"):
    end = start + dt.timedelta(minutes=10)
    return (trip_id, "bike", f"{start:%d/%m/%Y %H:%M}", f"{end:%d/%m/%Y %H:%M}", station, station, "1", landed, "f")


DAY = dt.datetime(2022, 3, 1, 10)
HOUR = dt.timedelta(hours=1)


def test_a_stop_while_replacing_a_merged_table_loses_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    frame = lambda *rows: spark.createDataFrame(list(rows), "k int, v string")
    assert store.current("t") is None and store.current("p", "k") is None
    store.replace(frame((1, "a")), "t")
    store.replace(frame((1, "a"), (2, "b")), "p", "k")
    store.stop_after = 1
    for name, column in (("t", None), ("p", "k")):
        with pytest.raises(RefreshStopped):
            store.replace(frame((1, "lost")), name, column)
    store.stop_after = None
    assert [tuple(r) for r in store.current("t").collect()] == [(1, "a")]
    assert store.replace(store.current("t").union(frame((3, "c"))), "t").count() == 2
    assert sorted((r.k, r.v) for r in store.replace(frame((2, "new")), "p", "k").collect()) == [(1, "a"), (2, "new")]


def test_rider_jobs_merge_into_the_tables_of_their_root(spark, tmp_path):
    columns = ", ".join(f"{c} string" for c in schemas.feed_columns("rider_feed")) + ", landed_at timestamp, source_file string"
    for number, (rider, name) in enumerate([("1", "Ada"), ("2", "Bo"), ("1", "Eve")]):
        row = (rider, name, "X", "Street 1", "1990-01-01", "2020-01-01", None, "True", DAY + number * HOUR, "f")
        spark.createDataFrame([row], columns).write.parquet(f"{tmp_path}/feed{number}/rider_feed.parquet")
        for _ in range(2):
            current = runnable.rider_upsert(spark, f"{tmp_path}/feed{number}", f"{tmp_path}/warehouse")
            history = runnable.rider_history(spark, f"{tmp_path}/feed{number}", f"{tmp_path}/warehouse")
    assert sorted((r.rider_id, r["first"]) for r in current.collect()) == [(1, "Eve"), (2, "Bo")]
    assert sorted((r.rider_id, r["first"], r.is_current) for r in history.collect()) == [(1, "Ada", False), (1, "Eve", True), (2, "Bo", True)]


def test_refresh_restarts_after_a_write_of_each_layer(spark, odd_dir):
    clean = Warehouse(spark, odd_dir)
    clean.full_refresh()
    expected = {name: clean.store.read(name).collect() for name in schemas.ALL_TABLES}
    stopped = Warehouse(spark, odd_dir)
    # Fifteen empty tables come first, then bronze, silver, dimensions and facts.
    for writes in (17, 21, 25, 29):
        stopped.store.writes, stopped.store.stop_after = 0, writes
        with pytest.raises(RefreshStopped):
            stopped.full_refresh()
    stopped.store.stop_after = None
    stopped.full_refresh()
    for name, rows in expected.items():
        assert_same_rows([tuple(r) for r in stopped.store.read(name).collect()], [tuple(r) for r in rows])
