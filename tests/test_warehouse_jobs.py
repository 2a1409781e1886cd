"""Jobs that keep, check and change a stored warehouse, on made-up rows worked out by hand."""

from __future__ import annotations

import glob
import os
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokeyard import schemas
from spokeyard.operators.asof import join_as_of
from spokeyard.plans import analytics, landed
from spokeyard.plans.clustering import file_ranges, write_clustered
from spokeyard.plans.compare import ComparableTables, differences, differing_buckets
from spokeyard.plans.delivery import AuditedTripLoad
from spokeyard.plans.privacy import erase_riders
from spokeyard.plans.profile import profile_feed
from spokeyard.sources.storage import RefreshStopped, TableStore


def feed(spark, name, rows, file="f"):
    """Feed rows from (fields in order..., landing hour); missing fields are NULL."""
    columns = schemas.feed_columns(name)
    schema = ", ".join(f"{c} string" for c in columns) + ", source_file string, landed_at timestamp"
    filled = [(*row[:-1], *[None] * (len(columns) + 1 - len(row)), file, datetime(2022, 1, 1) + timedelta(hours=row[-1])) for row in rows]
    return spark.createDataFrame(filled, schema)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_version_in_force_at_each_time(spark):
    at = lambda d, h=0: datetime(2022, 3, d, h)
    facts = spark.createDataFrame(
        [("early", 1, at(1, 5)), ("same", 1, at(1, 6)), ("later", 1, at(1, 9)), ("next day", 1, at(2)), ("after", 1, at(9)), ("unknown", 2, at(3)), ("no rider", None, at(3)), ("no time", 1, None)],
        "name string, rider int, start timestamp",
    )
    versions = spark.createDataFrame([(1, at(1, 6), True), (1, at(1, 8), None), (1, at(5), False), (None, at(1), True)], "rider int, since timestamp, member boolean")
    found = {r.name: (r.member, r.since) for r in join_as_of(facts, versions, "rider", "start", "since").collect()}
    nothing = (None, None)
    # The version of 8 o'clock has no flag, and the one before doesn't fill it.
    assert found == {
        "early": nothing, "same": (True, at(1, 6)), "later": (None, at(1, 8)), "next day": (None, at(1, 8)), "after": (False, at(5)),
        "unknown": nothing, "no rider": nothing, "no time": nothing,
    }


def test_peak_of_bikes_in_use(spark):
    at = lambda d, h, m=0: datetime(2022, 3, d, h, m)
    trips = spark.createDataFrame([
        (at(1, 8), at(1, 9)), (at(1, 8, 30), at(1, 8, 40)), (at(1, 9), at(1, 10)), (at(1, 22), at(3, 7)), (at(1, 23), at(2, 1)),
        (at(2, 12), at(2, 13)), (at(5, 1), at(5, 1)), (at(6, 2), None), (at(7, 3), at(7, 2)), (at(8, 0), at(8, 0, 1)),
    ], "started_at timestamp, ended_at timestamp")
    # No ride starts on the third; the ride that ends at nine makes room for the one that starts then.
    assert rows(analytics.peak_bikes_in_use(trips)) == [
        (date(2022, 3, 1), 2, at(1, 8, 30)), (date(2022, 3, 2), 2, at(2, 0)), (date(2022, 3, 8), 1, at(8, 0)),
    ]


FIRST = [("A", "road", "01/01/2022 08:00", "01/01/2022 08:10", "s", "e", "1", 0), ("B", "cargo", "02/01/2022 08:00", "bad", "s", "e", "2", 0)]
LATER = [("B", "air", "02/01/2022 07:00", "02/01/2022 08:00", "s", "e", "2", 5), ("C", None, "31/12/2021 08:10", None, None, None, None, 6)]


def test_held_files_are_published_once_cleared(spark, tmp_path):
    good = feed(spark, "trip_feed", [("A", 0), ("A", 0), ("B", 0)], "good")
    short = feed(spark, "trip_feed", [("B", 5), ("C", 5)], "short")
    quiet = feed(spark, "trip_feed", [("D", 1)], "quiet")
    manifest = lambda *claims: spark.createDataFrame(list(claims), "source_file string, record_count long")
    load = AuditedTripLoad(TableStore(spark, str(tmp_path)))
    claims = [("good", 3), ("good", 3), ("short", 3), ("never sent", 1)]
    seen = lambda df: sorted((r.trip_id, r.source_file) for r in df.collect())
    for _ in range(2):
        assert seen(load.run(good.union(short).union(quiet), manifest(*claims))) == [("A", "good"), ("B", "good")]
        assert seen(load.store.current("trip_held")) == [("B", "short"), ("C", "short"), ("D", "quiet")]
    # The short file comes whole, and the quiet one is announced.
    whole = feed(spark, "trip_feed", [("B", 5), ("C", 5), ("E", 5)], "short")
    assert seen(load.run(whole, manifest(*claims, ("quiet", 1)))) == [("A", "good"), ("B", "short"), ("C", "short"), ("D", "quiet"), ("E", "short")]
    assert load.store.current("trip_held").count() == 0


def test_erased_riders_are_gone_from_every_file(spark, tmp_path):
    typed = "rider_id int, first string, last string, address string, birthday date, account_start date, account_end date, is_member boolean"
    gone = lambda end: (1, "Gonzo", "Vanish", "9 Lost Rd", date(1990, 1, 1), date(2020, 1, 1), end, True)
    stays = (2, "Stay", "Here", "1 Home St", None, None, date(2022, 1, 1), False)
    nobody = (None, "No", "Id", None, None, None, None, None)
    store = TableStore(spark, str(tmp_path))
    history = spark.createDataFrame([gone(None), gone(date(2021, 12, 31)), stays, nobody], typed)
    text = history.select(*(F.col(c).cast("string") for c in history.columns)).withColumn("rider_id", F.concat(F.lit(" "), "rider_id"))
    store.write(text, "bronze_rider")
    store.write(history, "dim_rider")
    store.replace(history, "rider_current")
    store.replace(history.limit(0), "rider_current")

    def stored():
        found = [r for path in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True) for r in pq.read_table(path).to_pylist()]
        return sum(r.get("first") == "Gonzo" or r.get("address") == "9 Lost Rd" for r in found), sum(r.get("first") == "Stay" for r in found)

    assert stored() == (6, 3)
    current = spark.createDataFrame([gone(date(2021, 12, 31)), stays], typed)
    for writes in (1, 2, 3):
        store.writes, store.stop_after = 0, writes
        with pytest.raises(RefreshStopped):
            erase_riders(store, current, "2022-01-01")
    store.stop_after = None
    for _ in range(2):
        assert len(erase_riders(store, current, "2022-01-01")) == 4
        assert stored() == (0, 3)
    blank = lambda end: (1, None, None, None, None, date(2020, 1, 1), end, True)
    assert rows(store.read("dim_rider")) == sorted([blank(None), blank(date(2021, 12, 31)), stays, nobody], key=str)
    assert {os.path.basename(p) for p in glob.glob(f"{tmp_path}/*")} == {"bronze_rider", "dim_rider", "rider_current", "rider_current_versions"}


def test_profile_of_a_feed(spark):
    payments = feed(spark, "payment_feed", [("1", "2022-01-01", "3.5", " 1", 0), ("1", "bad", "", "é" * 3, 0), ("1", "Bad", None, None, 0), ("1", "bad", "1e39", None, 0)])
    found = {r.column_name: tuple(r)[2:] for r in profile_feed(payments, "payment_feed").collect()}
    assert found == {"payment_id": (4, 0, 1, 0, 1), "date": (4, 0, 3, 3, 10), "amount": (4, 1, 3, 2, 4), "rider_id": (4, 2, 2, 1, 3)}
    assert {tuple(r)[2:] for r in profile_feed(payments.limit(0), "payment_feed").collect()} == {(0, 0, 0, 0, None)}


def test_differences_read_only_unequal_buckets(spark, tmp_path, capsys):
    schema = "k string, n double, t string"
    base = [(str(i), float(i), None) for i in range(200)]
    sides = []
    for name, changed in (("one", base[1:]), ("two", [*base[:100], ("100", -0.0, "x"), *base[101:], ("new", None, None)])):
        side = ComparableTables(TableStore(spark, f"{tmp_path}/{name}"), buckets=32)
        side.write(spark.createDataFrame(changed, schema), "t", "k")
        side.write(spark.createDataFrame([("a", 0.0 if name == "one" else -0.0, "")], schema), "same", "k")
        side.write(spark.createDataFrame([("z", 1.0, "")] if name == "two" else [], schema), "grown", "k")
        sides.append(side)
    keys = {"t": "k", "same": "k", "grown": "k"}
    found = differences(*sides, keys)
    assert rows(found) == sorted([("t", "0", "added", None), ("t", "100", "changed", ["n", "t"]), ("t", "new", "added", None), ("grown", "z", "added", None)], key=str)
    swapped = {(r.row_key, r.change) for r in differences(*sides[::-1], keys).collect()}
    assert swapped == {("0", "removed"), ("100", "changed"), ("new", "removed"), ("z", "removed")}
    assert differences(sides[0], sides[0], keys).count() == 0
    assert len(differing_buckets(*sides, "t")) <= 3 and differing_buckets(*sides, "same") == []
    found.explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert scans and all(re.search(r"PartitionFilters: \[[^\]]*_bucket", line) for line in scans)


def test_filters_on_the_clustered_fact_read_few_files(spark, tmp_path):
    # A station with a fifth of all trips, trips without a station, and a busy day.
    fact = spark.range(20_000).select(
        F.concat(F.lit("T"), "id").alias("trip_id"), F.when(F.col("id") % 6 == 0, 1).otherwise(F.col("id") * 7 % 300).cast("int").alias("started_at_date_id"),
        F.when(F.col("id") % 5 == 0, "hub").when(F.col("id") % 19 == 0, None).otherwise(F.concat(F.lit("S"), F.col("id") * 31 % 150)).alias("start_station_id"),
    )
    stored = write_clustered(fact, TableStore(spark, str(tmp_path)))
    assert rows(stored.select(*fact.columns)) == rows(fact)
    files = file_ranges(stored).collect()
    assert len(files) == 64 and max(f.row_count for f in files) <= 2 * 20_000 / 64
    for column, low, high in (("started_at_date_id", "min_date_id", "max_date_id"), ("start_station_id", "min_station_id", "max_station_id")):
        values = [r[0] for r in fact.select(column).distinct().collect() if r[0] is not None]
        read = [sum(f[low] is not None and f[low] <= v <= f[high] for f in files) for v in values]
        assert sum(read) / len(read) <= 0.3 * len(files)


def test_landed_files_become_reports_below_one_root(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = rows(landed.files_to_reports(spark, folder, f"{tmp_path}/one"))
    assert len(first) == 27 and rows(landed.files_to_reports(spark, folder, f"{tmp_path}/one")) == first
    assert all(spark.read.parquet(f"{tmp_path}/one/{place}").count() == n for place, n in first)
    assert {os.path.basename(p) for p in glob.glob(f"{tmp_path}/one/*")} == {"Bronze", "Silver", "Gold", "Reports", "Unreadable"}
    assert os.listdir(tmp_path) == ["one"]
