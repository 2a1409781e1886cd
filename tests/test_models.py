"""Models: held-out accuracy on rows with a known rule, and sanity on the feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spokeyard import jobs
from spokeyard.models import demand, durations, riders
from spokeyard.plans import curation
from spokeyard.sources.feeds import Feeds


def _made_up_trips(spark, n_riders=300, seed=1):
    # Made-up rides: members ride short weekday trips, casual riders long weekend ones.
    rnd = random.Random(seed)
    rows, flags = [], []
    base = dt.datetime(2022, 3, 7, 8, 0)
    for rider in range(1, n_riders + 1):
        member = rnd.random() < 0.5
        flags.append((rider, member))
        for k in range(rnd.randint(3, 12)):
            day = rnd.randint(0, 4) if member else rnd.randint(5, 6)
            start = base + dt.timedelta(days=7 * rnd.randint(0, 8) + day, hours=rnd.randint(0, 10))
            minutes = rnd.randint(4, 15) if member else rnd.randint(25, 90)
            rows.append((f"T{rider}-{k}", "classic_bike", start, start + dt.timedelta(minutes=minutes),
                         "S1", "S2", rider, minutes))
    trips = spark.createDataFrame(rows, "trip_id string, rideable_type string, started_at timestamp, ended_at timestamp, "
                                        "start_station_id string, end_station_id string, rider_id int, duration int")
    return trips, spark.createDataFrame(flags, "rider_id int, is_member boolean")


def test_member_classifier_held_out_accuracy(spark):
    trips, flags = _made_up_trips(spark)
    feats = riders.rider_features(trips).join(flags, "rider_id")
    train, test = feats.randomSplit([0.7, 0.3], seed=5)
    scored = riders.score_members(riders.fit_member_model(train), test)
    accuracy = scored.select(F.avg((F.col("predicted_member") == F.col("is_member")).cast("double"))).first()[0]
    assert accuracy > 0.9


def test_member_classifier_reads_trips_once(spark):
    trips, flags = _made_up_trips(spark, n_riders=40)
    read = spark.sparkContext.accumulator(0)

    def seen(trip_id):
        read.add(1)
        return trip_id

    counted = trips.withColumn("start_station_id", F.udf(seen, "string")("trip_id"))
    riders.member_classifier(counted, flags).collect()
    assert read.value == trips.count()


def test_duration_model_reads_trips_once(spark):
    trips, flags = _made_up_trips(spark, n_riders=40)
    read = spark.sparkContext.accumulator(0)

    def seen(trip_id):
        read.add(1)
        return trip_id

    # As with current trips, a shuffle lies between the feed and the model.
    counted = trips.withColumn("start_station_id", F.udf(seen, "string")("trip_id")).repartition(4, "trip_id")
    durations.trip_duration_model(counted, flags.withColumn("birthday", F.lit("1990-01-01").cast("date"))).collect()
    assert read.value == trips.count()


def test_member_classifier_scores_every_rider(spark, small_dir):
    out = jobs.member_classifier(spark, small_dir)
    feeds = Feeds(spark, small_dir)
    with_trips = curation.current_trips(feeds.trip).where("rider_id IS NOT NULL AND started_at IS NOT NULL")
    assert out.count() == with_trips.select("rider_id").distinct().count()
    bad = out.where((F.col("member_probability") < 0) | (F.col("member_probability") > 1)).count()
    assert bad == 0


def test_duration_model_beats_the_mean_on_held_out_rides(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    feats = durations.trip_features(curation.current_trips(feeds.trip), curation.upsert_riders(feeds.rider))
    train, test = feats.randomSplit([0.8, 0.2], seed=3)
    plausible = F.col("duration").between(1, 24 * 60)
    test = test.where(plausible)
    pred = durations.predict_durations(durations.fit_duration_model(train), test)
    mean = train.where(plausible).agg(F.avg("duration")).first()[0]
    rmse = pred.select(F.sqrt(F.avg((F.col("predicted_duration") - F.col("duration")) ** 2))).first()[0]
    base = test.select(F.sqrt(F.avg((F.lit(mean) - F.col("duration")) ** 2))).first()[0]
    assert rmse < base


def test_seasonal_forecast_recovers_a_weekly_pattern(spark):
    # Made-up departures: station A has 3 rides every Monday 08:00, B 1 every Tuesday 17:00.
    start = dt.datetime(2022, 1, 3, 8, 0)
    rows = []
    for week in range(10):
        monday = start + dt.timedelta(weeks=week)
        rows += [(f"a{week}-{i}", "A", monday) for i in range(3)]
        rows.append((f"b{week}", "B", monday + dt.timedelta(days=1, hours=9)))
    trips = spark.createDataFrame(rows, "trip_id string, start_station_id string, started_at timestamp")
    hourly = demand.hourly_departures(trips)
    end = int(dt.datetime(2022, 3, 14, 0, 0, tzinfo=dt.timezone.utc).timestamp())
    forecast = demand.seasonal_forecast(hourly, end).collect()
    assert len({(r.station_id, r.forecast_hour) for r in forecast}) == len(forecast) == 2 * 7 * 24
    got = {(r.station_id, r.forecast_hour.weekday(), r.forecast_hour.hour): r.expected_departures
           for r in forecast if r.expected_departures}
    assert got == {("A", 0, 8): pytest.approx(3.0), ("B", 1, 17): pytest.approx(1.0)}


def test_forecast_ignores_impossible_starts_and_accepts_no_rides(spark):
    schema = "start_station_id string, started_at timestamp, landed_at timestamp"
    monday = dt.datetime(2022, 1, 3, 8)
    trips = spark.createDataFrame([("A", monday, monday), ("A", dt.datetime(9022, 1, 3), monday)], schema)
    assert min(r.forecast_hour for r in demand.station_demand_forecast(trips).collect()) == dt.datetime(2022, 1, 3, 9)
    assert demand.station_demand_forecast(trips.limit(0)).count() == 0


def test_station_clusters_cover_located_stations(spark, small_dir):
    out = jobs.station_clusters(spark, small_dir).collect()
    assert len({r.station_id for r in out}) == len(out) > 0
    assert all(0 <= r.zone < 6 for r in out)
