"""Runnable jobs: each takes ``(spark, feed_dir)`` and returns a DataFrame.

``feed_dir`` is a folder holding the raw feed tables (see
:mod:`spokeyard.sources.feeds`).  Jobs that store tables return the stored
rows and take the warehouse folder as ``root``; without it they write into a
new folder beside the session's checkpoint folder.
The layer loads, gold model and reports live in
:mod:`spokeyard.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeyard import schemas
from spokeyard.plans import analytics, approx, curation, network, silver
from spokeyard.plans.clustering import file_ranges, write_clustered
from spokeyard.plans.compare import ComparableTables, differences
from spokeyard.plans.delivery import AuditedTripLoad
from spokeyard.plans.incremental import IncrementalTripLoad
from spokeyard.plans.pipeline import Warehouse
from spokeyard.plans.privacy import erase_riders
from spokeyard.plans.profile import profile_feeds
from spokeyard.plans.release import release_trips
from spokeyard.plans.updates import MaintainedWarehouse, landed_before
from spokeyard.session import configure, new_work_root
from spokeyard.sources.feeds import Feeds
from spokeyard.sources.storage import TableStore


def _feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    configure(spark)
    return Feeds(spark, feed_dir)


def _store(spark: SparkSession, label: str, root: str | None) -> TableStore:
    return TableStore(spark, root or new_work_root(spark, label))


STATIONS = ["start_station_id", "end_station_id"]
TIMES = ["started_at", "ended_at"]


def _current(spark: SparkSession, feed_dir: str, columns: list[str] | None = None) -> DataFrame:
    return curation.current_trips(_feeds(spark, feed_dir).trip, columns)


# ---------------------------------------------------------------- curation


def trip_dedup(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store one current record per trip id, with its copy count."""
    out = curation.dedup_trips(_feeds(spark, feed_dir).trip)
    return _store(spark, "curated", root).write(out, "trip_dedup", declared=out.schema)


def payment_dedup(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store one current record per payment id text, with its copy count."""
    out = curation.dedup_payments(_feeds(spark, feed_dir).payment)
    return _store(spark, "curated", root).write(out, "payment_dedup", declared=out.schema)


def rider_upsert(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Merge rider snapshots into the stored current rider table."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "curated", root)
    merged = curation.upsert_riders(feeds.rider, store.current("rider_current"))
    return store.replace(merged, "rider_current")


def rider_history(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store every rider version with its validity interval."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "curated", root)
    hist = curation.rider_history(feeds.rider, store.current("rider_history"))
    return store.replace(hist, "rider_history")


def trip_rider_as_of(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each current trip with its rider's membership as it stood when the ride began."""
    feeds = _feeds(spark, feed_dir)
    return curation.riders_as_of(curation.current_trips(feeds.trip, ["rider_id", "started_at"]), curation.rider_history(feeds.rider))


def warehouse_update(spark: SparkSession, feed_dir: str, root: str | None = None, first_until: str = "2022-01-01") -> DataFrame:
    """Store the trips landed before a date, update the stored warehouse with all later records, and return its trip fact.

    A warehouse that ``root`` already holds is only updated.
    """
    feeds = _feeds(spark, feed_dir)
    tables = [feeds.trip, feeds.payment, feeds.rider]
    warehouse = MaintainedWarehouse(_store(spark, "maintained", root))
    early = landed_before(first_until)
    if not warehouse.is_loaded():
        warehouse.update(*(rows.where(early) for rows in tables))
    warehouse.update(*(rows.where(~early) for rows in tables))
    return warehouse.fact("fact_trip")


def trip_load_audited(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Publish trips from files that agree with the sender's manifest and hold all others back."""
    feeds = _feeds(spark, feed_dir)
    return AuditedTripLoad(_store(spark, "audited", root)).run(feeds.trip, feeds.feed_manifest)


def rider_erasure(spark: SparkSession, feed_dir: str, root: str | None = None, cutoff: str = "2022-01-01") -> DataFrame:
    """Erase the personal data of riders whose account ended before a date from every stored rider table.

    Without a stored gold rider table at ``root``, the rider tables are loaded first.
    """
    feeds = _feeds(spark, feed_dir)
    warehouse = Warehouse(spark, feed_dir, root)
    store = warehouse.store
    if store.try_read("dim_rider") is None:
        store.write(silver.bronze_columns(feeds.rider, schemas.feed_columns("rider_feed")), "bronze_rider")
        warehouse.silver_load("rider_feed")
        warehouse.build_dimension("dim_rider")
    erase_riders(store, curation.upsert_riders(feeds.rider), cutoff)
    return store.read("dim_rider")


def feed_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Missing, distinct and unusable values of every column of the four raw feeds."""
    feeds = _feeds(spark, feed_dir)
    return profile_feeds({feed: getattr(feeds, feed.removesuffix("_feed")) for feed in schemas.FEEDS})


def warehouse_diff(spark: SparkSession, feed_dir: str, root: str | None = None, first_until: str = "2022-07-01") -> DataFrame:
    """Differences between a warehouse of the records landed before a date and one of all announced files."""
    feeds = _feeds(spark, feed_dir)
    announced = feeds.feed_manifest.select("source_file").distinct()
    root = root or new_work_root(spark, "compared")
    early = landed_before(first_until)
    sides = []
    for side, chosen in (("first", lambda rows: rows.where(early)), ("second", lambda rows: rows.join(announced, "source_file", "left_semi"))):
        tables = ComparableTables(TableStore(spark, f"{root}/{side}"))
        payments = curation.dedup_payments(chosen(feeds.payment)).select("payment_key", *schemas.SILVER_PAYMENT.fieldNames())
        trips = curation.current_trips(chosen(feeds.trip), schemas.feed_columns("trip_feed")).select(*schemas.SILVER_TRIP.fieldNames())
        tables.write(trips, "trip", "trip_id")
        tables.write(payments, "payment", "payment_key")
        tables.write(curation.upsert_riders(chosen(feeds.rider)).select(*schemas.SILVER_RIDER.fieldNames()), "rider", "rider_id")
        sides.append(tables)
    return differences(*sides, {"trip": "trip_id", "payment": "payment_key", "rider": "rider_id"})


def fact_trip_clustered(spark: SparkSession, feed_dir: str, root: str | None = None, files: int = 64) -> DataFrame:
    """Store the trip fact clustered by date and start station; return the ranges each file covers."""
    configure(spark)
    warehouse = Warehouse(spark, feed_dir, root)
    warehouse.build_dimensions()
    return file_ranges(write_clustered(warehouse.build_trip_fact(), warehouse.store, files=files))


def open_trip_release(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Publish rides without rider or trip ids, coarsened until every row covers at least five riders."""
    trips = _current(spark, feed_dir, ["rider_id"] + STATIONS + TIMES)
    return release_trips(trips, _store(spark, "released", root))


def trip_quarantine(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store passing trips typed and failing trips with reasons; return the failing rows."""
    feeds = _feeds(spark, feed_dir)
    annotated = curation.annotate_trips(feeds.trip, feeds.station, feeds.rider)
    return curation.split_valid(annotated, _store(spark, "validated", root), "trip_valid", "trip_quarantine")


def payment_quarantine(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store passing payments typed and failing payments with reasons; return the failing rows."""
    feeds = _feeds(spark, feed_dir)
    annotated = curation.annotate_payments(feeds.payment, feeds.rider)
    return curation.split_valid(annotated, _store(spark, "validated", root), "payment_valid", "payment_quarantine")


def rider_quarantine(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store passing riders typed and failing riders with reasons; return the failing rows."""
    annotated = curation.annotate_riders(_feeds(spark, feed_dir).rider)
    return curation.split_valid(annotated, _store(spark, "validated", root), "rider_valid", "rider_quarantine")


def duplicate_trip_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips delivered more than once: plain repeats versus conflicting versions."""
    return curation.duplicate_trips(_feeds(spark, feed_dir).trip)


def station_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stations listed more than once and whether the listings disagree."""
    return curation.station_conflicts(_feeds(spark, feed_dir).station)


def late_arrival_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How late trip records land after the ride ended, per landing day."""
    return curation.late_arrivals(_feeds(spark, feed_dir).trip)


def manifest_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every announced or delivered file against the sender's claims."""
    f = _feeds(spark, feed_dir)
    return curation.reconcile_manifest(f.feed_manifest, f.trip, f.payment, f.rider)


def orphan_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Station and rider ids referenced but missing from the lists."""
    f = _feeds(spark, feed_dir)
    return curation.orphan_keys(f.trip, f.payment, f.station, f.rider)


def incremental_fact_trip(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Merge every pending landing-day batch of trips into the stored trip table."""
    feeds = _feeds(spark, feed_dir)
    return IncrementalTripLoad(_store(spark, "incremental", root)).run(feeds.trip)


# ---------------------------------------------------------------- analytics


def station_daily_flow(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily departures, arrivals and net flow per station."""
    return analytics.station_daily_flow(_current(spark, feed_dir, STATIONS + TIMES))


def top_imbalanced_stations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per day, the five stations with the largest absolute net flow."""
    return analytics.top_imbalanced_stations(analytics.station_daily_flow(_current(spark, feed_dir, STATIONS + TIMES)))


def od_pair_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips, mean and median duration per origin-destination pair."""
    return analytics.od_pair_stats(_current(spark, feed_dir, STATIONS + TIMES))


def peak_bikes_in_use(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The most bikes on the road at once on each day, and when."""
    return analytics.peak_bikes_in_use(_current(spark, feed_dir, TIMES))


def ride_time_by_factor_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips and mean duration by every two of age, stations, hour, membership and weekday."""
    feeds = _feeds(spark, feed_dir)
    return analytics.ride_time_by_factor_pairs(curation.current_trips(feeds.trip, ["rider_id"] + STATIONS + TIMES), curation.upsert_riders(feeds.rider))


def spend_restatements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each month's spend as it was known at every later month's end."""
    return analytics.spend_restatements(_feeds(spark, feed_dir).payment)


def weekday_hour_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rides and mean duration per weekday and start hour."""
    return analytics.weekday_hour_profile(_current(spark, feed_dir, TIMES))


def bike_type_monthly_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly rides and mean duration per bike type."""
    return analytics.bike_type_monthly_usage(_current(spark, feed_dir, ["rideable_type"] + TIMES))


def membership_monthly_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly rides and minutes by current membership."""
    feeds = _feeds(spark, feed_dir)
    return analytics.membership_monthly_usage(
        curation.current_trips(feeds.trip, ["rider_id"] + TIMES), curation.upsert_riders(feeds.rider)
    )


def rider_monthly_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per rider and month: rides, minutes, payments and spend."""
    feeds = _feeds(spark, feed_dir)
    return analytics.rider_monthly_summary(
        curation.current_trips(feeds.trip, ["rider_id"] + TIMES), curation.dedup_payments(feeds.payment)
    )


def rider_lifetime_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per current rider with lifetime rides, minutes and spend."""
    feeds = _feeds(spark, feed_dir)
    return analytics.rider_lifetime_summary(
        curation.upsert_riders(feeds.rider),
        curation.current_trips(feeds.trip, ["rider_id"] + TIMES),
        curation.dedup_payments(feeds.payment),
    )


def _typed(spark: SparkSession, feed_dir: str):
    feeds = _feeds(spark, feed_dir)
    return silver.type_trips(feeds.trip), silver.type_riders(feeds.rider), silver.type_payments(feeds.payment)


def member_spend_vs_monthly_rides(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each member's lifetime spend beside their mean rides per riding month."""
    return analytics.member_spend_vs_monthly_rides(*_typed(spark, feed_dir))


def member_spend_vs_monthly_minutes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each member's lifetime spend beside their mean riding minutes per riding month."""
    return analytics.member_spend_vs_monthly_minutes(*_typed(spark, feed_dir))


def spend_by_year_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Payments and total spend per calendar year and month."""
    return analytics.spend_by_year_month(silver.type_payments(_feeds(spark, feed_dir).payment))


def trip_distance_speed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distance between stations and mean speed of each current ride."""
    feeds = _feeds(spark, feed_dir)
    return analytics.trip_distance_speed(curation.current_trips(feeds.trip, STATIONS + TIMES), feeds.station)


def round_trip_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of rides per start station that return to it."""
    return analytics.round_trip_share(_current(spark, feed_dir, STATIONS))


def rolling_station_trips_7d(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily departures per station with a trailing seven-day total."""
    return analytics.rolling_station_departures(_current(spark, feed_dir, ["start_station_id", "started_at"]))


def rider_trip_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count, mean and longest gap between each rider's consecutive ride starts."""
    return analytics.rider_trip_gaps(_current(spark, feed_dir, ["rider_id", "started_at"]))


def trip_chains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Chains of consecutive rides continuing from where the last ended."""
    return analytics.trip_chains(_current(spark, feed_dir, ["rider_id"] + STATIONS + TIMES))


# ---------------------------------------------------------------- approximate and network


def approx_distinct_riders_by_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct riders per ride start date."""
    return approx.approx_distinct_riders_by_day(_current(spark, feed_dir, ["rider_id", "started_at"]))


def approx_distinct_riders_by_station(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct riders per start station."""
    return approx.approx_distinct_riders_by_station(_current(spark, feed_dir, ["rider_id", "start_station_id"]))


def approx_duration_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate duration percentiles per bike type."""
    return approx.approx_duration_quantiles(_current(spark, feed_dir, ["rideable_type"] + TIMES))


def approx_heavy_start_stations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Start stations carrying a large share of all rides."""
    return approx.heavy_start_stations(_current(spark, feed_dir, ["start_station_id"]))


def station_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stationary PageRank of trip flows between stations."""
    return network.flow_rank(_current(spark, feed_dir, STATIONS))


def station_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stations grouped into networks connected by rides."""
    feeds = _feeds(spark, feed_dir)
    return network.station_components(curation.current_trips(feeds.trip, STATIONS), feeds.station)


# ---------------------------------------------------------------- models


def payment_refunds_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refunds per month and their share of gross spend."""
    return analytics.payment_refunds_monthly(curation.dedup_payments(_feeds(spark, feed_dir).payment))


def station_hourly_utilization(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour of day."""
    return analytics.station_hourly_utilization(_current(spark, feed_dir, STATIONS + TIMES))


def rider_churn(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of riders who have stopped riding, by membership and sign-up year."""
    feeds = _feeds(spark, feed_dir)
    trips = curation.current_trips(feeds.trip, ["rider_id", "started_at"])
    return analytics.rider_churn(trips, curation.upsert_riders(feeds.rider))


def member_classifier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Member probability and predicted flag for every rider with trips."""
    from spokeyard.models.riders import member_classifier as classify

    feeds = _feeds(spark, feed_dir)
    return classify(curation.current_trips(feeds.trip), curation.upsert_riders(feeds.rider))


def trip_duration_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predicted duration of every current ride with a start time."""
    from spokeyard.models.durations import trip_duration_model as predict

    feeds = _feeds(spark, feed_dir)
    return predict(curation.current_trips(feeds.trip, STATIONS + TIMES + ["rideable_type", "rider_id"]), curation.upsert_riders(feeds.rider))


def station_demand_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Expected departures of every station in every hour of the week after the data."""
    from spokeyard.models.demand import station_demand_forecast as forecast

    return forecast(_current(spark, feed_dir, ["start_station_id", "started_at"]))


def station_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stations grouped into service zones by location and traffic."""
    from spokeyard.models.zones import station_clusters as cluster

    feeds = _feeds(spark, feed_dir)
    return cluster(curation.current_trips(feeds.trip, STATIONS), feeds.station)
