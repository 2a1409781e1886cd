"""Operational analytics over current trips, riders and payments.

Inputs are the *current* trips (latest landed version per trip id, see
:func:`spokeyard.plans.curation.current_trips`), the current rider table
and deduplicated payments, unless a job says otherwise.

Hot keys are expected: one hub station starts about a tenth of all trips
and a few fleet accounts ride far more than anyone else.  Every grouping
here therefore aggregates partially on the map side before its shuffle,
joins happen after aggregation, and per-rider orderings are split by day
(first within a rider-day, then across a rider's days, which are bounded by
the calendar) instead of sorting all of a rider's trips in one task.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeyard import functions as fn
from spokeyard.operators.dedup import latest_per_key

EARTH_RADIUS_KM = 6371.0

# ---------------------------------------------------------------- stations


def station_daily_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    sides = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), fn.utc_date("started_at").alias("date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), fn.utc_date("ended_at").alias("date"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    ends = trips.select(F.explode(sides).alias("e")).select("e.*")
    ends = ends.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    flow = ends.groupBy("station_id", "date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def top_imbalanced_stations(flow: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` stations with the largest absolute net flow.

    The window is per date; its size is the number of stations active that
    day, bounded by the station list.
    """
    w = Window.partitionBy("date").orderBy(F.abs("net").desc(), F.col("station_id").asc())
    ranked = flow.withColumn("imbalance_rank", F.row_number().over(w))
    return ranked.where(F.col("imbalance_rank") <= k).select(
        "date", F.col("imbalance_rank").cast("int"), "station_id", "net", "departures", "arrivals"
    )


def od_pair_stats(trips: DataFrame) -> DataFrame:
    """Trips, mean and lower-median duration per start and end station pair.

    The median is ``percentile_disc(0.5)``, exact, aggregated as a count per
    distinct duration, so a busy pair costs memory in its distinct
    durations, not its trips.
    """
    pairs = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    return pairs.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration").alias("avg_duration"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration)").cast("int").alias("median_duration"),
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of rides per start station that end where they started."""
    started = trips.where(F.col("start_station_id").isNotNull())
    out = started.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("end_station_id") == F.col("start_station_id"), 1)).alias("round_trips"),
    )
    return out.withColumn("share", F.col("round_trips") / F.col("trips"))


def rolling_station_departures(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily departures per station with a trailing ``days``-day total.

    The window runs over one station's active days, bounded by the calendar.
    """
    daily = (
        trips.select(F.col("start_station_id").alias("station_id"), fn.utc_date("started_at").alias("date"))
        .where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("station_id", "date")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    day_no = F.unix_date("date")
    w = Window.partitionBy("station_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("departures_7d", F.sum("departures").over(w))


def _station_coordinates(stations: DataFrame) -> DataFrame:
    """Stations whose every listing parses to one non-zero coordinate pair."""
    lon, lat = fn.parse_decimal("longitude"), fn.parse_decimal("latitude")
    rows = stations.select("station_id", lon.alias("lon"), lat.alias("lat"))
    good = F.col("lon").isNotNull() & F.col("lat").isNotNull() & (F.col("lon") != 0) & (F.col("lat") != 0)
    agg = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(good, 1)).alias("_good"),
        F.count_distinct(F.struct("lon", "lat")).alias("_pairs"),
        F.first("lon").alias("lon"),
        F.first("lat").alias("lat"),
    )
    return agg.where((F.col("_n") == F.col("_good")) & (F.col("_pairs") == 1)).select("station_id", "lon", "lat")


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance on a sphere of radius 6371 km."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlon = (lon2 - lon1) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def trip_distance_speed(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Straight-line distance and mean speed of each ride between known stations."""
    coords = _station_coordinates(stations)
    start = coords.select(F.col("station_id").alias("_s"), F.col("lon").alias("_slon"), F.col("lat").alias("_slat"))
    end = coords.select(F.col("station_id").alias("_e"), F.col("lon").alias("_elon"), F.col("lat").alias("_elat"))
    joined = trips.join(start, F.col("start_station_id") == F.col("_s")).join(end, F.col("end_station_id") == F.col("_e"))
    dist = F.when(F.col("_s") == F.col("_e"), F.lit(0.0)).otherwise(
        haversine_km(F.col("_slat"), F.col("_slon"), F.col("_elat"), F.col("_elon"))
    )
    return joined.select(
        "trip_id",
        dist.alias("distance_km"),
        F.when(F.col("duration") > 0, dist / (F.col("duration") / 60.0)).alias("speed_kmh"),
    )


# ---------------------------------------------------------------- time profiles


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Rides and mean duration per ISO weekday (1 = Monday) and start hour."""
    started = trips.where(F.col("started_at").isNotNull())
    return started.groupBy(
        (F.weekday(fn.utc_date("started_at")) + 1).alias("weekday"), fn.utc_hour("started_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("avg_duration"))


def bike_type_monthly_usage(trips: DataFrame) -> DataFrame:
    """Rides and mean duration per year, month and bike-type text."""
    started = trips.where(F.col("started_at").isNotNull())
    d = fn.utc_date("started_at")
    return started.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "rideable_type").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("avg_duration")
    )


def membership_monthly_usage(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Monthly rides and minutes by the rider's current membership flag.

    Trips are summed per rider and month before meeting the rider table.
    """
    started = trips.where(F.col("started_at").isNotNull())
    d = fn.utc_date("started_at")
    per_rider = started.groupBy("rider_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("duration").alias("_minutes"), F.count("duration").alias("_timed")
    )
    flags = riders.select(F.col("rider_id").alias("_rider"), "is_member")
    joined = per_rider.join(flags, F.col("rider_id") == F.col("_rider"), "left")
    minutes = F.sum("_minutes")
    return joined.groupBy("year", "month", "is_member").agg(
        F.sum("_trips").cast("bigint").alias("trips"),
        F.coalesce(minutes, F.lit(0)).cast("bigint").alias("total_minutes"),
        (minutes / F.sum("_timed")).alias("avg_duration"),
    )


# ---------------------------------------------------------------- riders


def rider_monthly_summary(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rider, year and month: rides, riding minutes, payments and spend."""
    td = fn.utc_date("started_at")
    ride_rows = trips.where(F.col("rider_id").isNotNull() & F.col("started_at").isNotNull()).select(
        "rider_id", F.year(td).alias("year"), F.month(td).alias("month"),
        F.lit(1).alias("_trip"), F.col("duration").alias("_minutes"),
        F.lit(0).alias("_pay"), F.lit(None).cast("double").alias("_amount"),
    )
    pay_rows = payments.where(F.col("rider_id").isNotNull() & F.col("date").isNotNull()).select(
        "rider_id", F.year("date").alias("year"), F.month("date").alias("month"),
        F.lit(0).alias("_trip"), F.lit(None).cast("int").alias("_minutes"),
        F.lit(1).alias("_pay"), F.col("amount").cast("double").alias("_amount"),
    )
    return ride_rows.unionByName(pay_rows).groupBy("rider_id", "year", "month").agg(
        F.sum("_trip").cast("bigint").alias("trips"),
        F.coalesce(F.sum("_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.sum("_pay").cast("bigint").alias("payments"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("spend"),
    )


def rider_lifetime_summary(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per current rider: lifetime rides, minutes, spend, first and last ride."""
    ride = trips.where(F.col("rider_id").isNotNull()).groupBy(F.col("rider_id").alias("_tr")).agg(
        F.count(F.lit(1)).alias("_trips"),
        F.sum("duration").alias("_minutes"),
        F.min("started_at").alias("first_trip_at"),
        F.max("started_at").alias("last_trip_at"),
    )
    spend = payments.where(F.col("rider_id").isNotNull()).groupBy(F.col("rider_id").alias("_pr")).agg(
        F.sum(F.col("amount").cast("double")).alias("_spend")
    )
    joined = riders.join(ride, F.col("rider_id") == F.col("_tr"), "left").join(spend, F.col("rider_id") == F.col("_pr"), "left")
    return joined.select(
        "rider_id",
        "is_member",
        F.coalesce("_trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("_minutes", F.lit(0)).cast("bigint").alias("total_minutes"),
        F.coalesce("_spend", F.lit(0.0)).alias("lifetime_spend"),
        "first_trip_at",
        "last_trip_at",
    )


def _member_ids(riders_typed: DataFrame) -> DataFrame:
    return riders_typed.where(F.col("is_member")).select(F.col("rider_id").alias("_member")).distinct()


def _lifetime_spend(payments_typed: DataFrame) -> DataFrame:
    return payments_typed.groupBy(F.col("rider_id").alias("_payer")).agg(
        F.sum(F.col("amount").cast("double")).alias("lifetime_spend")
    )


def member_monthly_riding(trips_typed: DataFrame, riders_typed: DataFrame, payments_typed: DataFrame) -> DataFrame:
    """Per member: lifetime spend, rides, minutes and distinct riding months.

    Uses every delivered trip row of the member with a valid start time.
    A rider's months are kept as one bit each in a row per year.  Members are
    picked by an inner join, which stays behind the totals.  Spark moves a
    semi join before them, and if the members are too many to broadcast after
    all, every single ride is shuffled and sorted.
    """
    started = trips_typed.where(F.col("started_at").isNotNull() & F.col("rider_id").isNotNull())
    day = fn.utc_date("started_at")
    yearly = started.groupBy("rider_id", F.year(day).alias("_year")).agg(
        F.count(F.lit(1)).alias("_trips"), F.sum(fn.duration_minutes("started_at", "ended_at")).alias("_minutes"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.month(day))).alias("_months"),
    )
    per_rider = yearly.groupBy("rider_id").agg(
        F.sum("_trips").cast("bigint").alias("trips"),
        F.coalesce(F.sum("_minutes"), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.sum(F.bit_count("_months")).alias("riding_months"),
    )
    members = per_rider.join(_member_ids(riders_typed), F.col("rider_id") == F.col("_member")).drop("_member")
    return members.join(_lifetime_spend(payments_typed), F.col("rider_id") == F.col("_payer"), "left").drop("_payer")


def member_spend_vs_monthly_rides(trips_typed, riders_typed, payments_typed) -> DataFrame:
    """Each member's lifetime spend beside their mean rides per riding month."""
    m = member_monthly_riding(trips_typed, riders_typed, payments_typed)
    return m.select(
        "rider_id", "lifetime_spend", "trips", "riding_months",
        (F.col("trips") / F.col("riding_months")).alias("avg_rides_per_month"),
    )


def member_spend_vs_monthly_minutes(trips_typed, riders_typed, payments_typed) -> DataFrame:
    """Each member's lifetime spend beside their mean riding minutes per riding month."""
    m = member_monthly_riding(trips_typed, riders_typed, payments_typed)
    return m.select(
        "rider_id", "lifetime_spend", "total_minutes", "riding_months",
        (F.col("total_minutes") / F.col("riding_months")).alias("avg_minutes_per_month"),
    )


def spend_by_year_month(payments_typed: DataFrame) -> DataFrame:
    """Payments and total spend per calendar year and month; a NULL date is one group."""
    return payments_typed.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.round(F.sum(F.col("amount").cast("double")), 2).alias("sum_amount"),
    )


def payment_refunds_monthly(payments: DataFrame) -> DataFrame:
    """Refunds (amounts below 0) per month of payment: count, total and share of gross spend."""
    amount = F.col("amount").cast("double")
    monthly = payments.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.when(amount < 0, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("refund_total"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("gross_spend"),
    )
    share = F.when(F.col("gross_spend") > 0, -F.col("refund_total") / F.col("gross_spend"))
    return monthly.withColumn("refund_share", share)


def station_hourly_utilization(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and hour of day, all dates together."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), fn.utc_hour("started_at").alias("hour"), F.lit(True).alias("departs")),
        F.struct(F.col("end_station_id").alias("station_id"), fn.utc_hour("ended_at").alias("hour"), F.lit(False).alias("departs")),
    )
    visits = trips.select(F.inline(ends)).where("station_id is not null and hour is not null")
    return visits.groupBy("station_id", F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.when(F.col("departs"), 1)).alias("departures"), F.count(F.when(~F.col("departs"), 1)).alias("arrivals")
    )


def rider_churn(trips: DataFrame, riders: DataFrame, days: int = 90) -> DataFrame:
    """Riders whose last ride lies more than ``days`` days before the end of the data, by membership and sign-up year.

    Rides that start after they landed are typing errors and do not count.
    """
    rides = trips.where(F.col("rider_id").isNotNull() & (F.col("started_at") <= F.col("landed_at")))
    last = rides.groupBy("rider_id").agg(F.max(fn.utc_date("started_at")).alias("last_ride"))
    end = last.agg(F.max("last_ride").alias("end"))
    known = riders.select("rider_id", "is_member", F.year("account_start").alias("signup_year"))
    # The end of the data is a single row.
    seen = last.join(known, "rider_id", "left").join(F.broadcast(end), F.col("last_ride") <= F.col("end"))
    churned = F.datediff("end", "last_ride") > days
    return seen.groupBy("is_member", "signup_year").agg(
        F.count(F.lit(1)).alias("riders"), F.count(F.when(churned, 1)).alias("churned_riders")
    ).withColumn("churn_share", F.col("churned_riders") / F.col("riders"))


def rider_trip_gaps(trips: DataFrame) -> DataFrame:
    """Per rider with two or more rides: rides, mean and longest gap between starts, in hours.

    Starts are minute-precise, so trips are first counted per rider and
    start instant; the ordered scan then runs over a rider's distinct start
    instants, bounded by the minutes in the data's time span.  The mean gap
    is (last start - first start) / (rides - 1).
    """
    starts = (
        trips.where(F.col("rider_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy("rider_id", "started_at")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("rider_id").orderBy("started_at")
    gaps = starts.withColumn("_gap", fn.hours_between(F.lag("started_at").over(w), F.col("started_at")))
    per_rider = gaps.groupBy("rider_id").agg(
        F.sum("_n").alias("trips"),
        F.min("started_at").alias("_first"),
        F.max("started_at").alias("_last"),
        F.max("_gap").alias("_max_gap"),
    )
    return per_rider.where(F.col("trips") >= 2).select(
        "rider_id",
        F.col("trips").cast("bigint"),
        (fn.hours_between(F.col("_first"), F.col("_last")) / (F.col("trips") - 1)).alias("avg_gap_hours"),
        F.coalesce("_max_gap", F.lit(0.0)).alias("max_gap_hours"),
    )


def trip_chains(trips: DataFrame, max_wait_minutes: int = 30) -> DataFrame:
    """Chains of a rider's consecutive rides, each starting where the last ended
    within ``max_wait_minutes`` of its end.

    Rides are ordered by start time, then trip id.  They are first chained
    within each rider-hour.  Only an hour's first and last chain can go on in
    another hour, so the scan across a rider's hours gets at most these two
    per hour; the chains between them are complete.  So even a rider with a
    large share of all rides never sorts more than one hour of them in one
    task.
    """
    rides = trips.where(
        F.col("rider_id").isNotNull() & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
        & F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    ).select(
        "rider_id", "trip_id", "started_at", "ended_at", "start_station_id", "end_station_id", "duration",
        F.date_trunc("hour", "started_at").alias("_hour"),
    )

    def continues(start, station, prev_end, prev_station):
        wait = F.unix_seconds(start) - F.unix_seconds(prev_end)
        return F.coalesce((station == prev_station) & wait.between(0, max_wait_minutes * 60), F.lit(False))

    in_hour = Window.partitionBy("rider_id", "_hour").orderBy("started_at", "trip_id")
    linked = continues(
        F.col("started_at"), F.col("start_station_id"), F.lag("ended_at").over(in_hour), F.lag("end_station_id").over(in_hour)
    )
    rides = rides.withColumn("_begins", F.when(linked, 0).otherwise(1)).withColumns({
        "_part": F.sum("_begins").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_parts": F.sum("_begins").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    order_key = F.struct("started_at", "trip_id")
    parts = rides.groupBy("rider_id", "_hour", "_part", "_parts").agg(
        F.min("started_at").alias("_start"),
        F.min_by("start_station_id", order_key).alias("_start_station"),
        F.max_by(F.struct("ended_at", "end_station_id"), order_key).alias("_last"),
        F.count(F.lit(1)).alias("_trips"),
        F.sum("duration").alias("_minutes"),
    )
    # A complete chain is a group of its own, named by its start.
    complete = (F.col("_part") > 1) & (F.col("_part") < F.col("_parts"))
    parts = parts.where(~complete | (F.col("_trips") > 1)).select(
        "rider_id", F.when(complete, F.col("_start")).alias("_complete"), "_part",
        "_start", "_start_station", F.col("_last.ended_at").alias("_end"), F.col("_last.end_station_id").alias("_end_station"),
        "_trips", "_minutes",
    )
    across = Window.partitionBy("rider_id", "_complete").orderBy("_start", "_part")
    linked = (F.col("_part") == 1) & continues(
        F.col("_start"), F.col("_start_station"), F.lag("_end").over(across), F.lag("_end_station").over(across)
    )
    parts = parts.withColumn("_begins", F.when(linked, 0).otherwise(1)).withColumn("_chain", F.sum("_begins").over(across))
    chains = parts.groupBy("rider_id", "_complete", "_chain").agg(
        F.min("_start").alias("chain_start"),
        F.max_by("_end", F.struct("_start", "_part")).alias("chain_end"),
        F.sum("_trips").alias("trips"),
        F.sum("_minutes").cast("bigint").alias("total_minutes"),
    )
    return chains.where(F.col("trips") >= 2).drop("_complete", "_chain")


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per date with ride starts: the most rides under way in one minute, and the first such minute.

    Starts and ends are swept in order of time.  They are first added up per
    minute; running sums within each day, and over the days before it, then
    give the rides under way without sorting all events in one task.  A ride
    counts from the minute it starts up to, but not including, the minute it
    ends.
    """
    day_minutes = 24 * 60
    start, end = (F.floor(F.unix_seconds(c) / 60) for c in ("started_at", "ended_at"))
    midnight = start - F.pmod(start, F.lit(day_minutes))
    rides = trips.where(F.col("ended_at") > F.col("started_at"))

    def event(minute: Column, change: int, starts: int) -> Column:
        return F.struct(minute.alias("minute"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))

    # The third event marks the day as one with starts and gives its first minute a row.
    events = rides.select(F.inline(F.array(event(start, 1, 0), event(end, -1, 0), event(midnight, 0, 1))))
    minutes = events.groupBy("minute").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    minutes = minutes.withColumn("day", F.floor(F.col("minute") / day_minutes))
    # One row per calendar day, few enough for one task.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("day").agg(F.sum("change").alias("change")).select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    in_use = minutes.withColumn("inside", F.sum("change").over(so_far)).join(days, "day").withColumn("in_use", F.col("before") + F.col("inside"))
    peaks = in_use.groupBy("day").agg(F.max(F.struct("in_use", (-F.col("minute")).alias("early"))).alias("peak"), F.sum("starts").alias("starts"))
    return peaks.where("starts > 0").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("peak.in_use").alias("peak_bikes"),
        F.timestamp_seconds(-F.col("peak.early") * 60).alias("peak_at"),
    )


def spend_restatements(payment_feed: DataFrame) -> DataFrame:
    """Spend per month as it was known at the end of every month in which payments landed.

    Each version of a payment counts from the month it landed up to the month
    its next version did.  Payments with equal months are added up first, so
    only these sums, whose number the calendar bounds, are repeated for every
    month they were known in.
    """
    month = F.trunc(fn.utc_date("landed_at"), "month")
    rows = payment_feed.select("payment_id", "date", "amount", "landed_at", month.alias("known_from"))
    # The calendar bounds this list.
    closings = sorted(r[0] for r in rows.select("known_from").distinct().collect())
    versions = latest_per_key(rows, ["payment_id", "known_from"], "landed_at")
    following = F.lead("known_from").over(Window.partitionBy("payment_id").orderBy("known_from"))
    known = versions.select(
        "known_from", following.alias("known_until"), F.trunc(fn.parse_iso_date("date"), "month").alias("spend_month"), fn.parse_amount("amount").cast("double").alias("amount")
    )
    sums = known.groupBy("known_from", "known_until", "spend_month").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("spend"))
    every = F.array(*(F.lit(c) for c in closings)).cast("array<date>")
    repeated = sums.withColumn("closing_month", F.explode(every)).where("closing_month >= known_from and (known_until is null or closing_month < known_until)")
    return repeated.groupBy("closing_month", "spend_month").agg(F.sum("payments").alias("payments"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))


def ride_time_by_factor_pairs(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Trips and mean duration for every two of six factors together and every pair of their values.

    ``riders`` has one current record per rider.  Missing values form groups
    of their own, so each pair of factors counts all trips.
    """
    current = riders.select("rider_id", "birthday", "is_member")
    start_date = fn.utc_date("started_at")
    factors = {
        "age": fn.whole_years("birthday", start_date), "end_station": F.col("end_station_id"), "hour": fn.utc_hour("started_at"),
        "membership": F.col("is_member"), "start_station": F.col("start_station_id"), "weekday": fn.weekday_name(start_date),
    }
    known = trips.join(current, "rider_id", "left").select("duration", *(value.cast("string").alias(name) for name, value in factors.items()))
    pairs = [
        F.struct(F.lit(a).alias("factor_1"), F.col(a).alias("value_1"), F.lit(b).alias("factor_2"), F.col(b).alias("value_2"))
        for a, b in itertools.combinations(sorted(factors), 2)
    ]
    paired = known.select("duration", F.inline(F.array(*pairs)))
    return paired.groupBy("factor_1", "value_1", "factor_2", "value_2").agg(F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("avg_trip_duration"))
