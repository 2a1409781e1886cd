"""The twelve business reports.

Duration reports (mean ride minutes by weekday, hour, start station, end
station, age and membership) read a *trip view*; spend reports (total
payments by month, quarter, year and sign-up age) read a *payment view*.
Both views can be derived from the stored gold tables
(:func:`trip_view_from_gold`, :func:`payment_view_from_gold`) or straight
from the typed silver rows (:func:`trip_view_from_silver`,
:func:`payment_view_from_silver`), and the reports give the same results
from either.

The trip fact repeats a trip once per rider record of its rider id.  The
gold view has that fact grain; the silver view stays at trip grain, and
the reports apply the repetition as a weight per rider after summing trips
per rider and key, so raw trips are never joined with rider records.  A
rider with a large share of all trips thus becomes a handful of partial
rows before any join or shuffle by rider.

Every aggregate runs before any join that would multiply rows: station
names are attached after averaging per station id, membership flags and
sign-up ages are joined to per-rider partial sums, and the two member-spend
reports combine per-rider payment totals with per-day or per-duration trip
counts instead of pairing every trip with every payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeyard import functions as fn

# ---------------------------------------------------------------- views


def trip_view_from_silver(silver_trip: DataFrame) -> DataFrame:
    """Trip rows at trip grain: one per trip feed row, not yet multiplied by rider records."""
    return silver_trip.select(
        "trip_id",
        "rider_id",
        "start_station_id",
        "end_station_id",
        fn.utc_date("started_at").alias("start_date"),
        fn.utc_hour("started_at").alias("start_hour"),
        fn.duration_minutes("started_at", "ended_at").alias("trip_duration"),
    )


def trip_view_from_gold(fact_trip: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Trip rows at fact grain from the stored facts, resolving the start date and time ids.

    Fact rows already repeat a trip once per rider record of its rider id
    and carry the rider's age.
    """
    dates = dim_date.select(F.col("date_id").alias("_d"), F.col("date").alias("start_date"))
    times = dim_time.select(
        F.col("time_id").alias("_t"), F.substring("time", 1, 2).try_cast("int").alias("start_hour")
    )
    return (
        fact_trip.join(dates, F.col("started_at_date_id") == F.col("_d"), "left")
        .join(F.broadcast(times), F.col("started_at_time_id") == F.col("_t"), "left")
        .select(
            "trip_id", "rider_id", "start_station_id", "end_station_id",
            "start_date", "start_hour", "rider_age", "trip_duration",
        )
    )


def payment_view_from_silver(silver_payment: DataFrame) -> DataFrame:
    return silver_payment.select("payment_id", "rider_id", "date", "amount")


def payment_view_from_gold(fact_payment: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = dim_date.select(F.col("date_id").alias("_d"), "date")
    return fact_payment.join(dates, F.col("date_id") == F.col("_d"), "left").select(
        "payment_id", "rider_id", "date", "amount"
    )


def _fact_grain(trips: DataFrame) -> bool:
    """Fact-grain views carry the rider's age; trip-grain views do not."""
    return "rider_age" in trips.columns


def rider_multiplicity(riders: DataFrame) -> DataFrame:
    """Per rider id, how many rider records carry it (a fact row per record)."""
    return riders.where(F.col("rider_id").isNotNull()).groupBy(F.col("rider_id").alias("_k_rider")).agg(
        F.count(F.lit(1)).alias("_k")
    )


def _with_weight(partials: DataFrame, trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Attach ``_w``: how many fact rows each trip of the partial row stands for.

    At trip grain that is the rider's record count (1 without records); at
    fact grain it is 1.  Partials are already aggregated per rider, so this
    join meets one small row per rider and key, not every trip.
    """
    if _fact_grain(trips):
        return partials.withColumn("_w", F.lit(1))
    joined = partials.join(rider_multiplicity(riders), F.col("rider_id") == F.col("_k_rider"), "left")
    return joined.withColumn("_w", F.coalesce(F.col("_k"), F.lit(1))).drop("_k_rider", "_k")


def _partials(trips: DataFrame, *keys) -> DataFrame:
    """Duration sum, timed count and row count per rider and key (combined map-side)."""
    return trips.groupBy("rider_id", *keys).agg(
        F.sum("trip_duration").alias("_sum"),
        F.count("trip_duration").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )


def _weighted_mean(weighted: DataFrame, key: str, value_name: str) -> DataFrame:
    timed = F.sum(F.col("_n") * F.col("_w"))
    return weighted.groupBy(key).agg(
        F.when(timed > 0, F.sum(F.col("_sum") * F.col("_w")).cast("double") / timed).alias(value_name)
    )


# ---------------------------------------------------------------- durations


def _mean_duration_by(trips: DataFrame, riders: DataFrame, key: Column, key_name: str, value_name: str) -> DataFrame:
    partials = _partials(trips, key.alias(key_name))
    return _weighted_mean(_with_weight(partials, trips, riders), key_name, value_name)


def weekday_durations(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Mean duration per English weekday name of the start date."""
    dated = trips.where(F.col("start_date").isNotNull())
    return _mean_duration_by(dated, riders, fn.weekday_name("start_date"), "day_of_week", "avg_trip_duration")


def hour_durations(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Mean duration per start hour 0-23."""
    timed = trips.where(F.col("start_hour").isNotNull())
    return _mean_duration_by(timed, riders, F.col("start_hour"), "hour_of_day", "average_trip_duration_minutes")


def _station_durations(trips: DataFrame, riders: DataFrame, stations: DataFrame, id_col: str, label: str) -> DataFrame:
    per_id = _mean_duration_by(trips, riders, F.col(id_col), "_sid", "avg_trip_duration")
    names = stations.select(F.col("station_id").alias("_station"), "name")
    return per_id.join(names, F.col("_sid") == F.col("_station"), "left").select(
        F.col("name").alias(label), "avg_trip_duration"
    )


def start_station_durations(trips: DataFrame, riders: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean duration per start station id, labelled with each listing's name."""
    return _station_durations(trips, riders, stations, "start_station_id", "start_station")


def end_station_durations(trips: DataFrame, riders: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean duration per end station id, labelled with each listing's name."""
    return _station_durations(trips, riders, stations, "end_station_id", "end_station")


def age_durations(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Mean duration per rider age at the ride (NULL age kept).

    At trip grain, trips are first summed per rider and start date; each
    such row then meets the rider's records, each with its own birthday.
    """
    if _fact_grain(trips):
        return trips.groupBy("rider_age").agg(F.avg("trip_duration").alias("avg_trip_duration"))
    partials = _partials(trips, "start_date")
    births = riders.select(F.col("rider_id").alias("_rider"), "birthday")
    aged = partials.join(births, F.col("rider_id") == F.col("_rider"), "left").select(
        fn.whole_years("birthday", "start_date").alias("rider_age"), "_sum", "_n", F.lit(1).alias("_w")
    )
    return _weighted_mean(aged, "rider_age", "avg_trip_duration")


def membership_durations(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Mean duration per membership flag of every rider record of the trip's rider.

    Each fact row meets every rider record with its rider id; a trip with
    none counts once under a NULL flag.  Durations are summed per rider
    first, then weighted by how many of that rider's records carry each
    flag (and, at trip grain, by the rider's fact rows per trip).
    """
    per_rider = _with_weight(_partials(trips), trips, riders)
    flags = riders.groupBy(F.col("rider_id").alias("_flag_rider"), "is_member").agg(F.count(F.lit(1)).alias("_f"))
    joined = per_rider.join(flags, F.col("rider_id") == F.col("_flag_rider"), "left")
    weighted = joined.withColumn("_w", F.col("_w") * F.coalesce(F.col("_f"), F.lit(1)))
    return _weighted_mean(weighted, "is_member", "avg_trip_duration")


# ---------------------------------------------------------------- spend


def _spend(payments: DataFrame, key: Column, key_name: str) -> DataFrame:
    return payments.groupBy(key.alias(key_name)).agg(
        F.round(F.sum(F.col("amount").cast("double")), 2).alias("sum_amount")
    )


def monthly_spend(payments: DataFrame) -> DataFrame:
    """Total spend per month name, all years pooled; NULL date is a group."""
    return _spend(payments, fn.month_name("date"), "month")


def quarterly_spend(payments: DataFrame) -> DataFrame:
    """Total spend per quarter 1-4, all years pooled; NULL date is a group."""
    return _spend(payments, F.quarter("date"), "quarter")


def yearly_spend(payments: DataFrame) -> DataFrame:
    """Total spend per year as four-digit text; NULL date is a group."""
    return _spend(payments, fn.year_text("date"), "year")


def signup_age_spend(payments: DataFrame, riders: DataFrame) -> DataFrame:
    """Total spend by the payer's age at account start, once per matching rider record."""
    per_rider = payments.groupBy(F.col("rider_id").alias("_rider")).agg(
        F.sum(F.col("amount").cast("double")).alias("_spend")
    )
    ages = riders.select(
        F.col("rider_id").alias("_age_rider"),
        fn.whole_years("birthday", "account_start").alias("age_at_start"),
    )
    joined = per_rider.join(ages, F.col("_rider") == F.col("_age_rider"), "left")
    return joined.groupBy("age_at_start").agg(F.round(F.sum("_spend"), 2).alias("sum_amount"))


# ---------------------------------------------------------------- member spend


def _member_rows(riders: DataFrame) -> DataFrame:
    """Per member rider id: M, the number of its records flagged as member."""
    return (
        riders.where(F.col("is_member"))
        .groupBy(F.col("rider_id").alias("_member"))
        .agg(F.count(F.lit(1)).alias("_m"))
    )


def _lifetime_spend(payments: DataFrame) -> DataFrame:
    """Per rider id: P, the sum of its payment amounts as double (NULL if none)."""
    return payments.groupBy(F.col("rider_id").alias("_payer")).agg(
        F.sum(F.col("amount").cast("double")).alias("_p")
    )


def member_day_spend(trips: DataFrame, riders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per member, month and year: mean of n x M x P over riding days, and the day count.

    n is the member's fact rows on a day, M the member's member records and
    P the member's lifetime payment total; a NULL start date is one day.
    """
    days = _with_weight(trips.groupBy("rider_id", "start_date").agg(F.count(F.lit(1)).alias("_trips")), trips, riders)
    days = days.withColumn("_n", F.col("_trips") * F.col("_w"))
    members = _member_rows(riders)
    spend = _lifetime_spend(payments)
    joined = days.join(members, F.col("rider_id") == F.col("_member")).join(
        spend, F.col("rider_id") == F.col("_payer"), "left"
    )
    day_total = F.col("_n") * F.col("_m") * F.col("_p")
    return joined.groupBy(
        "rider_id", fn.month_name("start_date").alias("month"), fn.year_text("start_date").alias("year")
    ).agg(F.avg(day_total).alias("sum_amount_till_now"), F.count(F.lit(1)).alias("number_of_rides"))


def member_duration_spend(trips: DataFrame, riders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per member, month, year and distinct c x M x P: that value and the sum of
    the distinct durations giving it.

    c is the member's fact rows in the month with one duration.  Values
    c x M x P are equal exactly when c is equal, unless P is zero or NULL,
    in which case the whole month is one value.
    """
    month = fn.month_name("start_date").alias("month")
    year = fn.year_text("start_date").alias("year")
    per_duration = _with_weight(
        trips.groupBy("rider_id", month, year, "trip_duration").agg(F.count(F.lit(1)).alias("_trips")), trips, riders
    )
    per_duration = per_duration.withColumn("_c", F.col("_trips") * F.col("_w"))
    members = _member_rows(riders)
    spend = _lifetime_spend(payments)
    joined = per_duration.join(members, F.col("rider_id") == F.col("_member")).join(
        spend, F.col("rider_id") == F.col("_payer"), "left"
    )
    same_value = F.when(F.col("_p").isNotNull() & (F.col("_p") != 0), F.col("_c"))
    return joined.groupBy("rider_id", "month", "year", same_value.alias("_value_key")).agg(
        F.max(F.col("_c") * F.col("_m") * F.col("_p")).alias("sum_amount_till_now"),
        F.sum("trip_duration").alias("sum_trip_duration"),
    ).drop("_value_key")


REPORT_NAMES = (
    "duration_by_weekday",
    "duration_by_hour",
    "duration_by_start_station",
    "duration_by_end_station",
    "duration_by_age",
    "duration_by_membership",
    "spend_by_month",
    "spend_by_quarter",
    "spend_by_year",
    "spend_by_signup_age",
    "member_spend_by_rides",
    "member_spend_by_minutes",
)


def all_reports(trips: DataFrame, payments: DataFrame, riders: DataFrame, stations: DataFrame) -> dict[str, DataFrame]:
    """The twelve reports from a trip view (trip or fact grain), a payment view
    and the rider and station lists."""
    return {
        "duration_by_weekday": weekday_durations(trips, riders),
        "duration_by_hour": hour_durations(trips, riders),
        "duration_by_start_station": start_station_durations(trips, riders, stations),
        "duration_by_end_station": end_station_durations(trips, riders, stations),
        "duration_by_age": age_durations(trips, riders),
        "duration_by_membership": membership_durations(trips, riders),
        "spend_by_month": monthly_spend(payments),
        "spend_by_quarter": quarterly_spend(payments),
        "spend_by_year": yearly_spend(payments),
        "spend_by_signup_age": signup_age_spend(payments, riders),
        "member_spend_by_rides": member_day_spend(trips, riders, payments),
        "member_spend_by_minutes": member_duration_spend(trips, riders, payments),
    }
