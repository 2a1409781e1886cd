"""Gold layer: a star schema of two facts and five dimensions.

Dimensions:

* ``dim_bike``: one id per distinct bike-type text of the trips;
* ``dim_date``: dates seen as a trip start, trip end or payment date;
* ``dim_time``: minutes of day seen as a trip start or end, ``HH:mm``;
* ``dim_station`` and ``dim_rider``: the typed lists unchanged.

Facts keep one row per feed row.  ``fact_trip`` looks up the bike, date and
time ids of both trip ends (date and time each play a start and an end
role), adds the rider's age on the start date (once per rider record of the
trip's rider id, as a plain left join does) and the duration in minutes.
NULL values are members of the dimensions but never looked up, so a NULL
attribute gives a NULL foreign key.

Joins are unhinted except for ``dim_time``, whose size is bounded by the
1,440 minutes of a day.  Dimensions are stored before the facts are built
and read back, so the planner sees their real file sizes and broadcasts them
only when they are below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard import functions as fn
from spokeyard import schemas
from spokeyard.operators.surrogate import dense_ids


def make_bike_dimension(trips: DataFrame) -> DataFrame:
    return dense_ids(trips.select("rideable_type"), "rideable_type", "bike_id")


def seen_dates(silver_trip: DataFrame, silver_payment: DataFrame) -> DataFrame:
    """Every trip start date, trip end date and payment date (NULLs included)."""
    trip_dates = silver_trip.select(
        F.explode(F.array(fn.utc_date("started_at"), fn.utc_date("ended_at"))).alias("date")
    )
    return trip_dates.unionByName(silver_payment.select("date"))


def make_date_dimension(silver_trip: DataFrame, silver_payment: DataFrame) -> DataFrame:
    return dense_ids(seen_dates(silver_trip, silver_payment), "date", "date_id")


def seen_times(silver_trip: DataFrame) -> DataFrame:
    """Minute of day of every trip start and end (NULLs included)."""
    return silver_trip.select(F.explode(F.array(fn.utc_hhmm("started_at"), fn.utc_hhmm("ended_at"))).alias("time"))


def make_time_dimension(silver_trip: DataFrame) -> DataFrame:
    return dense_ids(seen_times(silver_trip), "time", "time_id")


def make_station_dimension(silver_station: DataFrame) -> DataFrame:
    return silver_station.select(*schemas.DIM_STATION.fieldNames())


def make_rider_dimension(silver_rider: DataFrame) -> DataFrame:
    return silver_rider.select(*schemas.DIM_RIDER.fieldNames())


def _role(dim: DataFrame, id_col: str, value_col: str, role: str, hint: bool = False) -> DataFrame:
    """A dimension renamed for one role, e.g. ``started_at_date_id``."""
    out = dim.select(F.col(value_col).alias(f"_{role}_{id_col}_v"), F.col(id_col).alias(f"{role}_{id_col}"))
    return F.broadcast(out) if hint else out


def make_payment_fact(silver_payment: DataFrame, dim_date: DataFrame, *extra: str) -> DataFrame:
    return silver_payment.join(_role(dim_date, "date_id", "date", "pay"), F.col("date") == F.col("_pay_date_id_v"), "left").select(
        "payment_id", "rider_id", F.col("pay_date_id").cast("int").alias("date_id"), "amount", *extra
    )


def with_dimension_ids(silver_trip: DataFrame, dim_bike: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Typed trips with their bike, date and time ids, start date and duration; other columns stay."""
    trips = silver_trip.select(
        "*",
        fn.utc_date("started_at").alias("start_date"),
        fn.utc_date("ended_at").alias("_end_date"),
        fn.utc_hhmm("started_at").alias("_start_time"),
        fn.utc_hhmm("ended_at").alias("_end_time"),
        fn.duration_minutes("started_at", "ended_at").alias("trip_duration"),
    )
    bikes = dim_bike.select(F.col("rideable_type").alias("_bike_value"), "bike_id")
    return (
        trips.join(bikes, F.col("rideable_type") == F.col("_bike_value"), "left")
        .join(_role(dim_date, "date_id", "date", "started_at"), F.col("start_date") == F.col("_started_at_date_id_v"), "left")
        .join(_role(dim_date, "date_id", "date", "ended_at"), F.col("_end_date") == F.col("_ended_at_date_id_v"), "left")
        .join(_role(dim_time, "time_id", "time", "started_at", hint=True), F.col("_start_time") == F.col("_started_at_time_id_v"), "left")
        .join(_role(dim_time, "time_id", "time", "ended_at", hint=True), F.col("_end_time") == F.col("_ended_at_time_id_v"), "left")
    )


def make_trip_fact(
    silver_trip: DataFrame,
    silver_rider: DataFrame,
    dim_bike: DataFrame,
    dim_date: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    births = silver_rider.select(F.col("rider_id").alias("_rider"), "birthday")
    joined = with_dimension_ids(silver_trip, dim_bike, dim_date, dim_time).join(births, F.col("rider_id") == F.col("_rider"), "left")
    return joined.select(
        "trip_id",
        "rider_id",
        F.col("bike_id").cast("int"),
        "start_station_id",
        "end_station_id",
        F.col("started_at_date_id").cast("int"),
        F.col("ended_at_date_id").cast("int"),
        F.col("started_at_time_id").cast("int"),
        F.col("ended_at_time_id").cast("int"),
        fn.whole_years("birthday", "start_date").alias("rider_age"),
        "trip_duration",
    )
